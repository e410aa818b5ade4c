"""Fold assignment and out-of-fold statistics."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from panelcast.plans import inputs
from panelcast.spec import WEATHER
from tests.support import data_dir


def test_assign_folds_job(spark):
    from panelcast.plans import statistics_jobs

    out = statistics_jobs.assign_folds_job(spark, data_dir("odd"))
    assert out.columns == ["ID", "kingdom", "fold"]
    sizes = Counter(r.fold for r in out.collect())
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    clean = inputs.cleaned_observations(spark, data_dir("odd"), WEATHER)
    assert sum(sizes.values()) == clean.count()
