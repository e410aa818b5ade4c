"""Laws of jobs whose exact output is open: sketch medians and early stopping."""

from __future__ import annotations

import bisect
import math
from panelcast.plans import inputs, sequence_jobs, statistics_jobs
from panelcast.spec import WEATHER
from tests.support import data_dir


def test_sketch_medians_within_rank_error(spark):
    folder = data_dir("odd")
    got = {r.kingdom: r for r in statistics_jobs.approx_entity_medians_job(spark, folder).collect()}
    clean = inputs.cleaned_observations(spark, folder, WEATHER).toPandas()
    clean = clean[clean.kingdom.notna()]
    assert set(got) == set(clean.kingdom)
    for kingdom, group in clean.groupby("kingdom"):
        for t in WEATHER.targets:
            values = sorted(v for v in group[t] if v is not None and not math.isnan(v))
            m = got[kingdom][f"{t}_median_approx"]
            if not values:
                assert m is None
                continue
            n = len(values)
            lo, hi = bisect.bisect_left(values, m) + 1, bisect.bisect_right(values, m)
            assert lo <= hi, (kingdom, t, m)
            best = min(abs(r - n / 2) for r in (lo, hi, min(max(n / 2, lo), hi)))
            assert best <= 0.01 * n + 1, (kingdom, t, m, lo, hi, n)


def test_early_stopping_job_law(spark):
    row = sequence_jobs.fit_early_stopping_job(spark, data_dir("sf0.001")).first()
    assert 1 <= row.best_round <= 50
    assert row.rounds_run == min(50, row.best_round + 10)
    assert row.best_valid_mse >= 0
