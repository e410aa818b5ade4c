"""Histograms against NumPy's automatic bins, and density curves against a direct sum."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import profile_jobs
from tests.support import data_dir


def _values(folder, column):
    raw = pd.read_parquet(f"{folder}/observations.parquet")[column].to_numpy(dtype=float)
    raw = raw[~np.isnan(raw)]
    if column == "Avg_Temperature":
        raw = np.where(raw > 100, raw - 273.15, raw)
    return raw


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_histogram_matches_numpy_auto(spark, folder):
    path = data_dir(folder)
    got = profile_jobs.histogram_auto_bins_job(spark, path).collect()
    for column in profile_jobs.PROFILED:
        values = _values(path, column)
        counts, edges = np.histogram(values, bins="auto")
        rows = sorted((r for r in got if r.column == column), key=lambda r: r.bin)
        assert [r["count"] for r in rows] == counts.tolist()
        assert [r.lower for r in rows] == pytest.approx(edges[:-1].tolist())
        assert sum(r["count"] for r in rows) == len(values)


def test_density_matches_direct_sum(spark):
    path = data_dir("sf0.001")
    got = profile_jobs.density_curve_job(spark, path).collect()
    values = _values(path, "Wind_Speed")
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    want = np.exp(-(((grid[:, None] - values[None, :]) / h) ** 2) / 2).sum(axis=1) / (
        n * h * np.sqrt(2 * np.pi))
    rows = sorted((r for r in got if r.column == "Wind_Speed"), key=lambda r: r.point)
    assert [r.density for r in rows] == pytest.approx(want.tolist(), rel=1e-9)
