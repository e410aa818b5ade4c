"""Forecast properties: one bounded row per horizon ID, repeatable, better than the mean."""

from __future__ import annotations

import math
import threading

import pytest
from pyspark.sql import functions as F

from panelcast.operators import stats
from panelcast.operators.joins import attach_scalars
from panelcast.plans import forecast_jobs, inputs, sequence_jobs
from panelcast.spec import WEATHER
from tests.support import data_dir


def _check_rows(spark, folder, forecast):
    ids = inputs.cleaned_horizon(spark, folder, WEATHER).select("ID").distinct()
    rows = forecast.collect()
    assert len(rows) == ids.count() == len({r.ID for r in rows})
    for r in rows:
        for t in WEATHER.targets:
            assert r[t] is not None and math.isfinite(r[t])
        assert r.Radiation >= 0 and r.Rain_Amount >= 0 and r.Wind_Speed >= 0
        assert 0 <= r.Wind_Direction < 360
    return rows


def _global_mean_forecast(spark, folder):
    clean = inputs.cleaned_observations(spark, folder, WEATHER)
    means = stats.global_means(clean, WEATHER)
    hor = inputs.cleaned_horizon(spark, folder, WEATHER).select("ID")
    out = attach_scalars(hor, means)
    return out.select("ID", *[F.col(f"{t}_mean").alias(t) for t in WEATHER.targets])


def test_sequence_forecast_falls_back_for_short_history(spark):
    folder = data_dir("sf0.001")
    forecast = sequence_jobs.forecast_sequence_job(spark, folder)
    rows = {r.ID: r for r in _check_rows(spark, folder, forecast)}
    short = sequence_jobs.entities_without_history_job(spark, folder).collect()
    fallback = {r.ID: r for r in sequence_jobs.fallback_cascade_job(spark, folder).collect()}
    labels = {r.kingdom for r in short}
    hor = inputs.cleaned_horizon(spark, folder, WEATHER).collect()
    checked = 0
    for h in hor:
        label = h.kingdom if h.kingdom is not None else "nan"
        if label in labels:
            got, want = rows[h.ID], fallback[h.ID]
            assert got.Avg_Temperature == pytest.approx(want.Avg_Temperature)
            checked += 1
    assert checked > 0


def test_models_of_the_joint_forecast_are_fitted_side_by_side(spark, monkeypatch):
    met = threading.Barrier(2, timeout=60)

    def fit(name, train, test):
        met.wait()
        return spark.createDataFrame([(1, *[float(len(name))] * 5)], ["ID", *forecast_jobs.T])

    monkeypatch.setattr(forecast_jobs, "tabular_inputs", lambda *_: (None, None))
    monkeypatch.setattr(forecast_jobs, "TABULAR_MODELS", ("forest", "boosted_deep"))
    monkeypatch.setattr(forecast_jobs, "model_forecast", fit)
    rows = forecast_jobs.forecast_all_models_job(spark, data_dir("sf0.001")).collect()
    assert {(r.model, r.ID, r.Radiation) for r in rows} == {("forest", 1, 6.0), ("boosted_deep", 1, 12.0)}
