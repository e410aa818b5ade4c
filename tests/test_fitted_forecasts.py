"""Stored forecasts over a restarted stream, and the choice of models by held-out scores."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from panelcast.models.fitted import FittedForecast, fit_forecast
from panelcast.models.tabular import ridge_for
from panelcast.plans import forecast_jobs, stream_jobs
from panelcast.spec import WEATHER
from panelcast.streaming.forecasts import start_forecasts
from panelcast.streaming.observations import read_observation_stream
from tests.support import data_dir
from tests.test_streaming import _stop_after_first_batch


def _values(df):
    return {r.ID: tuple(r[t] for t in WEATHER.targets) for r in df.collect()}


def _check_equal(got, expected):
    want = _values(expected)
    for row, values in _values(got).items():
        assert values == pytest.approx(want.pop(row), rel=1e-9, abs=1e-9)
    assert not want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streamed_forecasts_equal_the_batch(spark, scale):
    got = stream_jobs.stream_forecast_horizon_job(spark, data_dir(scale))
    batch = forecast_jobs.forecast_ridge_job(spark, data_dir(scale))
    assert got.columns == batch.columns and got.count() == batch.count()
    _check_equal(got, batch)


def test_restarted_stream_loses_and_repeats_nothing(spark, tmp_path):
    history, horizon = forecast_jobs.clean_inputs(spark, data_dir("sf0.001"))
    fitted = fit_forecast(history, WEATHER, lambda train: ridge_for(train, WEATHER.targets))
    fitted.save(str(tmp_path / "fitted"))
    loaded = FittedForecast.load(spark, str(tmp_path / "fitted"), WEATHER)
    table = pq.read_table(f"{data_dir('sf0.001')}/horizon.parquet")
    os.mkdir(tmp_path / "in")
    for i in range(3):  # rows of the first file arrive again in the last one
        pq.write_table(table.slice(0, 40) if i == 2 else table.slice(i * (table.num_rows // 2 + 1), table.num_rows // 2 + 1),
                       str(tmp_path / "in" / f"{i}.parquet"))
    schema = spark.read.parquet(str(tmp_path / "in")).schema
    for again in (False, True):
        stream = read_observation_stream(spark, str(tmp_path / "in"), schema, files_per_trigger=1)
        query = start_forecasts(stream, loaded, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=again)
        if again:
            query.awaitTermination()
        else:
            _stop_after_first_batch(query)
    got = spark.read.parquet(str(tmp_path / "out"))
    assert got.count() == horizon.count()
    _check_equal(got, fitted.forecast(horizon))
