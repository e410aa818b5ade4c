"""Streaming cleaning and running means: equal to batch results across a restart."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.operators.cleaning import clean_observations
from panelcast.plans import stream_jobs
from panelcast.spec import WEATHER
from panelcast.streaming import observations as S
from tests.support import data_dir


def _arrivals(tmp_path, parts=4):
    """The observation table cut into several files, with copies and late rows far apart."""
    table = pq.read_table(f"{data_dir('sf0.001')}/observations.parquet")
    order = np.random.default_rng(3).permutation(table.num_rows)
    table = table.take(pa.array(order))
    folder = tmp_path / "arrivals"
    folder.mkdir()
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), str(folder / f"chunk-{i}.parquet"))
        time.sleep(0.05)
    return str(folder)


def _rows(df):
    cols = ["ID", "Year", "Month", "Day", "kingdom", "Avg_Temperature", "received_at", "remarks"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _stop_after_first_batch(query):
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= 0 and progress["numInputRows"] > 0:
            break
        time.sleep(0.2)
    query.stop()


def test_clean_stream_restart_equals_batch(spark, tmp_path):
    folder = _arrivals(tmp_path)
    schema = spark.read.parquet(folder).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = S.start_clean_observations(
        S.read_observation_stream(spark, folder, schema, files_per_trigger=1), WEATHER, out, ckpt,
        available_now=False,
    )
    _stop_after_first_batch(first)
    second = S.start_clean_observations(
        S.read_observation_stream(spark, folder, schema, files_per_trigger=1), WEATHER, out, ckpt,
    )
    second.awaitTermination()
    streamed = spark.read.parquet(out)
    batch = clean_observations(spark.read.parquet(folder), WEATHER)
    assert streamed.count() == batch.count()
    assert _rows(streamed) == _rows(batch)


def test_entity_means_stream_restart(spark, tmp_path):
    folder = _arrivals(tmp_path)
    schema = spark.read.parquet(folder).schema
    out, ckpt = str(tmp_path / "means"), str(tmp_path / "ckpt")
    first = S.start_entity_means(
        S.read_observation_stream(spark, folder, schema, files_per_trigger=1), WEATHER, out, ckpt,
        available_now=False,
    )
    _stop_after_first_batch(first)
    second = S.start_entity_means(
        S.read_observation_stream(spark, folder, schema, files_per_trigger=1), WEATHER, out, ckpt,
    )
    second.awaitTermination()
    got = {r.kingdom: r for r in S.latest_epoch(spark, out).collect()}
    clean = clean_observations(spark.read.parquet(folder), WEATHER).filter(
        F.col("kingdom").isNotNull()
    )
    want = clean.groupBy("kingdom").agg(F.count(F.lit(1)).alias("rows"),
                                        F.avg("Rain_Amount").alias("m")).collect()
    assert len(got) == len(want)
    for r in want:
        assert got[r.kingdom].rows == r.rows
        assert got[r.kingdom].Rain_Amount_mean == pytest.approx(r.m)


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_file_or_a_folder(spark, tmp_path, parts):
    table = pq.read_table(f"{data_dir('odd')}/observations.parquet")
    path = tmp_path / "observations.parquet"
    if parts == 1:
        pq.write_table(table, str(path))
    else:
        path.mkdir()
        for i in range(parts):
            pq.write_table(table.take(pa.array(range(i, table.num_rows, parts))), str(path / f"part-{i}.parquet"))
    streamed = stream_jobs.stream_clean_observations_job(spark, str(tmp_path))
    assert _rows(streamed) == _rows(clean_observations(spark.read.parquet(str(path)), WEATHER))
