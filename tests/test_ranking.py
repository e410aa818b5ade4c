"""Distributed positions against a plain window, with one group holding most rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.operators.ranking import global_rank, rank_within_groups


def _skewed(spark):
    rows = [("hot", i % 97, i) for i in range(3000)]
    rows += [(f"g{i % 7}", i % 13, 10000 + i) for i in range(200)]
    rows += [(None, 1, 20000), (None, 0, 20001)]
    return spark.createDataFrame(rows, "g string, k int, id int")


def test_rank_within_groups_equals_row_number(spark):
    df = _skewed(spark)
    got = rank_within_groups(df, ["g"], [F.col("k"), F.col("id")], "pos", partitions=6)
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("pos", F.row_number().over(w))
    a = sorted(((r.g or ""), r.id, r.pos) for r in got.collect())
    b = sorted(((r.g or ""), r.id, r.pos) for r in want.collect())
    assert a == b


def test_global_rank_is_a_permutation_in_order(spark):
    df = _skewed(spark)
    got = global_rank(df, [F.col("k"), F.col("id")], "r", partitions=5).collect()
    ranks = sorted(r.r for r in got)
    assert ranks == list(range(len(got)))
    ordered = sorted(got, key=lambda r: r.r)
    keys = [(r.k, r.id) for r in ordered]
    assert keys == sorted(keys)
