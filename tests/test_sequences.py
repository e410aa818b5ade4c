"""Series positions, window boundaries and the validation split."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelcast.operators.sequences import (
    history_lengths,
    latest_rows,
    latest_windows,
    newest_first,
    order_series,
    sliding_windows,
    tail_split,
)
from panelcast.spec import WEATHER


def _series(spark):
    # Made-up entities with 10, 8, 7 and 6 daily rows, given in shuffled order.
    rows = []
    ident = 0
    for name, n in (("ten", 10), ("eight", 8), ("seven", 7), ("six", 6)):
        for day in range(1, n + 1):
            ident += 1
            rows.append((ident, 2000, 1, day, name, float(day)))
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "ID bigint, Year int, Month int, Day int, kingdom string, v double")
    return df.withColumn("received_at", F.lit(None).cast("timestamp"))


def test_window_boundaries(spark):
    positioned = order_series(_series(spark), WEATHER, partitions=3)
    windows = sliding_windows(positioned, "v", bucket_rows=4).collect()
    per = {}
    for r in windows:
        per.setdefault(r.kingdom_str, []).append(r)
        assert r.window == [float(d) for d in range(r.position - 7, r.position)]
    assert {k: len(v) for k, v in per.items()} == {"ten": 3, "eight": 1}
    rows = latest_rows(positioned, newest_first(WEATHER))
    latest = {r.kingdom_str: r for r in latest_windows(rows, "v").collect()}
    assert set(latest) == {"ten", "eight", "seven"}
    assert latest["ten"].window == [float(d) for d in range(4, 11)]
    assert latest["eight"].window == [float(d) for d in range(2, 9)]
    assert latest["seven"].last_date_key == 20000107
    lengths = {r.kingdom_str: r for r in history_lengths(_series(spark), WEATHER).collect()}
    assert lengths["eight"].trainable and not lengths["seven"].trainable
    assert lengths["seven"].predictable and not lengths["six"].predictable


def test_positions_are_gapless(spark):
    positioned = order_series(_series(spark), WEATHER, partitions=4).collect()
    by = {}
    for r in positioned:
        by.setdefault(r.kingdom_str, []).append((r.DateKey, r.position))
    for rows in by.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_tail_split_law(spark):
    # Made-up sample dates: 10 samples over 6 dates.
    dates = [1, 1, 2, 3, 3, 3, 4, 5, 6, 6]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "ID bigint, DateKey bigint")
    rows = tail_split(df).collect()
    valid = [r.DateKey for r in rows if r.is_valid]
    train = [r.DateKey for r in rows if not r.is_valid]
    assert len(valid) <= 0.2 * len(rows)
    assert min(valid) > max(train)
    assert sorted(valid) == [6, 6]
