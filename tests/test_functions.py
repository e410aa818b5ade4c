"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelcast.functions import (
    approx_day_of_year,
    category_string,
    clip_lower,
    cyclical,
    date_key,
    month_day_key,
    pseudo_weekday,
    season,
    wrap_degrees,
)
from panelcast.functions.numeric import parse_decimal_text


def test_season_of_every_month(spark):
    df = spark.createDataFrame([(m,) for m in range(0, 16)], "m int")
    got = dict(df.select("m", season("m").alias("s")).collect())
    assert [got[m] for m in range(1, 13)] == [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1]
    assert got[0] == 1 and got[12] == 1 and got[13] == 1 and got[14] == 1 and got[15] == 2


def test_clip_lower_keeps_null(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (2.5,), (None,)], "v double")
    assert [r[0] for r in df.select(clip_lower("v")).collect()] == [0.0, 0.0, 2.5, None]


def test_wrap_degrees(spark):
    df = spark.createDataFrame([(-10.0,), (360.0,), (725.5,), (None,), (-1e-15,)], "v double")
    got = [r[0] for r in df.select(wrap_degrees("v")).collect()]
    assert got[:4] == [350.0, 0.0, 5.5, None]
    assert 0.0 <= got[4] < 360.0


def test_calendar_arithmetic_without_date_checks(spark):
    df = spark.createDataFrame([(2023, 2, 30), (2023, 13, 1), (2023, 1, 31), (2023, 2, 1)],
                               "y int, m int, d int")
    rows = df.select(
        date_key("y", "m", "d").alias("k"), approx_day_of_year("m", "d").alias("doy"),
        month_day_key("m", "d").alias("md"), pseudo_weekday(date_key("y", "m", "d")).alias("w"),
    ).collect()
    assert [r.k for r in rows] == [20230230, 20231301, 20230131, 20230201]
    assert [r.doy for r in rows] == [60, 361, 31, 31]
    assert [r.md for r in rows] == [230, 1301, 131, 201]
    assert [r.w for r in rows] == [k % 7 for k in (20230230, 20231301, 20230131, 20230201)]


def test_cyclical_unit_circle(spark):
    df = spark.createDataFrame([(m,) for m in range(1, 13)], "m int")
    s, c = cyclical("m", 12)
    for r in df.select("m", s.alias("s"), c.alias("c")).collect():
        assert math.isclose(r.s, math.sin(2 * math.pi * r.m / 12), abs_tol=1e-12)
        assert math.isclose(r.s ** 2 + r.c ** 2, 1.0, rel_tol=1e-12)


def test_category_string(spark):
    # Entity names made up for the test, with case and trailing-space variants.
    df = spark.createDataFrame([("North",), ("north ",), (None,)], "k string")
    assert [r[0] for r in df.select(category_string("k")).collect()] == ["North", "north ", "nan"]


def test_decimal_text_parser(spark):
    texts = [" 7", "2014.0", "3.7", "1e400", ".5", "-1.5e3", "x", "", "1d", "3rd", "?", "NA",
             "Infinity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_text("t")).collect()]
    assert got[:6] == [7.0, 2014.0, 3.7, float("inf"), 0.5, -1500.0]
    assert got[6:] == [None] * 8
