"""Cleaning on a hand-built dirty table: repeats, junk dates, Kelvin, blanks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcast.operators.cleaning import (
    MissingColumnsError,
    clean_horizon,
    clean_observations,
    require_columns,
)
from panelcast.operators.stats import entity_stats
from panelcast.spec import WEATHER

SCHEMA = ("ID bigint, Year string, Month string, Day string, kingdom string, "
          "Avg_Temperature double, Radiation double, Rain_Amount double, Wind_Speed double, "
          "Wind_Direction double")
# Made-up observations: a repeated row, Kelvin, NaN, a junk month, a fractional day,
# a missing entity and an all-blank row.
ROWS = [
    (1, "1", "1", "31", "B", 20.0, 10.0, 0.0, 5.0, 350.0),
    (1, "1", "1", "31", "B", 20.0, 10.0, 0.0, 5.0, 350.0),
    (2, "1", "2", "1", "B", 303.15, float("nan"), 4.0, 7.0, 10.0),
    (3, "1", "2", "30", "A", 100.0, 30.0, 2.0, 9.0, 180.0),
    (4, "1", "x", "1", "A", 25.0, 20.0, 1.0, 8.0, 90.0),
    (5, "1", "12", "3.7", None, 26.0, 20.0, 6.0, 3.0, 0.0),
    (None, None, None, None, None, None, None, None, None, None),
]


def test_clean_observations_fixture(spark):
    clean = clean_observations(spark.createDataFrame(ROWS, SCHEMA), WEATHER)
    got = {r.ID: r for r in clean.collect()}
    assert sorted(got) == [1, 2, 3, 5]
    assert got[2].Avg_Temperature == pytest.approx(30.0)
    assert got[2].Radiation is None
    assert got[3].Avg_Temperature == 100.0
    assert got[5].Day == 3 and got[5].kingdom is None
    assert dict(clean.dtypes)["Year"] == "int"


def test_entity_stats_fixture(spark):
    clean = clean_observations(spark.createDataFrame(ROWS, SCHEMA), WEATHER)
    rows = {r.kingdom: r for r in entity_stats(clean, WEATHER).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"].Avg_Temperature_mean == 100.0 and rows["A"].Avg_Temperature_std is None
    assert rows["B"].Avg_Temperature_median == pytest.approx(25.0)
    assert rows["B"].Avg_Temperature_std == pytest.approx(7.0710678, rel=1e-6)
    assert rows["B"].Wind_Direction_mean == pytest.approx(180.0)


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).drop("kingdom")
    with pytest.raises(MissingColumnsError) as err:
        clean_observations(df, WEATHER)
    assert err.value.missing == ["kingdom"]
    assert "Wind_Speed" in err.value.available
    with pytest.raises(MissingColumnsError):
        require_columns(df.withColumnRenamed("Wind_Speed", "wind_speed"), ["Wind_Speed"])


def test_clean_horizon_keeps_entity_text(spark):
    # Made-up horizon rows with an entity spelled with a trailing space.
    rows = [(10, "2", "1", "31", "B "), (10, "2", "1", "31", "B "), (11, "2.0", " 2", "1", None)]
    out = clean_horizon(spark.createDataFrame(rows, "ID bigint, Year string, Month string, "
                                                    "Day string, kingdom string"), WEATHER)
    got = sorted(out.collect(), key=lambda r: r.ID)
    assert [(r.ID, r.Year, r.Month, r.kingdom) for r in got] == [(10, 2, 1, "B "), (11, 2, 2, None)]
    assert out.filter(F.col("ID") == 10).count() == 1
