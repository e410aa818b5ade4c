"""Reading headed files: missing tokens, separator choice and a forecast round trip."""

from __future__ import annotations

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelcast.operators.cleaning import MissingColumnsError
from panelcast.sources.csv_files import read_any_delimiter, read_table
from panelcast.sources.sinks import read_forecast, write_forecast
from panelcast.spec import WEATHER

# Made-up station readings with several missing-value tokens and a quoted comma.
COMMA = 'ID,kingdom,Rain_Amount,remarks\n1,B,NA,"wet, cold"\n2,A,2.5,\n3,N/A,null,ok\n'
TAB = "ID\tkingdom\tRain_Amount\n1\tB\t0.5\n"


def test_missing_tokens_and_types(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text(COMMA)
    rows = sorted(read_table(spark, str(path)).collect(), key=lambda r: r.ID)
    assert [r.ID for r in rows] == [1, 2, 3]
    assert [r.Rain_Amount for r in rows] == [None, 2.5, None]
    assert [r.kingdom for r in rows] == ["B", "A", None]
    assert rows[0].remarks == "wet, cold"


def test_separator_chosen_by_header(spark, tmp_path):
    path = tmp_path / "t.tsv"
    path.write_text(TAB)
    schema = StructType([StructField("ID", LongType()), StructField("kingdom", StringType()),
                         StructField("Rain_Amount", DoubleType())])
    df = read_any_delimiter(spark, str(path), ["ID", "kingdom"], schema)
    assert [tuple(r) for r in df.collect()] == [(1, "B", 0.5)]
    with pytest.raises(MissingColumnsError) as err:
        read_any_delimiter(spark, str(path), ["ID", "Wind_Speed"])
    assert err.value.missing == ["Wind_Speed"]


def test_forecast_round_trip_keeps_nulls(spark, tmp_path):
    rows = [(1, 20.5, None, 0.0, 3.25, 359.9), (2, -1.0, 100.0, None, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "ID bigint, Avg_Temperature double, Radiation double, "
                                     "Rain_Amount double, Wind_Speed double, Wind_Direction double")
    path = str(tmp_path / "fc")
    write_forecast(df, path, WEATHER)
    back = sorted(read_forecast(spark, path, WEATHER).collect(), key=lambda r: r.ID)
    assert [tuple(r) for r in back] == rows
