"""Forecast outputs: headed comma-separated text with ``ID`` and the targets.

Writes are distributed (one file per task); a null is written as an empty field.
Writers never overwrite: the target path must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelcast.spec import PanelSpec


def forecast_schema(spec: PanelSpec) -> StructType:
    return StructType(
        [StructField(spec.id_col, LongType())]
        + [StructField(t, DoubleType()) for t in spec.targets]
    )


def write_forecast(df: DataFrame, path: str, spec: PanelSpec) -> None:
    """Write ``ID`` and the targets as headed CSV, without an index column."""
    (
        df.select(spec.id_col, *spec.targets)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )


def read_forecast(spark: SparkSession, path: str, spec: PanelSpec) -> DataFrame:
    return spark.read.option("header", True).schema(forecast_schema(spec)).csv(path)


def write_forecasts_by_model(df: DataFrame, path: str, spec: PanelSpec) -> None:
    """Write one headed CSV output per model, as ``<path>/model=<name>/``."""
    (
        df.select("model", spec.id_col, *spec.targets)
        .write.mode("errorifexists")
        .partitionBy("model")
        .option("header", True)
        .csv(path)
    )


def read_forecasts_by_model(spark: SparkSession, path: str, spec: PanelSpec) -> DataFrame:
    """Read every model's output back; ``model`` comes from each output's folder."""
    schema = StructType(forecast_schema(spec).fields + [StructField("model", StringType())])
    return (
        spark.read.option("header", True)
        .option("basePath", path)
        .schema(schema)
        .csv(path)
    )
