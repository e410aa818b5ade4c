"""Reading and cleaning the weather tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.cleaning import clean_horizon, clean_observations
from panelcast.session import new_output_dir
from panelcast.sources.tables import read_parquet_table
from panelcast.spec import WEATHER, PanelSpec


def raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "observations")


def raw_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "horizon")


def actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "actuals")


def submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "submissions")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "feed_lines")


def cleaned_observations(spark: SparkSession, data_dir: str, spec: PanelSpec = WEATHER) -> DataFrame:
    return clean_observations(raw_observations(spark, data_dir), spec)


def cleaned_horizon(spark: SparkSession, data_dir: str, spec: PanelSpec = WEATHER) -> DataFrame:
    return clean_horizon(raw_horizon(spark, data_dir), spec)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as parquet in the shared work folder and scan it back.

    Used before a table is read many times (model fits): later passes read the
    written files instead of re-running the cleaning shuffle, and the lineage is
    cut, so losing an executor costs no recomputation of earlier stages.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
