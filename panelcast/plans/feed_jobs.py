"""Jobs over raw station files: column checks, separator choice and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans import inputs
from panelcast.session import new_output_dir
from panelcast.sources import delimited
from panelcast.spec import WEATHER

SPEC = WEATHER
REQUIRED = SPEC.observation_columns
TEXT_COLUMNS = ("Year", "Month", "Day", "kingdom", "remarks")
OUTPUT_ORDER = ("file_id", "line_no", "ID", "Year", "Month", "Day", "kingdom", *SPEC.targets,
                "remarks")


def _typed_rows(spark: SparkSession, data_dir: str, allowed) -> tuple[DataFrame, DataFrame]:
    lines = inputs.feed_lines(spark, data_dir)
    layouts = delimited.header_layouts(lines, REQUIRED, allowed)
    parsed = delimited.parse_lines(
        lines, layouts, SPEC, TEXT_COLUMNS, (SPEC.id_col,), SPEC.targets
    )
    return parsed, layouts


def _deliverable(parsed: DataFrame) -> DataFrame:
    keep = ~F.col("__all_missing") & (F.col("__n_fields") <= F.col("__n_names"))
    return parsed.filter(keep).select(*OUTPUT_ORDER)


def read_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station files read as comma-separated text only; tab files are rejected."""
    parsed, _ = _typed_rows(spark, data_dir, ("comma",))
    return parsed.filter(~F.col("__all_missing")).select(*OUTPUT_ORDER)


def read_any_delimiter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the separator whose header split yields the required columns."""
    lines = inputs.feed_lines(spark, data_dir)
    layouts = delimited.header_layouts(lines, REQUIRED)
    counts = delimited.data_lines(lines).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines")
    )
    out = layouts.join(counts, "file_id", "left")
    return out.select(
        "file_id", "separator", "accepted",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
    )


def require_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: required columns missing from its header, and the header's names."""
    return delimited.column_report(inputs.feed_lines(spark, data_dir), REQUIRED)


def ingest_feed_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation rows from every accepted station file.

    Also writes, under the shared work folder, the typed rows as a parquet
    table, the rejected files with their missing and available columns, and
    the quarantined lines that hold more fields than their header.
    """
    parsed, _ = _typed_rows(spark, data_dir, ("comma", "tab"))
    base = new_output_dir(spark, "feed-ingest")
    report = delimited.column_report(inputs.feed_lines(spark, data_dir), REQUIRED)
    layouts = delimited.header_layouts(inputs.feed_lines(spark, data_dir), REQUIRED)
    rejected = report.join(layouts.filter(~F.col("accepted")).select("file_id"), "file_id")
    rejected.write.parquet(f"{base}/rejected_files")
    lines = inputs.feed_lines(spark, data_dir)
    over = parsed.filter(F.col("__n_fields") > F.col("__n_names")).select("file_id", "line_no")
    lines.join(over, ["file_id", "line_no"], "left_semi").write.parquet(f"{base}/quarantine")
    _deliverable(parsed).write.parquet(f"{base}/observations")
    return spark.read.parquet(f"{base}/observations")
