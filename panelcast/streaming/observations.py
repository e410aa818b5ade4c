"""Streaming cleaning and running aggregates of arriving observations.

Rows arrive in any order.  Repeated rows are removed however far apart they arrive: a
256-bit digest of each distinct row stays in a state store on disk, so the state grows
with the distinct rows and no row is ever late.  Every other cleaning stage is a per-row
filter or projection.

All jobs keep their progress in a checkpoint folder, so a stopped query restarts where
it left off; the parquet file sink and per-epoch outputs make each micro-batch land
exactly once.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.operators import cleaning as C
from panelcast.operators.panel import calendar_day
from panelcast.spec import PanelSpec

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def row_digest(df: DataFrame) -> Column:
    """Equal for rows that agree in every column; a null is not an empty text."""
    parts = []
    for field in df.schema.fields:
        value = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            value = value + 0.0  # -0.0 equals 0.0
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def distinct_dated_rows(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """Rows of a stream with typed date parts, without repeated, blank and badly dated ones."""
    parts = list(spec.date_parts)
    out = C.missing_as_null(raw)
    out = out.withColumn("__digest", row_digest(out)).dropDuplicates(["__digest"]).drop("__digest")
    out = C.drop_empty_rows(out)
    return C.truncate_to_int(C.drop_missing_dates(C.coerce_numeric(out, parts), parts), parts)


def clean_stream(raw: DataFrame, spec: PanelSpec) -> DataFrame:
    """The cleaning stages of ``clean_observations`` over a streaming frame."""
    C.require_columns(raw, spec.observation_columns, "observations")
    return C.normalize_units(distinct_dated_rows(raw, spec), spec)


def read_observation_stream(
    spark: SparkSession,
    folder: str,
    schema,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder``, or the one file of that name."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_query(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query whose state lies on disk, whatever the session's other queries use."""
    conf = spark.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ON_DISK)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        conf.set(STATE_STORE, before)


def start_clean_observations(
    raw: DataFrame, spec: PanelSpec, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append cleaned rows to a parquet table at ``output``, exactly once."""
    writer = (
        clean_stream(raw, spec)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start_query(raw.sparkSession, writer, available_now)


def entity_means_stream(cleaned: DataFrame, spec: PanelSpec) -> DataFrame:
    """Running row count and target means per non-null entity."""
    return (
        cleaned.filter(F.col(spec.entity).isNotNull())
        .groupBy(spec.entity)
        .agg(F.count(F.lit(1)).alias("rows"), *[F.avg(t).alias(f"{t}_mean") for t in spec.targets])
    )


def late_arrivals_stream(cleaned: DataFrame, spec: PanelSpec, days: int = 7) -> DataFrame:
    """Rows per UTC day of arrival, and how many came more than ``days`` after their date.

    Rows without a real date are never late; rows without an arrival time don't count.
    """
    arrived = F.floor(F.unix_seconds(spec.arrival) / F.lit(86_400)).cast("int")
    delay = F.date_diff("arrival_day", calendar_day(*spec.date_parts))
    return (
        cleaned.where(F.col(spec.arrival).isNotNull())
        .withColumn("arrival_day", F.date_from_unix_date(arrived))
        .groupBy("arrival_day")
        .agg(F.count(F.lit(1)).alias("arrived"), F.count_if(delay > days).alias("late"))
    )


def _start_epochs(running: DataFrame, output: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Maintain a running aggregate; each epoch's full table lands in ``output/epoch=<id>``.

    An epoch replayed after a restart is written again beside the earlier attempt, which
    may have been cut short; readers take the last one.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(f"{output}/epoch={epoch_id}/attempt={time.time_ns()}")

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_epoch)
    )
    return start_query(running.sparkSession, writer, available_now)


def start_entity_means(
    raw: DataFrame, spec: PanelSpec, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain per-entity means, to be read with ``latest_epoch``."""
    return _start_epochs(entity_means_stream(clean_stream(raw, spec), spec), output, checkpoint, available_now)


def start_late_arrivals(
    raw: DataFrame, spec: PanelSpec, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain counts of late rows per day of arrival, to be read with ``latest_epoch``."""
    return _start_epochs(late_arrivals_stream(clean_stream(raw, spec), spec), output, checkpoint, available_now)


def latest_epoch(spark: SparkSession, output: str) -> DataFrame:
    """The most recent complete table of a running aggregate."""
    all_epochs = spark.read.parquet(output)
    last = all_epochs.agg(F.max(F.struct("epoch", "attempt")).alias("last")).select("last.*")
    return all_epochs.join(last, ["epoch", "attempt"]).drop("epoch", "attempt")
