"""Forecasts of horizon rows as they arrive, by a forecast that was fitted and stored before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from panelcast.models.fitted import FittedForecast
from panelcast.operators.cleaning import require_columns
from panelcast.streaming.observations import distinct_dated_rows, start_query


def start_forecasts(
    raw: DataFrame, fitted: FittedForecast, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the forecast of each new row of the stream ``raw`` to a parquet table, exactly once.

    Repeated rows are forecast once however far apart they arrive; blank rows and rows with
    bad dates aren't forecast.
    """
    require_columns(raw, fitted.spec.horizon_columns, "horizon")
    rows = distinct_dated_rows(raw, fitted.spec).select(*fitted.spec.horizon_columns)
    writer = fitted.forecast(rows).writeStream.format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint).outputMode("append")
    return start_query(raw.sparkSession, writer, available_now)
