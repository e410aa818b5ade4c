"""Validation and cleaning of raw observation and horizon tables.

The stages run in a fixed order: check required columns, drop exact repeats,
drop all-missing rows, parse the date parts, drop rows without a finite date,
truncate the parts to integers, then normalise missing targets and units.  Only
the repeat removal shuffles; every other stage is a narrow projection or filter
that Spark fuses into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from panelcast.functions.numeric import (
    in_int_range_after_truncation,
    is_finite,
    nan_to_null,
    parse_decimal_text,
)
from panelcast.spec import PanelSpec


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns."""

    def __init__(self, missing: Sequence[str], available: Sequence[str], table: str = "table"):
        self.missing = list(missing)
        self.available = list(available)
        super().__init__(
            f"{table} is missing required columns {self.missing}; "
            f"available columns are {self.available}"
        )


def require_columns(df: DataFrame, names: Iterable[str], table: str = "table") -> DataFrame:
    """Fail, naming what is missing and what is there, unless every name exists.

    Matching is exact and case-sensitive; extra columns are allowed.
    """
    available = list(df.columns)
    missing = [n for n in names if n not in available]
    if missing:
        raise MissingColumnsError(missing, available, table)
    return df


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def missing_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column."""
    cols = _double_columns(df)
    return df.withColumns({c: nan_to_null(c) for c in cols}) if cols else df


def table_shape(df: DataFrame, table: str) -> DataFrame:
    """One row: the table's name, stored row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table"),
        F.col("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each row, comparing every column; null equals null.

    NaN in floating-point columns is treated as the same missing value as null
    (it is written out as null).
    """
    return missing_as_null(df).dropDuplicates()


def _not_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if name in _double_columns(df):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def non_empty(df: DataFrame) -> Column:
    """True when at least one column holds a value (null and NaN are missing)."""
    cond = F.lit(False)
    for name in df.columns:
        cond = cond | _not_missing(df, name)
    return cond


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows whose every column is missing; empty text counts as a value."""
    return df.filter(non_empty(df))


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse text columns into doubles, junk and empty text becoming null."""
    return df.withColumns({c: parse_decimal_text(c) for c in cols})


def has_finite(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def drop_missing_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows whose parsed date parts are all present and finite; no range check."""
    return df.filter(has_finite(cols))


def fits_int(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & in_int_range_after_truncation(c)
    return cond


def truncate_to_int(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Truncate finite doubles toward zero into ints, dropping out-of-range rows."""
    return df.filter(fits_int(cols)).withColumns({c: F.col(c).cast("int") for c in cols})


def kelvin_to_celsius(value: Column | str, above: float = 100.0, offset: float = -273.15) -> Column:
    """Row-wise unit fix: readings strictly above ``above`` get ``offset`` added."""
    c = nan_to_null(value)
    return F.when(c > F.lit(above), c + F.lit(offset)).otherwise(c)


def normalize_units(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Apply the Kelvin rule to the spec's temperature column."""
    if spec.kelvin_column is None:
        return df
    return df.withColumn(
        spec.kelvin_column,
        kelvin_to_celsius(spec.kelvin_column, spec.kelvin_above, spec.kelvin_offset),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts in floating-point columns) in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~_not_missing(df, c)).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"__n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.explode(pairs).alias("p"), F.col("__rows").alias("rows")).select(
        "p.column", "p.nulls", "rows"
    )


def _parsed_dates(df: DataFrame, spec: PanelSpec) -> DataFrame:
    return coerce_numeric(df, spec.date_parts)


def typed_dates(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Parse, check and truncate the date parts in one filter and one projection.

    A parsed part lies strictly between -2^31 - 1 and 2^31 only when it is present,
    finite and truncates into an int, so one range test per part replaces the
    separate missing, infinity and range checks.
    """
    parts = list(spec.date_parts)
    return truncate_to_int(_parsed_dates(df, spec), parts)


def clean_observations(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Raw observations to typed training rows (see the module docstring).

    Rows that share an ID but differ elsewhere all stay; entity text is kept as
    stored.  No range check is made, so month 13 or 30 February survive.
    """
    require_columns(df, spec.observation_columns, "observations")
    out = typed_dates(drop_empty_rows(drop_duplicate_rows(df)), spec)
    return normalize_units(out, spec)


def clean_horizon(df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Raw horizon to typed rows to forecast, by the same stages without targets."""
    require_columns(df, spec.horizon_columns, "horizon")
    return typed_dates(drop_empty_rows(drop_duplicate_rows(df)), spec)


def clean_values(df: DataFrame, spec: PanelSpec, cols: Sequence[str]) -> DataFrame:
    """The ``cols`` of clean rows, without removing repeats.

    Repeats do not change the *set* of values a clean table holds, and a row with
    a valid date is never all-missing, so queries over distinct values (dates,
    months, labels, earliest arrivals) can skip the all-column de-duplication
    shuffle; only the date parts and ``cols`` are read from storage.
    """
    return typed_dates(df, spec).select(*cols)


def cleaning_counts(df: DataFrame, spec: PanelSpec, table: str, with_kelvin: bool) -> DataFrame:
    """Rows kept after each cleaning stage of one table, from two aggregations."""
    parts = list(spec.date_parts)
    raw = df.agg(F.count(F.lit(1)).alias("n"))
    distinct = drop_duplicate_rows(df)
    flagged = _parsed_dates(distinct.withColumn("__non_empty", non_empty(distinct)), spec)
    dated = F.col("__non_empty") & has_finite(parts)
    typed = dated & fits_int(parts)
    aggs = [
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(F.col("__non_empty")).alias("non_empty"),
        F.count_if(dated).alias("dated"),
        F.count_if(typed).alias("typed"),
    ]
    stages = ["distinct", "non_empty", "dated", "typed"]
    if with_kelvin and spec.kelvin_column is not None:
        aggs.append(
            F.count_if(typed & (nan_to_null(spec.kelvin_column) > F.lit(spec.kelvin_above))).alias(
                "kelvin"
            )
        )
        stages.append("kelvin")
    read_row = raw.select(F.lit(table).alias("table"), F.lit("read").alias("stage"),
                          F.col("n").alias("rows"))
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in stages])
    stage_rows = flagged.agg(*aggs).select(F.lit(table).alias("table"), F.explode(rows).alias("r"))
    return read_row.unionByName(stage_rows.select("table", "r.stage", "r.rows"))
