"""Headed delimited files on storage, read with Spark's CSV reader.

Every field is first read as text, missing-value tokens become null, and then
each column is cast to the requested type (or to the type Spark infers).  The
separator of a file can be chosen by whether its header yields the required
columns, trying comma first and then tab.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from panelcast.operators.cleaning import MissingColumnsError
from panelcast.sources.delimited import MISSING_TOKENS


def _text_frame(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def _nullify(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(~F.trim(F.col(f"`{c}`")).isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
          for c in df.columns]
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ","
) -> DataFrame:
    """Read a headed file; missing tokens become null, then columns are typed.

    With ``schema``, named columns are cast with ``try_cast`` (junk becomes null)
    and columns the file lacks are added as nulls; without, numeric-looking
    columns are typed by Spark's inference on the cleaned text.
    """
    text = _nullify(_text_frame(spark, path, sep))
    if schema is None:
        return _infer(text)
    cols = []
    for field in schema.fields:
        if field.name in text.columns:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def _infer(text: DataFrame) -> DataFrame:
    """Type each text column as long, then double, where every present value parses."""
    checks = []
    for c in text.columns:
        v = F.col(f"`{c}`")
        checks += [
            F.min(F.when(v.isNull(), True).otherwise(v.try_cast("long").isNotNull())).alias(f"{c}__l"),
            F.min(F.when(v.isNull(), True).otherwise(v.try_cast("double").isNotNull())).alias(f"{c}__d"),
        ]
    row = text.agg(*checks).first()
    out = []
    for c in text.columns:
        v = F.col(f"`{c}`")
        if row[f"{c}__l"]:
            out.append(v.try_cast("long").alias(c))
        elif row[f"{c}__d"]:
            out.append(v.try_cast("double").alias(c))
        else:
            out.append(v.cast(StringType()).alias(c))
    return text.select(*out)


def read_any_delimiter(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    schema: StructType | None = None,
    separators: Sequence[str] = (",", "\t"),
) -> DataFrame:
    """Read with the first separator whose header holds every required column.

    Fails, naming the missing and available columns of the last attempt, when no
    separator qualifies.
    """
    last_columns: list[str] = []
    for sep in separators:
        header = _text_frame(spark, path, sep).columns
        header = [h.lstrip("﻿") for h in header]
        if all(r in header for r in required):
            return read_table(spark, path, schema, sep)
        last_columns = header
    missing = [r for r in required if r not in last_columns]
    raise MissingColumnsError(missing, last_columns, path)
