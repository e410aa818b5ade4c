"""Raw delimited station files stored one text line per row.

A file is the lines of one ``file_id`` in ``line_no`` order; line 1 is the
header.  Parsing is distributed over lines: the headers form a table with one
row per file (separator, column names), which is joined to the data lines by
file id, and every data line is split by its file's separator with a
quote-aware pattern.  No file is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import parse_decimal_text, parse_integer_text
from panelcast.operators.joins import join_small
from panelcast.spec import PanelSpec

# Field texts that stand for a missing value once trimmed.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL")

# Separator names and characters.
SEPARATORS = {"comma": ",", "tab": "\t"}

_BOM = "﻿"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(text: Column, sep: str) -> Column:
    """Split on ``sep`` outside double quotes; enclosing quotes are removed.

    A quote that is never closed lasts to the end of the line.  The line is read once from left
    to right, however many quotes it has.
    """
    field = f'{sep}((?:[^"{sep}]++|"[^"]*+(?:"|$))*+)'
    parts = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(field), F.lit(1))
    return F.transform(
        parts,
        lambda f: F.regexp_replace(F.regexp_replace(f, '^"(.*)"$', "$1"), '""', '"'),
    )


def _contains_all(names: Column, required: Sequence[str]) -> Column:
    cond = F.lit(True)
    for r in required:
        cond = cond & F.array_contains(names, r)
    return cond


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: the header text without a byte-order mark or carriage return."""
    head = lines.filter(F.col("line_no") == 1).select(
        "file_id", F.regexp_replace(clean_line(F.col("line")), f"^{_BOM}", "").alias("header")
    )
    return head.dropDuplicates(["file_id"])


def header_layouts(lines: DataFrame, required: Sequence[str], allowed=("comma", "tab")) -> DataFrame:
    """Per file: the chosen separator (or null), its column names and acceptance.

    A separator is chosen when splitting the header on it yields every required
    name; candidates are tried in the order of ``allowed``.
    """
    head = headers(lines)
    split = {name: split_fields(F.col("header"), SEPARATORS[name]) for name in allowed}
    choice = None
    for name in allowed:
        cond = _contains_all(split[name], required)
        choice = F.when(cond, F.lit(name)) if choice is None else choice.when(cond, F.lit(name))
    out = head.withColumn("separator", choice)
    names = None
    for name in allowed:
        pick = F.when(F.col("separator") == name, split[name])
        names = pick if names is None else F.coalesce(names, pick)
    return out.withColumns(
        {"names": names, "accepted": F.col("separator").isNotNull()}
    ).drop("header")


def column_report(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Per file: the header names (split on whichever separator gives more fields,
    comma on a tie), the required names it lacks in required order, and ``ok``."""
    head = headers(lines)
    comma, tab = split_fields(F.col("header"), ","), split_fields(F.col("header"), "\t")
    available = F.when(F.size(tab) > F.size(comma), tab).otherwise(comma)
    req = F.array(*[F.lit(r) for r in required])
    out = head.select("file_id", available.alias("available"))
    out = out.withColumn("missing", F.filter(req, lambda r: ~F.array_contains(F.col("available"), r)))
    return out.select("file_id", "missing", "available", (F.size("missing") == 0).alias("ok"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank once the carriage return is dropped."""
    body = lines.filter(F.col("line_no") > 1).withColumn("text", clean_line(F.col("line")))
    return body.filter(F.trim(F.col("text")) != "")


def _missing(field: Column) -> Column:
    return F.trim(field).isin(*MISSING_TOKENS)


def parse_lines(
    lines: DataFrame,
    layouts: DataFrame,
    spec: PanelSpec,
    text_columns: Sequence[str],
    integer_columns: Sequence[str],
    decimal_columns: Sequence[str],
) -> DataFrame:
    """Split the data lines of accepted files into typed columns matched by name.

    Adds ``__n_fields`` and ``__n_names`` so callers can quarantine lines with
    more fields than the header.  Missing tokens become null.
    """
    accepted = layouts.filter("accepted").select("file_id", "separator", "names")
    body = join_small(data_lines(lines), accepted, ["file_id"], "inner")
    fields = F.coalesce(
        *[F.when(F.col("separator") == n, split_fields(F.col("text"), s)) for n, s in SEPARATORS.items()]
    )
    body = body.withColumn("__fields", fields)

    def field(name: str) -> Column:
        idx = F.array_position(F.col("names"), name)
        raw = F.when(idx > 0, F.try_element_at(F.col("__fields"), idx.cast("int")))
        return F.when(~_missing(raw), raw)

    cols = {c: field(c) for c in [*text_columns, *integer_columns, *decimal_columns]}
    typed = {c: parse_integer_text(cols[c]) for c in integer_columns}
    typed.update({c: parse_decimal_text(cols[c]) for c in decimal_columns})
    typed.update({c: cols[c] for c in text_columns})
    all_missing = F.forall(F.col("__fields"), lambda f: _missing(f))
    return body.select(
        "file_id",
        "line_no",
        *[typed[c].alias(c) for c in [*integer_columns, *text_columns, *decimal_columns]],
        F.size("__fields").alias("__n_fields"),
        F.size("names").alias("__n_names"),
        all_missing.alias("__all_missing"),
    )
