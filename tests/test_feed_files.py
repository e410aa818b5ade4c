"""Station-file parsing checked against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import math

import pandas as pd
import pytest

from pyspark.sql import functions as F

from panelcast.plans import feed_jobs
from panelcast.sources.delimited import split_fields
from tests.support import data_dir

REQUIRED = ["ID", "Year", "Month", "Day", "kingdom", "Avg_Temperature", "Radiation",
            "Rain_Amount", "Wind_Speed", "Wind_Direction"]
MISSING = {"", "NA", "N/A", "NaN", "nan", "null", "NULL"}
TARGETS = REQUIRED[5:]


def _split(text, sep):
    return next(csv.reader([text], delimiter=sep, quotechar='"'))


def _files(folder):
    lines = pd.read_parquet(f"{folder}/feed_lines.parquet")
    for fid, group in lines.groupby("file_id"):
        yield fid, group.sort_values("line_no")


def _header(group):
    head = group[group.line_no == 1].line.iloc[0]
    return head.removesuffix("\r").removeprefix("﻿")


def _decimal(text):
    import re
    t = text.strip()
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def _integer(text):
    import re
    t = text.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None


def brute_force(folder, separators, drop_long):
    rows = []
    for fid, group in _files(folder):
        head = _header(group)
        sep = None
        for name, ch in separators:
            if all(r in _split(head, ch) for r in REQUIRED):
                sep = ch
                break
        if sep is None:
            continue
        names = _split(head, sep)
        for _, r in group[group.line_no > 1].iterrows():
            text = r.line.removesuffix("\r")
            if text.strip(" ") == "":
                continue
            fields = _split(text, sep)
            if all(f.strip() in MISSING for f in fields):
                continue
            if drop_long and len(fields) > len(names):
                continue
            rec = {"file_id": fid, "line_no": r.line_no}
            for c in ["ID", "Year", "Month", "Day", "kingdom", *TARGETS, "remarks"]:
                v = None
                if c in names and names.index(c) < len(fields):
                    v = fields[names.index(c)]
                    if v.strip() in MISSING:
                        v = None
                if v is not None and c == "ID":
                    v = _integer(v)
                elif v is not None and c in TARGETS:
                    v = _decimal(v)
                rec[c] = v
            rows.append(rec)
    return rows


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def _key(r):
    return (r["file_id"], r["line_no"])


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(sorted(a, key=_key), sorted(b, key=_key)):
        for k, v in y.items():
            w = x[k]
            if isinstance(v, float) and isinstance(w, float):
                assert math.isclose(v, w, rel_tol=1e-12) or (math.isinf(v) and v == w), (k, x, y)
            else:
                assert w == v, (k, x, y)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ingest_matches_csv_module(spark, scale):
    folder = data_dir(scale)
    got = _as_dicts(feed_jobs.ingest_feed_files_job(spark, folder))
    want = brute_force(folder, [("comma", ","), ("tab", "\t")], drop_long=True)
    _same(got, want)


def test_read_table_accepts_only_comma_files(spark):
    folder = data_dir("sf0.01")
    got = _as_dicts(feed_jobs.read_table_job(spark, folder))
    want = brute_force(folder, [("comma", ",")], drop_long=False)
    _same(got, want)


def test_separator_choice_and_line_counts(spark):
    folder = data_dir("sf0.01")
    got = {r.file_id: r for r in feed_jobs.read_any_delimiter_job(spark, folder).collect()}
    for fid, group in _files(folder):
        head = _header(group)
        sep = None
        if all(r in _split(head, ",") for r in REQUIRED):
            sep = "comma"
        elif all(r in _split(head, "\t") for r in REQUIRED):
            sep = "tab"
        body = [t.removesuffix("\r") for t in group[group.line_no > 1].line]
        assert got[fid].separator == sep
        assert got[fid].accepted == (sep is not None)
        assert got[fid].data_lines == sum(1 for t in body if t.strip(" ") != "")


def test_required_column_report(spark):
    folder = data_dir("sf0.01")
    got = {r.file_id: r for r in feed_jobs.require_columns_job(spark, folder).collect()}
    for fid, group in _files(folder):
        head = _header(group)
        comma, tab = _split(head, ","), _split(head, "\t")
        names = tab if len(tab) > len(comma) else comma
        assert got[fid].available == names
        assert got[fid].missing == [r for r in REQUIRED if r not in names]
        assert got[fid].ok == all(r in names for r in REQUIRED)


def test_lines_with_many_quotes_are_split(spark):
    """Made-up lines; a hundred thousand quotes neither exhaust the stack nor take long."""
    lines = ['a,"b,c",,"say ""hi"", twice"', "", ",", 'x,"never closed, to the end', ",".join(['"q"'] * 50_000)]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"), ",")).collect()]
    assert got[:4] == [["a", "b,c", "", 'say "hi", twice'], [""], ["", ""], ["x", '"never closed, to the end']]
    assert got[4] == ["q"] * 50_000
