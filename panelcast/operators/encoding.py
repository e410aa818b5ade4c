"""Integer codes for entity labels and min-max scaling of numeric columns.

A code table has one row per distinct label, so it is small next to the fact
rows; codes are assigned with the distributed ranking helpers, never by
collecting labels to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.labels import category_string
from panelcast.operators.joins import attach_scalars, join_small
from panelcast.operators.ranking import global_rank
from panelcast.spec import PanelSpec

LABEL = "kingdom_str"
MOST_NAMED = 100


def labels(df: DataFrame, spec: PanelSpec, name: str = LABEL) -> DataFrame:
    """Distinct text labels of the entity column, null read as "nan"."""
    return df.select(category_string(spec.entity).alias(name)).distinct()


def encode_sorted(train: DataFrame, spec: PanelSpec, name: str = LABEL) -> DataFrame:
    """Code table: each distinct training label and its rank in code-point order."""
    ranked = global_rank(labels(train, spec, name), [F.col(name)], "code")
    return ranked.select(name, F.col("code").cast("int").alias("code"))


def encode_first_seen(train: DataFrame, spec: PanelSpec, name: str = LABEL) -> DataFrame:
    """Code table in order of each label's earliest arrival; no arrival time sorts last."""
    firsts = train.groupBy(category_string(spec.entity).alias(name)).agg(
        F.min(spec.arrival).alias("__first")
    )
    ranked = global_rank(firsts, [F.col("__first").asc_nulls_last(), F.col(name)], "code")
    return ranked.select(name, F.col("code").cast("int").alias("code"))


def encode_shared(
    train: DataFrame, test: DataFrame, spec: PanelSpec, name: str = LABEL
) -> DataFrame:
    """Sorted codes fitted on the labels of both tables, flagged by training presence."""
    both = (
        labels(train, spec, name)
        .withColumn("__train", F.lit(True))
        .unionByName(labels(test, spec, name).withColumn("__train", F.lit(False)))
        .groupBy(name)
        .agg(F.max("__train").alias("in_training"))
    )
    ranked = global_rank(both, [F.col(name)], "code")
    return ranked.select(name, F.col("code").cast("int").alias("code"), "in_training")


def apply_codes(
    df: DataFrame,
    codes: DataFrame,
    spec: PanelSpec,
    code_col: str = "code",
    unseen: int = -1,
    name: str = LABEL,
) -> DataFrame:
    """Attach each row's label and code; labels missing from the table get ``unseen``."""
    with_label = df.withColumn(name, category_string(spec.entity))
    joined = join_small(with_label, codes.select(name, F.col("code").alias(code_col)), [name])
    return joined.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(unseen)).cast("int"))


def apply_codes_strict(
    df: DataFrame, codes: DataFrame, spec: PanelSpec, code_col: str = "code", name: str = LABEL,
) -> DataFrame:
    """As ``apply_codes``, but raises ValueError if a label of ``df`` has no code.

    The message names the first ``MOST_NAMED`` of the unseen labels.
    """
    unseen = labels(df, spec, name).join(codes, name, "left_anti")
    found = [row[name] for row in unseen.orderBy(name).limit(MOST_NAMED + 1).collect()]
    if found:
        more = ", ..." if len(found) > MOST_NAMED else ""
        raise ValueError(f"labels without a code: {', '.join(map(repr, found[:MOST_NAMED]))}{more}")
    return apply_codes(df, codes, spec, code_col, name=name)


def minmax_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row holding ``{c}__min`` and ``{c}__max`` for every column."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    return df.agg(*aggs)


def minmax_scale(df: DataFrame, ranges: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` with fitted ranges; a constant column gives 0."""
    out = attach_scalars(df, ranges)
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"{c}__min"), F.col(f"{c}__max")
        span = hi - lo
        scaled[c] = F.when(span == 0, F.lit(0.0)).otherwise((F.col(c) - lo) / span)
    return out.withColumns(scaled).drop(*[f"{c}__{s}" for c in cols for s in ("min", "max")])


def minmax_inverse(df: DataFrame, ranges: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``s * (max - min) + min``: back to original units (min for a constant column)."""
    out = attach_scalars(df, ranges)
    restored = {
        c: F.col(c) * (F.col(f"{c}__max") - F.col(f"{c}__min")) + F.col(f"{c}__min") for c in cols
    }
    return out.withColumns(restored).drop(*[f"{c}__{s}" for c in cols for s in ("min", "max")])
