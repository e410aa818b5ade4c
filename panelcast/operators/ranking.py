"""Exact positions in a total order without funnelling rows through one task.

A window with no partition, or one partitioned by a key that holds a third of
the rows, sends all of those rows to a single task.  These helpers instead range
partition the rows on the full sort order (so a hot key is split across many
tasks), number rows inside each partition, and add the counts of the partitions
before it.  The only non-distributed step is a prefix sum over one row per
(partition, group) pair, whose size is bounded by the partition and group count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.joins import join_small
from panelcast.session import cut_lineage

_MID = "__mid"
_PID = "__pid"


def _sort_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _tag(df: DataFrame, order: Sequence[Column | str], partitions: int | None) -> DataFrame:
    order = _sort_cols(order)
    # Without a number, the session's shuffle partitions hold, merged where the data are small.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order)
    tagged = ordered.withColumn(_MID, F.monotonically_increasing_id())
    # Freeze partition membership and ids so every later use sees the same order.
    tagged = cut_lineage(tagged)
    return tagged.withColumn(_PID, F.shiftrightunsigned(F.col(_MID), 33))


def global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    Ties get distinct consecutive positions in an unspecified order.
    """
    tagged = _tag(df, order, partitions)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # One row per partition: a size bound that does not grow with the data.
    out = tagged.join(F.broadcast(offsets), _PID)
    index = F.col(_MID) - F.shiftleft(F.col(_PID), 33)
    return out.withColumn(name, F.col("__off") + index).drop(_MID, _PID, "__off")


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(group).orderBy(order))``
    but a group may span many tasks, so one huge group does not stall the job.
    """
    group = list(group)
    tagged = _tag(df, [*group, *_sort_cols(order)], partitions)
    firsts = tagged.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_MID).alias("__m0")
    )
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        _PID, *group, "__m0", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off")
    )
    out = join_small(tagged, offsets, [_PID, *group], "inner", null_safe=True)
    pos = F.col("__off") + (F.col(_MID) - F.col("__m0")) + F.lit(1)
    return out.withColumn(name, pos.cast("long")).drop(_MID, _PID, "__off", "__m0")
