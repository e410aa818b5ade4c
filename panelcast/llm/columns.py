"""Column expressions and table helpers that the text operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators import joins
from panelcast.session import new_output_dir

#: Largest table, in measured bytes, that is sent to every executor.
BROADCAST_BYTES = 8_000_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
BLANKS = "\t\n\x0b\x0c\r "
NOT_ALPHANUMERIC = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def whole_text(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """Sixteen bytes that stand for a text: equal texts share them, others do not."""
    return F.unhex(F.md5(text.cast("binary")))


def blank_separated(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    spaced = F.translate(
        text, UPPER + NOT_ALPHANUMERIC, LOWER + " " * len(NOT_ALPHANUMERIC)
    )
    return F.array_remove(F.split(spaced, " "), "")


def sums_before(lengths: Column, block: int = 512) -> Column:
    """For each element, the sum of the elements before it.

    An aggregate that appends to an array copies it at each step, so sums are taken
    within blocks first and then over the blocks: long arrays stay affordable.
    """

    def prefix(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0).cast("long")),
            lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)),
        )

    def joined(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x)
        )
        return let(prefix(totals), lambda before: F.flatten(F.transform(
            blocks,
            lambda b, i: F.transform(
                F.slice(prefix(b), F.lit(1), F.size(b)), lambda s: s + F.get(before, i)
            ),
        )))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(block))
    return let(F.transform(starts, lambda i: F.slice(lengths, i, F.lit(block))), joined)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and scan it back.

    Later steps read the files, so a lost executor costs no earlier work.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(
    big: DataFrame, small: DataFrame, on: list[str], how: str = "left", null_safe: bool = False
) -> DataFrame:
    """Join a table that is mostly small: broadcast if measured so, else shuffled."""
    return joins.join_small(big, small, on, how, null_safe, BROADCAST_BYTES)
