"""Benchmark decontamination by winnowed fingerprints.

Texts become hashes of every few consecutive words.  Of each stretch of ``span`` words
only the smallest hash is kept, so two texts that share ``span`` consecutive words share a
fingerprint.  Where document and benchmark fingerprints meet, the hits are extended word
by word to whole shared passages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.columns import join_small, let, plain_words, saved, text_key, whole_text

SPAN = 13
GRAM = 6


def widened(values: Column, width: int, joined: Callable[[Column, Column], Column]) -> Column:
    """``joined`` over every ``width`` neighbours, in steps that double their reach."""

    def wider(values: Column, step: int) -> Column:
        return let(values, lambda v: F.transform(
            F.slice(v, F.lit(1), F.greatest(F.size(v) - step, F.lit(0))),
            lambda x, i: joined(x, F.get(v, i + step)),
        ))

    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values, reach = wider(values, step), reach + step
    return values


def grams(words: Column, size: int) -> Column:
    """A 64-bit hash of every ``size`` consecutive words, by position."""
    return widened(F.transform(words, lambda w: F.xxhash64(w)), size, lambda a, b: F.xxhash64(a, b))


def fingerprints(words: Column, span: int, size: int) -> Column:
    """The distinct smallest hashes of all stretches of ``span`` words."""
    return F.array_distinct(widened(grams(words, size), span - size + 1, lambda a, b: F.least(a, b)))


def shared_passages(docs: DataFrame, items: DataFrame, span: int, size: int) -> DataFrame:
    """(text_key, item_id, first, last) of passages of ``span`` words or more in both.

    ``docs`` has text_key and content; ``items`` has item_key, item_id and words.
    """
    wanted = items.select(F.explode(fingerprints(F.col("words"), span, size)).alias("mark")).distinct()
    marks = docs.select(
        "text_key", F.explode(fingerprints(plain_words(F.col("content")), span, size)).alias("mark")
    )
    touched = join_small(marks, wanted, ["mark"], "left_semi").select("text_key").distinct()
    suspects = (
        join_small(docs, touched, ["text_key"], "left_semi")
        .select("text_key", F.posexplode(grams(plain_words(F.col("content")), size)).alias("at", "gram"))
        .distinct()
    )
    known = items.select("item_key", "item_id", F.posexplode(grams(F.col("words"), size)).alias("item_at", "gram"))
    # Neighbouring hits on one diagonal belong to one passage.
    line = ["text_key", "item_key", "item_id", "shift"]
    order = Window.partitionBy(*line).orderBy("at")
    return (
        join_small(suspects, known, ["gram"], "inner")
        .withColumn("shift", F.col("at") - F.col("item_at"))
        .withColumn("run", F.col("at") - F.row_number().over(order))
        .groupBy(*line, "run")
        .agg(F.min("at").alias("first"), (F.max("at") + size - 1).alias("last"))
        .where(F.col("last") - F.col("first") + 1 >= span)
        .select("text_key", "item_id", "first", "last")
    )


def passages_in(docs: DataFrame, benchmark: DataFrame, text: str, item_id: str, span: int) -> DataFrame:
    """Shared passages of all lengths of window: an item under ``span`` words is one window."""
    # A repeated row would count each hit twice and so break its passages apart.
    items = saved(benchmark.select(
        text_key(whole_text(text)).alias("item_key"),
        F.col(item_id).cast("string").alias("item_id"),
        plain_words(whole_text(text)).alias("words"),
    ).where(F.size("words") > 0).dropDuplicates(["item_key", "item_id"]), "benchmark-words")
    window = F.least(F.size("words"), F.lit(span))
    content = docs.select(text_key(whole_text(text)).alias("text_key"), whole_text(text).alias("content"))
    found = None
    # At most ``span`` lengths, most often one.
    for length in sorted(row[0] for row in items.select(window).distinct().collect()):
        part = shared_passages(content, items.where(window == length), length, min(GRAM, length))
        found = part if found is None else found.unionByName(part)
    return found


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    span: int = SPAN, share: float = 0.05,
) -> DataFrame:
    """All rows of ``docs`` with the words they share with ``benchmark``.

    Adds n_words, n_hit (words inside a shared window), items (ids, sorted as strings) and
    contaminated (hits make up ``share`` of the words), replacing columns of those names.
    A null text has no words.  Items without an id count in n_hit only.  Equal texts are
    searched once.
    """
    keyed = docs.withColumns({
        "__key": text_key(whole_text(text)),
        "n_words": F.size(plain_words(whole_text(text))).cast("long"),
    }).drop("n_hit", "items", "contaminated")
    none = F.array().cast("array<string>")
    passages = passages_in(docs, benchmark, text, item_id, span)
    if passages is None:
        hits = keyed.withColumns({"n_hit": F.lit(0).cast("long"), "items": none})
    else:
        before = Window.partitionBy("text_key").orderBy("first", "last").rowsBetween(
            Window.unboundedPreceding, -1
        )
        fresh = F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(F.max("last").over(before), F.lit(-1)))
        found = (
            passages.withColumn("fresh", F.greatest(fresh, F.lit(0)))
            .groupBy(F.col("text_key").alias("__key"))
            .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
        )
        hits = join_small(keyed, found, ["__key"]).withColumns({
            "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", none),
        })
    return hits.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * share)
    ).drop("__key")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Counts per row, with a digest of the ids of its items."""
    return find_contamination(docs.select(doc_id, text), benchmark, text).select(
        doc_id, "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
