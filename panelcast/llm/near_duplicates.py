"""Near-duplicate groups by a multi-index join of MinHash signatures.

A document is the set of its word shingles; its signature has 72 slots of 16 bits, of
which two documents share about as large a part as of their shingles.  Signatures are
split into 12 chunks.  If two differ in at most 23 slots, some chunk differs in at most
one, so keys that leave out each slot of a chunk in turn find all such pairs.  At a
similarity of 0.8 a pair has no common key with a probability of 3 in a million.

Within a key, documents are first compared with a pivot, which joins most of a group, so
thousands of near copies don't become millions of pairs.  What they share with the pivot
then tells which pairs of different groups can be similar at all.
Copies with too many words of their own to be similar to anything are left out first.
Every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import join_small, saved, text_key, whole_text
from panelcast.llm.components import components
from panelcast.llm.shingles import (
    WordHashes, chunk_keys, grouped, signatures, text_shingles,
)

SLOTS, CHUNK = 72, 6
#: With no more pairs than this for each row of the keys, the rest is compared at once.
#: Most of them are settled by the sizes of their parts alone.
FEW_PAIRS = 1000


def _marked(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns (doc_id, text_key, text) into the text's set and the keys of its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            done = 0
            for sets in grouped(text_shingles(t.as_py(), width, hashes) for t in batch["text"]):
                keys: list = [None] * len(sets)
                full = [i for i, s in enumerate(sets) if len(s)]
                if full:
                    found = chunk_keys(signatures([sets[i] for i in full], SLOTS), CHUNK)
                    for i, row in zip(full, found):
                        keys[i] = row
                part = batch.slice(done, len(sets))
                done += len(sets)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["text_key"],
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ], names=["doc_id", "text_key", "set_key", "n_shingles", "keys"])

    return run


def _shingled(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns (text_key, text) into (text_key, shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            done = 0
            for sets in grouped(text_shingles(t.as_py(), width, hashes) for t in batch["text"]):
                yield pa.RecordBatch.from_arrays([
                    batch["text_key"].slice(done, len(sets)),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                ], names=["text_key", "shingles"])
                done += len(sets)

    return run


def _alike(common: Column, size: Column, other: Column, similarity: float) -> Column:
    """Whether sets of these sizes with so much in common are similar enough."""
    return common * 100 >= (size + other - common) * round(similarity * 100)


def _marks(shingles: Column) -> Column:
    """256 bits, as four numbers; each shingle sets one of them."""
    return F.array(*[
        F.aggregate(F.filter(shingles, lambda s: F.shiftright(s, 6).bitwiseAND(3) == word), F.lit(0).cast("long"),
                    lambda bits, s: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), s.bitwiseAND(63).cast("int"))))
        for word in range(4)
    ])


def _compared(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs (a, b) with their sizes, ``both``, the number of shingles in both whole sets, and
    ``lacks``, marks of the shingles that b lacks of a."""
    a, b = [shingles.select(F.col("set_key").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab"]
    return pairs.join(b, "b").join(a, "a").select(
        "a", "b", F.size("a_set").alias("a_size"), F.size("b_set").alias("b_size"),
        F.size(F.array_intersect("a_set", "b_set")).alias("both"), _marks(F.array_except("a_set", "b_set")).alias("lacks"),
    )


def _possible_members(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Add ``common``, the shingles that another candidate has too, and drop hopeless sets.

    A copy with many words of its own can't be similar enough to anything in its key.
    """
    own = (
        shingles.select("set_key", F.explode("shingles").alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("n"), F.first("set_key").alias("set_key"))
        .where("n = 1").groupBy("set_key").agg(F.count("*").alias("own"))
    )
    known = members.join(own, "set_key", "left").withColumn("common", F.col("size") - F.coalesce("own", F.lit(0)))
    least = members.groupBy("key").agg(F.min("size").alias("least"))
    return known.join(least, "key").where(
        _alike(F.col("common"), F.col("size"), F.greatest("common", "least"), similarity)
    ).select("key", "set_key", "size", "common")


def _open_members(members: DataFrame) -> tuple[DataFrame, int, int]:
    """Members of keys with several groups, how many there are, and their pairs across groups."""
    groups = members.groupBy("key", "root").agg(F.count("*").alias("n"))
    keys = groups.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inside")
    ).where("n * n > inside")
    row = keys.agg(F.sum("n").alias("rows"), F.sum((F.col("n") * F.col("n") - F.col("inside")) / 2).alias("pairs")).first()
    return members.join(keys.select("key"), "key", "left_semi"), row["rows"] or 0, row["pairs"] or 0


def _with_pivots(members: DataFrame) -> DataFrame:
    """Each key's other members beside its pivot.

    The pivot has the smallest part of shingles to itself, which puts it in the middle of
    its group, and resembles no earlier pivot if there is such a member.
    """
    own = (F.col("size") - F.col("common")) / F.col("size")
    pivots = members.groupBy("key").agg(F.min(F.struct("met", own, "set_key")).alias("first"))
    return members.join(pivots.select("key", F.col("first.set_key").alias("pivot")), "key").where("set_key <> pivot")


def _remaining_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """All pairs of different groups within a key that can still be similar enough.

    Two sets have no more in common than the smaller of their parts outside the pivot and
    what neither lacks of it: each mark stands for one shingle or more that is missing in one of them.
    """
    names = ("set_key", "root", "size", "common", "inside", "lacks")
    a = members.select("key", *[F.col(c).alias(f"a_{c}") for c in names])
    lacking = sum((F.bit_count(F.col("lacks")[i].bitwiseOR(F.col("a_lacks")[i])) for i in range(4)), F.lit(0))
    most = F.least("inside", "a_inside", F.col("pivot_size") - lacking) + F.least(
        F.col("common") - F.col("inside"), F.col("a_common") - F.col("a_inside"))
    return members.join(a, "key").where(
        (F.col("a_set_key") < F.col("set_key")) & (F.col("a_root") != F.col("root"))
        & _alike(most, F.col("size"), F.col("a_size"), similarity)
    ).select(F.col("a_set_key").alias("a"), F.col("set_key").alias("b")).distinct()


def _linked_groups(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame | None:
    """(set_key, root) of the sets with links, or None without any.

    Every round compares each key's members with one pivot.  Once that leaves few pairs, or
    no longer halves them, the remaining ones are compared.
    """
    alike = _alike(F.col("both"), F.col("a_size"), F.col("b_size"), similarity)
    members = members.withColumns({"met": F.lit(False), "inside": F.lit(0), "pivot_size": F.lit(0), "lacks": F.array(*[F.lit(0).cast("long")] * 4)})
    roots, before = None, None
    while True:
        labelled = members.withColumn("root", F.col("set_key"))
        if roots is not None:
            labelled = members.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        members, rows, pairs = _open_members(saved(labelled, "labelled"))
        if not pairs:
            return roots
        last = before is not None and (pairs <= FEW_PAIRS * rows or 2 * pairs > before)
        before = pairs
        if last:
            wanted = _remaining_pairs(members, similarity)
        else:
            members = saved(_with_pivots(members.drop("root")), "pivots")
            wanted = members.select(F.col("pivot").alias("a"), F.col("set_key").alias("b")).distinct()
        compared = saved(_compared(wanted, shingles), "compared")
        links = compared.where(alike).select("a", "b")
        if not links.isEmpty():
            # Groups found so far count as links to their roots, which settles sooner.
            known = [] if roots is None else [roots.where("set_key <> root").select(F.col("set_key").alias("a"), F.col("root").alias("b"))]
            roots = components(reduce(DataFrame.unionByName, known, links)).select(F.col("node").alias("set_key"), "root")
        if last:
            return roots
        seen = compared.select(F.col("a").alias("pivot"), F.col("b").alias("set_key"), F.col("both").alias("inside"),
                               F.col("a_size").alias("pivot_size"), "lacks", alike.alias("now"))
        members = members.drop("inside", "pivot_size", "lacks").join(seen, ["pivot", "set_key"]).select(
            "key", "set_key", "size", "common", "inside", "pivot_size", "lacks", (F.col("met") | F.col("now")).alias("met"))


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.8,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """(text_key, n_shingles, group, component_id) of each distinct text.

    Texts are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``similarity`` (in hundredths); groups are connected by links.  component_id
    is a group's smallest id, null if none of its rows has one.  ``group`` is null for
    texts without words, which are linked with nothing.  The keys find links of 0.8 or more
    only, so a lower ``similarity`` is refused.
    """
    if similarity < 0.8:
        raise ValueError(f"similarity must be 0.8 or more, not {similarity}: links below it would be missed")
    content = docs.select(
        F.col(doc_id).alias("doc_id"), text_key(whole_text(text)).alias("text_key"),
        whole_text(text).alias("text"),
    )
    id_type = docs.schema[doc_id].dataType.simpleString()
    marked = saved(content.mapInArrow(
        _marked(width),
        f"doc_id {id_type}, text_key binary, set_key binary, n_shingles bigint, keys array<bigint>",
    ), "signatures")
    sets = saved(marked.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"),
        F.first("n_shingles").alias("size"), F.first("keys").alias("keys"),
    ), "sets")
    rows = sets.select("set_key", "size", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = saved(rows.join(shared, "key", "left_semi"), "members")

    wanted = sets.join(members.select("set_key").distinct(), "set_key", "left_semi").select("set_key", "text_key")
    once = join_small(content.select("text_key", "text"), wanted.select("text_key"), ["text_key"], "left_semi")
    shingles = saved(
        once.mapInArrow(_shingled(width), "text_key binary, shingles array<bigint>")
        .groupBy("text_key").agg(F.first("shingles").alias("shingles"))
        .join(wanted, "text_key").select("set_key", "shingles"), "shingles",
    )
    members = saved(_possible_members(members, shingles, similarity), "members")
    roots = _linked_groups(members, shingles, similarity)

    grouped_sets = sets.select("set_key", "doc_id")
    grouped_sets = (
        grouped_sets.withColumn("group", F.col("set_key")) if roots is None
        else grouped_sets.join(roots, "set_key", "left").withColumn("group", F.coalesce("root", "set_key"))
    )
    first = grouped_sets.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = grouped_sets.select("set_key", "group").join(first, "group")
    return marked.select("text_key", "set_key", "n_shingles").distinct().join(
        named, "set_key", "left"
    ).select("text_key", "n_shingles", "group", "component_id")


def mark_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """All rows of ``docs`` with n_shingles, component_id and kept, and their ``group``.

    The row with a group's smallest id is kept; if several rows have that id, all are.
    Rows without words are groups of their own.  In a group without any ids all rows have
    a null component and are kept.
    """
    added = ("n_shingles", "group", "component_id", "kept")
    groups = near_duplicate_groups(docs, width, similarity, doc_id, text)
    keyed = docs.drop(*added).withColumn("text_key", text_key(whole_text(text)))
    component = F.when(F.col("group").isNull(), F.col(doc_id)).otherwise(F.col("component_id"))
    return (
        join_small(keyed, groups, ["text_key"]).drop("text_key")
        .withColumn("component_id", component)
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.8,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row of each near-duplicate group, with the columns of ``docs``.

    Rows without words all stay.  Of repeated rows, and of different rows with a group's
    smallest id, one stays.  Rows are judged without their texts; whole rows only meet the list of
    those that go.
    """
    key, row_id, group = "__text_key", "__row_id", "__group"
    groups = near_duplicate_groups(docs, width, similarity, doc_id, text).where("group is not null")
    keyed = docs.withColumns({key: text_key(whole_text(text)), row_id: F.col(doc_id)})
    judged = saved(join_small(
        keyed.select(key, row_id),
        groups.select(F.col("text_key").alias(key), F.col("group").alias(group), "component_id"), [key], "inner",
    ).withColumn("stays", F.col(row_id).eqNullSafe(F.col("component_id"))), "judged")
    left = join_small(keyed, judged.where("not stays").select(key, row_id).distinct(), [key, row_id], "left_anti", null_safe=True)
    repeated = judged.where("stays").groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    # Only groups with several rows left have to bring their texts together.
    several = judged.where("stays").join(repeated.select(group), group, "left_semi").select(key, group).distinct()
    known = join_small(left, several, [key])
    return known.where(F.col(group).isNull()).unionByName(
        known.where(F.col(group).isNotNull()).dropDuplicates([group])).select(docs.columns)


def near_duplicate_report(
    docs: DataFrame, width: int = 5, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Set size, component and verdict per row."""
    return mark_near_duplicates(docs.select(doc_id, text), width, doc_id=doc_id, text=text).select(
        doc_id, "n_shingles", "component_id", "kept"
    )
