"""Packing of documents into training sequences of a fixed length, by best fit.

Documents are sorted by length over the cluster, longest first, and placed in bulk: all
documents of one length look for the smallest gaps that hold them, ties between documents
and between gaps go by rank, the gaps shrink, and the next length follows.  Documents of
one length are alike, and so are gaps of one size, so a step moves whole runs of them; the
steps depend on the sequence length, not on the number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import saved
from panelcast.llm.tokens import WordTokenizer
from panelcast.operators.ranking import global_rank

CAPACITY = 2048
PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def piece_lengths(tokens: int, capacity: int) -> list[int]:
    """Whole if it fits, else full pieces after a first one that holds the rest."""
    full, rest = divmod(tokens, capacity)
    return [rest] * bool(rest) + [capacity] * full


def _cutter(tokenizer: str, end: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        for batch in batches:
            rows: list[tuple[int, int, int, int]] = []
            source: list[int] = []
            for i, text in enumerate(batch["text"]):
                ids, start = encoder.encode(text.as_py(), end), 0
                for piece, length in enumerate(piece_lengths(len(ids), capacity)):
                    rows.append((piece, start, length, zlib.crc32(ids[start : start + length].tobytes())))
                    start += length
                    source.append(i)
            piece, start, length, crc = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def best_fit_steps(counts: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where runs of equal lengths go: (length, first, count, sequence, per, offset).

    ``counts`` gives the number of pieces of each length.  Of the pieces of ``length``, the
    ``count`` from rank ``first`` on fill sequences from ``sequence`` on, ``per`` in each,
    starting at ``offset``.
    """
    steps, sizes, opened = [], [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                insort(sizes, gap)
            gaps.setdefault(gap, []).append((sequence, count))

    for length, left in sorted(counts, reverse=True):
        first = 0
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                sequence, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, sequence, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            per = min(gap // length, left)
            used = min(count, left // per)
            steps.append((length, first, used * per, sequence, per, capacity - gap))
            leave(gap - per * length, sequence, used)
            leave(gap, sequence + used, count - used)
            first, left = first + used * per, left - used * per
    return steps


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """The place of every piece of every document in sequences of ``capacity`` tokens.

    Returns doc_id, piece, start (in the document), length, ids_crc32 (of its ids as
    32-bit numbers), sequence_id and offset.  Each text is encoded and ends with the id
    ``end``; a null text is that id alone.  Rows with equal or null ids are packed one by
    one.  The tokenizer file must be at the same path on every machine.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    pieces = saved(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(_cutter(tokenizer, end, capacity), f"doc_id {id_type}, {PIECES}"), "pieces",
    )
    # One row per length, so at most ``capacity`` rows.
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    before, total = [], 0
    for length in sorted(counts, reverse=True):
        before.append((length, total))
        total += counts[length]
    started = dict(before)
    rows = [(length, started[length] + first, *rest) for length, first, *rest in best_fit_steps(counts.items(), capacity)]
    steps = docs.sparkSession.createDataFrame(
        rows, "step_length bigint, first bigint, count bigint, sequence bigint, per bigint, place bigint"
    )
    ranked = global_rank(pieces, [F.col("length").desc(), F.col("doc_id"), F.col("piece"), F.col("ids_crc32")], "rank")
    nth = F.col("rank") - F.col("first")
    return ranked.join(
        F.broadcast(steps),
        (F.col("length") == F.col("step_length")) & (nth >= 0) & (nth < F.col("count")),
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("per"))).cast("long").alias("sequence_id"),
        (F.col("place") + nth % F.col("per") * F.col("length")).cast("long").alias("offset"),
    )
