"""Token ids in flat binary files, for training programs that map them into memory.

A folder holds, per part, ``part-N.ids`` (unsigned integers of 2 or 4 bytes, little-endian,
documents one after another) and ``part-N.index`` (per document its 64-bit id and the
64-bit offset of its first token in the part).  The ``parts`` table gives the number of
documents and tokens of each part, and the tokens before it in the whole folder.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tokens import WordTokenizer

INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8")])
NO_ID = -(2**63)
PARTS = "part int, width int, n_docs bigint, n_tokens bigint"


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it; local files are mapped."""
    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    path = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.LocalFileSystem(use_mmap=True), path


def _writer(folder: str, tokenizer: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer)
        width = 2 if encoder.tokenizer.get_vocab_size() <= 2**16 else 4
        system, path = opened(folder)
        part = TaskContext.get().partitionId()
        # A repeated or rival attempt writes its own files; the last one to finish names them.
        names = {kind: f"{path}/part-{part:05d}.{kind}" for kind in ("ids", "index")}
        attempt = {kind: f"{name}.{uuid.uuid4().hex}" for kind, name in names.items()}
        docs = tokens = 0
        with system.open_output_stream(attempt["ids"]) as ids, system.open_output_stream(attempt["index"]) as index:
            for batch in batches:
                rows = np.empty(batch.num_rows, INDEX)
                for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"])):
                    found = encoder.encode(text.as_py(), end)
                    rows[i] = (NO_ID if doc_id is None else doc_id, tokens)
                    ids.write(found.astype(f"<u{width}").tobytes())
                    tokens += len(found)
                index.write(rows.tobytes())
                docs += len(rows)
        for kind, name in names.items():
            system.move(attempt[kind], name)
        if docs:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "width": pa.array([width], pa.int32()),
                "n_docs": [docs], "n_tokens": [tokens],
            })

    return run


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end: int = 2,
    doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode every text and write its ids to ``folder`` in the order of ``doc_id``.

    Each document ends with the id ``end``; a null text is that id alone.  Rows without an
    id come first, rows with the same id in the order of their texts.  The tokenizer file
    must be at the same path on every machine, and the folder on shared storage.
    """
    system, path = opened(folder)
    system.create_dir(path, recursive=True)
    ordered = (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    # One row per part: what comes before a part is a sum over parts, not documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ordered.mapInArrow(_writer(folder, tokenizer, end), PARTS).write.parquet(f"{folder}/counts")
    docs.sparkSession.read.schema(PARTS).parquet(f"{folder}/counts").withColumn(
        "base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    ).write.parquet(f"{folder}/parts")


def _reader(folder: str, described: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def columns(index: np.ndarray, ids: np.ndarray, first: int, last: int, base: int) -> pa.RecordBatch:
        ends = np.append(index["offset"][first + 1 : last], index["offset"][last] if last < len(index) else len(ids))
        starts = index["offset"][first:last]
        found = [ids[int(a) : int(b)].astype("<u4") for a, b in zip(starts, ends)]
        doc_ids = index["doc_id"][first:last]
        out = {
            "doc_id": pa.array(doc_ids.astype("i8"), mask=doc_ids == NO_ID),
            "start": pa.array((starts + np.uint64(base)).astype("i8")),
            "n_tokens": pa.array([len(x) for x in found], pa.int64()),
        }
        if described:
            out["ids_crc32"] = pa.array([zlib.crc32(x.tobytes()) for x in found], pa.int64())
        else:
            out["ids"] = pa.array([x.astype("i8") for x in found], pa.list_(pa.int64()))
        return pa.RecordBatch.from_pydict(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = opened(folder)
        for batch in batches:
            for row in batch.to_pylist():
                name = f"{path}/part-{row['part']:05d}"
                with system.open_input_file(f"{name}.index") as a, system.open_input_file(f"{name}.ids") as b:
                    index = np.frombuffer(a.read_buffer(), INDEX)
                    ids = np.frombuffer(b.read_buffer(), f"<u{row['width']}")
                    for first in range(0, len(index), 1000):
                        yield columns(index, ids, first, min(first + 1000, len(index)), row["base"])

    return run


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.parquet(f"{folder}/parts")
    return parts.repartition(max(1, min(parts.count(), 10_000)), "part")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document of a token folder."""
    return _parts(spark, folder).mapInArrow(
        _reader(folder, False), "doc_id bigint, start bigint, n_tokens bigint, ids array<bigint>"
    )


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_token_files``, with a CRC-32 of the ids as 32-bit numbers in their place."""
    return _parts(spark, folder).mapInArrow(
        _reader(folder, True), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
