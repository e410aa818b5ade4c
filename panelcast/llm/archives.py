"""Conversion of legacy ARC web archives to WARC, and a reader of the result.

An ARC file is a run of records: a line whose fields depend on the file's version, then as
many bytes as the line declares.  Conversion gives each record what WARC asks for: an id
made from the record's place, a UTC time, a type, and a digest of its payload.  A payload
that an earlier record has already becomes a revisit without a body.

Archives are read file by file, so a file must fit a task's memory; files of about 32 MB
of text are written.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.columns import join_small


#: Fields between the URL and the length, by the version that an archive's first record states.
FIELDS = {"1": ("ip", "date", "mime"), "2": ("ip", "date", "mime", "result", "checksum", "location", "offset", "filename")}
ARC_RECORD = (
    "record_id string, url string, ip string, date string, mime string, "
    "head binary, payload_digest string, payload_bytes bigint"
)
WARC_RECORD = (
    "record_id string, record_type string, refers_to string, url string, date string, "
    "head binary, payload_digest string, payload_bytes bigint"
)
Record = dict[str, object]


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of a HTTP answer, with the blank line after it, and the payload, both as they are."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, payload = block.partition(b"\r\n\r\n")
    return head + blank, payload


def arc_records(name: str, data: io.BufferedIOBase) -> Iterator[Record]:
    """Records of one ARC file; it may hold several archives one after another.

    A line that doesn't end in a length is skipped; the block of a cut file is what is left.
    """
    fields, at = FIELDS["1"], 0
    while line := data.readline():
        place, at = at, at + len(line)
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) + 1)
        if not parts[-1].isdigit() or len(parts) < 2:
            continue
        block = data.read(int(parts[-1]))
        at += len(block)
        if parts[0].startswith("filedesc:"):
            fields = FIELDS.get(block[:1].decode("latin-1"), fields)
        elif len(parts) == len(fields) + 2:
            head, payload = _split_http(block)
            yield dict(zip(fields, parts[1:])) | {
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}",
                "url": parts[0], "head": head, "payload": payload,
                "payload_digest": digest(payload), "payload_bytes": len(payload),
            }


def warc_records(name: str, data: io.BufferedIOBase) -> Iterator[Record]:
    """Records of one WARC file, with the digest of what each holds."""
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := data.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = _split_http(data.read(int(fields["content-length"])))
        revisit = fields["warc-type"] == "revisit"
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "refers_to": fields["warc-refers-to"].strip("<>") if revisit else None,
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "head": head, "payload": payload,
            "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
            "payload_bytes": None if revisit else len(payload),
        }


def _records(
    spark: SparkSession, folder: str, parse: Callable[[str, io.BufferedIOBase], Iterator[Record]],
    schema: str, payloads: bool,
) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")] + ["payload"] * payloads
    types = {"payload_bytes": pa.int64(), "payload": pa.binary(), "head": pa.binary()}

    def batch(rows: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([row.get(n) for row in rows], types.get(n, pa.string())) for n in names], names=names
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for name, content in zip(files["name"].to_pylist(), files["content"]):
                data: io.BufferedIOBase = pa.BufferReader(content.as_buffer())
                if bytes(content.as_buffer()[:2]) == b"\x1f\x8b":
                    data = gzip.open(data)
                rows, size = [], 0
                for record in parse(name, io.BufferedReader(data, 2**16) if not isinstance(data, gzip.GzipFile) else data):
                    rows.append(record)
                    size += len(record["payload"]) if payloads else 0
                    if len(rows) == 2000 or size > 2**24:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*part-*").load(folder)
    return files.select(F.regexp_extract("path", "[^/]+$", 0).alias("name"), "content").mapInArrow(
        run, schema + ", payload binary" * payloads
    )


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the ARC files ``part-*`` in ``folder``, gzipped or not."""
    return _records(spark, folder, arc_records, ARC_RECORD, payloads)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files ``part-*`` in ``folder``, gzipped or not.

    A revisit's size is null: its payload is that of the record it refers to.
    """
    return _records(spark, folder, warc_records, WARC_RECORD, payloads)


def http_header(name: str) -> Column:
    """The value of a field of ``head``; null where it is missing."""
    value = F.regexp_extract(F.col("head").cast("string"), rf"(?i)\r\n{name}: *([^\r\n]*)", 1)
    return F.when(value != "", value)


def _warc_text() -> Column:
    """A record as WARC text, without the two line breaks that follow it."""
    stamp = F.rpad(F.regexp_replace("date", "[^0-9]", ""), 14, "0")
    time = F.regexp_replace(stamp, r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    revisit = F.col("original").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    http = F.octet_length("head") > 0
    fields = {
        "WARC-Type": F.when(revisit, "revisit").when(http, "response").otherwise("resource"),
        "WARC-Record-ID": F.concat(F.lit("<"), "record_id", F.lit(">")),
        "WARC-Refers-To": F.concat(F.lit("<"), "original", F.lit(">")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "WARC-Target-URI": F.col("url"),
        "WARC-IP-Address": F.when(F.col("ip").rlike(r"^[0-9a-fA-F.:]+$"), F.col("ip")),
        "WARC-Date": time,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "Content-Type": F.when(http, "application/http; msgtype=response").otherwise(F.col("mime")),
        "Content-Length": (F.octet_length("head") + F.octet_length(body)).cast("string"),
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    return F.concat(lines, F.lit("\r\n\r\n"), F.col("head").cast("string"), body)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column) -> None:
    """Write the records of ARC files as gzipped WARC files.

    Of records with the same payload, the first by ``order`` (over the columns of
    ``read_arc``; nulls last) keeps it, the others refer to it; ties go by record id.
    """
    slim = read_arc(spark, arc_folder, payloads=False).select(
        "record_id", "payload_digest", F.struct(order.isNull(), order, "record_id").alias("rank")
    )
    firsts = slim.groupBy("payload_digest").agg(
        F.min("rank").getField("record_id").alias("original"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    revisits = join_small(slim, firsts, ["payload_digest"], "inner").where(
        "record_id != original"
    ).select("record_id", "original")
    join_small(read_arc(spark, arc_folder), revisits, ["record_id"]).select(
        _warc_text().alias("value")
    ).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "zlib.compress.level", "BEST_SPEED"
    ).text(warc_folder)


def archive_report(spark: SparkSession, folder: str, id_header: str) -> DataFrame:
    """Per record of WARC files: page_id (from a HTTP field), size, digest, type, and the
    page that a revisit refers to.  Size and digest are those of the full payload."""
    records = read_warc(spark, folder, payloads=False).withColumn("page_id", http_header(id_header).cast("long"))
    originals = records.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("size")
    )
    needed = join_small(originals, records.where("refers_to is not null").select("refers_to").distinct(), ["refers_to"], "left_semi")
    return join_small(records, needed, ["refers_to"]).select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest",
        "record_type", F.col("first_page").alias("refers_to"),
    )
