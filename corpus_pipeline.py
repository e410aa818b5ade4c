"""Prepares a text corpus for training, from raw documents to packed sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import find_contamination
from panelcast.llm.jobs import tokenizer_file
from panelcast.llm.near_duplicates import drop_near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import judge_quality
from panelcast.llm.secrets import find_secrets, redact
from panelcast.session import new_output_dir


def set_aside(docs: DataFrame) -> DataFrame:
    """The texts, and all other columns in one, where no operation can overwrite them."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("__row"))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that were set aside, beside the text as it is now."""
    return docs.select(*[F.col("text") if c == "text" else F.col("__row")[c].alias(c) for c in columns])


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents table, with n_chars as long as the changed text."""
    return put_back(docs, columns).withColumn("n_chars", F.char_length("text").cast("long")).select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of good quality, without their failing lines."""
    kept = judge_quality(set_aside(docs)).where("kept").withColumn("text", F.col("cleaned"))
    return with_text(kept, docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more lies in benchmark passages."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    clean = find_contamination(set_aside(docs), benchmark).where(~F.col("contaminated"))
    return put_back(clean, docs.columns)


def secret_scans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials and keys by a mark."""
    return with_text(redact(find_secrets(set_aside(docs))), docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scans", secret_scans),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
