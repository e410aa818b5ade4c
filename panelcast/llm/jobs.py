"""The text operations applied to the tables of a data folder.

Each job reads ``<data_dir>/<table>.parquet`` whole and returns one row per document.
Jobs that count tokens read tokenizer files from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    packing,
    phrases,
    quality,
    secrets,
    token_files,
    toxicity,
)
from panelcast.session import new_output_dir
from panelcast.sources.tables import read_parquet_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials and keys in every document."""
    return secrets.secret_report(read_parquet_table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a verdict on every document after its lines are judged."""
    return quality.quality_report(read_parquet_table(spark, data_dir, "documents"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicate_report(read_parquet_table(spark, data_dir, "documents"), 2)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    docs = read_parquet_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark."""
    return decontamination.contamination_report(
        read_parquet_table(spark, data_dir, "documents"),
        read_parquet_table(spark, data_dir, "benchmark"),
    )


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's tokens to binary files and describe what they hold."""
    folder = new_output_dir(spark, "tokens")
    docs = read_parquet_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.describe_token_files(spark, folder)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    return toxicity.toxicity_report(
        read_parquet_table(spark, data_dir, "documents"),
        read_parquet_table(spark, data_dir, "labels"),
    )


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.license_report(read_parquet_table(spark, data_dir, "documents"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from three quarters of them."""
    return language.language_report(read_parquet_table(spark, data_dir, "documents"))


def phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that belong together most."""
    return phrases.collocations(read_parquet_table(spark, data_dir, "documents"))
