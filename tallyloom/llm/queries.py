"""Each operator applied to the whole tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import bpe, credentials, dedup, language, lengths, mixing, quality, simhash, tokenfiles, toxicity
from tallyloom.llm.columns import checkpoint_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    return toxicity.toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt outside the held-out fold."""
    return language.languages(_table(spark, tables_dir, "documents"))


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return credentials.credential_report(_table(spark, tables_dir, "documents"))


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes that they decode to, as digests."""
    return bpe.round_trips(_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which document of it stays."""
    found = dedup.exact_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitting documents and remaining tokens for every context limit."""
    return lengths.token_lengths(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=2)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and the quality verdict of every document."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of sources takes of every document."""
    return mixing.mixed_sizes(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), max_epochs=3)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the files that hold them."""
    files = tokenfiles.write_token_files(_table(spark, tables_dir, "documents"), checkpoint_folder(spark))
    found = tokenfiles.read_token_files(files)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
