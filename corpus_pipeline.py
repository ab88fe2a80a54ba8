"""Corpus preparation: from raw documents to token ids, stage by stage.

Every stage takes ``(spark, docs, tables_dir)``, works on all that the stage
before it kept, and is written to the shared checkpoint folder before the next
one starts, so a lost executor costs no finished stage.  All stages but the last
return rows with the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import bpe, dedup, mixing, simhash, toxicity
from tallyloom.llm.columns import checkpoint_folder, text_of


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic, by a model learnt from the labelled ones."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text; white space doesn't count."""
    return dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents by the weights of their sources, some of them several times."""
    return mixing.mix(docs, weights=(5, 2, 1), max_epochs=3)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with its id and source."""
    ids = bpe.encode(text_of("text"), bpe.read_ranks(bpe.default_ranks()))
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one gives."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
