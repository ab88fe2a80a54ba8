"""Column expressions and small helpers that several text operators share."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters that separate words: space and the controls from tab to carriage return.
SPACES = r"\x20\x09-\x0D"


def text_of(column: str) -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def squeeze(text: Column) -> Column:
    """The text without any of the separating characters."""
    return F.regexp_replace(text, f"[{SPACES}]+", "")


def words(text: Column) -> Column:
    """The words of a text, in order."""
    for control in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(control), F.lit(" "))
    return F.array_remove(F.split(text, " ", -1), "")


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the key's text leaves the remainder ``fold``; a null key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds == fold


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share for stored intermediate rows.

    A local session without one gets a temporary folder; on a cluster
    ``spark.checkpoint.dir`` has to be set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed once and stored in the shared checkpoint folder."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same rows as a table in the shared folder, so that Spark plans joins by its measured size."""
    path = f"{checkpoint_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
