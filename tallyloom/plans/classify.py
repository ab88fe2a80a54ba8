"""Language labelling of source files from their contents.

The labelled files are split into training rows and a holdout (file ids
divisible by five).  A model fitted on the training rows labels the holdout
rows, to measure accuracy, and the files whose extension gave no language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.classify import fit_language_model, holdout_accuracy
from tallyloom.sources.tables import read_table

HOLDOUT_EVERY = 5


def _split(spark: SparkSession, tables_dir: str):
    files = (
        read_table(spark, tables_dir, "code_files")
        .select("file_id", "lang", "content")
        .where(F.col("content").isNotNull())
    )
    labelled = files.where(F.col("lang").isNotNull())
    holdout = labelled.where(F.col("file_id") % HOLDOUT_EVERY == 0)
    train = labelled.where(F.col("file_id") % HOLDOUT_EVERY != 0)
    unlabelled = files.where(F.col("lang").isNull())
    return train, holdout, unlabelled


def file_language_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, predicted_lang`` for holdout files and files without a language."""
    train, holdout, unlabelled = _split(spark, tables_dir)
    model = fit_language_model(train)
    return model.predict(holdout.unionByName(unlabelled), ["file_id"])


def file_language_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row with the holdout size, correct predictions and accuracy."""
    train, holdout, _ = _split(spark, tables_dir)
    model = fit_language_model(train)
    return holdout_accuracy(model.predict(holdout, ["file_id", "lang"]))
