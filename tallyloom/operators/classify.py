"""Source-language classifier learned from file contents.

Features are the file's tokens (letter runs) and its short runs of symbols
(``->``, ``::``, ``:=``, ``#``), which carry much of a language's look,
hashed into a fixed-width vector of term presence.  A complement naive Bayes
model is fitted on all of them with Spark ML: it learns each language from the
files of all others, so that rare languages don't suffer.  Training is a distributed aggregation of the
feature vectors per label, and scoring is a per-row projection, so both scale
with the table and neither collects rows.  Only the text is a feature; paths
and repositories are not used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.tokens import tokens

# Runs of one to three symbol characters (not letters, digits or space).
SYMBOL_PATTERN = r"[^\p{L}\p{N}\s]{1,3}"
FEATURE_BITS = 18


def text_features(content: Column | str) -> Column:
    """Tokens followed by symbol runs, as one array of feature terms."""
    col = F.col(content) if isinstance(content, str) else content
    symbols = F.transform(
        F.regexp_extract_all(col, F.lit(SYMBOL_PATTERN), 0), lambda s: F.concat(F.lit("§"), s)
    )
    return F.concat(tokens(col), symbols)


@dataclass
class LanguageModel:
    """A fitted model from ``content`` to ``predicted_lang``."""

    pipeline: PipelineModel
    labels: list[str]

    def predict(self, files: DataFrame, keep: list[str]) -> DataFrame:
        featured = files.withColumn("_terms", text_features("content"))
        scored = self.pipeline.transform(featured)
        named = IndexToString(inputCol="_prediction", outputCol="predicted_lang", labels=self.labels)
        return named.transform(scored).select(*keep, "predicted_lang")


def fit_language_model(train: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit on rows with ``content`` and ``lang`` (both non-NULL).

    Contents are cut into terms once; their vectors are kept until the model is fitted.
    """
    hashing = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << FEATURE_BITS, binary=True)
    terms = hashing.transform(train.select("lang", text_features("content").alias("_terms"))).select("lang", "_tf")
    terms.persist()
    indexer = StringIndexer(inputCol="lang", outputCol="_label").fit(terms)
    bayes = NaiveBayes(
        featuresCol="_tf",
        labelCol="_label",
        predictionCol="_prediction",
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        modelType="complement",
        smoothing=smoothing,
    )
    try:
        fitted = bayes.fit(indexer.transform(terms))
    finally:
        terms.unpersist()
    return LanguageModel(PipelineModel([hashing, fitted]), list(indexer.labels))


def holdout_accuracy(predicted: DataFrame) -> DataFrame:
    """One row: ``n_holdout``, ``n_correct``, ``accuracy`` from ``lang``/``predicted_lang``."""
    return predicted.agg(
        F.count(F.lit(1)).alias("n_holdout"),
        F.count_if(F.col("predicted_lang") == F.col("lang")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_holdout"))
