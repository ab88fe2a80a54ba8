"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a matrix of log probabilities, one row per bucket and a column per
language.  It is sent to every task once; a text's scores are the sum of the
rows of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import in_fold
from tallyloom.llm.ngrams import code_points, ngram_buckets, text_lists

SIZES = (1, 2, 3)
BUCKETS = 1 << 16
#: Characters that are hashed at once; texts may be longer.
BLOCK = 1 << 18


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All n-grams of the texts in lower case: the number of the text and the bucket of each, a bounded number at a time."""
    longest = max(SIZES)
    pieces, held = [], 0
    for number, text in enumerate(map(str.lower, texts)):
        for at in range(0, len(text), BLOCK):
            pieces.append((number, text[at : at + BLOCK + longest - 1]))
            held += len(pieces[-1][1])
            if held >= BLOCK:
                yield from _of_pieces(pieces)
                pieces, held = [], 0
    yield from _of_pieces(pieces)


def _of_pieces(pieces: list[tuple[int, str]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.fromiter((len(piece) for _, piece in pieces), np.int64, len(pieces))
    codes = code_points("".join(piece for _, piece in pieces))
    owner = np.repeat(np.fromiter((number for number, _ in pieces), np.int64, len(pieces)), lengths)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = np.repeat(lengths, lengths) - place
    for n in SIZES:
        # What starts behind BLOCK characters belongs to the next piece of the text.
        whole = np.flatnonzero((place < BLOCK) & (left >= n))
        yield owner[whole], ngram_buckets(codes, n, BUCKETS)[whole]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 for a text without letters."""
        scores = np.tile(self.prior, (len(texts), 1))
        for owner, buckets in ngrams(texts):
            # One row of counts per text, mostly zeros, times the matrix: only the buckets that occur are summed.
            for place, column in enumerate(self.log_probabilities.T):
                scores[:, place] += np.bincount(owner, column[buckets], len(texts))
        best = scores.argmax(axis=1)
        sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        found = zip(texts, best.tolist(), sure.tolist(), strict=True)
        return [(self.languages[b], p) if any(map(str.isalpha, text)) else ("und", 0.0) for text, b, p in found]


def fit_languages(docs: DataFrame, max_texts: int = 2_000, max_length: int = 200_000, smoothing: float = 0.1) -> LanguageModel:
    """Learn from the text and lang of ``docs``, from about ``max_texts`` different texts of each language.

    Texts of more than ``max_length`` characters aren't learnt from.  How common a
    language is counts over all rows.  Without rows that have both, the model
    knows no language, and predicts ``und``.
    """
    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    known = known.withColumn("draw", F.pmod(F.xxhash64("text", F.lit("language")), F.lit(1 << 40)))
    rows = {row["lang"]: (row["n"], row["texts"]) for row in known.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("draw").alias("texts")).collect()}
    languages = sorted(rows) or ["und"]
    upto = [int(min(1.0, max_texts / max(1, rows[lang][1])) * (1 << 40)) for lang in rows]
    bounds = docs.sparkSession.createDataFrame(list(zip(rows, upto, strict=True)), "lang string, upto long")
    sample = known.join(F.broadcast(bounds), "lang").where((F.col("draw") <= F.col("upto")) & (F.length("text") <= max_length))
    counts = np.full((len(languages), BUCKETS), smoothing)
    for row in sample.dropDuplicates(["lang", "draw"]).select("text", "lang").toLocalIterator():
        own = counts[languages.index(row["lang"])]
        for _, buckets in ngrams([row["text"]]):
            own += np.bincount(buckets, minlength=BUCKETS)
    prior = np.log([rows[lang][0] if rows else 1 for lang in languages])
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32), prior - np.log(np.exp(prior).sum()))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang and score for each text; null counts as empty."""
    kind = pa.struct({"lang": pa.string(), "score": pa.float64()})

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [one for texts in text_lists(iter([batch])) for one in model.predict(texts)]
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], kind)

    return F.arrow_udf(of_batches, "lang string, score double")(text)


def languages(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Learn from all folds of ``docs`` but one and predict the language of every document.

    Folds go by crc32 of the id.  Null texts and texts without letters are
    ``und`` with score 0.  Repeated rows get equal results; other columns are
    ignored; an empty table gives no rows.
    """
    held_out = in_fold(F.col("doc_id"), folds, held_out_fold)
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
