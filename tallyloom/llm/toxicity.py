"""Toxicity: averaged subword embeddings under a linear softmax, trained jointly in numpy.

A word is the bag of its character n-grams, so a misspelling that was never seen
shares most of its vectors with the word.  One insult in a long document would
vanish in an average over all of it.  So the average is taken over short
passages, and a document is as toxic as its worst passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import in_fold
from tallyloom.llm.ngrams import Numbering, code_points, ngram_buckets, rows_at, text_lists

SIZES = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
#: Words in a passage.
PASSAGE = 4
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 200_000


def word_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words, word by word, and how many each word has."""
    codes = code_points("".join(f"<{w}>" for w in words))
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    of_word = np.repeat(np.arange(len(words)), lengths)
    found, owners = [], []
    for n in SIZES:
        buckets = ngram_buckets(codes, n, BUCKETS)
        whole = of_word[: len(buckets)] == of_word[len(codes) - len(buckets) :]
        found.append(buckets[whole])
        owners.append(of_word[: len(buckets)][whole])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], np.bincount(owner, minlength=len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram adds to the logit, and the line that turns a document's worst passage into a score."""

    ngrams: np.ndarray
    slope: float
    offset: float

    def word_logits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sum over each word's n-grams, and their number."""
        buckets, counts = word_ngrams(words)
        sums = np.add.reduceat(self.ngrams[buckets], np.cumsum(counts) - counts) if len(words) else np.zeros(0)
        return sums, counts

    def score(self, worst: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * worst + self.offset)


def worst_passage(sums: np.ndarray, counts: np.ndarray) -> float:
    """The highest mean over n-grams in any PASSAGE words in a row; 0 without words."""
    if len(sums) <= PASSAGE:
        return float(sums.sum() / max(1, counts.sum()))
    sums, counts = np.cumsum(np.r_[0, sums]), np.cumsum(np.r_[0, counts])
    return float(((sums[PASSAGE:] - sums[:-PASSAGE]) / (counts[PASSAGE:] - counts[:-PASSAGE])).max())


def _fit_passages(buckets: np.ndarray, counts: np.ndarray, passages: np.ndarray, toxic: np.ndarray, epochs: int, seed: int) -> np.ndarray:
    """Train embeddings and softmax together on rows of word numbers; returns each n-gram's share of the logit."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, DIMENSIONS).astype(np.float32)
    steps = np.full(BUCKETS, 1e-6, np.float32)
    bias, starts = 0.0, np.cumsum(counts) - counts
    balance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)
    for _ in range(epochs):
        order = random.permutation(len(passages))
        for at in range(0, len(order), 512):
            chosen = order[at : at + 512]
            words = passages[chosen]
            grams = buckets[rows_at(starts, counts, words.ravel())]
            sizes = counts[words].sum(axis=1)
            hidden = np.add.reduceat(vectors[grams], np.cumsum(sizes) - sizes) / sizes[:, None]
            off = ((_sigmoid(hidden @ softmax + bias) - toxic[chosen]) * balance[chosen]).astype(np.float32)
            share = np.repeat(off / sizes, sizes)
            pull = np.bincount(grams, share, BUCKETS).astype(np.float32)
            steps += pull**2
            softmax_now = softmax.copy()
            softmax -= 0.5 * (off @ hidden) / len(chosen)
            bias -= 0.5 * float(off.mean())
            vectors -= (0.3 * pull / np.sqrt(steps))[:, None] * softmax_now
    return vectors @ softmax


def _passages(words: np.ndarray) -> np.ndarray:
    """Rows of PASSAGE words in a row that cover a text; the last row may overlap the one before."""
    if len(words) < PASSAGE:
        return np.resize(words, (min(1, len(words)), PASSAGE))
    rest = words[-PASSAGE:] if len(words) % PASSAGE else words[:0]
    return np.concatenate([words[: len(words) // PASSAGE * PASSAGE], rest]).reshape(-1, PASSAGE)


def fit_toxicity(texts: list[str], toxic: np.ndarray, epochs: int = 4, seed: int = 0) -> ToxicityModel:
    """Learn from whole texts and their labels.

    At first every passage has its document's label.  That is enough to find
    the worst passage of each toxic document; the second fit learns from these
    against all passages of the other documents.

    Unless there are words, toxic texts and others, nothing can tell texts apart.
    The model then holds none of them for toxic.
    """
    numbering = Numbering()
    docs = [numbering.of(t.lower().split()) for t in texts]
    if not len(numbering) or toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, -30.0)
    buckets, counts = word_ngrams(list(numbering.since(0)))
    rows = list(map(_passages, docs))
    owner = np.repeat(np.arange(len(docs)), [len(r) for r in rows])
    passages, label = np.concatenate(rows), toxic[owner]

    def worst_of(model: ToxicityModel) -> np.ndarray:
        sums, sizes = model.word_logits(list(numbering.since(0)))
        return np.array([worst_passage(sums[d], sizes[d]) for d in docs])

    first = _fit_passages(buckets, counts, passages, label, 1, seed)
    sums, _ = ToxicityModel(first, 1.0, 0.0).word_logits(list(numbering.since(0)))
    logits = sums[passages].sum(axis=1) / counts[passages].sum(axis=1)
    top = np.full(len(docs), -np.inf)
    np.maximum.at(top, owner, logits)
    taken = ~label | (logits == top[owner])
    second = _fit_passages(buckets, counts, passages[taken], label[taken], epochs, seed)
    model = ToxicityModel(second.astype(np.float32), 1.0, 0.0)
    return _calibrated(model, worst_of(model), toxic)


def _calibrated(model: ToxicityModel, worst: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Fit slope and offset of the documents' scores by logistic regression (Newton steps)."""
    inputs, line = np.stack([worst, np.ones_like(worst)], axis=1), np.zeros(2)
    for _ in range(30):
        p = _sigmoid(inputs @ line)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        line -= np.linalg.solve(curve, inputs.T @ (p - toxic) + 1e-2 * line)
    return ToxicityModel(model.ngrams, float(line[0]), float(line[1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The score of every whole text, from 0 to 1; null counts as empty."""

    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbering, sums, counts = Numbering(), np.zeros(0, np.float32), np.zeros(0, np.int64)
        for texts in text_lists(batches):
            docs = [numbering.of(t.lower().split()) for t in texts]
            new = model.word_logits(list(numbering.since(len(sums))))
            sums, counts = np.concatenate([sums, new[0]]), np.concatenate([counts, new[1]])
            yield pa.array(model.score(np.array([worst_passage(sums[d], counts[d]) for d in docs])), pa.float64())
            if len(numbering) > REMEMBERED:
                numbering, sums, counts = Numbering(), sums[:0], counts[:0]

    return F.arrow_udf(of_batches, "double")(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_length: int = 200_000) -> ToxicityModel:
    """Fit on the labelled documents, from about ``max_rows`` of them and half of these toxic if there are enough.

    Texts of more than ``max_length`` characters aren't learnt from, so that the
    sample fits into memory.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), max_rows / 2 / max(1, sizes.get(True, 0))).otherwise(max_rows / 2 / max(1, sizes.get(False, 0)))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) <= share * (1 << 30))
    rows = docs.where(F.length("text") <= max_length).select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").collect()
    return fit_toxicity([r["text"] for r in rows], np.array([r["toxic"] for r in rows], bool))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out_fold: int = 0) -> DataFrame:
    """Learn from all folds of the labels but one and score every document.

    Folds go by crc32 of the id.  Null and empty texts get the score of a text
    with nothing in it.  Repeated rows get equal results; other columns are
    ignored; an empty table gives no rows.
    """
    model = learn_toxicity(docs, labels.where(~in_fold(F.col("doc_id"), folds, held_out_fold)))
    scored = docs.select("doc_id", in_fold(F.col("doc_id"), folds, held_out_fold).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on all labels scores below 0.5.

    All rows stay if the labels don't name both toxic and other documents.  Null
    and empty texts stay, and so do repeated rows and all columns.  An empty
    table gives no rows.
    """
    model = learn_toxicity(docs, labels)
    return docs.where(toxicity(F.col("text"), model) < 0.5)
