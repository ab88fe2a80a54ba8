"""Token operators: expand text into tokens and count them.

Counting is a plain ``groupBy(...).count()``: Spark aggregates partially in
each scan task before the shuffle, so a very frequent token (``int``, ``the``)
costs one row per task on the wire, never one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.lines import line_count
from tallyloom.functions.tokens import tokens


def tokenize(df: DataFrame, col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``token``."""
    return df.select(*keep, F.explode(tokens(col)).alias("token"))


def token_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every token of ``col``, optionally per group ``by``.

    Returns ``by..., token, n``.  NULL text contributes nothing.
    """
    return (
        tokenize(df, col, keep=by)
        .groupBy(*by, "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def token_file_frequency(df: DataFrame, col: str, doc_id: str) -> DataFrame:
    """Per token: ``n_files`` (documents containing it) and ``n`` (occurrences).

    Occurrences are first counted per (document, token) - partial aggregation
    keeps that map-side - and then rolled up per token, so no set of document
    ids is ever held for a token.
    """
    per_doc = token_counts(df, col, by=[doc_id])
    return per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n")
    )


def token_postings(df: DataFrame, col: str, doc_id: str) -> DataFrame:
    """Inverted index: ``token, file_ids`` with the sorted, distinct ids containing it.

    The (document, token) pairs are deduplicated with a shuffle on the pair,
    then grouped by token.  A posting list is by definition one value per
    token, so a token found everywhere yields one long array; the array is
    built from already-distinct pairs and sorted once.
    """
    pairs = tokenize(df, col, keep=[doc_id]).distinct()
    return pairs.groupBy("token").agg(
        F.sort_array(F.collect_list(doc_id)).alias("file_ids")
    )


def token_posting_blocks(df: DataFrame, col: str, doc_id: str, block_size: int = 65_536) -> DataFrame:
    """Inverted index in blocks: ``token, block, file_ids``.

    Block b holds the sorted, distinct ids from ``b * block_size`` up to the next
    block, so no list grows with the number of documents.  Reading a token's
    blocks in order gives its whole list.
    """
    pairs = tokenize(df, col, keep=[doc_id]).distinct()
    # Whole numbers throughout: a quotient in floating point puts large ids into the wrong block.
    first = F.col(doc_id) - F.pmod(F.col(doc_id), F.lit(block_size))
    block = F.call_function("div", first, F.lit(block_size)).alias("block")
    return pairs.groupBy("token", block).agg(F.sort_array(F.collect_list(doc_id)).alias("file_ids"))


def document_token_stats(df: DataFrame, col: str, doc_id: str) -> DataFrame:
    """Per document: ``n_lines``, ``n_tokens`` and ``n_distinct_tokens``, without a shuffle.

    All three are computed from the document's own text inside the row, so
    the work stays in the scan stage.
    """
    toks = tokens(col)
    return df.select(
        doc_id,
        line_count(col).cast("long").alias("n_lines"),
        F.size(toks).cast("long").alias("n_tokens"),
        F.size(F.array_distinct(toks)).cast("long").alias("n_distinct_tokens"),
    )


def top_tokens(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent tokens of each group ``by``: ``by..., rank, token, n``.

    Ties on ``n`` are broken by token in byte order, giving gapless ranks.
    The window only sorts within each group's partition, and Spark filters
    with a per-partition top-k (``WindowGroupLimit``) before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, F.col("rank").cast("int").alias("rank"), "token", "n")
    )


def collocations(lines: DataFrame, col: str, least_score: float = 10.83) -> DataFrame:
    """Neighbouring tokens that belong together: ``first_token, second_token, n, score``.

    ``lines`` has one line per row; pairs don't reach across lines.  The score is
    the log-likelihood ratio against independent tokens; by chance alone, one pair
    in a thousand reaches 10.83.  Pairs are counted before anything is joined, so
    frequent tokens cost a row per distinct neighbour.
    """
    found = lines.select(F.explode(F.array(tokens(col))).alias("tokens")).where(F.size("tokens") > 1)
    neighbours = F.arrays_zip(F.col("tokens").alias("first_token"), F.slice("tokens", 2, F.size("tokens")).alias("second_token"))
    pairs = found.select(F.inline(neighbours)).where("second_token IS NOT NULL").groupBy("first_token", "second_token").agg(F.count("*").alias("n"))
    first = pairs.groupBy("first_token").agg(F.sum("n").cast("double").alias("a"))
    second = pairs.groupBy("second_token").agg(F.sum("n").cast("double").alias("b"))
    counts = pairs.join(first, "first_token").join(second, "second_token").withColumn("all", first.agg(F.sum("a")).scalar())

    n, a, b, total = F.col("n"), F.col("a"), F.col("b"), F.col("all")
    cells = [(n, a * b), (a - n, a * (total - b)), (b - n, (total - a) * b), (total - a - b + n, (total - a) * (total - b))]
    parts = [F.when(seen > 0, seen * F.log(seen / (chance / total))).otherwise(0.0) for seen, chance in cells]
    scored = counts.where(n > a * b / total).withColumn("score", 2 * sum(parts[1:], parts[0]))
    return scored.where(F.col("score") >= least_score).select("first_token", "second_token", "n", "score")
