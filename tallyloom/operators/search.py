"""Ranked search: the files that answer each search text best."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.tokens import tokens

#: How fast repeated tokens stop counting, and how much long files are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Decimals of a score.  Scores closer than this may be tied after rounding.
DECIMALS = 6
#: Blocks of files at least, and the most files and searches, on average, that a task scores together.
FILE_BLOCKS, BLOCK_FILES, BLOCK_SEARCHES = 32, 100_000, 200_000


def rank_files(files: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best files of each search by BM25: ``search_id, rank, file_id, score``.

    ``files`` has ``file_id, content``; ``searches`` has ``search_id, text``.
    Null texts and contents count as empty; equal scores go by smaller id.
    Searches for the same tokens are ranked once.

    A frequent token pairs nearly every file with nearly every search.  So files
    and searches are dealt into blocks, and each pair of blocks is scored inside
    a task, which returns only its ``k`` best files of each search.
    """
    asked = searches.select("search_id", F.array_sort(F.array_distinct(tokens("text"))).alias("terms")).where(F.size("terms") > 0)
    groups = asked.groupBy("terms").agg(F.min("search_id").alias("group"))
    weights = token_weights(files, groups.select(F.explode("terms").alias("token")).distinct())

    file_blocks = F.greatest(F.lit(FILE_BLOCKS), F.ceil(files.agg(F.count("*")).scalar() / BLOCK_FILES)).cast("int")
    search_blocks = F.greatest(F.lit(1), F.ceil(groups.agg(F.count("*")).scalar() / BLOCK_SEARCHES)).cast("int")
    postings = _in_blocks(weights, "file_id", "file_block", file_blocks, "search_block", search_blocks)
    wanted = _in_blocks(groups, "group", "search_block", search_blocks, "file_block", file_blocks)
    pairs = postings.groupBy("file_block", "search_block").cogroup(wanted.groupBy("file_block", "search_block"))
    scores = pairs.applyInArrow(_best_of_block(k), "group long, file_id long, score double")

    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "file_id"))
    ranked = scores.withColumn("rank", rank).where(F.col("rank") <= k)
    return asked.join(groups, "terms").join(ranked, "group").select("search_id", "rank", "file_id", "score")


def _in_blocks(rows: DataFrame, key: str, own: str, count: Column, other: str, others: Column) -> DataFrame:
    """Each row in its own block, once for every block of the other side."""
    dealt = rows.withColumns({own: F.pmod(F.xxhash64(key), count).cast("int"), "others": others})
    return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col("others") - 1))).drop("others")


def _best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(postings: pa.Table, searches: pa.Table) -> pa.Table:
        files, place = np.unique(postings["file_id"].to_numpy(), return_inverse=True)
        encoded = postings["token"].combine_chunks().dictionary_encode()
        token = encoded.indices.to_numpy()
        order = np.argsort(token, kind="stable")
        place, weight = place[order], postings["weight"].to_numpy()[order]
        bounds = np.searchsorted(token[order], np.arange(len(encoded.dictionary) + 1))

        terms = searches["terms"].combine_chunks()
        known = pc.index_in(terms.flatten(), value_set=encoded.dictionary).fill_null(-1).to_numpy()
        ends = np.cumsum(terms.value_lengths().to_numpy())
        scores, found = np.zeros(len(files)), [(np.zeros(0, np.int64), np.zeros(0))]
        for wanted in np.split(known, ends[:-1]):
            scores[:] = 0
            for t in wanted[wanted >= 0]:
                held = slice(bounds[t], bounds[t + 1])
                scores[place[held]] += weight[held]
            found.append(_best(scores, k))
        group = np.repeat(searches["group"].to_numpy(), [len(at) for at, _ in found[1:]])
        at, score = (np.concatenate(column) for column in zip(*found, strict=True))
        return pa.table({"group": group, "file_id": files[at], "score": score})

    return best


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and rounded values of the ``k`` best scores above zero; the first of equal ones."""
    at = np.flatnonzero(scores > 0)
    rounded = np.round(scores[at], DECIMALS)
    if len(at) > k:
        least = np.partition(rounded, len(at) - k)[len(at) - k]
        above, equal = np.flatnonzero(rounded > least), np.flatnonzero(rounded == least)
        chosen = np.concatenate((above, equal[: k - len(above)]))
        at, rounded = at[chosen], rounded[chosen]
    return at, rounded


def token_weights(files: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """What each token of ``vocabulary`` adds to the score of each file that has it: ``token, file_id, weight``."""
    found = files.select("file_id", F.coalesce(tokens("content"), F.array().cast("array<string>")).alias("tokens"))
    sizes = found.agg(F.struct(F.count("*").alias("n"), F.avg(F.size("tokens")).alias("mean")))
    counts = found.select("file_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    counts = counts.join(vocabulary, "token", "left_semi").groupBy("token", "file_id", "size").agg(F.count("*").alias("f"))
    holders = counts.groupBy("token").agg(F.count("*").alias("d"))

    rarity = F.log(1 + (F.col("all.n") - F.col("d") + 0.5) / (F.col("d") + 0.5))
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / F.col("all.mean"))
    weight = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + damping)
    return counts.join(holders, "token").withColumn("all", sizes.scalar()).select("token", "file_id", weight.alias("weight"))
