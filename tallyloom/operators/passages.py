"""Passages of code that files share, wherever the copies lie."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.rolling import as_lists, rows_of, run_hashes, run_minima
from tallyloom.functions.tokens import tokens

#: Successive tokens that make a passage, and those that can be its anchor.
PASSAGE, ANCHOR = 50, 15


#: Odd factors of two independent hashes.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _anchors(codes: np.ndarray) -> np.ndarray:
    """The anchor of every passage: the smallest hash among its short runs of tokens.

    Equal passages have equal anchors, and neighbours mostly share theirs.
    """
    return run_minima(run_hashes(codes, ANCHOR, FACTORS[0]).view(np.int64), PASSAGE - ANCHOR + 1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def passage_anchors(codes: pa.Array) -> pa.Array:
    """The distinct anchors of each file, given the hashes of its tokens."""
    return as_lists([np.unique(_anchors(row)) for row in rows_of(codes)])


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("one", "two")])))
def anchored_passages(codes: pa.Array, anchors: pa.Array) -> pa.Array:
    """The distinct passages of each file that have one of the given anchors, as two hashes."""
    found = []
    for row, wanted in zip(rows_of(codes), rows_of(anchors), strict=True):
        kept = np.isin(_anchors(row), wanted)
        hashes = np.column_stack([run_hashes(row, PASSAGE, factor).view(np.int64)[kept] for factor in FACTORS])
        found.append(np.unique(hashes, axis=0))
    return as_lists(found, "one", "two")


def copied_passages(files: DataFrame) -> DataFrame:
    """Passages that files share with older files elsewhere: ``file_id, origin_id, n_passages``.

    ``files`` has ``file_id, repo, path, committed_at, content``.  The origin of a
    passage is the oldest file that holds it, then the one with the smallest id.
    Passages that come from the same repository and path are no copies.

    Most passages are found at one path only.  Their few anchors tell so, and only
    passages whose anchor also lies elsewhere are shuffled one by one.  They are
    compared by 128 bits of hash.
    """
    place = F.xxhash64("repo", "path").alias("place")
    codes = F.transform(tokens("content"), lambda token: F.xxhash64(token))
    anchors = files.select("file_id", place, F.explode(passage_anchors(codes)).alias("anchor"))
    spread = anchors.groupBy("anchor").agg(F.min("place").alias("one"), F.max("place").alias("other")).where("one != other").select("anchor")
    shared = anchors.join(spread, "anchor", "left_semi").groupBy("file_id").agg(F.collect_list("anchor").alias("shared"))

    passages = files.join(shared, "file_id").select("file_id", "committed_at", F.inline(anchored_passages(codes, "shared")))
    oldest = F.min(F.struct("committed_at", "file_id"))["file_id"].alias("origin_id")
    origins = passages.groupBy("one", "two").agg(oldest, F.count("*").alias("n")).where("n > 1").drop("n")
    copies = passages.join(origins, ["one", "two"]).where("file_id != origin_id").groupBy("file_id", "origin_id").agg(F.count("*").alias("n_passages"))
    places = files.select("file_id", "repo", "path")
    origin = places.select(F.col("file_id").alias("origin_id"), F.col("repo").alias("from_repo"), F.col("path").alias("from_path"))
    elsewhere = copies.join(places, "file_id").join(origin, "origin_id").where("repo != from_repo OR path != from_path")
    return elsewhere.select("file_id", "origin_id", "n_passages")
