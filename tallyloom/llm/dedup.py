"""Exact duplicates by sorting contents: equal texts end up next to each other.

Sampled splitters deal the texts out by range, every task sorts its range
(spilling to disk where needed), and neighbours are compared in full.  White
space does not count.  The order is that of the first bytes and then of a
digest, so the sampled keys stay short and texts with a long common start still
spread.

A text that a good part of the rows share would fill one range.  Such texts
show up many times in a small sample; their groups are summed up before the
shuffle, and their rows are spread over many sub-ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import SPACES, checkpointed, squeeze, text_of

#: Rows sampled to find very common texts, and how often such a text shows up among them.
SAMPLE_ROWS, COMMON_IN_SAMPLE = 50_000, 50
#: Sub-ranges that the rows of one very common text are spread over.
SPREAD = 1024


def _start(text: Column) -> Column:
    """The first 16 characters that count; equal texts share them."""
    return squeeze(F.regexp_extract(text, rf"^(?:[{SPACES}]*+[^{SPACES}]){{0,16}}", 0))


def common_texts(rows: DataFrame) -> DataFrame:
    """Digest, size and best row of each text that a sample shows to be very common.

    At most SAMPLE_ROWS / COMMON_IN_SAMPLE texts can qualify, give or take the
    sample's own variation.  ``rows`` has text, chars and id.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    seen = rows.sample(share, seed=7).groupBy(F.sha2(squeeze(F.col("text")), 256).alias("digest"), _start(F.col("text")).alias("start"))
    common = checkpointed(seen.count().where(F.col("count") >= COMMON_IN_SAMPLE))
    starts = common.select("start").distinct()
    digest = F.sha2(squeeze(F.col("text")), 256)
    near = rows.withColumn("start", _start(F.col("text"))).join(F.broadcast(starts), "start", "left_semi")
    groups = near.groupBy(digest.alias("common_digest")).agg(
        F.count("*").alias("common_size"), F.min(_rank()).alias("common_best")
    )
    return groups.join(F.broadcast(common.select(F.col("digest").alias("common_digest"))), "common_digest", "left_semi")


def _rank() -> Column:
    """Sorts the row that stays first: the longest original text, then the smallest id, null last."""
    return F.struct((-F.col("chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), F.col("id").alias("id"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Returns ``row`` (all input columns, whatever their names), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space).  In each group the row with the longest original text stays; among
    these the one with the smallest id, null last; of rows that are equal in
    both, one.  Null texts count as empty.  An empty table gives no rows.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), text_of(text_column).alias("text"))
    rows = rows.withColumn("chars", F.length("text"))
    common = common_texts(rows.select("id", "text", "chars"))

    rows = rows.withColumn("text", squeeze(F.col("text"))).withColumn("text_sha256", F.sha2("text", 256))
    rows = rows.join(F.broadcast(common), rows["text_sha256"] == common["common_digest"], "left")
    sub_range = F.when(F.col("common_size").isNotNull(), F.pmod(F.xxhash64("id"), F.lit(SPREAD))).otherwise(F.lit(0))
    rows = rows.withColumns({"sub_range": sub_range, "start": F.substring("text", 1, 32)})

    place = ["start", "text_sha256", "sub_range"]
    equal = Window.partitionBy(*place, "text")
    best = equal.orderBy(_rank())
    return (
        rows.repartitionByRange(*place)
        .withColumns({"place": F.row_number().over(best), "first_id": F.first("id").over(best), "size": F.count("*").over(equal)})
        .select(
            "row",
            F.when(F.col("common_size").isNull(), F.col("first_id")).otherwise(F.col("common_best")["id"]).alias("keep_id"),
            F.coalesce("common_size", "size").alias("group_size"),
            # Rows with one id share a sub-range, so one row is first in the range that holds the best id.
            ((F.col("place") == 1) & (F.col("common_size").isNull() | F.col("first_id").eqNullSafe(F.col("common_best")["id"]))).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one for each text, with all their columns.

    See ``exact_duplicates`` for ties and null texts.  An empty table gives no rows.
    """
    return exact_duplicates(docs, id_column, text_column).where("kept").select("row.*")
