"""Token counts from an exact histogram of encoded lengths.

Documents are counted by length.  Sums from both ends of the histogram then
answer, for every context limit, how many documents fit, how many tokens there
are, and how many are left if longer documents are cut at the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.bpe import default_ranks, read_ranks, token_count
from tallyloom.llm.columns import checkpointed

#: Lengths in one block; sums run within blocks and over blocks, never over all lengths in one task.
BLOCK = 1024
#: Context limits of common models.
CONTEXTS = tuple(1 << n for n in range(9, 21))


def context_limits(lengths: DataFrame, limits: Sequence[int] = ()) -> DataFrame:
    """One row for each context limit: each length that occurs in a column ``length``, and ``limits``.

    ``documents`` have just this length; ``fitting`` are no longer, and
    ``quantile`` is their share; ``tokens`` and ``truncated_tokens`` are those of
    all documents, whole and cut at the limit.  An empty table gives no rows.
    """
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents"))
    if limits:
        # A limit is a length that no document has.
        asked = lengths.sparkSession.createDataFrame([(limit, 0) for limit in limits], "length long, documents long")
        counts = counts.union(asked).groupBy("length").agg(F.sum("documents").alias("documents"))
    counts = checkpointed(counts.withColumns({"tokens_here": F.col("length") * F.col("documents"), "block": F.floor(F.col("length") / BLOCK)}))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("block_documents"), F.sum("tokens_here").alias("block_tokens"))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(longer), F.lit(0)).alias("documents_after"),
        F.coalesce(F.sum("block_tokens").over(longer), F.lit(0)).alias("tokens_after"),
        F.sum("block_documents").over(whole).alias("all_documents"),
        F.sum("block_tokens").over(whole).alias("tokens"),
    )
    suffix = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    above = F.col("documents_after") + F.coalesce(F.sum("documents").over(suffix), F.lit(0))
    tokens_above = F.col("tokens_after") + F.coalesce(F.sum("tokens_here").over(suffix), F.lit(0))
    found = counts.join(blocks.where("all_documents > 0"), "block").withColumns({"above": above, "tokens_above": tokens_above})
    return found.select(
        F.col("length").alias("context_limit"),
        "documents",
        (F.col("all_documents") - F.col("above")).alias("fitting"),
        F.try_divide(F.col("all_documents") - F.col("above"), "all_documents").alias("quantile"),
        "tokens",
        (F.col("tokens") - F.col("tokens_above") + F.col("above") * F.col("length")).alias("truncated_tokens"),
    )


def token_lengths(docs: DataFrame, ranks_path: str | None = None, limits: Sequence[int] = CONTEXTS) -> DataFrame:
    """Context limits of the whole texts of ``docs``; null texts count as empty, repeated rows each time."""
    ranks = read_ranks(ranks_path or default_ranks())
    return context_limits(docs.select(token_count(F.col("text"), ranks).alias("length")), limits)
