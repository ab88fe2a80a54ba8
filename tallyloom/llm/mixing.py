"""Mix sources by weight without repeating any of them too often.

Sources share the corpus's whole size by weight.  None gets more than
``max_epochs`` times its own size; what it can't take goes to the others, again
by weight, until everything fits.  A source is then read whole as many times as
fits, plus a seeded random part of its documents for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.llm.columns import checkpointed, stored, text_of, words

#: Slices of the range of draws: the partial pass looks at sums per slice, then at the rows of one.
SLICES_LOG2 = 12


def draw(id_column: str, text_column: str, seed: int) -> Column:
    """A number per document, as good as random; it depends only on seed, id and text."""
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 0) -> DataFrame:
    """Id, source, size in words and draw of every document, stored for the several looks at them."""
    size = F.size(words(text_of(text_column))).cast("long")
    return checkpointed(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size"), draw(id_column, text_column, seed).alias("draw")))


def fill_targets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Add ``target`` to sources with a ``source_size``: capped shares of the total size.

    The weights go to the sources in code point order, null last, and repeat.
    Filling all sources at one level per unit of weight, those with the lowest
    cap for their weight are full first; the level that uses up the total is
    found with running sums over the sources in that order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full_before) / open_weight
    levels = capped.withColumn("level", level)
    final = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap")))).drop("weight", "cap", "level")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join per-source figures to rows; a null source matches a null source."""
    sources = sources.withColumnRenamed("source", "of_source")
    return rows.join(sources, rows["source"].eqNullSafe(sources["of_source"])).drop("of_source")


def _slice() -> Column:
    return F.shiftright("draw", 64 - SLICES_LOG2)


def mixing_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3) -> DataFrame:
    """One row per source of ``measured`` documents: source_size, target, and what is taken.

    Every document is taken ``passes`` times, and once more if its draw comes
    before ``last_slice`` or, within that slice, up to ``last_draw``.  The
    partial pass ends where the words taken are nearest to the target.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = fill_targets(sources, weights, max_epochs)
    # The small addend keeps a target of n whole passes from ending up just below n.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    plan = plan.withColumn("passes", passes.cast("int"))
    plan = stored(plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size"))))

    sliced = sized.withColumn("slice", _slice())
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    slices = slices.withColumn("before", F.sum("slice_size").over(upto) - F.col("slice_size"))
    last = _with_source(slices, plan.select("source", "rest")).where("before <= rest AND rest < before + slice_size")
    last = stored(last.select("source", F.col("slice").alias("last_slice"), "before", "rest"))

    # Only the rows of one slice per source are put in order.
    near = _with_source(sliced, last).where("slice = last_slice")
    words_before = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size") / 2
    near = near.withColumn("taken", words_before < F.col("rest"))
    ends = near.groupBy("source", "last_slice").agg(F.max(F.when(F.col("taken"), F.col("draw"))).alias("last_draw"))
    ends = ends.withColumnRenamed("source", "of_source")
    return stored(plan.join(ends, plan["source"].eqNullSafe(ends["of_source"]), "left").drop("of_source", "rest"))


def _repeats() -> Column:
    again = (_slice() < F.col("last_slice")) | ((_slice() == F.col("last_slice")) & (F.col("draw") <= F.col("last_draw")))
    return F.col("passes") + F.coalesce(again, F.lit(False)).cast("int")


def mixed_sizes(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it.

    Null texts have size 0, and null is a source of its own.  Rows that are
    equal in id and text are taken equally often.  An empty table gives no rows.
    """
    sized = measured(docs, seed=seed)
    taken = (F.col("size") * _repeats()).alias("taken")
    return _with_source(sized, mixing_plan(sized, weights, max_epochs)).select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3, seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Documents without words come in every whole pass over their source; a source
    without any words is left out.  Rows that are equal in id and text
    are taken equally often, with all their columns.  Null is a source of its
    own.  An empty table gives no rows.
    """
    plan = mixing_plan(measured(docs, seed=seed), weights, max_epochs)
    rows = docs.select(F.struct("*").alias("row"), "source", draw("doc_id", "text", seed).alias("draw"))
    return _with_source(rows, plan).select("row", F.explode(F.array_repeat(F.lit(True), _repeats()))).select("row.*")
