"""Connected components of a graph held in a DataFrame, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import checkpointed


def _lowest(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the lowest of the node itself and all its others.

    A sum before the shuffle and a join that can split a crowded node, in place
    of gathering each node's links in one task.
    """
    lowest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(lowest, "node").withColumn("low", F.least("low", "node"))


def _larger_to_lowest(links: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's lowest neighbour."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _lowest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()


def _smaller_to_lowest(links: DataFrame) -> DataFrame:
    """Link a node and every neighbour below it to the lowest of them."""
    ends = F.explode(F.array("node", "other")).alias("end")
    return _lowest(links).select(ends, "low").where("end > low").select(F.col("end").alias("node"), F.col("low").alias("other")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component, named by its lowest node, of every node but that lowest one.

    ``links`` has two columns of nodes.  Every round shortens paths; the links
    are stars around the lowest nodes when a round changes nothing.  The result
    has the columns node and component.
    """
    one, two = links.columns
    links = links.where(F.col(one) != F.col(two)).select(F.greatest(one, two).alias("node"), F.least(one, two).alias("other"))
    links, before = checkpointed(links.distinct()), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if mark == before:
            return links.withColumnRenamed("other", "component")
        links, before = checkpointed(_smaller_to_lowest(_larger_to_lowest(links))), mark
