"""Line operators: number the lines of whole files and merge line sets.

The lines of a file are produced from the file's own row, so numbering and
byte offsets need no shuffle; only ordering the merged output does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.lines import line_count, lines_of


def split_lines(df: DataFrame, content: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line: the ``keep`` columns, ``line_no``, ``line``, ``byte_offset``."""
    return df.select(*keep, F.inline(lines_of(content)))


def merge_lines(*dfs: DataFrame) -> DataFrame:
    """Union positioned-line sets (``line, byte_offset``), keeping every duplicate.

    Sorting is left to the sink, which orders by ``line`` then ``byte_offset``.
    """
    if not dfs:
        raise ValueError("merge_lines needs at least one input")
    merged = dfs[0].select("line", "byte_offset")
    for other in dfs[1:]:
        merged = merged.unionByName(other.select("line", "byte_offset"))
    return merged


def repeated_lines(lines: DataFrame, doc_id: str) -> DataFrame:
    """Line texts occurring more than once: ``line, n, n_files``.

    Counted first per (line, document) with map-side partial aggregation, so
    a ubiquitous line such as ``}`` or the empty line reaches the shuffle as
    one row per task and document, then rolled up per line.
    """
    per_doc = lines.groupBy("line", doc_id).agg(F.count(F.lit(1)).alias("k"))
    return (
        per_doc.groupBy("line")
        .agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n") > 1)
    )


def language_mix(files: DataFrame) -> DataFrame:
    """Lines per repository and language, and their share of the repository's lines.

    A null language is a group of its own; groups without lines are left out.
    """
    counts = files.groupBy("repo", "lang").agg(F.sum(line_count("content")).alias("n_lines")).where("n_lines > 0")
    return counts.withColumn("line_share", F.col("n_lines") / F.sum("n_lines").over(Window.partitionBy("repo")))
