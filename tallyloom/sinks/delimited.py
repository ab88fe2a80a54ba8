"""Sorted, unquoted, headerless delimited-text output.

Rows are sorted on their typed key columns (so numbers sort as numbers and
text by UTF-8 bytes) and only then joined into one line of text.  The sort
is a range shuffle: each task writes one part file and the part numbers
follow the key order, so the parts concatenated in name order are the whole
sorted output.  Spark's file committer stages parts and publishes them with a
``_SUCCESS`` marker only when every task has succeeded, and the default save
mode refuses an existing output folder.

CSV writers quote fields holding the separator or empty strings, so lines
are built with ``concat_ws`` and written with the text writer instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(columns: Sequence[str], sep: str) -> Column:
    """Columns as text joined by ``sep``; NULL becomes an empty field."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sep: str = "\t",
    order_by: Sequence[str | Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write ``columns`` of ``df`` as ``sep``-separated lines ending in LF.

    ``order_by`` gives the sort keys (default: the columns).  With
    ``single_file`` the output is one part written by one task (the job's
    only non-parallel step, there by request); otherwise parts are written
    in parallel and ordered by part number.
    """
    keys = list(order_by) if order_by is not None else list(columns)
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*keys)
    else:
        ordered = df.orderBy(*keys)
    ordered.select(delimited_line(columns, sep).alias("value")).write.mode("errorifexists").text(
        path
    )


def write_delimited_by(
    df: DataFrame,
    path: str,
    folder_by: str,
    columns: Sequence[str],
    sep: str = "\t",
    order_by: Sequence[str] | None = None,
) -> None:
    """Write one folder per value of ``folder_by``, each holding sorted delimited lines.

    The global sort is on (``folder_by``, keys), so a large group is range-
    split over many tasks, and each folder's parts are ordered by part
    number.  Folders are named ``<folder_by>=<escaped value>``.
    """
    keys = list(order_by) if order_by is not None else list(columns)
    ordered = df.orderBy(folder_by, *keys)
    ordered.select(folder_by, delimited_line(columns, sep).alias("value")).write.mode(
        "errorifexists"
    ).partitionBy(folder_by).text(path)
