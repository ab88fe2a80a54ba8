"""Result tables as Parquet folders, with rejected rows in a folder of their own.

A folder that exists already is an error, found before any work is done.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def require_new(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if there is anything at one of the paths."""
    for path in paths:
        try:
            spark.read.text(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            raise FileExistsError(path)


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder beside ``path`` to write to, which takes its name at the end.

    If anything fails before, the folder goes and ``path`` never appears.
    Its name starts with ``_``, so readers of the parent folder skip it.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    beside = f"{parent}{slash}_{name}.incomplete-{uuid.uuid4().hex}"
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (beside, path))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        yield beside
    except BaseException:
        files.delete(source, True)
        raise
    if not files.rename(source, target):
        raise OSError(f"can't rename {beside} to {path}")


def write_table(rows: DataFrame, path: str, rejected: DataFrame | None = None, rejected_path: str | None = None) -> None:
    """Write ``rows`` to a new folder, and then ``rejected`` rows to another.

    The second folder is written only once the first is complete, so a failed
    job leaves no quarantine without its table.  It is ``<path>_rejected``
    unless named.
    """
    rejected_path = rejected_path or f"{path.rstrip('/')}_rejected"
    require_new(rows.sparkSession, path, *([rejected_path] if rejected is not None else []))
    rows.write.mode("errorifexists").parquet(path)
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(rejected_path)
