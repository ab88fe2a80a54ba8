"""Stored tables that grow by batches: plain Parquet folders named by batch id.

A batch can bring several tables, such as results and rejected rows.  All of them
are in ``<root>/batch_id=<n>/<table>``, and the folder appears only when they are
complete.  Nothing is changed afterwards; a reader gets the current rows
by grouping those of all batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sinks.stored import require_new, staged


def add_batch(spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame]) -> bool:
    """Store a batch; returns False, without any work, if its id is there already."""
    target = f"{root.rstrip('/')}/batch_id={batch_id}"
    try:
        require_new(spark, f"{target}/*")
    except FileExistsError:
        return False
    with staged(spark, target) as folder:
        for name, rows in tables.items():
            rows.write.parquet(f"{folder}/{name}")
    return True


def read_batches(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """Rows of ``table`` from all batches, with their ``batch_id``; none before the first batch."""
    schema = f"{schema}, batch_id bigint"
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*/{table}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
