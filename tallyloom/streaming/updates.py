"""Durable update tables for streaming aggregates.

A streaming aggregation in ``update`` mode emits, after each micro-batch,
the new value of every key that changed.  ``UpdateSink`` adds those rows to
``<table>/updates/batch_id=<n>``.  A micro-batch that is replayed after a failure
(same id, same input, by the engine's offset log) adds the same values again,
which changes nothing: the current table is one value from the latest batch for
each key (``current_rows``).

Now and then the sink also stores the whole current table, in
``<table>/totals/batch_id=<n>``, so that readers needn't go back to the first
batch.  Older folders are no longer read, and their owner may delete them.

The query's checkpoint folder holds the offsets of processed input and the
aggregation state, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


class UpdateSink:
    """``foreachBatch`` writer of update-mode rows into per-batch folders.

    After every ``total_every`` batches it stores the value of all ``keys``.
    """

    def __init__(self, table_path: str, keys: Sequence[str], total_every: int = 100):
        self.table_path = table_path.rstrip("/")
        self.keys = keys
        self.total_every = total_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.table_path}/updates/{BATCH_COLUMN}={batch_id}")
        if (batch_id + 1) % self.total_every == 0:
            rows = current_rows(batch.sparkSession, self.table_path, self.keys)
            rows.write.mode("append").parquet(f"{self.table_path}/totals/{BATCH_COLUMN}={batch_id}")


def start_update_query(
    aggregated: DataFrame,
    table_path: str,
    checkpoint_path: str,
    keys: Sequence[str],
    name: str | None = None,
    available_now: bool = True,
    total_every: int = 100,
) -> StreamingQuery:
    """Start an update-mode query writing changed keys with ``UpdateSink``.

    ``available_now`` processes everything present and stops (the batch-like
    trigger); otherwise the query keeps running with the default trigger.
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(UpdateSink(table_path, keys, total_every))
        .option("checkpointLocation", checkpoint_path)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rows(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """The latest value of every key across all written micro-batches."""
    rows = spark.read.parquet(f"{table_path}/updates")
    totals = _totals(spark, table_path)
    if totals is not None:
        # Totals are complete once a later batch exists, as batches are written one after the other.
        last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
        start = totals.where(F.col(BATCH_COLUMN) < last).agg(F.max(BATCH_COLUMN)).first()[0]
        if start is not None:
            rows = rows.where(F.col(BATCH_COLUMN) > start).unionByName(totals.where(F.col(BATCH_COLUMN) == start))
    values = [c for c in rows.columns if c not in (*keys, BATCH_COLUMN)]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _totals(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table_path}/totals")
    except AnalysisException as error:
        # No totals yet, or a first attempt that stopped before its end.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
