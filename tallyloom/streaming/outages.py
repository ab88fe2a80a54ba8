"""Alerts about compute nodes that stay down, while their logs are still arriving.

Each micro-batch leaves its node state lines, a small part of the log, in a folder
of its own.  The outages of all state lines so far are then compared with
the alerts that stand: new ones are raised, and those that a late line refutes are
withdrawn.  The time of all other lines counts too, so a node that went silent gets its
alert once the rest of the cluster has moved on.

A micro-batch that is replayed after a failure finds its own alerts standing and
raises none of them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.logs import long_outages, node_state_lines
from tallyloom.streaming.counters import StreamPaths
from tallyloom.streaming.updates import BATCH_COLUMN, UpdateSink, current_rows

COLUMNS = ["line_id", "node", "started_at", "alert_at"]


def start_outage_alerts(
    log: DataFrame, paths: StreamPaths, available_now: bool = True, seconds: int = 86400
) -> StreamingQuery:
    """Keep alerts for outages of more than ``seconds`` from a stream of ``sched_log`` rows."""
    sink = UpdateSink(paths.table, ["line_id"])
    states = f"{paths.root}/states"

    def update_alerts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        node_state_lines(batch).write.mode("append").parquet(f"{states}/{BATCH_COLUMN}={batch_id}")
        due = long_outages(spark.read.parquet(states), seconds)
        changes = due.withColumn("raised", F.lit(True))
        if batch_id > 0:
            standing = outage_alerts_table(spark, paths)
            withdrawn = standing.join(due, "line_id", "left_anti").withColumn("raised", F.lit(False))
            changes = changes.join(standing, COLUMNS, "left_anti").unionByName(withdrawn)
        sink(changes, batch_id)

    writer = log.writeStream.foreachBatch(update_alerts).option("checkpointLocation", paths.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def outage_alerts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The alerts that stand: ``line_id, node, started_at, alert_at``."""
    return current_rows(spark, paths.table, ["line_id"]).where("raised").select(*COLUMNS)


def alert_changes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every alert as it was ``raised`` or withdrawn, with the ``batch_id`` that did it."""
    return spark.read.parquet(f"{paths.table}/updates").distinct()
