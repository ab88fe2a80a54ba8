"""Incremental counters over streams of arriving table rows.

Every stream reads a folder of Parquet files as they arrive (Spark's file
source; any other streaming source with the same columns works) and keeps
its counters in Spark's state store through the checkpoint folder, so a
restart after a stop neither loses nor double-counts input.  The stored
result tables are written by ``tallyloom.streaming.updates``.

* token counts   - ``token, n`` over committed file versions
* license usage  - ``day, package, n_samples, avg_available, avg_total``
  over scheduler log lines, plus a quarantine of malformed license lines
* exhaustion alerts - per (package, day, hour) with an exhausted poll
* alignment flags - the six counters per run prefix
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.functions import flags as fl
from tallyloom.operators import alignments as al
from tallyloom.operators import licenses as lic
from tallyloom.operators import tokens as tok
from tallyloom.sources import tables
from tallyloom.streaming.updates import current_rows, run_to_end, start_update_query

# What each stored result has one row for.
TOKEN_KEYS = ["token"]
USAGE_KEYS = ["day", "package"]
ALERT_KEYS = ["package", "day", "hour"]
FLAG_KEYS = ["prefix"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and stored result."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/quarantine_checkpoint"


def read_table_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir`` with the table's schema."""
    reader = spark.readStream.schema(tables.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


# -- token counts -----------------------------------------------------------


def start_token_counts(
    code_files: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    counts = tok.token_counts(code_files.where(F.col("content").isNotNull()), "content")
    return start_update_query(counts, paths.table, paths.checkpoint, TOKEN_KEYS, available_now=available_now)


def token_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return current_rows(spark, paths.table, TOKEN_KEYS)


# -- license usage ----------------------------------------------------------


def start_license_usage(
    log: DataFrame, paths: StreamPaths, available_now: bool = True
) -> list[StreamingQuery]:
    """Two queries: the usage counters and the quarantine of malformed lines.

    No day is ever closed, so late lines still update their day; the state
    holds one row per (yearless day, package).
    """
    samples = lic.license_samples(log, "line")
    sums = lic.seat_means(samples, ["day", "package"])
    usage = start_update_query(sums, paths.table, paths.checkpoint, USAGE_KEYS, available_now=available_now)
    bad = lic.malformed_license_lines(log, "line", keep=["line_id", "host", "shipped_at"])
    writer = (
        bad.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", paths.quarantine_checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return [usage, writer.start()]


def license_usage_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    sums = current_rows(spark, paths.table, USAGE_KEYS)
    n = F.col("n_samples")
    return sums.select(
        "day",
        "package",
        "n_samples",
        (F.col("sum_available") / n).alias("avg_available"),
        (F.col("sum_total") / n).alias("avg_total"),
    )


# -- exhaustion alerts ------------------------------------------------------


def start_exhaustion_alerts(
    log: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Each micro-batch emits the alerts it raised or updated (late lines included)."""
    samples = lic.license_samples(log, "line", extra=["time"])
    alerts = lic.exhaustion_alerts(samples)
    return start_update_query(alerts, paths.table, paths.checkpoint, ALERT_KEYS, available_now=available_now)


def exhaustion_alerts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return current_rows(spark, paths.table, ALERT_KEYS).select(
        "package", "day", "hour", "n_exhausted", "first_time"
    )


# -- alignment flags --------------------------------------------------------


def start_flag_counters(
    reads: DataFrame,
    refs: DataFrame,
    read_groups: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
) -> StreamingQuery:
    """Six counters per run prefix; the header tables are static lookups."""
    validated = al.validated_reads(reads, refs, read_groups)
    flag = F.col("flag")
    counters = validated.withColumn("prefix", fl.read_prefix(F.col("read_name"))).groupBy(
        "prefix"
    ).agg(
        F.count_if(fl.properly_paired(flag)).alias("properlypaired"),
        F.count_if(fl.first_of_pair(flag)).alias("read1"),
        F.count_if(fl.second_of_pair(flag)).alias("read2"),
        F.count_if(fl.duplicate(flag)).alias("duplicates"),
        F.count_if(F.col("invalid")).alias("invalid"),
        F.count(F.lit(1)).alias("total"),
    )
    return start_update_query(counters, paths.table, paths.checkpoint, FLAG_KEYS, available_now=available_now)


def flag_counters_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    wide = current_rows(spark, paths.table, FLAG_KEYS)
    long_form = wide.unpivot(["prefix"], fl.METRICS, "metric", "n")
    return long_form.where(F.col("n") > 0)


def run_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for ``available_now`` queries to finish, raising any failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        run_to_end(q)
