"""Stored tables maintained by merging batches of new input.

* ``LicenseUsageStore`` - daily license usage; each batch of shipped log
  lines adds its per-(day, package) sums, so late lines update their day
  whatever batch they arrive in.  Malformed license lines are set aside.
* ``FileFlagStore`` - per-file flag counters; a file's rows come from the batch
  with the greatest id that holds the file.
* ``CodeSnapshotStore`` - the current version of every repository path;
  deletions are kept as tombstones so an older version arriving late cannot
  resurrect a deleted path.

Batches are numbered.  Each is reduced to its counters and stored once, and the
current table is a group-by over those counters.  Merging a batch again changes
nothing, so a restarted loader can send its last batch once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import alignments as al
from tallyloom.operators import licenses as lic
from tallyloom.operators import snapshots
from tallyloom.sinks.batches import add_batch, read_batches

USAGE_SCHEMA = "day string, package string, n_samples bigint, sum_available bigint, sum_total bigint"
REJECTED_SCHEMA = "line_id bigint, host string, shipped_at timestamp, line string, reason string"
FLAGS_SCHEMA = "bam_file string, prefix string, metric string, n bigint"
VERSIONS_SCHEMA = (
    "repo string, path string, committed_at timestamp, file_id bigint, deleted boolean, lang string, size_bytes bigint"
)


class LicenseUsageStore:
    """Daily license usage kept current by merging batches of log lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def merge(self, log_batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of ``sched_log`` rows; returns False if it was merged before."""
        sums = lic.seat_means(lic.license_samples(log_batch, "line"), ["day", "package"])
        bad = lic.malformed_license_lines(log_batch, "line", keep=["line_id", "host", "shipped_at"])
        return add_batch(self.spark, self.root, batch_id, {"usage": sums, "rejected": bad})

    def quarantine(self) -> DataFrame:
        """Malformed license lines of all merged batches, with their ``batch_id``."""
        return read_batches(self.spark, self.root, "rejected", REJECTED_SCHEMA)

    def usage(self) -> DataFrame:
        """``day, package, n_samples, avg_available, avg_total`` as of the last merge."""
        sums = read_batches(self.spark, self.root, "usage", USAGE_SCHEMA)
        n = F.sum("n_samples")
        return sums.groupBy("day", "package").agg(
            n.alias("n_samples"),
            (F.sum("sum_available") / n).alias("avg_available"),
            (F.sum("sum_total") / n).alias("avg_total"),
        )


class FileFlagStore:
    """Per-file flag counters; re-ingesting a file replaces all of its rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def merge(self, reads: DataFrame, refs: DataFrame, read_groups: DataFrame, batch_id: int) -> bool:
        """Merge a batch of whole BAM files (their records and header rows).

        Returns False if it was merged before.
        """
        fresh = al.flag_summary(al.validated_reads(reads, refs, read_groups), by=["bam_file"])
        # A file can arrive with a header and no records: it gets one row without a metric.
        files = reads.select("bam_file").union(refs.select("bam_file")).union(read_groups.select("bam_file")).distinct()
        return add_batch(self.spark, self.root, batch_id, {"flags": files.join(fresh, "bam_file", "left")})

    def counters(self) -> DataFrame:
        """``bam_file, prefix, metric, n`` as of the last merge."""
        rows = read_batches(self.spark, self.root, "flags", FLAGS_SCHEMA)
        latest = rows.groupBy("bam_file").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["bam_file", "batch_id"]).where("metric IS NOT NULL").drop("batch_id")


class CodeSnapshotStore:
    """The current version of every (repo, path), merged batch by batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def merge(self, code_files_batch: DataFrame, batch_id: int) -> bool:
        """Merge a batch of file versions; returns False if it was merged before."""
        versions = snapshots.snapshot_state(snapshots.code_versions(code_files_batch))
        return add_batch(self.spark, self.root, batch_id, {"versions": versions})

    def snapshot(self) -> DataFrame:
        """Live rows: ``repo, path, file_id, lang, committed_at, size_bytes``."""
        versions = read_batches(self.spark, self.root, "versions", VERSIONS_SCHEMA)
        return snapshots.live_snapshot(snapshots.snapshot_state(versions))
