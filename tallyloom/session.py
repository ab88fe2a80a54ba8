"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app_name: str = "tallyloom") -> SparkSession:
    """A local session tuned for small runs: few shuffle partitions, AQE, UTC."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Durable state (streaming checkpoints, stored tables, lineage cuts) lives
    under it so that it survives the loss of any executor.  The library never
    invents a machine-local folder; a session without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for durable state"
        )
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tallyloom/{purpose}-{uuid.uuid4().hex}"


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal rows out anew if a number of partitions is given; for small tables that scan as one task."""
    return df.repartition(partitions) if partitions else df
