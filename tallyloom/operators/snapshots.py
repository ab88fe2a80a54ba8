"""Version snapshots: keep the current version of each key.

The current version of a key is the row with the greatest ordering tuple.
It is found with ``max(struct(...))``, an aggregate that Spark computes
partially in every scan task, so a key with millions of versions reaches the
shuffle as one row per task.  Deletions are kept as tombstones inside the
merge so that a late, older version can never resurrect a deleted path.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyloom.functions.lines import line_texts


def latest_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """One row per ``keys``: the ``payload`` of the row with the greatest ``order`` tuple."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(best.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in [*order, *payload]]
    )


CODE_KEYS = ("repo", "path")
CODE_ORDER = ("committed_at", "file_id")
CODE_PAYLOAD = ("deleted", "lang", "size_bytes")
SNAPSHOT_COLUMNS = ("repo", "path", "file_id", "lang", "committed_at", "size_bytes")


def code_versions(code_files: DataFrame) -> DataFrame:
    """Version rows reduced to what the snapshot needs; content becomes a deletion flag."""
    return code_files.select(
        *CODE_KEYS, *CODE_ORDER, F.col("content").isNull().alias("deleted"), "lang", "size_bytes"
    )


def snapshot_state(versions: DataFrame) -> DataFrame:
    """Current version per (repo, path), deletions kept as tombstones."""
    return latest_versions(versions, CODE_KEYS, CODE_ORDER, CODE_PAYLOAD)


def live_snapshot(state: DataFrame) -> DataFrame:
    """The published snapshot: current versions that are not deletions."""
    return state.where(~F.col("deleted")).select(*SNAPSHOT_COLUMNS)


def code_files_latest(code_files: DataFrame) -> DataFrame:
    """Latest non-deleted version of every (repo, path); paths compare exactly."""
    return live_snapshot(snapshot_state(code_versions(code_files)))


def latest_snapshot_content(code_files: DataFrame) -> DataFrame:
    """The full rows (content included) of the current, non-deleted versions.

    The winning ``file_id`` per path is found without moving content, then
    the content rows are picked with a semi join on ``file_id``.
    """
    winners = code_files_latest(code_files).select("file_id")
    return code_files.join(winners, "file_id", "left_semi")


@F.udf(T.StructType([T.StructField(name, T.LongType()) for name in ("added", "removed")]), useArrow=False)
def line_changes(after: list[str], before: list[str]) -> tuple[int, int]:
    """How many lines were added and removed, wherever they stand."""
    new, old = Counter(after), Counter(before)
    return (new - old).total(), (old - new).total()


def code_churn(code_files: DataFrame) -> DataFrame:
    """Versions, added and removed lines per repository and month (UTC) of the commit.

    Every version's text travels whole: by its own id, and once more to the next
    version of the same path.  There the two are cut into lines and compared, so
    no line is shuffled by itself, and a path with many versions is as many
    small groups.  Both sides of the union are dealt out by the id that they
    are grouped by, so grouping moves nothing.
    """
    history = Window.partitionBy(*CODE_KEYS).orderBy(*CODE_ORDER)
    month = F.expr("CAST(date_trunc('MONTH', to_utc_timestamp(committed_at, current_timezone())) AS DATE)")
    versions = code_files.select("file_id", "repo", month.alias("month"), F.lead("file_id").over(history).alias("next_id"))

    texts = code_files.where("content IS NOT NULL").select("file_id", "content").repartition("file_id")
    texts = texts.join(versions.select("file_id", "next_id"), "file_id")
    none = F.lit(None).cast("string")
    own = texts.select("file_id", F.col("content").alias("after"), none.alias("before"))
    earlier = texts.where("next_id IS NOT NULL").select(F.col("next_id").alias("file_id"), none.alias("after"), F.col("content").alias("before"))
    pairs = own.union(earlier.repartition("file_id")).groupBy("file_id").agg(F.collect_list("after").alias("after"), F.collect_list("before").alias("before"))
    after, before = (F.flatten(F.transform(side, line_texts)) for side in ("after", "before"))
    changes = pairs.select("file_id", line_changes(after, before).alias("lines"))
    return versions.join(changes, "file_id", "left").groupBy("repo", "month").agg(
        F.count("*").alias("n_versions"),
        F.coalesce(F.sum("lines.added"), F.lit(0)).alias("lines_added"),
        F.coalesce(F.sum("lines.removed"), F.lit(0)).alias("lines_removed"),
    )
