"""Scheduler log operators: re-delivery removal and late-arrival detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.licenses import year_for_yearless

# A log line starts (after leading spaces) with "MM/dd HH:mm:ss".
LOG_TIME_PATTERN = r"^([0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"

# A node state line: log time, then node, old and new state.
NODE_STATE_PATTERN = r"\A *[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} +NODESTATE\(([^ ,()]+),([^ ,()]+),([^ ,()]+)\) *\z"


def first_deliveries(log: DataFrame) -> DataFrame:
    """One row per ``line_id``: the delivery with the earliest ``shipped_at``.

    ``min(struct(shipped_at, ...))`` is aggregated partially in every scan
    task, so a line re-delivered many times reaches the shuffle once per task.
    Rows equal in (line_id, shipped_at) are copies, so ties cannot differ.
    """
    first = F.min(F.struct("shipped_at", "host", "line"))
    return log.groupBy("line_id").agg(first.alias("_d")).select(
        "line_id", "_d.host", "_d.shipped_at", "_d.line"
    )


def log_time(line_col: str = "line", shipped_col: str = "shipped_at"):
    """Timestamp written at the start of a log line, with the year inferred.

    The year is that of ``shipped_at`` unless that would put the log time
    more than one day after shipping, in which case it is the year before.
    Lines without the leading ``MM/dd HH:mm:ss`` or naming a time that does
    not exist give NULL.
    """
    key = F.regexp_extract(F.ltrim(F.col(line_col)), LOG_TIME_PATTERN, 1)
    year = year_for_yearless(key, "MM/dd HH:mm:ss", F.col(shipped_col))
    # Without a key the parts are null, and so is the time.
    month, day, hour, minute, second = (F.substring(key, at, 2).try_cast("int") for at in (1, 4, 7, 10, 13))
    time = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    return F.when(second < 60, time)


def late_lines(log: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Rows shipped more than ``min_delay_seconds`` after their log time.

    Returns ``line_id, host, shipped_at, log_time, delay_seconds`` with one
    row per distinct (line_id, shipped_at).  The filter runs before the
    deduplication, so only late rows are shuffled; rows equal in (line_id,
    shipped_at) are copies, so a plain ``distinct`` (a hash aggregate with
    partial aggregation) removes them.  A NULL log time fails the comparison.
    """
    micros = F.unix_micros("shipped_at") - F.unix_micros("log_time")
    late = (
        log.select("line_id", "host", "shipped_at", log_time().alias("log_time"))
        .withColumn("_us", micros)
        .where(F.col("_us") > F.lit(min_delay_seconds * 1_000_000))
    )
    return late.select(
        "line_id",
        "host",
        "shipped_at",
        "log_time",
        F.expr("_us div 1000000").alias("delay_seconds"),
    ).distinct()


def node_outages(log: DataFrame) -> DataFrame:
    """Outages of compute nodes: ``line_id, node, started_at, ended_at, down_seconds``.

    An outage lasts from a line that reports DOWN to the node's next line that
    reports another state; the end is null while there is none.  Lines without
    a possible log time are skipped.  ``log`` has each line once.
    """
    seconds = F.expr("(unix_micros(ended_at) - unix_micros(started_at)) div 1000000")
    states = log.where(F.col("line").rlike(NODE_STATE_PATTERN)).select("line_id", *_node_state(), log_time().alias("time"))
    return _outages(states).withColumn("down_seconds", seconds)


def _node_state():
    """The node that a state line names, and whether it is down from then on."""
    node, state = (F.regexp_extract("line", NODE_STATE_PATTERN, group) for group in (1, 3))
    return node.alias("node"), (state == "DOWN").alias("down")


def _outages(states: DataFrame) -> DataFrame:
    in_order = Window.partitionBy("node").orderBy("time", "line_id")
    before = F.lag("down", 1, False).over(in_order)
    changes = states.where("time IS NOT NULL").withColumn("before", before).where("down != before")
    ended_at = F.lead("time").over(in_order).alias("ended_at")
    return changes.select("line_id", "node", F.col("time").alias("started_at"), ended_at, "down").where("down").drop("down")


def node_state_lines(log: DataFrame) -> DataFrame:
    """What outages depend on: ``line_id, shipped_at, node, down, time`` of every state line.

    All other lines only tell how late it is: one row without a node holds
    their latest time.
    """
    is_state = F.col("line").rlike(NODE_STATE_PATTERN)
    fields = [F.when(is_state, c).alias(name) for c, name in zip(
        (F.col("line_id"), F.col("shipped_at"), *_node_state()), ("line_id", "shipped_at", "node", "down"), strict=True
    )]
    times = log.select(*fields, log_time().alias("time"))
    return times.groupBy("line_id", "shipped_at", "node", "down").agg(F.max("time").alias("time"))


def long_outages(state_lines: DataFrame, seconds: int = 86400) -> DataFrame:
    """Outages of more than ``seconds``: ``line_id, node, started_at, alert_at``.

    ``state_lines`` are rows of ``node_state_lines``, of which the first delivery of
    each line counts.  An outage without an end lasts until the latest time of all lines.
    """
    now = state_lines.agg(F.max("time")).first()[0]
    first = F.min(F.struct("shipped_at", "node", "down", "time"))
    states = state_lines.where("node IS NOT NULL").groupBy("line_id").agg(first.alias("first")).select("line_id", "first.*")
    alert_at = F.timestamp_micros(F.unix_micros("started_at") + F.lit(seconds * 1_000_000))
    outages = _outages(states).withColumn("alert_at", alert_at)
    return outages.where(F.coalesce("ended_at", F.lit(now)) > F.col("alert_at")).drop("ended_at")
