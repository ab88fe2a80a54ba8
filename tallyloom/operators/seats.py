"""Seats in use over time: seat-hours per date, and the dates on which demand changed its level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
#: Fewest dates of a period, and the penalty that each period has to earn.
SHORTEST, PENALTY = 7, 3.0


def seat_hours(polls: DataFrame) -> DataFrame:
    """Seats in use times hours per date (UTC): ``log_date, package, covered_seconds, seat_hours``.

    ``polls`` has ``line_id, log_time, package, available, total``, each poll once.
    Seats in use hold until the package's next poll; nothing counts after the
    last one.  Polls without a time are skipped.

    Polls are laid in order within a date, and only one row per date is laid in
    order per package, so a package polled often is many small groups.
    """
    timed = polls.where("log_time IS NOT NULL").select(
        "package", "line_id", F.unix_seconds("log_time").alias("at"), (F.col("total").cast("long") - F.col("available").cast("long")).alias("in_use")
    )
    timed = timed.withColumn("day", F.expr(f"CAST(floor(at / {DAY}D) AS BIGINT)"))
    until = F.lead("at").over(Window.partitionBy("package", "day").orderBy("at", "line_id"))
    days = timed.withColumn("seconds", F.coalesce(until - F.col("at"), F.lit(0))).groupBy("package", "day").agg(
        F.sum(F.col("in_use") * F.col("seconds")).alias("within"),
        F.min("at").alias("first"),
        F.max(F.struct("at", "line_id", "in_use")).alias("last"),
    )
    days = days.withColumn("until", F.lead("first").over(Window.partitionBy("package").orderBy("day")))

    # The last poll of a date holds up to the next date that has one.
    reached = F.explode(F.sequence("day", F.coalesce(F.expr(f"CAST(floor(until / {DAY}D) AS BIGINT)"), "day"))).alias("date")
    pieces = days.select("*", reached)
    held = F.least(F.coalesce("until", "last.at"), (F.col("date") + 1) * DAY) - F.greatest("last.at", F.col("date") * DAY)
    own = F.col("date") == F.col("day")
    pieces = pieces.select(
        F.date_from_unix_date(F.col("date").cast("int")).alias("log_date"),
        "package",
        (held + F.when(own, F.col("last.at") - F.col("first")).otherwise(0)).alias("covered"),
        (held * F.col("last.in_use") + F.when(own, F.col("within")).otherwise(0)).alias("used"),
    )
    totals = pieces.groupBy("log_date", "package").agg(F.sum("covered").alias("covered_seconds"), (F.sum("used") / 3600).alias("seat_hours"))
    return totals.where("covered_seconds > 0")


def period_starts(values: np.ndarray) -> list[int]:
    """Where the periods of level demand begin.

    The squared deviations from the periods' means plus a penalty per period are
    as small as can be.  If several cuts are equally good, the fewest periods
    win, then those that start first.
    """
    n = len(values)
    penalty = PENALTY * np.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0
    level = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (level, level**2))
    cost, periods, after = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for start in range(n - SHORTEST, -1, -1) if n >= SHORTEST else [0]:
        ends = np.arange(min(start + SHORTEST, n), n + 1)
        deviation = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        whole = np.maximum(deviation, 0.0) + penalty + cost[ends]
        tied = ends[whole < whole.min() + 1e-9]
        after[start] = end = tied[np.argmin(periods[tied])]
        cost[start], periods[start] = whole[end - ends[0]], periods[end] + 1
    starts = [0]
    while after[starts[-1]] < n:
        starts.append(int(after[starts[-1]]))
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = period_starts(days["in_use"].to_numpy())
    bounds = list(zip(starts, [*starts[1:], len(days)], strict=True))
    return pd.DataFrame({
        "package": days["package"].iloc[0],
        "first_date": [days["day"].iloc[a] for a, _ in bounds],
        "last_date": [days["day"].iloc[b - 1] for _, b in bounds],
        "n_dates": [b - a for a, b in bounds],
        "mean_in_use": [days["in_use"].iloc[a:b].mean() for a, b in bounds],
    })


def usage_shifts(history: DataFrame) -> DataFrame:
    """Periods of level demand: ``package, first_date, last_date, n_dates, mean_in_use``.

    ``history`` has ``package, polled_at, available, total``; polls without both
    counts don't count.  Polls are averaged per date first, so what one package
    brings to a task grows with the years covered, not with the polls.
    """
    day = F.expr("CAST(to_utc_timestamp(polled_at, current_timezone()) AS DATE)").alias("day")
    in_use = F.avg(F.col("total").cast("long") - F.col("available").cast("long")).alias("in_use")
    days = history.where("available IS NOT NULL AND total IS NOT NULL").groupBy("package", day).agg(in_use)
    return days.groupBy("package").applyInPandas(_periods, "package string, first_date date, last_date date, n_dates long, mean_in_use double")
