"""License usage operators: parse poll lines into samples and aggregate them.

Parsing is a projection in the scan stage.  Every aggregate is a group-by on
a few small keys (day, package, host, hour) whose partial aggregation runs in
the scan tasks, so even a package holding a third of all samples sends one
row per task and key through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import licenses as lic


def parse_license_lines(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """License poll lines of ``df`` with their fields, well-formed or not.

    Returns the ``keep`` columns, ``line``, ``day``, ``time``, ``day_field``,
    ``package``, ``available``, ``total`` (INT, NULL when malformed) and the
    flags ``available_ok``, ``total_ok``.
    """
    line = F.col(col)
    # The marker test reaches the Parquet scan as a pushed filter.  The split
    # is produced by a generator so that Catalyst does not copy it into each
    # later predicate: it runs once per line.
    split_once = F.inline(
        F.array(F.struct(*[F.col(c) for c in keep], line.alias("_line"), lic.fields_of(line).alias("_f")))
    )
    parsed = (
        df.where(line.contains(lic.LICENSE_MARKER))
        .select(split_once)
        .where(F.size("_f") == lic.FIELD_COUNT)
    )
    f = F.col("_f")
    avail_raw = lic.field(f, lic.AVAILABLE)
    total_raw = lic.field(f, lic.TOTAL)
    return parsed.select(
        *keep,
        F.col("_line").alias("line"),
        lic.yearless_day(f).alias("day"),
        lic.field(f, lic.TIME).alias("time"),
        lic.field(f, lic.DAY).alias("day_field"),
        lic.field(f, lic.PACKAGE).alias("package"),
        lic.seat_value(avail_raw).alias("available"),
        lic.seat_value(total_raw).alias("total"),
        lic.seat_valid(avail_raw).alias("available_ok"),
        lic.seat_valid(total_raw).alias("total_ok"),
    )


def _well_formed() -> Column:
    return F.col("available_ok") & F.col("total_ok")


def license_samples(
    df: DataFrame,
    col: str = "line",
    keep: Sequence[str] = (),
    on_malformed: str = "drop",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Typed samples ``keep..., day, package, available, total`` from raw log lines.

    Lines without the marker or without exactly 13 fields give nothing.  A
    license line with a malformed seat count is dropped (``on_malformed=
    "drop"``; see ``malformed_license_lines`` for the quarantine) or fails
    the job (``"fail"``).  ``extra`` adds parsed columns such as ``time``.
    """
    parsed = parse_license_lines(df, col, keep)
    if on_malformed == "fail":
        # A filter, not a projection, so the optimizer cannot prune the check.
        error = F.raise_error(F.concat(F.lit("malformed license line: "), F.col("line")))
        guard = F.when(~_well_formed(), error.cast("boolean")).otherwise(F.lit(True))
        return parsed.where(guard).select(*keep, "day", "package", "available", "total", *extra)
    if on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    return parsed.where(_well_formed()).select(*keep, "day", "package", "available", "total", *extra)


def malformed_license_lines(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """License lines whose seat counts are not valid integers: ``keep..., line, reason``.

    ``reason`` is ``available``, ``total`` or ``both``.
    """
    parsed = parse_license_lines(df, col, keep).where(~_well_formed())
    reason = (
        F.when(~F.col("available_ok") & ~F.col("total_ok"), "both")
        .when(~F.col("available_ok"), "available")
        .otherwise("total")
    )
    return parsed.select(*keep, "line", reason.alias("reason"))


def seat_means(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: ``n_samples`` and exact 64-bit seat sums ``sum_available``, ``sum_total``."""
    return samples.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum(F.col("available").cast("long")).alias("sum_available"),
        F.sum(F.col("total").cast("long")).alias("sum_total"),
    )


def daily_usage(samples: DataFrame, by: Sequence[str] = ("day", "package")) -> DataFrame:
    """Mean free and total seats per group: ``by..., n_samples, avg_available, avg_total``."""
    sums = seat_means(samples, by)
    return sums.select(
        *by,
        "n_samples",
        (F.col("sum_available") / F.col("n_samples")).alias("avg_available"),
        (F.col("sum_total") / F.col("n_samples")).alias("avg_total"),
    )


def usage_report(samples: DataFrame) -> DataFrame:
    """The daily usage report as text: ``day, package, avg_available, avg_total``.

    ``avg_available`` prints as a double (``0.625``, ``2.0``, ``5.0E-4``);
    ``avg_total`` prints as an integer when the 64-bit sum divides evenly by
    the sample count, else as a double.  Each branch is cast to text on its
    own so the integer branch never turns into ``7.0``.  Rows are ordered by
    the string ``package-day`` in byte order.
    """
    sums = seat_means(samples, ["day", "package"])
    n = F.col("n_samples")
    whole = F.col("sum_total") % n == 0
    avg_total = F.when(whole, F.expr("sum_total div n_samples").cast("string")).otherwise(
        (F.col("sum_total") / n).cast("string")
    )
    return sums.select(
        "day",
        "package",
        (F.col("sum_available") / n).cast("string").alias("avg_available"),
        avg_total.alias("avg_total"),
        F.concat_ws("-", "package", "day").alias("order_key"),
    )


def peak_usage(samples: DataFrame) -> DataFrame:
    """Busiest moment per (day, package): fewest free, most total, most in use."""
    in_use = F.col("total").cast("long") - F.col("available").cast("long")
    return samples.groupBy("day", "package").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.min("available").alias("min_available"),
        F.max("total").alias("max_total"),
        F.max(in_use).alias("max_in_use"),
    )


def exhaustion(samples: DataFrame) -> DataFrame:
    """How often each package had no free seat, per day."""
    return (
        samples.groupBy("day", "package")
        .agg(
            F.count(F.lit(1)).alias("n_samples"),
            F.count_if(F.col("available") <= 0).alias("n_exhausted"),
        )
        .withColumn("exhausted_share", F.col("n_exhausted") / F.col("n_samples"))
    )


def hourly_usage(samples_with_time: DataFrame) -> DataFrame:
    """Mean seats per (day, hour, package); samples without a valid HH:mm:ss are dropped."""
    with_hour = samples_with_time.withColumn("hour", lic.hour_of(F.col("time"))).where(
        F.col("hour").isNotNull()
    )
    return daily_usage(with_hour, by=("day", "hour", "package"))


def exhaustion_alerts(samples_with_time: DataFrame) -> DataFrame:
    """Per (package, day, hour) with an exhausted poll: count and first poll time."""
    exhausted = (
        samples_with_time.withColumn("hour", lic.hour_of(F.col("time")))
        .where(F.col("hour").isNotNull() & (F.col("available") <= 0))
    )
    return exhausted.groupBy("package", "day", "hour").agg(
        F.count(F.lit(1)).alias("n_exhausted"), F.min("time").alias("first_time")
    )


def catalog_key(name: Column) -> Column:
    """Catalog match key: surrounding white space removed, letters lower-cased."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def catalog_seats(pool: DataFrame) -> DataFrame:
    """One row per catalog key with the largest known contract seat count."""
    return pool.groupBy(catalog_key(F.col("package")).alias("_key")).agg(
        F.max("contract_seats").alias("contract_seats")
    )


def utilization_vs_contract(samples: DataFrame, pool: DataFrame) -> DataFrame:
    """Daily mean seats in use against contracted seats from the catalog.

    Samples are aggregated before the join, so the join sees one row per
    (day, package) and one per catalog key; Spark broadcasts the catalog
    side when its measured size is under the broadcast threshold.
    """
    in_use = F.col("total").cast("long") - F.col("available").cast("long")
    usage = samples.groupBy("day", "package").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum(in_use).alias("_in_use")
    )
    usage = usage.withColumn("_key", catalog_key(F.col("package")))
    joined = usage.join(catalog_seats(pool), "_key", "left")
    avg_in_use = F.col("_in_use") / F.col("n_samples")
    seats = F.col("contract_seats")
    return joined.select(
        "day",
        "package",
        "n_samples",
        avg_in_use.alias("avg_in_use"),
        seats.alias("contract_seats"),
        F.when(seats.isNotNull() & (seats != 0), avg_in_use / seats).alias("utilization"),
    )


def seat_shortfall(samples: DataFrame, pool: DataFrame) -> DataFrame:
    """Polls per day and package, and those where seats in use reached the contracted seats.

    Polls are counted by seats in use before the catalog is joined.  ``n_short``
    is null where the catalog knows no seats.
    """
    in_use = F.col("total").cast("long") - F.col("available").cast("long")
    polls = samples.groupBy("day", "package", in_use.alias("in_use")).count()
    joined = polls.withColumn("_key", catalog_key(F.col("package"))).join(catalog_seats(pool), "_key", "left")
    short = F.when(F.col("in_use") >= F.col("contract_seats"), F.col("count")).when(F.col("contract_seats").isNotNull(), 0)
    return joined.groupBy("day", "package").agg(
        F.sum("count").alias("n_polls"), F.max("contract_seats").alias("contract_seats"), F.sum(short).alias("n_short")
    )


def unknown_packages(samples: DataFrame, pool: DataFrame) -> DataFrame:
    """Logged packages (spelled as logged) with no catalog entry, with sample counts."""
    counts = samples.groupBy("package").agg(F.count(F.lit(1)).alias("n_samples"))
    keys = pool.select(catalog_key(F.col("package")).alias("_key")).distinct()
    return (
        counts.withColumn("_key", catalog_key(F.col("package")))
        .join(keys, "_key", "left_anti")
        .select("package", "n_samples")
    )


def in_use_quantiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per package: exact sample count, approximate median and 95th percentile in use."""
    from tallyloom.operators.sketches import approx_quantiles

    in_use = samples.select(
        "package", (F.col("total").cast("long") - F.col("available").cast("long")).alias("in_use")
    )
    q = approx_quantiles(in_use, ["package"], "in_use", {"p50": 0.5, "p95": 0.95}, accuracy)
    return q.select("package", "n_samples", F.col("p50").cast("long"), F.col("p95").cast("long"))


def samples_by_date(samples: DataFrame) -> DataFrame:
    """Samples dated with a year taken from ``shipped_at``; impossible dates dropped.

    Needs ``day_field`` (raw ``MM/dd``) and ``shipped_at`` columns.
    """
    key = F.col("day_field")
    year = lic.year_for_yearless(key, "MM/dd", F.col("shipped_at"))
    text = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("/"), key)
    log_date = F.when(key.rlike(lic.DAY_PATTERN), F.try_to_date(text, "yyyy/MM/dd"))
    return samples.withColumn("log_date", log_date).where(F.col("log_date").isNotNull())
