"""License usage and scheduler log queries over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB over views named after the
tables, and the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators import licenses as lic
from tallyloom.operators import logs, seats
from tallyloom.sources.tables import read_table

_LOG_KEEP = ["line_id", "host", "shipped_at"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sched_log")


def _samples(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return lic.license_samples(_log(spark, tables_dir), "line", keep=_LOG_KEEP, extra=extra)


def license_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed samples of every well-formed license poll line, repeats included."""
    return _samples(spark, tables_dir)


def license_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: license lines with a seat count that is not a valid integer."""
    return lic.malformed_license_lines(_log(spark, tables_dir), "line", keep=_LOG_KEEP)


def license_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean free and total seats per yearless day and package, with sample counts."""
    return lic.daily_usage(_samples(spark, tables_dir))


def license_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily usage report as text columns, ordered by ``package-day`` bytes."""
    report = lic.usage_report(_samples(spark, tables_dir))
    return report.orderBy("order_key").select("day", "package", "avg_available", "avg_total")


def license_daily_usage_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seats per scheduler host, yearless day and package."""
    return lic.daily_usage(_samples(spark, tables_dir), by=("host", "day", "package"))


def license_peak_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest free, most total and most in-use seats per day and package."""
    return lic.peak_usage(_samples(spark, tables_dir))


def license_exhaustion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of polls with no free seat per day and package."""
    return lic.exhaustion(_samples(spark, tables_dir))


def license_hourly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seats per day, hour of day and package."""
    return lic.hourly_usage(_samples(spark, tables_dir, extra=["time"]))


def license_exhaustion_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per package, day and hour with a poll that found no free seat."""
    return lic.exhaustion_alerts(_samples(spark, tables_dir, extra=["time"]))


def license_utilization_vs_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean seats in use against the catalog's contracted seats."""
    pool = read_table(spark, tables_dir, "license_pool")
    return lic.utilization_vs_contract(_samples(spark, tables_dir), pool)


def license_seat_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls per day and package in which the contracted seats were all in use."""
    return lic.seat_shortfall(_samples(spark, tables_dir), read_table(spark, tables_dir, "license_pool"))


def license_unknown_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages seen in the logs without a catalog entry."""
    pool = read_table(spark, tables_dir, "license_pool")
    return lic.unknown_packages(_samples(spark, tables_dir), pool)


def approx_license_inuse_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of seats in use per package."""
    return lic.in_use_quantiles(_samples(spark, tables_dir))


def license_daily_usage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage counting each source log line once despite re-deliveries."""
    unique = logs.first_deliveries(_log(spark, tables_dir))
    return lic.daily_usage(lic.license_samples(unique, "line"))


def license_usage_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seats per calendar date and package, the year taken from shipping time."""
    samples = _samples(spark, tables_dir, extra=["day_field"])
    dated = lic.samples_by_date(samples)
    return lic.daily_usage(dated, by=("log_date", "package"))


def sched_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduler log with each source line once (its earliest delivery)."""
    return logs.first_deliveries(_log(spark, tables_dir))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows that reached the store more than an hour after their log time."""
    return logs.late_lines(_log(spark, tables_dir))


def node_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of every compute node, from the state lines of the log."""
    return logs.node_outages(logs.first_deliveries(_log(spark, tables_dir)))


def license_seat_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seat-hours of every package per calendar date, each log line counted once."""
    log = logs.first_deliveries(_log(spark, tables_dir)).withColumn("log_time", logs.log_time())
    return seats.seat_hours(lic.license_samples(log, "line", keep=["line_id", "log_time"]))


def license_usage_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods between the dates on which a package's daily demand moved to a new level."""
    return seats.usage_shifts(read_table(spark, tables_dir, "license_history"))


_SAMPLES_CTE = r"""
WITH split AS (
  SELECT line_id, host, shipped_at, line,
         list_filter(string_split(line, ' '), lambda x: x <> '') AS f
  FROM sched_log WHERE contains(line, 'License')
),
lic AS (
  SELECT line_id, host, shipped_at, line, f[1] AS day_field, replace(f[1], '/', '-') AS day,
         f[2] AS time, f[5] AS package,
         regexp_matches(f[6], '^[+-]?[0-9]+$') AND try_cast(f[6] AS INTEGER) IS NOT NULL AS a_ok,
         regexp_matches(f[8], '^[+-]?[0-9]+$') AND try_cast(f[8] AS INTEGER) IS NOT NULL AS t_ok,
         try_cast(f[6] AS INTEGER) AS a, try_cast(f[8] AS INTEGER) AS t
  FROM split WHERE len(f) = 13
),
samples AS (
  SELECT line_id, host, shipped_at, day_field, day, time, package,
         a AS available, t AS total
  FROM lic WHERE a_ok AND t_ok
)
"""

LICENSE_SAMPLES_SQL = _SAMPLES_CTE + """
SELECT line_id, host, shipped_at, day, package, available, total FROM samples
"""

LICENSE_MALFORMED_LINES_SQL = _SAMPLES_CTE + """
SELECT line_id, host, shipped_at, line,
       CASE WHEN NOT a_ok AND NOT t_ok THEN 'both' WHEN NOT a_ok THEN 'available'
            ELSE 'total' END AS reason
FROM lic WHERE NOT (a_ok AND t_ok)
"""

LICENSE_DAILY_USAGE_SQL = _SAMPLES_CTE + """
SELECT day, package, count(*)::BIGINT AS n_samples,
       sum(available::BIGINT)::BIGINT / count(*) AS avg_available,
       sum(total::BIGINT)::BIGINT / count(*) AS avg_total
FROM samples GROUP BY day, package
"""

LICENSE_USAGE_REPORT_SQL = _SAMPLES_CTE + """
SELECT day, package,
       CAST(sum(available::BIGINT)::BIGINT / count(*) AS VARCHAR) AS avg_available,
       CASE WHEN sum(total::BIGINT)::BIGINT % count(*) = 0
            THEN CAST(sum(total::BIGINT)::BIGINT // count(*) AS VARCHAR)
            ELSE CAST(sum(total::BIGINT)::BIGINT / count(*) AS VARCHAR) END AS avg_total
FROM samples GROUP BY day, package
"""

LICENSE_DAILY_USAGE_BY_HOST_SQL = _SAMPLES_CTE + """
SELECT host, day, package, count(*)::BIGINT AS n_samples,
       sum(available::BIGINT)::BIGINT / count(*) AS avg_available,
       sum(total::BIGINT)::BIGINT / count(*) AS avg_total
FROM samples GROUP BY host, day, package
"""

LICENSE_PEAK_USAGE_SQL = _SAMPLES_CTE + """
SELECT day, package, count(*)::BIGINT AS n_samples, min(available) AS min_available,
       max(total) AS max_total, max(total::BIGINT - available::BIGINT) AS max_in_use
FROM samples GROUP BY day, package
"""

LICENSE_EXHAUSTION_SQL = _SAMPLES_CTE + """
SELECT day, package, count(*)::BIGINT AS n_samples,
       count(*) FILTER (WHERE available <= 0)::BIGINT AS n_exhausted,
       count(*) FILTER (WHERE available <= 0) / count(*) AS exhausted_share
FROM samples GROUP BY day, package
"""

_HOURLY_CTE = """
, hourly AS (
  SELECT *, CAST(substr(time, 1, 2) AS INTEGER) AS hour FROM samples
  WHERE regexp_matches(time, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND CAST(substr(time, 1, 2) AS INTEGER) BETWEEN 0 AND 23
)
"""

LICENSE_HOURLY_USAGE_SQL = _SAMPLES_CTE + _HOURLY_CTE + """
SELECT day, hour, package, count(*)::BIGINT AS n_samples,
       sum(available::BIGINT)::BIGINT / count(*) AS avg_available,
       sum(total::BIGINT)::BIGINT / count(*) AS avg_total
FROM hourly GROUP BY day, hour, package
"""

LICENSE_EXHAUSTION_ALERTS_SQL = _SAMPLES_CTE + _HOURLY_CTE + """
SELECT package, day, hour, count(*)::BIGINT AS n_exhausted, min(time) AS first_time
FROM hourly WHERE available <= 0 GROUP BY package, day, hour
"""

_CATALOG_CTE = r"""
, catalog AS (
  SELECT lower(regexp_replace(package, '^\s+|\s+$', '', 'g')) AS k,
         max(contract_seats) AS contract_seats
  FROM license_pool GROUP BY 1
)
"""

LICENSE_UTILIZATION_VS_CONTRACT_SQL = _SAMPLES_CTE + _CATALOG_CTE + r"""
, usage AS (
  SELECT day, package, count(*)::BIGINT AS n_samples,
         sum(total::BIGINT - available::BIGINT)::BIGINT / count(*) AS avg_in_use
  FROM samples GROUP BY day, package
)
SELECT u.day, u.package, u.n_samples, u.avg_in_use, c.contract_seats,
       CASE WHEN c.contract_seats IS NULL OR c.contract_seats = 0 THEN NULL
            ELSE u.avg_in_use / c.contract_seats END AS utilization
FROM usage u LEFT JOIN catalog c
  ON lower(regexp_replace(u.package, '^\s+|\s+$', '', 'g')) = c.k
"""

LICENSE_SEAT_SHORTFALL_SQL = _SAMPLES_CTE + _CATALOG_CTE + r"""
SELECT day, package, count(*)::BIGINT AS n_polls, contract_seats,
       CASE WHEN contract_seats IS NOT NULL
            THEN count(*) FILTER (WHERE total::BIGINT - available >= contract_seats) END::BIGINT AS n_short
FROM samples LEFT JOIN catalog ON lower(regexp_replace(package, '^\s+|\s+$', '', 'g')) = k
GROUP BY day, package, contract_seats
"""

LICENSE_UNKNOWN_PACKAGES_SQL = _SAMPLES_CTE + _CATALOG_CTE + r"""
SELECT package, count(*)::BIGINT AS n_samples FROM samples
WHERE lower(regexp_replace(package, '^\s+|\s+$', '', 'g')) NOT IN (SELECT k FROM catalog)
GROUP BY package
"""

LICENSE_USAGE_BY_DATE_SQL = _SAMPLES_CTE + """
, dated AS (
  SELECT *, try_strptime(
           CAST(CASE WHEN year(shipped_at + INTERVAL 1 DAY) = year(shipped_at)
                      AND day_field > strftime(shipped_at + INTERVAL 1 DAY, '%m/%d')
                     THEN year(shipped_at) - 1 ELSE year(shipped_at) END AS VARCHAR)
           || '/' || day_field, '%Y/%m/%d')::DATE AS log_date
  FROM samples WHERE regexp_matches(day_field, '^[0-9]{2}/[0-9]{2}$')
)
SELECT log_date, package, count(*)::BIGINT AS n_samples,
       sum(available::BIGINT)::BIGINT / count(*) AS avg_available,
       sum(total::BIGINT)::BIGINT / count(*) AS avg_total
FROM dated WHERE log_date IS NOT NULL GROUP BY log_date, package
"""

SCHED_LOG_DEDUP_SQL = """
SELECT line_id, arg_min(host, shipped_at) AS host, min(shipped_at) AS shipped_at,
       arg_min(line, shipped_at) AS line
FROM sched_log GROUP BY line_id
"""

LICENSE_DAILY_USAGE_DEDUP_SQL = LICENSE_DAILY_USAGE_SQL.replace(
    "FROM sched_log WHERE", "FROM (" + SCHED_LOG_DEDUP_SQL + ") WHERE"
)

LATE_LOG_LINES_SQL = """
WITH t AS (
  SELECT line_id, host, shipped_at,
         regexp_extract(ltrim(line, ' '),
                        '^([0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})', 1) AS k
  FROM sched_log
),
y AS (
  SELECT *, CASE WHEN year(shipped_at + INTERVAL 1 DAY) = year(shipped_at)
                  AND k > strftime(shipped_at + INTERVAL 1 DAY, '%m/%d %H:%M:%S')
                 THEN year(shipped_at) - 1 ELSE year(shipped_at) END AS yr
  FROM t WHERE k <> ''
),
p AS (
  SELECT line_id, host, shipped_at,
         try_strptime(CAST(yr AS VARCHAR) || '/' || k, '%Y/%m/%d %H:%M:%S') AS log_time
  FROM y
)
SELECT DISTINCT line_id, host, shipped_at, log_time::TIMESTAMP AS log_time,
       floor((epoch_us(shipped_at) - epoch_us(log_time)) / 1000000)::BIGINT AS delay_seconds
FROM p WHERE log_time IS NOT NULL
  AND epoch_us(shipped_at) - epoch_us(log_time) > 3600000000
"""


def license_demand_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seats in use per package and calendar date (the forecast's history)."""
    from tallyloom.operators.forecast import daily_in_use

    samples = _samples(spark, tables_dir, extra=["day_field"])
    return daily_in_use(lic.samples_by_date(samples))


def license_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats in use per package for the 28 days after its last logged day."""
    from tallyloom.operators.forecast import forecast

    return forecast(license_demand_daily(spark, tables_dir), horizon=28)
