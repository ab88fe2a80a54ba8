"""License usage: the classic cases, every line variation, SQL checks, quantile bounds."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tallyloom.operators import licenses as lic
from tallyloom.plans import jobs
from tallyloom.plans import licenses as plan

# Made-up scheduler log lines in the shipped format.
POLL = "08/23 07:14:52  INFO:     License wavesim_pro        4 of  16 available  (Idle: 25.0%  Active: 75.00%)"
OTHER = "08/23 07:14:52  INFO:     node wren-017 is idle again"


def _log(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def _samples(spark, lines, **kw):
    return [tuple(r) for r in lic.license_samples(_log(spark, lines), **kw).collect()]


def _poll(day="08/23", package="wavesim_pro", avail="4", total="16", lead=""):
    return f"{lead}{day} 07:14:52  INFO:     License {package}        {avail} of   {total} available  (Idle: 25.0%  Active: 75.00%)"


def test_unrelated_line_gives_nothing(spark):
    assert _samples(spark, [OTHER]) == []


def test_license_line_gives_sample(spark):
    assert _samples(spark, [POLL]) == [("08-23", "wavesim_pro", 4, 16)]


def _report(spark, samples):
    df = spark.createDataFrame(samples, "day string, package string, available int, total int")
    rep = lic.usage_report(df).orderBy("order_key")
    return [(r.day, r.package, r.avg_available, r.avg_total) for r in rep.collect()]


def test_four_samples_give_one_row(spark):
    rows = [("08-23", "wavesim_pro", a, t) for a, t in [(1, 10)] * 3 + [(4, 14)]]
    assert _report(spark, rows) == [("08-23", "wavesim_pro", "1.75", "11")]
    usage = lic.daily_usage(spark.createDataFrame(rows, "day string, package string, available int, total int"))
    row = usage.first()
    assert row.n_samples == 4 and math.isclose(row.avg_available, 1.75) and math.isclose(row.avg_total, 11)


@pytest.mark.parametrize(
    "line, kept",
    [
        (POLL.replace("License", "license"), False),
        (POLL.replace("License", "Licenses"), True),
        (POLL.replace("INFO:", "License-INFO:").replace("License cfd", "Lic cfd"), True),
        (POLL.replace("  (Idle", " extra  (Idle"), False),
        (POLL.replace(" available", ""), False),
        (POLL.replace("08/23 ", "08/23\t", 1), False),
        ("   " + POLL + "   ", True),
    ],
)
def test_line_variations(spark, line, kept):
    assert bool(_samples(spark, [line])) == kept


def test_fractional_and_hyphenated(spark):
    log = [_poll(package="cfd-hpc", avail="1", total="6"), _poll(package="cfd-hpc", avail="3", total="7")]
    samples = lic.license_samples(_log(spark, log))
    rep = lic.usage_report(samples).collect()
    assert [(r.day, r.package, r.avg_available, r.avg_total) for r in rep] == [("08-23", "cfd-hpc", "2.0", "6.5")]


def test_small_mean_prints_with_exponent(spark):
    rows = [("08-23", "p", 1, 2)] + [("08-23", "p", 0, 2)] * 1999
    assert _report(spark, rows)[0][2] == "5.0E-4"


def test_order_is_package_then_day(spark):
    rows = [("12-31", "a", 1, 2), ("01-01", "b", 1, 2)]
    assert [r[1] for r in _report(spark, rows)] == ["a", "b"]


def test_counts_and_days(spark):
    assert _samples(spark, [_poll(day="02/29")])[0][0] == "02-29"
    assert _samples(spark, [_poll(avail="+5", total="007")])[0][2:] == (5, 7)
    assert _samples(spark, [_poll(day="2015/08/23")])[0][:2] == ("2015-08-23", "wavesim_pro")


@pytest.mark.parametrize("bad", ["x", "1.5", "2147483648", "1,000", "٣", "n/a"])
def test_malformed_counts_are_quarantined(spark, bad):
    log = _log(spark, [_poll(avail=bad), POLL])
    assert [tuple(r) for r in lic.license_samples(log).collect()] == [("08-23", "wavesim_pro", 4, 16)]
    reasons = [r.reason for r in lic.malformed_license_lines(log).collect()]
    assert reasons == ["available"]
    with pytest.raises(Exception):
        lic.license_samples(log, on_malformed="fail").collect()


def test_sums_do_not_wrap(spark):
    rows = [("08-23", "p", 0, 2147483647)] * 2
    assert _report(spark, rows)[0][3] == "2147483647"


def test_license_job_writes_report_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="tallyloom-lic-")
    src = os.path.join(folder, "log.txt")
    with open(src, "w") as fh:
        fh.write("\n".join([OTHER, POLL, _poll(avail="2", total="8"), _poll(avail="x")]) + "\n")
    out, bad = os.path.join(folder, "out"), os.path.join(folder, "bad")
    jobs.run_license_usage_job(spark, src, out, quarantine_path=bad, input_format="text")
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p)).read() for p in parts)
    assert text == "08-23,wavesim_pro,3.0,12\n"
    assert spark.read.parquet(bad).count() == 1


@pytest.mark.parametrize("name", ["tables_small", "tables_odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (plan.license_samples, plan.LICENSE_SAMPLES_SQL),
        (plan.license_malformed_lines, plan.LICENSE_MALFORMED_LINES_SQL),
        (plan.license_daily_usage, plan.LICENSE_DAILY_USAGE_SQL),
        (plan.license_usage_report, plan.LICENSE_USAGE_REPORT_SQL),
        (plan.license_daily_usage_by_host, plan.LICENSE_DAILY_USAGE_BY_HOST_SQL),
        (plan.license_peak_usage, plan.LICENSE_PEAK_USAGE_SQL),
        (plan.license_exhaustion, plan.LICENSE_EXHAUSTION_SQL),
        (plan.license_hourly_usage, plan.LICENSE_HOURLY_USAGE_SQL),
        (plan.license_exhaustion_alerts, plan.LICENSE_EXHAUSTION_ALERTS_SQL),
        (plan.license_utilization_vs_contract, plan.LICENSE_UTILIZATION_VS_CONTRACT_SQL),
        (plan.license_unknown_packages, plan.LICENSE_UNKNOWN_PACKAGES_SQL),
        (plan.license_daily_usage_dedup, plan.LICENSE_DAILY_USAGE_DEDUP_SQL),
        (plan.license_usage_by_date, plan.LICENSE_USAGE_BY_DATE_SQL),
        (plan.sched_log_dedup, plan.SCHED_LOG_DEDUP_SQL),
        (plan.late_log_lines, plan.LATE_LOG_LINES_SQL),
    ],
)
def test_queries_match_sql(spark, request, name, query, sql):
    tables_dir = request.getfixturevalue(name)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def test_quantiles_within_rank_error(spark, tables_small):
    got = {r.package: r for r in plan.approx_license_inuse_quantiles(spark, tables_small).collect()}
    samples = plan.license_samples(spark, tables_small).select(
        "package", (F.col("total").cast("long") - F.col("available")).alias("in_use")
    )
    by_pkg: dict[str, list[int]] = {}
    for r in samples.collect():
        by_pkg.setdefault(r.package, []).append(r.in_use)
    assert set(got) == set(by_pkg)
    for pkg, values in by_pkg.items():
        values.sort()
        n = len(values)
        assert got[pkg].n_samples == n
        for q, est in ((0.5, got[pkg].p50), (0.95, got[pkg].p95)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_forecast_not_worse_than_history_mean(spark, tables_small):
    from tallyloom.operators.forecast import forecast

    daily = plan.license_demand_daily(spark, tables_small)
    last = daily.agg(F.max("log_date")).first()[0]
    cut = last.toordinal() - 28
    train = daily.where(F.datediff("log_date", F.lit("0001-01-01").cast("date")) + 1 <= cut)
    test = daily.where(F.datediff("log_date", F.lit("0001-01-01").cast("date")) + 1 > cut)
    pred = forecast(train, horizon=28).withColumnRenamed("forecast_date", "log_date")
    mean = train.groupBy("package").agg(F.avg("in_use").alias("m"))
    joined = test.join(pred, ["package", "log_date"]).join(mean, "package")
    err = joined.agg(
        F.avg(F.abs(F.col("in_use") - F.col("predicted_in_use"))).alias("model"),
        F.avg(F.abs(F.col("in_use") - F.col("m"))).alias("mean"),
    ).first()
    assert err.model <= 1.25 * err.mean
