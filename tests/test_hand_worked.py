"""Queries over a few invented rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tallyloom.plans import alignments, licenses
from tallyloom.sources.tables import SCHEMAS


def poll(at: str, package: str, free: object, total: object) -> str:
    # Made-up scheduler poll line in the shipped format.
    return f"{at}  INFO:     License {package}   {free} of  {total} available  (Idle: 1%  Active: 99%)"


LOG = [
    (1, "h1", datetime(2026, 1, 1, 0, 20), poll("12/31 23:10:00", "flowsim", 2, 10)),  # late, and from the year before
    (1, "h1", datetime(2026, 1, 1, 0, 20), poll("12/31 23:10:00", "flowsim", 2, 10)),  # an exact copy
    (2, "h1", datetime(2026, 1, 1, 0, 10), poll("12/31 23:10:00", "flowsim", 5, 10)),  # exactly an hour isn't late
    (3, "h2", datetime(2026, 1, 2, 12, 0, 0, 900000), "  01/02 10:59:59 node lark-3 is down"),
    (4, "h2", datetime(2026, 1, 2, 12, 0), poll("01/03 11:00:00", "FlowSim", 0, 4)),  # under a day ahead
    (5, "h2", datetime(2026, 3, 1, 12, 0), poll("02/29 11:00:00", "flowsim", 1, 4)),  # no such day in 2026
    (6, "h2", datetime(2026, 3, 1, 12, 0), poll("03/01 11:30:00", "meshkit", "n/a", 4)),
    (7, "h2", datetime(2026, 3, 1, 12, 0), poll("03/01 11:30:00", "meshkit", 1, 4)),
    (8, "h2", datetime(2026, 3, 1, 12, 0), "03/01  01:00:00 two spaces make no time"),
]
POOL = [("FLOWSIM ", "v", 20, "s", None), ("flowsim", "v", 16, "s", None), ("flowsim", "v", None, "s", None), ("idlepack", "v", 3, "s", None)]


def read(i: int, file: str, name: str, flag: int, ref: str | None = None, mate_ref: str | None = None, rg: str | None = None) -> tuple:
    return (i, file, name, flag, ref, 1, 60, None, mate_ref, 1, 0, None, None, rg)


READS = [
    read(1, "a", "r.1", 0x43, "c1", "c1", "g1"),  # both mates are there
    read(2, "a", "r.1", 0x83, "c1", "C1", "g1"),  # names differ by case
    read(3, "a", "r.2", 0x41, "c1", None, "g2"),  # its mate is in another file
    read(4, "b", "r.2", 0x81, "c1", "c2", "g1"),
    read(5, "a", "r.3", 0x441, None, None, "g9"),  # its only mate is secondary; the group isn't declared
    read(6, "a", "r.3", 0x181, "c1", None, None),
    read(7, "a", "r.4", 0xC1, "c1", None, None),  # no certain mate number
    read(8, "a", "r.5", 0x40, "c2", None, "g3"),  # not paired
]
REFS = [("a", 0, "c1", 9), ("b", 0, "c2", 9)]
GROUPS = [("a", "g1", "liver", None, None), ("b", "g1", "lung", None, None), ("a", "g2", "lung", None, None), ("a", "g3", None, None, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    rows = {"sched_log": LOG, "license_pool": POOL, "alignments": READS, "bam_refs": REFS, "bam_read_groups": GROUPS}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def found(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_late_lines(spark, tables):
    late = licenses.late_log_lines(spark, tables)
    assert found(late.selectExpr("line_id", "cast(log_time as string)", "delay_seconds")) == {
        (1, "2025-12-31 23:10:00", 4200),
        (3, "2026-01-02 10:59:59", 3601),
    }


def test_usage_by_date_takes_the_year_from_shipping(spark, tables):
    assert found(licenses.license_usage_by_date(spark, tables)) == {
        (date(2025, 12, 31), "flowsim", 3, 3.0, 10.0),
        (date(2026, 1, 3), "FlowSim", 1, 0.0, 4.0),
        (date(2026, 3, 1), "meshkit", 1, 1.0, 4.0),
    }


def test_utilization_matches_the_catalog_without_case(spark, tables):
    assert found(licenses.license_utilization_vs_contract(spark, tables)) == {
        ("12-31", "flowsim", 3, 7.0, 20, 0.35),
        ("01-03", "FlowSim", 1, 4.0, 20, 0.2),
        ("02-29", "flowsim", 1, 3.0, 20, 0.15),
        ("03-01", "meshkit", 1, 3.0, None, None),
    }


def test_orphan_mates(spark, tables):
    assert found(alignments.orphan_mates(spark, tables)) == {(3, "a", "r.2", 1), (4, "b", "r.2", 2), (5, "a", "r.3", 1)}


def test_reads_by_sample(spark, tables):
    assert found(alignments.read_group_summary(spark, tables)) == {("liver", 2, 0, 2, 1), ("lung", 2, 0, 0, 2), (None, 4, 1, 0, 1)}


def test_unknown_references(spark, tables):
    assert found(alignments.unknown_reference_reads(spark, tables)) == {(2, "a", False, True), (4, "b", True, False), (8, "a", True, False)}
