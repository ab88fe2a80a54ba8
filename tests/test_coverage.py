"""Coverage, base quality, duplicates and outages on small made-up rows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tallyloom.operators import coverage, logs

READS = "record_id long, bam_file string, read_name string, flag int, ref_name string, pos int, cigar string, seq string, qual string"


def test_contig_coverage(spark):
    edge = coverage.WINDOW
    rows = [
        (1, "f", "a", 0, "c", 3, "2S4M2D3M1I", None, None),  # covers 3-6 and 9-11
        (2, "f", "b", 16, "c", 5, "4=", None, None),  # 5-8
        (3, "f", "c", 0, "c", edge - 2, "9M", None, None),  # crosses a stretch, and ends past the contig
        (4, "f", "d", 0x400, "c", 50, "9M", None, None),
        (5, "f", "e", 0, "c", 60, "9Q", None, None),
        (6, "f", "f", 0, "elsewhere", 1, "9M", None, None),
    ]
    refs = spark.createDataFrame([("f", 0, "c", edge + 2), ("f", 1, "none", 7), ("f", 2, "empty", 0)], "bam_file string, ref_index int, ref_name string, ref_length int")
    got = coverage.contig_coverage(spark.createDataFrame(rows, READS), refs).orderBy("ref_index").collect()
    assert [tuple(r) for r in got] == [
        ("f", 0, "c", 3, 14, 14 / (edge + 2), 16 / (edge + 2)),
        ("f", 1, "none", 0, 0, 0.0, 0.0),
        ("f", 2, "empty", 0, 0, None, None),
    ]


def test_coverage_of_overlaps_repeats_and_missing_values(spark):
    rows = [
        (1, "f", "a", 0, "c", None, "4M", None, None),  # without a position it covers the whole contig
        (2, "f", "b", 0, "c", -2, "4M", None, None),
        (3, "f", "c", 0, "d", 5, "3M2D3M", None, None),
        (3, "f", "c", 0, "d", 5, "3M2D3M", None, None),
        (4, "f", "d", 0, "d", 6, "9M", None, None),
        (5, "f", "e", 0, "d", 5, "1M", None, None),
        (6, "f", "f", 0, "d", 4, "99999999999999999999M", None, None),
        (7, "f", "g", 0, "n", coverage.WINDOW - 6, "20M", None, None),
        (8, None, "h", 0, "d", 6, "9M", None, None),
        (9, "f", "i", 0, None, 6, "9M", None, None),
    ]
    contigs = [("f", 0, "c", 9), ("f", 0, "c", 9), ("f", 1, "d", 40), ("f", 2, "n", None), ("f", 3, "d", 12), ("g", 0, None, 5)]
    refs = spark.createDataFrame(contigs, "bam_file string, ref_index int, ref_name string, ref_length int")
    got = coverage.contig_coverage(spark.createDataFrame(rows, READS), refs).orderBy("bam_file", "ref_index").collect()
    assert [tuple(r) for r in got] == [
        ("f", 0, "c", 2, 9, 1.0, 10 / 9),
        ("f", 1, "d", 5, 37, 37 / 40, 59 / 40),
        ("f", 2, "n", 1, 20, None, None),
        ("f", 3, "d", 5, 9, 9 / 12, 29 / 12),
        ("g", 0, None, 0, 0, 0.0, 0.0),
    ]


def test_coverage_shuffles_each_block_twice(spark):
    refs = spark.createDataFrame([("f", 0, "c", 9)], "bam_file string, ref_index int, ref_name string, ref_length int")
    plan = coverage.contig_coverage(spark.createDataFrame([], READS), F.broadcast(refs))._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    by_place = [keys for keys in shuffles if any(not key.startswith(("bam_file", "ref_")) for key in keys.split(", "))]
    assert len(by_place) == 2  # by the position where blocks begin, then by stretch


def test_base_quality_by_cycle(spark):
    rows = [
        (1, "f", "a", 0, None, 0, None, "ACn", "!#%"),  # qualities 0, 2, 4
        (2, "f", "b", 16, None, 0, None, "NG", "+5"),  # read backwards: 20, 10
        (3, "f", "c", 0x81, None, 0, None, "A", "I"),
        (4, "f", "d", 0x100, None, 0, None, "A", "I"),
        (5, "f", "e", 0, None, 0, None, "AA", "I"),
    ]
    got = coverage.base_quality_by_cycle(spark.createDataFrame(rows, READS)).orderBy("mate", "cycle").collect()
    assert [tuple(r) for r in got] == [("f", 1, 1, 2, 0, 10.0), ("f", 1, 2, 2, 1, 6.0), ("f", 1, 3, 1, 1, 4.0), ("f", 2, 1, 1, 0, 40.0)]


def test_mark_duplicates(spark):
    rows = [
        # Two pairs with the same ends, one of them clipped; the second has better qualities.
        (1, "f", "p", 0x41, "c", 10, "5M", "AAAAA", "55555"),
        (2, "f", "p", 0x91, "c", 50, "5M", "AAAAA", "55555"),
        (3, "f", "q", 0x91, "c", 50, "3M2S", "AAAAA", "IIIII"),
        (4, "f", "q", 0x41, "c", 12, "2S3M", "AAAAA", "IIIII"),
        # Single reads: one at an end of a pair, two copies of equal quality, one on the other strand.
        (5, "f", "s", 0, "c", 10, "9M", None, None),
        (6, "f", "t", 0, "c", 30, "5M", None, None),
        (7, "f", "u", 0x1, "c", 31, "1H5M", None, "....."),
        (8, "f", "v", 16, "c", 30, "1M", None, None),
        (9, "g", "w", 0, "c", 10, "5M", None, None),
        (10, "f", "x", 4, None, 0, None, None, None),
    ]
    got = coverage.mark_duplicates(spark.createDataFrame(rows, READS)).orderBy("record_id").collect()
    assert [r.record_id for r in got] == list(range(1, 11))
    assert [r.record_id for r in got if r.duplicate] == [1, 2, 5, 7]


def test_node_outages(spark):
    rows = [
        (1, "03/01 10:00:00  NODESTATE(n1,IDLE,DOWN)"),
        (2, "03/01 10:05:00  NODESTATE(n1,DOWN,DOWN)"),
        (3, " 03/01 10:07:30 NODESTATE(n1,DOWN,IDLE) "),
        (4, "03/01 11:00:00  NODESTATE(n1,BUSY,DOWN)"),
        (5, "03/01 09:00:00  NODESTATE(n2,DOWN,IDLE)"),
        (6, "02/30 09:00:00  NODESTATE(n2,IDLE,DOWN)"),
        (7, "03/01 09:10:00  NODESTATE(n2,,DOWN)"),
    ]
    log = spark.createDataFrame(rows, "line_id long, line string").withColumn("shipped_at", F.to_timestamp(F.lit("2025-03-01 12:00:00")))
    got = logs.node_outages(log).orderBy("line_id").select("line_id", "node", "down_seconds", F.col("started_at").cast("string"), F.col("ended_at").isNull())
    assert [tuple(r) for r in got.collect()] == [(1, "n1", 450, "2025-03-01 10:00:00", False), (4, "n1", None, "2025-03-01 11:00:00", True)]
