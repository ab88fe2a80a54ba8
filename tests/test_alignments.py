"""Alignments: prefixes, flag metrics, one record per rule, SQL checks, estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tallyloom.operators import alignments as al
from tallyloom.plans import alignments as plan

COLUMNS = (
    "record_id long, bam_file string, read_name string, flag int, ref_name string, pos int, "
    "mapq int, cigar string, mate_ref_name string, mate_pos int, tlen int, seq string, "
    "qual string, rg string"
)


def record(rid, name, flag, **change):
    """A made-up record with the fixture defaults, overridden by ``change``."""
    unmapped = bool(flag & 4)
    paired = bool(flag & 1)
    row = dict(
        record_id=rid, bam_file="f.bam", read_name=name, flag=flag, ref_name="chr1", pos=100,
        mapq=0, cigar=None if unmapped else "4M", mate_ref_name="chr1" if paired else None,
        mate_pos=200 if paired else 0, tlen=0, seq="ACGT", qual="IIII", rg=None,
    )
    row.update(change)
    return row


def frame(spark, rows):
    order = [c.split()[0] for c in COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in order) for r in rows], COLUMNS)


def headers(spark, length=1000, groups=()):
    refs = spark.createDataFrame([("f.bam", 0, "chr1", length)], "bam_file string, ref_index int, ref_name string, ref_length int")
    rgs = spark.createDataFrame(
        [("f.bam", g, "S", None, None) for g in groups],
        "bam_file string, rg_id string, sample string, library string, platform string",
    )
    return refs, rgs


FLAG_CASES = [
    ("R1.1", 99, "R1", {"properlypaired", "read1"}),
    ("R1.1", 147, "R1", {"properlypaired", "read2"}),
    ("R1.2.x", 1123, "R1", {"properlypaired", "read1", "duplicates"}),
    ("R1.", 0, "R1", set()),
    ("R1", 1024, "R1", {"duplicates"}),
    ("R2.1", 1, "R2", {"read1", "invalid"}),
    ("R2.2", 193, "R2", {"read2"}),
    ("R2.3", 66, "R2", {"invalid"}),
    ("...", 4, "unnamed", set()),
    (".x", 256, "", set()),
]


def test_prefixes_and_labels(spark):
    rows = [record(i, n, f) for i, (n, f, _, _) in enumerate(FLAG_CASES)]
    reads = al.classify_reads(al.with_read_prefix(frame(spark, rows)))
    got = {r.record_id: r for r in reads.collect()}
    assert [got[i].prefix for i in range(len(FLAG_CASES))] == [p for _, _, p, _ in FLAG_CASES]
    assert al.with_read_prefix(frame(spark, [record(0, "QTX900417", 0)])).first().prefix == "QTX900417"


def test_flag_report(spark):
    rows = [record(i, n, f) for i, (n, f, _, _) in enumerate(FLAG_CASES)]
    refs, rgs = headers(spark)
    validated = al.validated_reads(frame(spark, rows), refs, rgs)
    summary = {(r.prefix, r.metric): r.n for r in al.flag_summary(validated).collect()}
    expected: dict[tuple[str, str], int] = {}
    for _, _, prefix, metrics in FLAG_CASES:
        for m in metrics | {"total"}:
            expected[(prefix, m)] = expected.get((prefix, m), 0) + 1
    # The unplaced "..." and ".x" records are mapped here, so only R2's invalid rows fire.
    assert summary == expected
    labels = [r.label for r in al.flag_report(al.flag_summary(validated)).collect()]
    assert labels[0] == "-total" and "R1-invalid" not in labels and labels == sorted(labels)


RULE_CASES = [
    (66, {}, "unpaired_has_mate_data"),
    (1, {}, "pair_order_missing"),
    # No mate contig: mate position 0 is also outside 1..length, so both rules fire.
    (99, {"mate_ref_name": None, "mate_pos": 0}, "mate_reference_missing"),
    (260, {}, "unmapped_not_primary"),
    (4, {"mapq": 60}, "mapq"),
    (0, {"cigar": None}, "mapped_incomplete"),
    (0, {"pos": 2000}, "position"),
    (99, {"mate_pos": 2000}, "mate_position"),
    (99, {"tlen": 536870913}, "template_length"),
    (0, {"qual": "II"}, "quality_length"),
    (0, {"seq": None, "qual": None}, "empty_read"),
    (0, {"rg": "nope"}, "unknown_read_group"),
]


@pytest.mark.parametrize("flag, change, rule", RULE_CASES)
def test_each_rule_fires_alone(spark, flag, change, rule):
    refs, rgs = headers(spark, groups=["known"])
    reads = frame(spark, [record(1, "R.1", flag, **change)])
    row = al.validated_reads(reads, refs, rgs).first()
    assert row.errors == (rule if isinstance(rule, list) else [rule]) and row.invalid


def test_valid_record_has_no_errors(spark):
    refs, rgs = headers(spark, groups=["known"])
    row = al.validated_reads(frame(spark, [record(1, "R.1", 99, rg="known")]), refs, rgs).first()
    assert row.errors == [] and row.invalid is False


@pytest.mark.parametrize("name", ["tables_small", "tables_odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (plan.read_classification, plan.READ_CLASSIFICATION_SQL),
        (plan.alignment_validation, plan.ALIGNMENT_VALIDATION_SQL),
        (plan.flag_summary, plan.FLAG_SUMMARY_SQL),
        (plan.flag_summary_by_file, plan.FLAG_SUMMARY_BY_FILE_SQL),
        (plan.flag_report, plan.FLAG_REPORT_SQL),
        (plan.invalid_reads_by_rule, plan.INVALID_READS_BY_RULE_SQL),
        (plan.duplicate_rate_by_run, plan.DUPLICATE_RATE_BY_RUN_SQL),
        (plan.orphan_mates, plan.ORPHAN_MATES_SQL),
        (plan.flag_bit_counts, plan.FLAG_BIT_COUNTS_SQL),
        (plan.read_group_summary, plan.READ_GROUP_SUMMARY_SQL),
        (plan.unknown_reference_reads, plan.UNKNOWN_REFERENCE_READS_SQL),
    ],
)
def test_queries_match_sql(spark, request, name, query, sql):
    tables_dir = request.getfixturevalue(name)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def test_read1_plus_read2_is_paired(spark, tables_small):
    summary = plan.flag_summary(spark, tables_small)
    wide = summary.groupBy("prefix").pivot("metric").agg(F.first("n")).na.fill(0)
    reads = spark.read.parquet(f"{tables_small}/alignments.parquet")
    paired = al.with_read_prefix(reads).where(F.col("flag").bitwiseAND(1) != 0).groupBy("prefix").count()
    joined = wide.join(paired, "prefix", "left").na.fill(0)
    for r in joined.collect():
        assert r.read1 + r.read2 == r["count"]


def test_distinct_names_within_bound(spark, tables_small):
    est = {r.prefix: r for r in plan.approx_distinct_reads_per_run(spark, tables_small).collect()}
    exact = (
        al.with_read_prefix(spark.read.parquet(f"{tables_small}/alignments.parquet"))
        .groupBy("prefix")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("read_name").alias("d"))
        .collect()
    )
    for r in exact:
        assert est[r.prefix].n_records == r.n
        assert abs(est[r.prefix].n_names_est - r.d) <= 0.03 * r.d
