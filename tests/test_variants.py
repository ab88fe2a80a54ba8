"""Variants of reads without duplicate flags, against counts by hand, and the job that writes them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyloom.operators import coverage, pileup
from tallyloom.plans import jobs
from tallyloom.sources.tables import PANEL_READS, PANEL_REFS

COLUMNS = PANEL_READS.fieldNames()


def made_reads() -> tuple[list[dict], str]:
    """Single reads of an invented contig: errors, deletions, copies and odd records."""
    r = random.Random(3)
    contig = "".join(r.choices("ACGT", k=80)) + "nN" + "acgt" * 5
    donor = contig[:30].upper() + "T" + contig[31:60].upper() + "A" + contig[61:].upper()
    rows = []
    for i in range(400):
        at = r.randrange(60)
        cigar, bases = r.choice([("20M", donor[at : at + 20]), ("5M2D15M", donor[at : at + 5] + donor[at + 7 : at + 22]), ("3S17M", "GGG" + donor[at : at + 17])])
        seq = "".join(r.choice("ACGTN") if r.random() < 0.1 else b for b in bases)
        qual = "".join(chr(33 + r.choice([10, 19, 20, 35])) for _ in range(len(seq)))
        row = dict.fromkeys(COLUMNS) | {"record_id": i, "bam_file": r.choice("fg"), "read_name": f"r{i}", "flag": r.choice([0, 0, 16, 4, 0x100, 0x200, 0x800])}
        rows.append(row | {"ref_name": "c", "pos": at + 1, "cigar": cigar, "seq": r.choice([seq, seq.lower()]), "qual": r.choice([qual, qual, qual, qual[1:], None])})
    return rows, contig


def test_variants_match_base_by_base_counts(spark):
    rows, contig = made_reads()
    reads = spark.createDataFrame([tuple(row[c] for c in COLUMNS) for row in rows], PANEL_READS)
    copies = {x.record_id for x in coverage.mark_duplicates(reads).where("duplicate").collect()}
    counts: dict[tuple, Counter] = {}
    for row in rows:
        if row["flag"] & 0xB04 or row["record_id"] in copies or len(row["qual"] or "") != len(row["seq"]):
            continue
        pos, at = row["pos"], 0
        ops = [(int(n), op) for n, op in re.findall(r"(\d+)(\D)", row["cigar"])]
        if sum(n for n, op in ops if op != "D") != len(row["seq"]):
            continue
        for n, op in ops:
            for _ in range(n):
                if op == "M" and pos <= len(contig) and ord(row["qual"][at]) - 33 >= 20 and row["seq"][at].upper() in "ACGT":
                    counts.setdefault((row["bam_file"], pos), Counter())[row["seq"][at].upper()] += 1
                pos, at = pos + (op in "MD"), at + (op in "MS")
    expected = set()
    for (file, pos), seen in counts.items():
        ref, depth = contig[pos - 1].upper(), seen.total()
        expected |= {(file, "c", pos, ref, b, depth, n, n / depth) for b, n in seen.items() if b != ref and ref in "ACGT" and n >= 3 and n / depth >= 0.2}
    refs = spark.createDataFrame([("c", contig), ("unread", "ACGT")], PANEL_REFS)
    found = [tuple(x) for x in pileup.variants(reads, refs).collect()]
    assert set(found) == expected and len(found) == len(expected) > 0
    assert copies


def test_the_job_writes_a_new_table_or_nothing(spark, tmp_path, monkeypatch):
    rows, contig = made_reads()
    spark.createDataFrame([tuple(row[c] for c in COLUMNS) for row in rows], PANEL_READS).write.parquet(f"{tmp_path}/reads")
    spark.createDataFrame([("c", contig)], PANEL_REFS).write.parquet(f"{tmp_path}/refs")
    places = [f"{tmp_path}/{name}" for name in ("reads", "refs", "out")]
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "variants", lambda reads, refs: reads.selectExpr("raise_error('made to fail')"))
        with pytest.raises(Exception, match="made to fail"):
            jobs.run_panel_variant_job(spark, *places)
    assert sorted(p.name for p in tmp_path.iterdir()) == ["reads", "refs"]
    jobs.run_panel_variant_job(spark, *places)
    assert spark.read.parquet(places[2]).count() > 0
    with pytest.raises(FileExistsError):
        jobs.run_panel_variant_job(spark, *places)
