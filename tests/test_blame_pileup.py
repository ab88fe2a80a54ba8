"""Line blame and base pileup against plain Python versions, and text files combined from several places."""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from tallyloom.operators import blame, coverage, pileup
from tallyloom.plans import jobs

READS = "bam_file string, flag int, ref_name string, pos int, cigar string, seq string"


def plain_kept(old: list, new: list) -> list[int]:
    """The rule step by step over the whole table of common lengths."""
    n, m = len(old), len(new)
    best = [[0] * (m + 1) for _ in range(n + 1)]
    for i in reversed(range(n)):
        for j in reversed(range(m)):
            best[i][j] = best[i + 1][j + 1] + 1 if old[i] == new[j] else max(best[i + 1][j], best[i][j + 1])
    found, i, j = [-1] * m, 0, 0
    while i < n and j < m:
        if old[i] == new[j]:
            found[j] = i
            i, j = i + 1, j + 1
        elif best[i + 1][j] == best[i][j]:
            i += 1
        else:
            j += 1
    return found


@pytest.mark.parametrize("rows", [3, 512])
def test_kept_lines_match_the_whole_table(monkeypatch, rows):
    monkeypatch.setattr(blame, "ROWS", rows)
    r = random.Random(rows)
    for _ in range(1500):
        old, new = ([r.randrange(r.choice([2, 4, 9])) for _ in range(r.randint(0, 12))] for _ in range(2))
        assert blame.kept_lines(np.array(old, np.int64), np.array(new, np.int64)).tolist() == plain_kept(old, new)


def test_blame_follows_lines_through_all_versions(spark):
    r = random.Random(1)
    start = dt.datetime(2025, 1, 1)
    rows, expected = [], {}
    for path in ["a", "b", "c", "d"]:
        lines, origin = [], []
        for version in range({"a": 1, "b": 2, "c": 9, "d": 14}[path]):
            file_id = len(rows) + 1
            committed = start + dt.timedelta(days=version // 2)  # ties go by id
            if path == "d" and version == 5:
                rows.append((file_id, "r", path, None, committed))
                lines, origin = [], []
                continue
            new = [x for x in lines if r.random() > 0.2]
            for _ in range(r.randint(0, 4)):
                new.insert(r.randint(0, len(new)), r.choice("uvwxyz"))
            kept = plain_kept(lines, new)
            origin = [(file_id, committed) if k < 0 else origin[k] for k in kept]
            lines = new
            rows.append((file_id, "r", path, "".join(f"{x}\n" for x in new), committed))
        expected |= {(file_id, i + 1): o for i, o in enumerate(origin)}
    rows += [(99, "r", "gone", "x", start), (100, "r", "gone", None, start), (101, "r", "empty", "", start)]
    schema = "file_id long, repo string, path string, content string, committed_at timestamp, lang string, size_bytes long"
    found = blame.line_blame(spark.createDataFrame([(*row, None, None) for row in rows], schema)).collect()
    assert {(x.file_id, x.line_no): (x.introduced_by, x.introduced_at) for x in found} == expected
    assert len(found) == len(expected) > 10


def test_pileup_matches_base_by_base_counts(spark):
    r = random.Random(2)
    cigars = ["10M", "3S4M2D3M", "2M3I5M", "4=1X5=", "5M100N5M", "2H10M", "10M2P", "9M", "10Q", None, "10M99999999999999999999D", "4M0D6M"]
    rows = [(r.choice("fg"), r.choice([0, 16, 0, 4, 0x400]), r.choice(["c", "c", "d", "x", None]), r.randint(-3, 30), r.choice(cigars), "".join(r.choices("ACGTacgtNR", k=10))) for _ in range(600)]
    rows.append(("f", 0, "c", 1, "10M", None))
    ends = {"c": 35, "d": 8}
    counts: dict[tuple, list] = {}
    for file, flag, contig, pos, cigar, seq in rows:
        ops = re.findall(r"(\d+)([MIDNSHP=X])", cigar or "")
        if flag & 0x704 or contig not in ends or not ops or "".join(map("".join, ops)) != cigar or sum(int(n) for n, op in ops if op in "MIS=X") != len(seq or ""):
            continue
        at = 0
        for n, op in ops:
            for _ in range(min(int(n), 200)):
                if op in "M=XD" and 1 <= pos <= ends[contig]:
                    counts.setdefault((file, contig, pos), []).append("-" if op == "D" else seq[at].upper())
                pos, at = pos + (op in "M=XDN"), at + (op in "M=XIS")
    expected = []
    for key, bases in counts.items():
        n = [bases.count(b) for b in "ACGT"]
        consensus = "ACGT"[n.index(max(n))] if any(n) else None
        expected.append((*key, *n, len(bases) - sum(n) - bases.count("-"), bases.count("-"), consensus, sum(n) - max(n)))
    refs = spark.createDataFrame([("c", "a" * 35), ("d", "C" * 8)], "ref_name string, bases string")
    found = pileup.base_pileup(spark.createDataFrame(rows, READS), refs).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_lengths_beyond_any_contig_stop_nothing(spark):
    reads = spark.createDataFrame([("f", 0, "c", 3, "9" * 20 + "M", None), ("f", 0, "c", 1, "1M", None)], READS)
    refs = spark.createDataFrame([("f", 0, "c", 10)], "bam_file string, ref_index int, ref_name string, ref_length int")
    assert tuple(coverage.contig_coverage(reads, refs).first())[3:] == (2, 9, 0.9, 0.9)


def test_text_files_from_several_places_are_merged(spark, tmp_path):
    for name, text in {"one/a": "b\na\r\n\nb", "one/b": "b\n", "two/c": "﻿a\nb\n"}.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    jobs.run_file_combine_job(spark, [f"{tmp_path}/one", f"{tmp_path}/two"], f"{tmp_path}/out", input_format="text")
    parts = sorted((tmp_path / "out").glob("part-*"))
    assert b"".join(p.read_bytes() for p in parts) == b"\t5\na\t0\na\t2\nb\t0\nb\t0\nb\t5\nb\t6\n"
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        jobs.run_file_combine_job(spark, f"{tmp_path}/one", f"{tmp_path}/out", input_format="text")


@pytest.mark.parametrize("broken", ["report", "quarantine"])
def test_a_failed_license_job_leaves_nothing(spark, tmp_path, monkeypatch, broken):
    def fails(*args, **kwargs):
        raise RuntimeError("made to fail")

    (tmp_path / "log").write_text("03/14 07:41:09  INFO:     License solvr_mp    3 of   64 available  (Idle: 4.69%  Active: 95.31%)\n")
    with monkeypatch.context() as patched:
        patched.setattr(*((jobs, "write_delimited") if broken == "report" else (jobs.lic, "malformed_license_lines")), fails)
        with pytest.raises(RuntimeError):
            jobs.run_license_usage_job(spark, f"{tmp_path}/log", f"{tmp_path}/out", input_format="text")
    assert [p.name for p in tmp_path.iterdir()] == ["log"]
    jobs.run_license_usage_job(spark, f"{tmp_path}/log", f"{tmp_path}/out", input_format="text")
    assert (tmp_path / "out_quarantine" / "_SUCCESS").exists()
