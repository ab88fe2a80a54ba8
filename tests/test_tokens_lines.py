"""Tokens, lines and the two text jobs: edge cases, SQL checks, written bytes."""

from __future__ import annotations

import gzip
import io
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from tallyloom.operators import lines as ln
from tallyloom.operators import snapshots
from tallyloom.operators import tokens as tok
from tallyloom.plans import jobs
from tallyloom.plans import lines as plan_lines
from tallyloom.plans import tokens as plan_tokens
from tallyloom.sources.splits import byte_ranges
from tallyloom.sources.text import lines_in_range, read_lines_with_offsets


def _tokens_of(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    return [r.token for r in tok.tokenize(df, "t").collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("    int x;", ["int", "x"]),
        ("\tint x;", ["int", "x"]),
        ("foo_bar2baz", ["foo", "bar", "baz"]),
        ("Int int int", ["Int", "int", "int"]),
        ("café cafés", ["café", "cafe", "s"]),
        ("中文,x", ["中文", "x"]),
        ("a\U0001D400b", ["a", "b"]),
        ("﻿int", ["int"]),
        ("12 ;", []),
        ("", []),
        (None, []),
    ],
)
def test_token_edge_cases(spark, text, expected):
    assert _tokens_of(spark, text) == expected


def test_token_counts_sum_to_occurrences(spark, tables_small):
    files = spark.read.parquet(f"{tables_small}/code_files.parquet")
    counts = tok.token_counts(files, "content")
    total = counts.agg(F.sum("n")).first()[0]
    assert total == tok.tokenize(files, "content").count()


@pytest.mark.parametrize("name", ["tables_small", "tables_odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (plan_tokens.token_counts, plan_tokens.TOKEN_COUNTS_SQL),
        (plan_tokens.token_counts_by_lang, plan_tokens.TOKEN_COUNTS_BY_LANG_SQL),
        (plan_tokens.top_tokens_per_lang, plan_tokens.TOP_TOKENS_PER_LANG_SQL),
        (plan_tokens.token_postings, plan_tokens.TOKEN_POSTINGS_SQL),
        (plan_tokens.file_token_stats, plan_tokens.FILE_TOKEN_STATS_SQL),
        (plan_tokens.code_files_latest, plan_tokens.CODE_FILES_LATEST_SQL),
        (plan_tokens.token_count_latest_snapshot, plan_tokens.TOKEN_COUNT_LATEST_SNAPSHOT_SQL),
        (plan_lines.source_lines, plan_lines.SOURCE_LINES_SQL),
        (plan_lines.repeated_lines, plan_lines.REPEATED_LINES_SQL),
        (plan_lines.token_occurrences, plan_lines.TOKEN_OCCURRENCES_SQL),
    ],
)
def test_queries_match_sql(spark, request, name, query, sql):
    tables_dir = request.getfixturevalue(name)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)


def test_lines_of_content(spark):
    rows = [
        (1, "pear\nfig\n\n\xe9\nfig"),
        (2, "fig\r\nZed\rkiwi\n"),
        (3, "﻿ab\ncd\n"),
        (4, ""),
        (5, None),
    ]
    df = spark.createDataFrame(rows, "file_id long, content string")
    got = [tuple(r) for r in ln.split_lines(df, "content", keep=["file_id"]).orderBy("file_id", "line_no").collect()]
    assert got == [
        (1, 1, "pear", 0), (1, 2, "fig", 5), (1, 3, "", 9), (1, 4, "é", 10), (1, 5, "fig", 13),
        (2, 1, "fig", 0), (2, 2, "Zed", 5), (2, 3, "kiwi", 9),
        (3, 1, "ab", 0), (3, 2, "cd", 6),
    ]


def test_lines_of_files_with_offsets(spark):
    folder = tempfile.mkdtemp(prefix="tallyloom-lines-")
    files = {
        "a.txt": b"pear\nfig\n\n\xc3\xa9\nfig",
        "b.txt": b"fig\r\nZed\rkiwi\n",
        "bom.txt": b"\xef\xbb\xbfab\ncd\n",
        "e.txt": b"",
        "_h": b"hidden\n",
        ".h": b"hidden\n",
    }
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    with open(os.path.join(folder, "g.gz"), "wb") as fh:
        fh.write(gzip.compress(b"one\ntwo\n"))
    got = sorted(tuple(r) for r in read_lines_with_offsets(spark, folder).collect())
    assert got == sorted(
        [("pear", 0), ("fig", 5), ("", 9), ("é", 10), ("fig", 13), ("fig", 0), ("Zed", 5),
         ("kiwi", 9), ("ab", 0), ("cd", 6), ("one", 0), ("two", 4)]
    )


@pytest.mark.parametrize("block", [1, 5, 1000])
def test_every_range_size_gives_the_same_lines(block):
    data = "ab\r\n\r\n\r\rc\né中\n\n\rlong line without an end for a while\r\nx\r".encode()
    pieces = [(m.start(), m.group()) for m in re.finditer(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+", data)]
    for size in (1, 2, 3, 7, 20, 100):
        got = []
        for start in range(0, len(data), size):
            for at, lines in lines_in_range(io.BytesIO(data), start, start + size, block):
                for line in lines:
                    if at < start + size:
                        got.append((at, line))
                    at += len(line)
        assert got == pieces, size


def test_small_ranges_read_and_scan_little_more_than_themselves():
    data = b"some line\n" * 60_000 + b"x" * 400_000
    taken, began = 0, time.process_time()

    class Counted(io.BytesIO):
        def read(self, size=-1):
            nonlocal taken
            taken += len(found := super().read(size))
            return found

    lines = sum(len(found) for start in range(0, len(data), 50_000) for _, found in lines_in_range(Counted(data), start, start + 50_000))
    assert lines >= 60_001 and taken < 3 * len(data)
    assert time.process_time() - began < 5  # a line without an end is not scanned from each of its bytes


def test_small_ranges_share_tasks(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"line\n" * 2_000)
    ranges = byte_ranges(spark, str(tmp_path), 10)
    assert ranges.count() == 1_000
    assert ranges.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert byte_ranges(spark, str(tmp_path), 5_000).rdd.getNumPartitions() == 2


def test_language_mix_and_churn(spark):
    rows = [
        (1, "r", "a.py", "py", "2025-01-05 00:00:00", "x\ny\ny\n"),
        (2, "r", "a.py", "py", "2025-02-01 00:00:00", "y\nz\r\nx"),
        (3, "r", "b", None, "2025-02-02 00:00:00", "q"),
        (4, "s", "c", "c", "2025-01-01 00:00:00", "1\n2"),
        (5, "s", "c", "c", "2025-01-31 23:59:59", None),
    ]
    files = spark.createDataFrame(rows, "file_id long, repo string, path string, lang string, at string, content string")
    files = files.withColumn("committed_at", F.to_timestamp("at")).withColumn("size_bytes", F.lit(0).cast("long"))
    churn = snapshots.code_churn(files).withColumn("month", F.col("month").cast("string"))
    assert sorted(map(tuple, churn.collect())) == [("r", "2025-01-01", 1, 3, 0), ("r", "2025-02-01", 2, 2, 1), ("s", "2025-01-01", 2, 2, 2)]
    mix = ln.language_mix(snapshots.latest_snapshot_content(files)).collect()
    assert {tuple(r) for r in mix} == {("r", "py", 3, 0.75), ("r", None, 1, 0.25)}


def test_churn_with_repeated_ids_and_missing_values(spark):
    rows = [
        (1, "r", "a", "2025-01-01", "x\ny"),
        (1, "r", "a", "2025-01-01", "x\ny"),  # the same row again
        (2, "r", "a", "2025-02-01", "y"),
        (3, None, None, None, "\ufeffp\n\n"),
        (4, None, None, None, "p"),
        (5, "r", "b", "2025-01-01", ""),
        (None, "s", "c", "2025-01-01", "q"),
        (6, "s", "c", "2025-01-02", "q"),
    ]
    files = spark.createDataFrame(rows, "file_id long, repo string, path string, at string, content string").withColumn("committed_at", F.to_timestamp("at"))
    churn = snapshots.code_churn(files).withColumn("month", F.col("month").cast("string"))
    assert set(map(tuple, churn.collect())) == {("r", "2025-01-01", 3, 8, 0), ("r", "2025-02-01", 1, 0, 3), ("s", "2025-01-01", 2, 1, 0), (None, None, 2, 2, 1)}


def test_churn_shuffles_texts_whole(spark, tables_tiny):
    plan = plan_lines.code_churn(spark, tables_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan
    # Each text moves by its own id and to the next version; grouping the two moves nothing.
    assert plan.count("REPARTITION_BY_COL") == 3


def _read_parts(folder):
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    return b"".join(open(os.path.join(folder, p), "rb").read() for p in parts)


def test_file_combine_writes_sorted_bytes(spark):
    folder = tempfile.mkdtemp(prefix="tallyloom-combine-")
    for name, data in {"a.txt": b"pear\nfig\n\n\xc3\xa9\nfig", "b.txt": b"fig\r\nZed\rkiwi\n"}.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(data)
    out = os.path.join(tempfile.mkdtemp(prefix="tallyloom-out-"), "combined")
    jobs.run_file_combine_job(spark, folder, out, input_format="text")
    assert _read_parts(out) == "\t9\nZed\t5\nfig\t0\nfig\t5\nfig\t13\nkiwi\t9\npear\t0\né\t10\n".encode()
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    single = os.path.join(os.path.dirname(out), "single")
    jobs.run_file_combine_job(spark, folder, single, single_file=True, input_format="text")
    assert len([p for p in os.listdir(single) if p.startswith("part-")]) == 1
    assert _read_parts(single) == _read_parts(out)
    with pytest.raises(Exception):
        jobs.run_file_combine_job(spark, folder, out, input_format="text")


def test_token_job_writes_sorted_bytes(spark, tables_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="tallyloom-out-"), "tokens")
    jobs.run_token_count_job(spark, f"{tables_tiny}/code_files.parquet", out)
    con = duck(tables_tiny)
    rows = con.execute(plan_tokens.TOKEN_COUNTS_SQL + " ORDER BY encode(token)").fetchall()
    assert _read_parts(out) == "".join(f"{t}\t{n}\n" for t, n in rows).encode()


def test_file_combine_job_rows_match_sql(spark, tables_small):
    df = jobs.file_combine_job(spark, tables_small)
    assert_same_rows(df, duck(tables_small), plan_lines.FILE_COMBINE_SQL)
    keys = [(r.line.encode(), r.byte_offset) for r in df.collect()]
    assert keys == sorted(keys)


def test_file_combine_by_repo_folders(spark, tables_tiny):
    out = os.path.join(tempfile.mkdtemp(prefix="tallyloom-out-"), "by-repo")
    jobs.run_file_combine_by_repo(spark, f"{tables_tiny}/code_files.parquet", out)
    folders = [d for d in os.listdir(out) if d.startswith("repo=")]
    repos = {r.repo for r in plan_lines.file_combine_by_repo(spark, tables_tiny).select("repo").distinct().collect()}
    assert len(folders) == len(repos)
    for d in folders:
        lines = _read_parts(os.path.join(out, d)).decode().split("\n")[:-1]
        keys = [(l.rsplit("\t", 1)[0].encode(), int(l.rsplit("\t", 1)[1])) for l in lines]
        assert keys == sorted(keys)
