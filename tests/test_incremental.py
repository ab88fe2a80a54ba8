"""Sketches, streams with restarts, batch-merged stored tables and plan shape."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import sketches
from tallyloom.operators import tokens as tok
from tallyloom.plans import licenses as plan_licenses
from tallyloom.plans import tokens as plan_tokens
from tallyloom.plans.upserts import CodeSnapshotStore, FileFlagStore, LicenseUsageStore
from tallyloom.sinks.batches import add_batch, read_batches
from tallyloom.streaming import counters as sc
from tallyloom.streaming.updates import UpdateSink, current_rows

CODE = "file_id long, repo string, path string, lang string, committed_at timestamp, size_bytes long, content string"


def test_heavy_hitters_bounds(spark, tables_small):
    files = spark.read.parquet(f"{tables_small}/code_files.parquet")
    occ = tok.tokenize(files, "content")
    exact = Counter({r.token: r.n for r in tok.token_counts(files, "content").collect()})
    total = sum(exact.values())
    got = {r.token: r.n_est for r in sketches.heavy_hitters(occ, "token", k=100, error=0.0005).collect()}
    assert len(got) == min(100, len(exact))
    c100 = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    for token, est in got.items():
        assert token in exact and abs(est - exact[token]) <= 0.001 * total
    for token, c in exact.items():
        if c >= c100 + 0.002 * total:
            assert token in got


def test_heavy_hitters_summaries_stay_bounded(spark):
    # Many distinct items in few tasks: every task summary keeps at most capacity items.
    rows = [(f"t{i % 5000}",) for i in range(60000)] + [("hot",)] * 30000
    df = spark.createDataFrame(rows, "token string").repartition(4)
    got = {r.token: r.n_est for r in sketches.heavy_hitters(df, "token", k=5, error=0.01).collect()}
    assert "hot" in got and abs(got["hot"] - 30000) <= 0.01 * 90000


def test_approx_distinct_tokens_bound(spark, tables_small):
    est = plan_tokens.approx_distinct_tokens(spark, tables_small).first().n_distinct_est
    exact = plan_tokens.token_counts(spark, tables_small).count()
    assert abs(est - exact) <= 0.02 * exact


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_token_stream_survives_restart(spark):
    import datetime as dt

    root = tempfile.mkdtemp(prefix="tallyloom-stream-")
    t = dt.datetime(2025, 1, 1)
    wave1 = [(1, "r", "a.c", "c", t, 5, "int x"), (2, "r", "b.c", "c", t, None, None)]
    wave2 = [(3, "r", "c.c", "c", t, 9, "int int y"), (4, "r", "d.c", None, t, 0, "")]
    paths = sc.StreamPaths(f"{root}/state")
    _write(spark, wave1, CODE, f"{root}/in/w1")
    sc.run_all(sc.start_token_counts(sc.read_table_stream(spark, f"{root}/in/*", "code_files", 1), paths))
    _write(spark, wave2, CODE, f"{root}/in/w2")
    sc.run_all(sc.start_token_counts(sc.read_table_stream(spark, f"{root}/in/*", "code_files", 1), paths))
    # A restart with no new input changes nothing.
    sc.run_all(sc.start_token_counts(sc.read_table_stream(spark, f"{root}/in/*", "code_files", 1), paths))
    got = {r.token: r.n for r in sc.token_counts_table(spark, paths).collect()}
    assert got == {"int": 3, "x": 1, "y": 1}


def test_totals_replace_older_updates(spark):
    path = tempfile.mkdtemp(prefix="tallyloom-updates-")
    sink = UpdateSink(path, ["k"], total_every=2)

    def send(batch_id, *rows):
        sink(spark.createDataFrame(rows, "k string, n long"), batch_id)
        return {tuple(r) for r in current_rows(spark, path, ["k"]).collect()}

    assert send(0, ("a", 1), ("b", 1)) == {("a", 1), ("b", 1)}
    assert send(1, ("a", 2)) == {("a", 2), ("b", 1)}
    assert send(1, ("a", 2)) == {("a", 2), ("b", 1)}  # replayed after a failure
    assert send(2, ("a", 3), (None, 5)) == {("a", 3), ("b", 1), (None, 5)}
    assert send(3, ("c", 1)) == {("a", 3), ("b", 1), (None, 5), ("c", 1)}
    assert send(4, ("c", 2)) == {("a", 3), ("b", 1), (None, 5), ("c", 2)}
    # After batch 4, totals of batch 3 stand for everything before it: older folders aren't read.
    spark.createDataFrame([("old", 1)], "k string, n long").write.mode("append").parquet(f"{path}/updates/batch_id=0")
    assert current_rows(spark, path, ["k"]).where("k = 'old'").isEmpty()


LOG = "line_id long, host string, shipped_at timestamp, line string"


def _poll(day, pkg, avail, total):
    # Made-up scheduler poll line in the shipped format.
    return f"{day} 10:00:00  INFO:     License {pkg}  {avail} of  {total} available  (Idle: 1%  Active: 99%)"


def test_license_store_merges_and_is_idempotent(spark):
    import datetime as dt

    t = dt.datetime(2025, 5, 11)
    b1 = spark.createDataFrame([(1, "h", t, _poll("05/11", "p", 1, 4)), (2, "h", t, _poll("05/11", "p", "x", 4))], LOG)
    b2 = spark.createDataFrame([(3, "h", t, _poll("05/11", "p", 3, 6)), (4, "h", t, _poll("05/12", "q", 0, 2))], LOG)
    root = tempfile.mkdtemp(prefix="tallyloom-upsert-")
    store = LicenseUsageStore(spark, root)
    assert store.merge(b1, 1)
    assert store.merge(b2, 2)
    assert not store.merge(b2, 2)
    resumed = LicenseUsageStore(spark, root)
    got = {(r.day, r.package): (r.n_samples, r.avg_available, r.avg_total) for r in resumed.usage().collect()}
    assert got == {("05-11", "p"): (2, 2.0, 5.0), ("05-12", "q"): (1, 0.0, 2.0)}
    assert [(r.batch_id, r.reason) for r in resumed.quarantine().collect()] == [(1, "available")]


def test_snapshot_store_keeps_tombstones(spark):
    import datetime as dt

    def d(day):
        return dt.datetime(2025, 1, day)
    root = tempfile.mkdtemp(prefix="tallyloom-snap-")
    store = CodeSnapshotStore(spark, root)
    store.merge(spark.createDataFrame([(1, "r", "a", "c", d(1), 1, "x"), (2, "r", "a", None, d(3), None, None)], CODE), 1)
    # An older version of the deleted path arrives late; the deletion still wins.
    store.merge(spark.createDataFrame([(3, "r", "a", "c", d(2), 1, "y"), (4, "r", "b", "c", d(2), 0, "")], CODE), 2)
    store.merge(spark.createDataFrame([(3, "r", "a", "c", d(2), 1, "y")], CODE), 2)
    assert [(r.path, r.file_id) for r in store.snapshot().collect()] == [("b", 4)]


def test_files_that_arrive_again_replace_their_counters(spark):
    reads = "record_id long, bam_file string, read_name string, flag int, ref_name string, pos int, mapq int, cigar string, mate_ref_name string, mate_pos int, tlen int, seq string, qual string, rg string"
    refs = spark.createDataFrame([("a.bam", 0, "c1", 100), ("b.bam", 0, "c1", 100)], "bam_file string, ref_index int, ref_name string, ref_length int")
    groups = spark.createDataFrame([], "bam_file string, rg_id string, sample string, library string, platform string")

    def read(i, name, file):
        return (i, file, name, 0, "c1", 5, 60, "4M", None, 0, 0, "ACGT", "IIII", None)

    store = FileFlagStore(spark, tempfile.mkdtemp(prefix="tallyloom-flags-"))
    first = spark.createDataFrame([read(1, "r.1", "a.bam"), read(2, "r.2", "a.bam"), read(3, "q.1", "b.bam")], reads)
    assert store.counters().isEmpty()
    store.merge(first, refs, groups, 1)
    assert {tuple(r) for r in store.counters().collect()} == {("a.bam", "r", "total", 2), ("b.bam", "q", "total", 1)}
    # The first file arrives again without records, only with its header.
    store.merge(first.limit(0), refs.where("bam_file = 'a.bam'"), groups, 2)
    assert {tuple(r) for r in store.counters().collect()} == {("b.bam", "q", "total", 1)}


def test_a_batch_that_fails_halfway_leaves_nothing(spark):
    root = tempfile.mkdtemp(prefix="tallyloom-batches-")
    good = spark.createDataFrame([(1,)], "n int")
    bad = good.select(F.raise_error(F.lit("stop")).cast("int").alias("n"))
    with pytest.raises(Exception, match="stop"):
        add_batch(spark, root, 7, {"good": good, "bad": bad})
    assert read_batches(spark, root, "good", "n int").isEmpty()
    assert add_batch(spark, root, 7, {"good": good})
    assert [tuple(r) for r in read_batches(spark, root, "good", "n int").collect()] == [(1, 7)]


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange")


def test_counters_shuffle_once_and_stay_in_the_jvm(spark, tables_tiny):
    for df in (
        plan_tokens.token_counts(spark, tables_tiny),
        plan_licenses.license_daily_usage(spark, tables_tiny),
    ):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert _exchanges(df) <= 2  # the aggregation shuffle, plus the round-robin spread of a one-split scan
