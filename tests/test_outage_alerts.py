"""Alerts for nodes that stay down, over logs that arrive in waves."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tallyloom.operators import logs
from tallyloom.streaming import outages
from tallyloom.streaming.counters import StreamPaths, read_table_stream, run_all

LOG = "line_id long, host string, shipped_at timestamp, line string"


def _line(line_id, time, text, shipped=None):
    # Made-up scheduler log line; ``time`` is day and hour in May.
    day, hour = time
    at = dt.datetime(2025, 5, *(shipped or time))
    return (line_id, "h", at, f"05/{day:02} {hour:02}:00:00  {text}")


def _state(line_id, time, node, state, shipped=None):
    return _line(line_id, time, f"NODESTATE({node},UP,{state})", shipped)


def test_alerts_are_raised_once_and_withdrawn_by_late_lines(spark):
    root = tempfile.mkdtemp(prefix="tallyloom-alerts-")
    paths = StreamPaths(f"{root}/state")

    def arrive(wave, *rows):
        if rows:
            spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{root}/in/{wave}")
        run_all(outages.start_outage_alerts(read_table_stream(spark, f"{root}/in/*", "sched_log"), paths))
        return {(r.line_id, r.node, r.alert_at.day, r.alert_at.hour) for r in outages.outage_alerts_table(spark, paths).collect()}

    down = _state(1, (1, 0), "silent", "DOWN")
    assert arrive("w1", down, _state(2, (1, 2), "late", "DOWN"), _state(3, (1, 3), "back", "DOWN")) == set()
    # 24 hours are not more than 24 hours.
    assert arrive("w2", _line(4, (2, 0), "INFO"), _state(5, (2, 0), "back", "Idle")) == set()
    # Nothing comes from the two nodes themselves, but time goes on; a line is delivered again.
    both = {(1, "silent", 2, 0), (2, "late", 2, 2)}
    assert arrive("w3", _line(6, (2, 5), "INFO"), (*down[:2], dt.datetime(2025, 5, 2, 5), down[3])) == both
    assert arrive("w3") == both
    # The node was back in time, which is only told now.
    assert arrive("w4", _state(7, (1, 9), "late", "Idle", shipped=(2, 6))) == {(1, "silent", 2, 0)}
    # An end after the alert leaves it.
    assert arrive("w5", _state(8, (2, 7), "silent", "Idle")) == {(1, "silent", 2, 0)}
    changes = [(r.batch_id, r.line_id, r.raised) for r in outages.alert_changes(spark, paths).collect()]
    assert sorted(changes) == [(2, 1, True), (2, 2, True), (3, 2, False)]


def test_long_outages_match_the_list_of_outages(spark, tables_small):
    log = spark.read.parquet(f"{tables_small}/sched_log.parquet")
    now = log.select(F.max(logs.log_time())).first()[0]
    want = {
        (r.line_id, r.node, r.started_at)
        for r in logs.node_outages(logs.first_deliveries(log)).collect()
        if (r.ended_at or now) - r.started_at > dt.timedelta(days=1)
    }
    got = logs.long_outages(logs.node_state_lines(log)).collect()
    assert want and len(got) == len(want)
    assert {(r.line_id, r.node, r.started_at) for r in got} == want
