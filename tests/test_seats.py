"""Seat-hours and shifts of demand against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import pairwise

import numpy as np
import pytest

from tallyloom.operators import seats

UTC = dt.timezone.utc


def test_seat_hours_match_a_walk_over_all_polls(spark):
    r = random.Random(1)
    start = dt.datetime(2024, 12, 30, tzinfo=UTC)
    polls = [(i, start + dt.timedelta(seconds=r.choice([60, 3600, 86400]) * r.randrange(200)), r.choice("pq"), r.randint(0, 9), r.choice([9, 2**31 - 1])) for i in range(90)]
    polls += [(100, start, "once", 1, 5), (101, None, "p", 0, 9), (102, start, "tie", 0, 9), (103, start, "tie", 5, 9), (104, start + dt.timedelta(days=2), "tie", 0, 9)]
    expected: dict[tuple, list] = {}
    for package in {p[2] for p in polls}:
        series = sorted((p[1], p[0], p[4] - p[3]) for p in polls if p[2] == package and p[1])
        for (at, _, in_use), (until, _, _) in pairwise(series):
            while at < until:
                end = min(until, dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time(), UTC))
                day = expected.setdefault((at.date(), package), [0, 0])
                day[0] += (end - at).seconds or 86400
                day[1] += in_use * ((end - at).seconds or 86400)
                at = end
    found = seats.seat_hours(spark.createDataFrame(polls, "line_id long, log_time timestamp, package string, available int, total int")).collect()
    assert {tuple(x)[:2]: (x.covered_seconds, x.seat_hours) for x in found} == {k: (s, pytest.approx(u / 3600)) for k, (s, u) in expected.items()}
    assert len(found) == len(expected) > 50


def plain_starts(values: list[float]) -> list[int]:
    """All ways to cut the series, compared one by one."""
    n = len(values)
    penalty = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0

    def cuts(start: int):
        yield [start]
        for later in range(start + 7, n - 6):
            for rest in cuts(later):
                yield [start, *rest]

    def cost(starts: list[int]) -> float:
        return sum(float(np.sum((np.array(values[a:b]) - np.mean(values[a:b])) ** 2)) + penalty for a, b in pairwise([*starts, n]))

    costs = [(cost(c), c) for c in cuts(0)]
    least = min(costs)[0]
    return min((len(c), c) for x, c in costs if x < least + 1e-9)[1]


def test_periods_match_all_ways_to_cut():
    r = random.Random(2)
    several = 0
    for n in [1, 2, 7, 13, 14, 14, 15, 20, 21, 24, 28, 30, 30, 30]:
        for _ in range(8):
            steps = [r.choice([0, 0, 5, 20]) for _ in range(5)]
            values = [float(steps[i // 7] + r.choice([0, 0, 1, 2])) for i in range(n)]
            found = seats.period_starts(np.array(values))
            assert found == plain_starts(values), values
            several += len(found) > 1
    assert several > 20
    assert seats.period_starts(np.full(40, 3.0)) == [0]


def test_shifts_skip_unknown_counts_and_average_each_date(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [("p", start + dt.timedelta(days=i, hours=h), 10 - h % 2, 20 if i < 10 else 50) for i in range(20) for h in (1, 2)]
    rows += [("p", start + dt.timedelta(days=30), None, 9), ("q", start, 1, 3), ("r", start, 1, None)]
    found = seats.usage_shifts(spark.createDataFrame(rows, "package string, polled_at timestamp, available int, total int"))
    day = start.date()
    assert sorted(map(tuple, found.collect())) == [
        ("p", day, day + dt.timedelta(days=9), 10, 10.5),
        ("p", day + dt.timedelta(days=10), day + dt.timedelta(days=19), 10, 40.5),
        ("q", day, day, 1, 2.0),
    ]
