"""Aggregates over a time range before each row, against sums over all rows of each frame."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

from eventide.operators.scan import range_window_split


def test_frames_are_not_summed_one_by_one(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(3), datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(600)),
             rng.choice([None, *range(-5, 9)])) for _ in range(900)]
    fns = ("sum", "count", "max", "min")
    got = range_window_split(spark.createDataFrame(rows, "user long, at timestamp, x long"), "user", "at", 60_000_000,
                             {fn: (fn, "x") for fn in fns})
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]*),", plan)) == {"unboundedpreceding$()"}
    want = []
    for user, at, x in rows:
        frame = [v for u, t, v in rows if u == user and at - timedelta(seconds=60) < t <= at and v is not None]
        want.append((user, at, x, sum(frame) if frame else None, len(frame), max(frame, default=None), min(frame, default=None)))
    assert sorted(map(tuple, got.select("user", "at", "x", *fns).collect()), key=str) == sorted(want, key=str)
