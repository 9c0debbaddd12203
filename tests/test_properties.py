"""Property tests: operators against direct computations on generated inputs.

All inputs here are made up by the test generator.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from eventide.operators.folds import v_shapes
from eventide.operators.scan import lag_split, prefix_split, sessions_split
from tests import brute

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2025, 3, 3)


@SETTINGS
@given(st.lists(st.integers(0, 6), min_size=1, max_size=40), st.sampled_from(["past_last", "next_row"]))
def test_v_shapes_match_direct_search(spark, prices, skip):
    rows = [("s", T0 + dt.timedelta(minutes=i), float(p), i) for i, p in enumerate(prices)]
    df = spark.createDataFrame(rows, "symbol string, rowtime timestamp, price double, volume bigint")
    got = sorted((r.start_time, r.bottom_time, r.end_time) for r in
                 v_shapes(df, "symbol", "rowtime", "price", ["volume"], skip=skip).collect())
    want = sorted((rows[a][1], rows[b][1], rows[c][1]) for a, b, c in brute.v_shapes([float(p) for p in prices], skip))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 3000)), min_size=1, max_size=50))
def test_block_split_scans_match_direct(spark, rows):
    # Minutes spread over about two days, cut into one-hour blocks.
    data = [(k, T0 + dt.timedelta(minutes=m), i) for i, (k, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, ts timestamp, id bigint")
    order = ["ts", "id"]
    d = lag_split(df, "k", order, ["id"], prefix="p_")
    d = prefix_split(d, "k", order, {"cnt": F.lit(1)})
    got = {r.id: (r.p_id, r.cnt) for r in d.collect()}
    for k in {r[0] for r in data}:
        seq = sorted([r for r in data if r[0] == k], key=lambda r: (r[1], r[2]))
        for i, r in enumerate(seq):
            assert got[r[2]] == (seq[i - 1][2] if i else None, i + 1)
    s = {r.id: r._session for r in sessions_split(df, "k", "ts", 30 * 60 * 1_000_000, tie=["id"]).collect()}
    for k in {r[0] for r in data}:
        seq = sorted([r for r in data if r[0] == k], key=lambda r: (r[1], r[2]))
        n = 0
        for i, r in enumerate(seq):
            if i == 0 or (r[1] - seq[i - 1][1]) > dt.timedelta(minutes=30):
                n += 1
            assert s[r[2]] == n


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(0, 50)), min_size=1, max_size=60))
def test_chunked_rows_window_matches_rolling_mean(spark, rows):
    from eventide.operators.scan import rows_window_split
    data = [(k, T0 + dt.timedelta(minutes=7 * i), float(p), i) for i, (k, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, ts timestamp, p double, id bigint")
    got = {r.id: r.m for r in rows_window_split(df, "k", ["ts", "id"], 3, {"m": ("avg", "p")}, chunk_rows=5).collect()}
    for k in {r[0] for r in data}:
        seq = [r for r in data if r[0] == k]
        for i, r in enumerate(seq):
            window = [x[2] for x in seq[max(0, i - 3): i + 1]]
            assert abs(got[r[3]] - sum(window) / len(window)) < 1e-9
