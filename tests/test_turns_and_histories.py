"""Price turning points, status histories and phone numbers against plain loops and written-out cases."""

from __future__ import annotations

import datetime as dt
import re

from eventide.plans import cdc, markets, texts
from tests.compare import diff, spark_rows
from tests.brute import load


def _swings(prices):
    """(start, turn, end) positions of START ((DOWN+ UP+) | (UP+ DOWN+)), resuming at the turn."""
    found, at = [], 0
    sign = lambda i: (prices[i] > prices[i - 1]) - (prices[i] < prices[i - 1]) if i < len(prices) else 0
    while at < len(prices):
        first, turn = sign(at + 1), at
        while first and sign(turn + 1) == first:
            turn += 1
        end = turn
        while first and sign(end + 1) == -first:
            end += 1
        if end > turn:
            found.append((at, turn, end))
            at = turn
        else:
            at += 1
    return found


def test_swings_match_a_search_from_each_start(spark, root):
    t = load(root, "ticks").drop_duplicates().dropna(subset=["price"]).sort_values(["symbol", "rowtime", "price", "volume"])
    wanted = []
    for symbol, g in t.groupby("symbol"):
        times, prices = [x.isoformat() for x in g.rowtime.dt.tz_localize(None)], g.price.tolist()
        for a, b, c in _swings(prices):
            wanted.append((symbol, "valley" if prices[b] < prices[a] else "peak", times[a], round(prices[a], 6), times[b],
                           round(prices[b], 6), times[c], round(prices[c], 6)))
    problem = diff(spark_rows(markets.price_swings(spark, root)), wanted)
    assert problem is None, problem


def test_status_history_matches_replaying_the_log(spark, root):
    log = {}
    for r in cdc.changes(spark, root).select("id", "position", "op", "after.status", "source.ts_ms").collect():
        log.setdefault(r.id, []).append((r.position, r.op, r.status, r.ts_ms))
    wanted = []
    for key, rows in log.items():
        versions, is_open = [], False
        for _, op, status, ms in sorted(rows, key=lambda r: r[0]):
            at = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).isoformat()
            if is_open and (op == "d" or versions[-1][0] != status):
                versions[-1][2], is_open = at, False
            if op != "d" and not is_open:
                versions.append([status, at, None])
                is_open = True
        wanted += [(key, i + 1, *v, v[2] is None) for i, v in enumerate(versions)]
    problem = diff(spark_rows(cdc.order_status_history(spark, root)), wanted)
    assert problem is None, problem


def test_first_phone_number(spark):
    # Numbers made up for the test.
    rows = ["call +49 (030) 123-4567 now", "12", "1234", "a 555.123.4567 b 1", "", None, "\u0661\u0662\u0663\u0664\u0665"]
    found = texts.first_phone(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id")
    pattern = re.compile(r"\+?\d{1,3}[-.\s]?\(?\d{1,4}\)?[-.\s]?\d{1,4}[-.\s]?\d{1,9}")
    assert [r.phone for r in found.collect()] == [m[0] if t and (m := pattern.search(t)) else "" for t in rows]
