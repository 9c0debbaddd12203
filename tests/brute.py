"""Brute-force implementations of sequential jobs, written straight from
their definitions with plain Python loops over the whole input."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd

US = dt.timedelta(microseconds=1)


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def actions(root: str) -> pd.DataFrame:
    a = load(root, "user_actions").drop_duplicates("action_id")
    a = a[a["event_time"].notna()].copy()
    a["action"] = a["action"].str.strip(" ").str.lower()
    return a


def cooldown(rows, gap, strict):
    out, last = [], None
    for r in rows:
        t = r["event_time"]
        if last is None or ((t - last) > gap if strict else (t - last) >= gap):
            last = t
            out.append(r)
    return out


def login_failure_cooldown(root):
    a = actions(root)
    a = a[a["action"] == "login_fail"].sort_values(["user_id", "event_time", "action_id"])
    out = []
    for _, g in a.groupby("user_id", sort=False):
        for r in cooldown(g.to_dict("records"), dt.timedelta(minutes=10), True):
            out.append((r["action_id"], r["user_id"], r["event_time"]))
    return out


def periodic_purchase_report(root):
    a = actions(root)
    a = a[a["action"] == "purchase"].sort_values(["user_id", "event_time", "action_id"])
    out = []
    for u, g in a.groupby("user_id", sort=False):
        start, n, spend = None, 0, 0
        for r in g.to_dict("records"):
            t = r["event_time"]
            if start is None or t >= start + dt.timedelta(hours=1):
                if start is not None:
                    out.append((u, start, start + dt.timedelta(hours=1), n, spend))
                start, n, spend = t, 0, 0
            n += 1
            spend += r["amount"] if pd.notna(r["amount"]) else 0
        if start is not None:
            out.append((u, start, start + dt.timedelta(hours=1), n, spend))
    return out


def spend_velocity_alerts(root):
    p = load(root, "card_payments").drop_duplicates("txn_id").sort_values(["user_id", "event_time", "txn_id"])
    out = []
    for u, g in p.groupby("user_id", sort=False):
        rows = g.to_dict("records")
        last_alert = None
        for i, r in enumerate(rows):
            t = r["event_time"]
            total = sum(q["amount"] for q in rows[: i + 1] if q["event_time"] >= t - dt.timedelta(minutes=5))
            if total > 1000 and not (last_alert is not None and last_alert > t - dt.timedelta(seconds=60)):
                last_alert = t
                out.append((u, r["txn_id"], t, total))
    return out


def commands(root):
    c = load(root, "order_commands")
    c["command"] = c["command"].str.strip(" ").str.lower()
    return c


def event_sourced_orders(root):
    c = commands(root).sort_values(["order_id", "issued_at", "request_id"])
    out = []
    for oid, g in c.groupby("order_id", sort=False):
        state, seen = "none", set()
        for r in g.to_dict("records"):
            if r["request_id"] in seen:
                continue
            seen.add(r["request_id"])
            cmd, ev = r["command"], "REJECTED"
            if cmd == "place" and state == "none":
                ev = state = "PLACED"
            elif cmd == "pay" and state == "PLACED":
                ev = state = "PAID"
            elif cmd == "cancel" and state in ("PLACED", "PAID"):
                ev = state = "CANCELLED"
            out.append((oid, r["request_id"], cmd, ev, state))
    return out


def _place_pay(root):
    c = commands(root).drop_duplicates()
    c = c[c["command"].isin(["place", "pay"])]
    return c.sort_values(["order_id", "issued_at", "request_id"])


def place_pay_pairing(root):
    out = []
    two = dt.timedelta(hours=2)
    for oid, g in _place_pay(root).groupby("order_id", sort=False):
        slot = None

        def emit(row, outcome, other=None):
            place = row if row["command"] == "place" else other
            pay = row if row["command"] == "pay" else other
            out.append((oid, place["request_id"] if place is not None else None,
                        pay["request_id"] if pay is not None else None, outcome))

        for r in g.to_dict("records"):
            if slot is not None and slot["command"] != r["command"]:
                if r["issued_at"] - slot["issued_at"] <= two:
                    emit(r, "matched", slot)
                    slot = None
                    continue
                emit(slot, "timed_out")
            slot = r
        if slot is not None:
            emit(slot, "timed_out")
    return out


def place_pay_retracting_join(root):
    out = []
    day = dt.timedelta(hours=24)
    for oid, g in _place_pay(root).groupby("order_id", sort=False):
        places, pays, seq = [], [], 0
        for r in g.to_dict("records"):
            t = r["issued_at"]
            places = [p for p in places if t - p["t"] <= day]
            pays = [p for p in pays if t - p["t"] <= day]
            if r["command"] == "place":
                padded = not pays
                for p in pays:
                    seq += 1
                    out.append((oid, seq, "+I", r["request_id"], p["id"]))
                if padded:
                    seq += 1
                    out.append((oid, seq, "+I", r["request_id"], None))
                places.append({"id": r["request_id"], "t": t, "padded": padded})
            else:
                for p in places:
                    if p["padded"]:
                        seq += 1
                        out.append((oid, seq, "-D", p["id"], None))
                        p["padded"] = False
                    seq += 1
                    out.append((oid, seq, "+I", p["id"], r["request_id"]))
                pays.append({"id": r["request_id"], "t": t})
    return out


def v_shapes(prices: list[float], skip: str) -> list[tuple[int, int, int]]:
    """(start, bottom, end) index triples of START DOWN+ UP+ matches by direct search."""
    n, out, i = len(prices), [], 0
    while i < n:
        j = i + 1
        while j < n and prices[j] < prices[j - 1]:
            j += 1
        downs = j - i - 1
        k = j
        while downs > 0 and k < n and prices[k] > prices[k - 1]:
            k += 1
        ups = k - j
        if downs >= 1 and ups >= 1:
            out.append((i, j - 1, k - 1))
            i = k if skip == "past_last" else i + 1
        else:
            i += 1
    return out


def price_v_shapes(root, skip):
    t = load(root, "ticks").drop_duplicates()
    t = t[t["price"].notna()].sort_values(["symbol", "rowtime", "price", "volume"])
    out = []
    for s, g in t.groupby("symbol", sort=False):
        rows = g.to_dict("records")
        for a, b, c in v_shapes([r["price"] for r in rows], skip):
            out.append((s, rows[a]["rowtime"], rows[a]["price"], rows[b]["rowtime"], rows[b]["price"],
                        rows[c]["rowtime"], rows[c]["price"], b - a, c - b))
    return out


def allowed_lateness_refires(root):
    o = load(root, "shop_orders").drop_duplicates("order_id").sort_values(["arrival_time", "order_id"])
    delay = dt.timedelta(seconds=20) + dt.timedelta(milliseconds=1)
    lateness = dt.timedelta(minutes=30)
    ms = dt.timedelta(milliseconds=1)
    counts, fired, out = defaultdict(int), {}, []
    wm = None
    mx = None
    for r in o.to_dict("records"):
        t = r["event_time"]
        ws = t.floor("h")
        we = ws + dt.timedelta(hours=1)
        before = wm
        if before is None or before < we + lateness - ms:
            counts[ws] += 1
            if ws in fired:
                fired[ws] += 1
                out.append((ws, fired[ws], counts[ws]))
        mx = t if mx is None else max(mx, t)
        wm = mx - delay
        # Windows whose end the new watermark reaches fire now (if they hold orders).
        for w in sorted(counts):
            if w not in fired and wm >= w + dt.timedelta(hours=1) - ms and counts[w] > 0:
                fired[w] = 0
                out.append((w, 0, counts[w]))
    for w in sorted(counts):
        if w not in fired:
            out.append((w, 0, counts[w]))
    return out
