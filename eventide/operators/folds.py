"""Ordered per-key folds for logic that is sequential by nature.

Rows are hash-partitioned by key and sorted within partitions; a Python
processor then walks each key's rows in order, carrying its state across Arrow
batches. A key never has to fit in memory — only the processor's state does —
and the row work stays a small helper per operator. Times are passed to
processors as epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


class Processor:
    """Per-key fold: `process` sees each row (a dict) in order, `finish` runs at the key's end."""

    def process(self, row: dict) -> Iterable[dict]:
        return ()

    def finish(self) -> Iterable[dict]:
        return ()


def keyed_fold(df: DataFrame, keys: list[str], order: list[str], factory: Callable[[tuple], Processor],
               schema: str | T.StructType, partitions: int | None = None) -> DataFrame:
    """Run `factory(key)` processors over each key's rows in `order`."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur, proc = None, None
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                if k != cur:
                    if proc is not None:
                        out.extend(proc.finish())
                    cur, proc = k, factory(k)
                out.extend(proc.process(row))
            if out:
                yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in out], schema=arrow_schema)
        if proc is not None:
            tail = list(proc.finish())
            if tail:
                yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in tail], schema=arrow_schema)

    parted = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return parted.sortWithinPartitions(*keys, *order).mapInArrow(run, out_schema)


class _Cooldown(Processor):
    def __init__(self, gap: int, strict: bool):
        self.gap, self.strict, self.last = gap, strict, None

    def process(self, row):
        t = row["_t"]
        if self.last is None or (t - self.last > self.gap if self.strict else t - self.last >= self.gap):
            self.last = t
            yield row


def cooldown(df: DataFrame, key: str, ts: str, tie: list[str], gap_us: int, strict: bool = True) -> DataFrame:
    """Pass a row when no row has passed yet for its key, or when more than (strict)
    or at least `gap` has passed since the last row that passed. Rows that do not
    pass never reset the gap, so this is a fold, not a lag comparison.

    A row whose distance to the previous row already exceeds the gap always
    passes, so the fold restarts there: each key's rows are cut into such
    independent segments (block-split scans), and segments are folded in
    parallel — a hot key is one task per segment, not one task overall.
    """
    from eventide.operators.scan import segments_split
    cols = df.columns

    def is_new(prev, cur):
        g = F.unix_micros(cur[ts]) - F.unix_micros(prev[ts])
        return (g > gap_us) if strict else (g >= gap_us)

    d = segments_split(df, key, [ts, *tie], [ts], is_new).drop("_blk")
    d = d.withColumn("_t", F.unix_micros(F.col(ts)))
    schema = T.StructType(list(d.schema.fields))
    out = keyed_fold(d, [key, "_seg"], ["_t", *tie], lambda k: _Cooldown(gap_us, strict), schema)
    return out.select(*cols)


class _OrderStateMachine(Processor):
    """Idempotent order entity: place, pay, cancel; repeated request ids are ignored."""

    TRANSITIONS = {("none", "place"): "PLACED", ("PLACED", "pay"): "PAID",
                   ("PLACED", "cancel"): "CANCELLED", ("PAID", "cancel"): "CANCELLED"}

    def __init__(self):
        self.state, self.seen = "none", set()

    def process(self, row):
        rid = row["request_id"]
        if rid in self.seen:
            return
        self.seen.add(rid)
        nxt = self.TRANSITIONS.get((self.state, row["command"]))
        if nxt is None:
            event = "REJECTED"
        else:
            event, self.state = nxt, nxt
        yield {"order_id": row["order_id"], "request_id": rid, "command": row["command"], "event": event,
               "state_after": self.state}


def run_commands(df: DataFrame) -> DataFrame:
    """Commands (order_id, request_id, command, issued_at) through the order state machine."""
    d = df.select("order_id", "request_id", "command", F.unix_micros("issued_at").alias("_t"))
    return keyed_fold(d, ["order_id"], ["_t", "request_id"], lambda k: _OrderStateMachine(),
                      "order_id bigint, request_id string, command string, event string, state_after string")


class _Pairing(Processor):
    """One waiting slot per key; a row of the other kind within the timeout pairs with it."""

    def __init__(self, timeout: int):
        self.timeout, self.slot = timeout, None

    def _out(self, row, outcome, other=None):
        place = row if row["command"] == "place" else other
        pay = row if row["command"] == "pay" else other
        return {"order_id": row["order_id"], "place_request": place["request_id"] if place else None,
                "pay_request": pay["request_id"] if pay else None, "outcome": outcome}

    def process(self, row):
        s = self.slot
        if s is not None and s["command"] != row["command"]:
            if row["_t"] - s["_t"] <= self.timeout:
                self.slot = None
                yield self._out(row, "matched", s)
                return
            yield self._out(s, "timed_out")
        self.slot = row

    def finish(self):
        if self.slot is not None:
            yield self._out(self.slot, "timed_out")


def pair_with_timeout(df: DataFrame, timeout_us: int) -> DataFrame:
    """One-to-one pairing of place and pay rows per order_id; unmatched rows time out."""
    d = df.select("order_id", "request_id", "command", F.unix_micros("issued_at").alias("_t"))
    return keyed_fold(d, ["order_id"], ["_t", "request_id"], lambda k: _Pairing(timeout_us),
                      "order_id bigint, place_request string, pay_request string, outcome string")


class _RetractingJoin(Processor):
    """Left join of places with pays as a changelog, state expiring after a TTL."""

    def __init__(self, ttl: int):
        self.ttl, self.places, self.pays, self.seq = ttl, [], [], 0

    def _emit(self, oid, op, place, pay):
        self.seq += 1
        return {"order_id": oid, "seq": self.seq, "op": op, "place_request": place, "pay_request": pay}

    def process(self, row):
        t, oid = row["_t"], row["order_id"]
        self.places = [p for p in self.places if t - p["_t"] <= self.ttl]
        self.pays = [p for p in self.pays if t - p["_t"] <= self.ttl]
        if row["command"] == "place":
            if self.pays:
                for p in self.pays:
                    yield self._emit(oid, "+I", row["request_id"], p["request_id"])
                padded = False
            else:
                yield self._emit(oid, "+I", row["request_id"], None)
                padded = True
            self.places.append({"request_id": row["request_id"], "_t": t, "padded": padded})
        else:
            for p in self.places:
                if p["padded"]:
                    yield self._emit(oid, "-D", p["request_id"], None)
                    p["padded"] = False
                yield self._emit(oid, "+I", p["request_id"], row["request_id"])
            self.pays.append({"request_id": row["request_id"], "_t": t})


def retracting_left_join(df: DataFrame, ttl_us: int) -> DataFrame:
    """Changelog of places left-joined with pays per order_id (a null-padded row is retracted)."""
    d = df.select("order_id", "request_id", "command", F.unix_micros("issued_at").alias("_t"))
    return keyed_fold(d, ["order_id"], ["_t", "request_id"], lambda k: _RetractingJoin(ttl_us),
                      "order_id bigint, seq int, op string, place_request string, pay_request string")


class _VShape(Processor):
    """START DOWN+ UP+ on adjacent rows with greedy quantifiers.

    skip="past_last" resumes after a match's last row; skip="next_row" resumes
    at the row after the match's start, so every row of a falling run that is
    followed by a rise starts its own (overlapping) match. State is one open
    attempt plus the pending starts of the current falling run.
    """

    def __init__(self, key: str, skip: str):
        self.key, self.skip = key, skip
        self.prev = None          # previous row
        self.prev_free = False    # may the previous row start a match?
        self.state = "idle"       # idle | down | up
        self.starts: list = []    # candidate start rows of the open attempt
        self.bottom = None
        self.downs = 0
        self.up_rows: list = []

    def _matches(self):
        starts = self.starts if self.skip == "next_row" else self.starts[:1]
        last_up = self.up_rows[-1]
        # The i-th start of a falling run sees i fewer DOWN rows than the first.
        return [{self.key: s["_k"], "start_time": s["_t"], "start_price": s["price"],
                 "bottom_time": self.bottom["_t"], "bottom_price": self.bottom["price"],
                 "end_time": last_up["_t"], "end_price": last_up["price"], "downs": self.downs - i,
                 "ups": len(self.up_rows)} for i, s in enumerate(starts)]

    def process(self, row):
        p = self.prev
        out = []
        if self.state == "up":
            if row["price"] > p["price"]:
                self.up_rows.append(row)
            else:
                out = self._matches()
                self.state = "idle"
                # Past-last resumes after the match; next-row lets its last UP row start again.
                self.prev_free = self.skip == "next_row"
                return self._idle(row, out)
        elif self.state == "down":
            if row["price"] < p["price"]:
                self.downs += 1
                self.bottom = row
                if self.skip == "next_row":
                    self.starts.append(p)
            elif row["price"] > p["price"]:
                self.state = "up"
                self.up_rows = [row]
            else:
                self.state = "idle"
                self.prev_free = True
                return self._idle(row, out)
        else:
            return self._idle(row, out)
        self.prev = row
        return out

    def _idle(self, row, out):
        p = self.prev
        if p is not None and self.prev_free and row["price"] < p["price"]:
            self.state, self.starts, self.bottom, self.downs = "down", [p], row, 1
        self.prev, self.prev_free = row, True
        return out

    def finish(self):
        if self.state == "up":
            return self._matches()
        return ()


def v_shapes(df: DataFrame, key: str, ts: str, price: str, tie: list[str], skip: str = "past_last") -> DataFrame:
    """V-shaped moves per key: a start row, one or more falling rows, then one or more rising rows.

    No match can hold two adjacent rows of equal price, so each key's rows are
    cut into independent segments at such pairs (block-split scans) and the
    segments are matched in parallel.
    """
    from eventide.operators.scan import segments_split
    order = [ts, price, *tie]
    d = segments_split(df, key, order, [price], lambda prev, cur: cur[price] == prev[price]).drop("_blk")
    d = d.select(F.col(key).alias("_k"), "_seg", F.unix_micros(ts).alias("_t"), F.col(price).alias("price"), *tie)
    schema = (f"{key} string, start_time bigint, start_price double, bottom_time bigint, bottom_price double, "
              "end_time bigint, end_price double, downs int, ups int")
    out = keyed_fold(d, ["_k", "_seg"], ["_t", "price", *tie], lambda k: _VShape(key, skip), schema)
    return out.select(key, *[F.timestamp_micros(c).alias(c) if c.endswith("_time") else F.col(c)
                             for c in ["start_time", "start_price", "bottom_time", "bottom_price", "end_time",
                                       "end_price", "downs", "ups"]])
