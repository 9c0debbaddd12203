"""General keyed processing: caller-supplied logic over value, list and map state
and per-key event-time timers, run as transformWithStateInPandas.

A KeyedFunction sees each key's rows in event-time order within a micro-batch
and can emit rows from `process` and from `on_timer`. Timers are unique per key
and time; state survives restarts through the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


class _Value:
    """Value state of one key; None if there is none."""

    def __init__(self, held=None):
        self.v = None if held is None else tuple(held)

    def exists(self):
        return self.v is not None

    def get(self):
        return self.v

    def update(self, v):
        self.v = tuple(v)

    def clear(self):
        self.v = None

    def packed(self):
        return self.v


class _List:
    def __init__(self, held=None):
        self.v = [tuple(x) for x in held or ()]

    def exists(self):
        return bool(self.v)

    def get(self):
        return list(self.v)

    def put(self, items):
        self.v = [tuple(x) for x in items]

    def clear(self):
        self.v = []

    def packed(self):
        return self.v or None


class _Map:
    def __init__(self, held=None):
        self.d = {tuple(k): tuple(v) for k, v in held or ()}

    def containsKey(self, k):
        return tuple(k) in self.d

    def getValue(self, k):
        return self.d.get(tuple(k))

    def updateValue(self, k, v):
        self.d[tuple(k)] = tuple(v)

    def iterator(self):
        return iter(list(self.d.items()))

    def clear(self):
        self.d = {}

    def packed(self):
        return list(self.d.items()) or None


_KINDS = {"value": _Value, "list": _List, "map": _Map}


class Context:
    """State and timers of one key, handed to a KeyedFunction.

    Everything is read from the store once and written back once per batch.
    """

    def __init__(self, states: dict, held: tuple | None, watermark_ms: int):
        *values, timers = held or [None] * (len(states) + 1)
        self.states = {name: _KINDS[spec[0]](v) for (name, spec), v in zip(states.items(), values)}
        self._timers, self.watermark_ms = set(timers or ()), watermark_ms

    def value(self, name):
        return self.states[name]

    def register_timer(self, ts_ms: int) -> None:
        self._timers.add(int(ts_ms))

    def delete_timer(self, ts_ms: int) -> None:
        self._timers.discard(int(ts_ms))

    def timers(self) -> list[int]:
        return sorted(self._timers)

    def packed(self) -> tuple | None:
        """All that is kept of the key, or None if nothing is."""
        row = (*(s.packed() for s in self.states.values()), self.timers() or None)
        return None if all(x is None for x in row) else row


class KeyedFunction:
    """Subclass: declare `states` as {name: ("value" | "list" | "map", schema[, value schema])}."""

    states: dict = {}
    ttl_ms: int | None = None
    order: list[str] = []

    def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
        return ()

    def on_timer(self, key: tuple, ts_ms: int, ctx: Context) -> Iterable[dict]:
        return ()


def _bucket_type(keys: T.StructType, states: dict) -> T.StructType:
    """The type of a bucket's state: the time of its timer, and of each key its states and timers."""
    def of(kind, schema, value=None):
        if kind == "map":
            schema = T.StructType([T.StructField("key", schema), T.StructField("value", value)])
        return schema if kind == "value" else T.ArrayType(schema)
    held = T.StructType([*(T.StructField(name, of(*spec)) for name, spec in states.items()),
                         T.StructField("timers", T.ArrayType(T.LongType()))])
    entry = T.StructType([T.StructField("key", keys), T.StructField("held", held)])
    return T.StructType([T.StructField("wake", T.LongType()), T.StructField("keys", T.ArrayType(entry))])


class _Adapter(StatefulProcessor):
    """Runs a KeyedFunction for all keys of a bucket in one call.

    A bucket's state is read and written as a whole. It has one timer, at the
    earliest time that any of its keys waits for.
    """

    CHUNK = 10_000

    def __init__(self, fn_cls, output_names, keys):
        self.fn_cls, self.names, self.keys = fn_cls, output_names, keys

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.fn, self.handle = self.fn_cls(), handle
        self.bucket = handle.getValueState("bucket", _bucket_type(self.keys, self.fn.states), self.fn.ttl_ms)

    def _load(self) -> tuple[int | None, dict[tuple, tuple]]:
        wake, entries = self.bucket.get() or (None, ())
        return wake, {tuple(key): held for key, held in entries}

    def _store(self, wake: int | None, held: dict[tuple, tuple], changed: dict[tuple, Context]) -> None:
        """Write the bucket back, and move its timer from `wake` to the earliest one of its keys."""
        for key, ctx in changed.items():
            held[key] = ctx.packed()
        held = {key: _plain(row) for key, row in held.items() if row is not None}
        first = min((min(row[-1]) for row in held.values() if row[-1]), default=None)
        if wake != first:
            if wake is not None:
                self.handle.deleteTimer(wake)
            if first is not None:
                self.handle.registerTimer(first)
        if held:
            self.bucket.update((first, list(held.items())))
        else:
            self.bucket.clear()

    def _frames(self, rows: list[dict]) -> Iterator[pd.DataFrame]:
        for i in range(0, len(rows), self.CHUNK):
            yield pd.DataFrame(rows[i:i + self.CHUNK], columns=self.names)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        batch = pd.concat(list(rows), ignore_index=True)
        if self.fn.order:
            batch = batch.sort_values(self.fn.order, kind="mergesort")
        (wake, held), contexts, out = self._load(), {}, []
        for i in range(0, len(batch), self.CHUNK):
            part = batch.iloc[i:i + self.CHUNK]
            for own, row in zip(key_tuples(part, self.keys), part.to_dict("records")):
                ctx = contexts.get(own)
                if ctx is None:
                    ctx = contexts[own] = Context(self.fn.states, held.get(own), watermark)
                out.extend(self.fn.process(own, row, ctx))
            if len(out) >= self.CHUNK:
                yield from self._frames(out)
                out = []
        self._store(wake, held, contexts)
        yield from self._frames(out)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark, (wake, held), out = timerValues.getCurrentWatermarkInMs(), self._load(), []
        passed = max(watermark, expiredTimerInfo.getExpiryTimeInMs())
        fired = {own: Context(self.fn.states, row, watermark) for own, row in held.items()
                 if row[-1] and min(row[-1]) <= passed}
        for own, ctx in fired.items():
            for ts in [t for t in ctx.timers() if t <= passed]:
                if ts in ctx.timers():
                    ctx.delete_timer(ts)
                    out.extend(self.fn.on_timer(own, ts, ctx))
        self._store(wake, held, fired)
        yield from self._frames(out)

    def close(self) -> None:
        pass


def _plain(x):
    """Rows as tuples, at any depth: the store takes no others."""
    return tuple(map(_plain, x)) if isinstance(x, tuple) else [_plain(y) for y in x] if isinstance(x, list) else x


def key_tuples(rows: pd.DataFrame, keys: T.StructType) -> Iterator[tuple]:
    """The keys of these rows; whole numbers stay whole beside nulls."""
    def values(field):
        column = rows[field.name].astype(object)
        whole = isinstance(field.dataType, T.IntegralType)
        return [None if null else int(x) if whole else x for x, null in zip(column, column.isna())]
    return zip(*(values(f) for f in keys.fields))


def bucket_of(keys: list[str], buckets: int = 512) -> Column:
    """The bucket that holds a key's state.

    A call for each key costs far more than the work on its few rows, so
    stateful functions are called once for each bucket of keys.
    """
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def keyed_process(df: DataFrame, key: str | list[str], fn_cls: type[KeyedFunction], output: str | T.StructType,
                  time_mode: str = "EventTime") -> DataFrame:
    """Run `fn_cls` per key over a (streaming) DataFrame; emits rows of `output`."""
    from eventide.streaming.state import ensure_rocksdb
    ensure_rocksdb(df.sparkSession)
    out_type = output if isinstance(output, T.StructType) else T._parse_datatype_string(output)
    keys = [key] if isinstance(key, str) else key
    key_type = T.StructType([T.StructField(k, df.schema[k].dataType) for k in keys])
    return df.withColumn("_bucket", bucket_of(keys)).groupBy("_bucket").transformWithStateInPandas(
        statefulProcessor=_Adapter(fn_cls, out_type.names, key_type), outputStructType=out_type, outputMode="Append",
        timeMode=time_mode)


class OrderEntity(KeyedFunction):
    """The idempotent order state machine as a streaming keyed function: the state
    and the processed request ids live in keyed state (value and map state)."""

    order = ["issued_ms", "request_id"]
    TRANSITIONS = {("none", "place"): "PLACED", ("PLACED", "pay"): "PAID",
                   ("PLACED", "cancel"): "CANCELLED", ("PAID", "cancel"): "CANCELLED"}

    @property
    def states(self):
        return {"state": ("value", T.StructType([T.StructField("s", T.StringType())])),
                "seen": ("map", T.StructType([T.StructField("rid", T.StringType())]),
                         T.StructType([T.StructField("x", T.BooleanType())]))}

    def process(self, key, row, ctx):
        seen = ctx.value("seen")
        rid = row["request_id"]
        if seen.containsKey((rid,)):
            return []
        seen.updateValue((rid,), (True,))
        st = ctx.value("state")
        cur = st.get()[0] if st.exists() else "none"
        nxt = self.TRANSITIONS.get((cur, row["command"]))
        if nxt is not None:
            st.update((nxt,))
        after = nxt or cur
        return [{"order_id": key[0], "request_id": rid, "command": row["command"],
                 "event": nxt or "REJECTED", "state_after": after}]
