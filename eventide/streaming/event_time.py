"""Keyed work that waits for the watermark: temporal joins and matches with a deadline.

Rows are kept in state until the watermark says that nothing earlier is still to
come; a timer then settles them. So the result is that of a batch job over the same
rows, however late they arrived within the allowed delay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import pack_row, unpack_row
from eventide.streaming.keyed import Context, KeyedFunction, keyed_process

_HELD = T.StructType([T.StructField("at", T.LongType()), T.StructField("row", T.StringType())])


def _timer(at_us: int) -> int:
    """The first millisecond at which everything up to this microsecond has passed."""
    return -(-int(at_us) // 1000)


class VersionInForce(KeyedFunction):
    """Facts wait for their time to pass and then get the latest version at or before it."""

    order = ["at"]
    states = {"versions": ("list", _HELD), "waiting": ("list", _HELD)}

    def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
        held = ctx.value("waiting" if row["is_fact"] else "versions")
        held.put([*held.get(), (int(row["at"]), row["row"])])
        if row["is_fact"]:
            ctx.register_timer(_timer(row["at"]))
        return []

    def on_timer(self, key: tuple, ts_ms: int, ctx: Context) -> Iterable[dict]:
        waiting, versions = ctx.value("waiting").get(), sorted(map(tuple, ctx.value("versions").get()))
        passed = [v for v in versions if _timer(v[0]) <= ts_ms]
        found = [{"fact": row, "version": max((v for v in passed if v[0] <= at), default=(0, None))[1]}
                 for at, row in waiting if _timer(at) <= ts_ms]
        ctx.value("waiting").put([w for w in waiting if _timer(w[0]) > ts_ms])
        # Of the versions that have passed, later facts can only need the last one, or what shares its millisecond.
        ctx.value("versions").put([v for v in versions if _timer(v[0]) >= (_timer(passed[-1][0]) if passed else 0)])
        return found


def temporal_join_stream(facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str,
                         delay: str) -> DataFrame:
    """Each fact of a stream with the version of its key in force at its time, both sides arriving up to `delay` late.

    Returns the facts' columns and the struct `version`, null where there was none yet.
    """
    both = [side.withWatermark(time, delay).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.unix_micros(time).alias("at"), F.lit(fact).alias("is_fact"),
        pack_row(F.struct(*side.columns)).alias("row"))
        for side, time, fact in ((facts, fact_time, True), (versions, version_time, False))]
    found = keyed_process(both[0].unionByName(both[1]), "key", VersionInForce, "fact string, version string")
    return found.select(unpack_row("fact", facts.schema).alias("f"), unpack_row("version", versions.schema).alias("version")
                        ).select("f.*", "version")


def steps_within(within_us: int, steps: int) -> type[KeyedFunction]:
    """A function that tells, at the deadline of each first step, when the later steps followed it."""

    class StepsWithin(KeyedFunction):
        order = ["at", "tie"]
        states = {"events": ("list", T.StructType([
            T.StructField("at", T.LongType()), T.StructField("tie", T.LongType()), T.StructField("step", T.IntegerType()),
            T.StructField("row", T.StringType())]))}

        def process(self, key: tuple, row: dict, ctx: Context) -> Iterable[dict]:
            event, held = (int(row["at"]), int(row["tie"]), int(row["step"]), row["row"]), ctx.value("events")
            events = list(map(tuple, held.get()))
            if event not in events:  # a copy of an event changes nothing
                held.put([*events, event])
                if event[2] == 0:
                    ctx.register_timer(_timer(event[0] + within_us))
                # A part's state goes once no first step in it can still be open.
                ctx.register_timer(_timer((key[-1] + 2) * within_us))
            return []

        def on_timer(self, key: tuple, ts_ms: int, ctx: Context) -> Iterable[dict]:
            events, found = sorted(map(tuple, ctx.value("events").get())), []
            for at, tie, step, row in events:
                if step == 0 and _timer(at + within_us) == ts_ms:
                    times, last = [], (at, tie)
                    for wanted in range(1, steps):
                        last = next((e[:2] for e in events if e[2] == wanted and e[:2] > last and e[0] <= at + within_us), None)
                        if last is None:
                            break
                        times.append(last[0])
                    found.append({"row": row, "times": times})
            if ts_ms >= _timer((key[-1] + 2) * within_us):
                ctx.value("events").clear()
            return found
    return StepsWithin


def timed_matches_stream(events: DataFrame, keys: list[str], time: str, step: Column, within_us: int, steps: int,
                         delay: str, tie: Column | None = None) -> DataFrame:
    """Matches of a sequence of steps, complete or timed out, once the watermark passes their deadline.

    `step` numbers the events from 0 (others are null). Each event of step 0 starts a
    match; every further step is the first such event after the one before, no more
    than `within_us` after the start. Events at one time follow each other by `tie`,
    and not at all without it. Returns the columns of the starting event and
    `times`, one for each step reached.

    Keys are cut into parts of time, so that a busy key is spread over tasks: a
    first step lies in one part, later steps are copied to the part before.
    """
    part = F.floor(F.unix_micros(time) / within_us)
    # Asking for the time keeps the filter behind the watermark, which all events move.
    numbered = events.withWatermark(time, delay).withColumn("_step", F.when(F.col(time).isNotNull(), step)).where(
        F.col("_step").isNotNull())
    parted = numbered.select(
        *keys, time, F.unix_micros(time).alias("at"), (F.lit(0) if tie is None else tie).cast("long").alias("tie"),
        F.col("_step").cast("int").alias("step"), pack_row(F.struct(*events.columns)).alias("row"),
        F.explode(F.when(F.col("_step") == 0, F.array(part)).otherwise(F.array(part - 1, part))).alias("part"))
    found = keyed_process(parted, [*keys, "part"], steps_within(within_us, steps), "row string, times array<bigint>")
    return found.select(unpack_row("row", events.schema).alias("r"),
                        F.transform("times", F.timestamp_micros).alias("times")).select("r.*", "times")
