"""Event-time windows: tumbling, hopping, cumulating, session, early firing, count windows.

Every window is a half-open interval [window_start, window_end). Tumbling and
hopping windows use Spark's window(); cumulating and early-firing windows are
computed step-wise (one partial aggregate per step, then a running sum over the
few steps of each window), so each row is aggregated once rather than once per
window it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tumble(df: DataFrame, ts: str, size: str, offset: str | None = None) -> DataFrame:
    """Add window_start and window_end of the tumbling window holding ts."""
    w = F.window(ts, size, startTime=offset) if offset else F.window(ts, size)
    return df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}).drop("_w")


def hop(df: DataFrame, ts: str, size: str, slide: str, offset: str | None = None) -> DataFrame:
    """One row per (row, hopping window containing it): size/slide windows per row."""
    w = F.window(ts, size, slide, offset) if offset else F.window(ts, size, slide)
    return df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}).drop("_w")


def session(df: DataFrame, keys: list[str], ts: str, gap: str, aggs: list[Column]) -> DataFrame:
    """Sessions per key: a new session after more than `gap` without rows.

    session_end is the last row's time + gap (a gap of exactly `gap` stays in
    the session).
    """
    return (df.groupBy(*keys, F.session_window(ts, gap).alias("_s"))
              .agg(*aggs)
              .withColumns({"session_start": F.col("_s.start"), "session_end": F.col("_s.end")})
              .drop("_s"))


def cumulate(df: DataFrame, ts: str, step_seconds: int, max_seconds: int, aggs: dict[str, tuple[str, Column]],
             keys: list[str] | None = None) -> DataFrame:
    """Cumulating windows [start, start + k*step) for k = 1..max/step, reset every max.

    `aggs` maps an output name to ("sum" | "count" | "min" | "max", column) —
    additive or idempotent partials that merge across steps.
    Only windows holding at least one row are returned.
    """
    keys = keys or []
    steps = max_seconds // step_seconds
    t = F.unix_micros(F.col(ts))
    base = df.withColumns({
        "window_start": F.timestamp_micros(t - F.pmod(t, F.lit(max_seconds * 1_000_000))),
        "_k": (F.pmod(t, F.lit(max_seconds * 1_000_000)) / F.lit(step_seconds * 1_000_000)).cast("int") + 1,
    })
    parts = base.groupBy(*keys, "window_start", "_k").agg(
        *[_PART[fn](c).alias(name) for name, (fn, c) in aggs.items()])
    # A window's cumulative ends run from its first non-empty step to the last;
    # the running merge covers at most `steps` rows per window.
    first = parts.groupBy(*keys, "window_start").agg(F.min("_k").alias("_k0"))
    ends = first.select(*keys, "window_start", F.explode(F.sequence(F.col("_k0"), F.lit(steps))).alias("_k"))
    w = Window.partitionBy(*keys, "window_start").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    joined = ends.join(parts, [*keys, "window_start", "_k"], "left")
    out = joined.select(*keys, "window_start", "_k",
                        *[_MERGE[fn](F.col(name)).over(w).alias(name) for name, (fn, _) in aggs.items()])
    return out.withColumn("window_end", F.timestamp_micros(
        F.unix_micros("window_start") + F.col("_k").cast("bigint") * F.lit(step_seconds * 1_000_000))).drop("_k")


_PART = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}
_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


def early_firings(df: DataFrame, ts: str, size_seconds: int, every_seconds: int,
                  keys: list[str] | None = None) -> DataFrame:
    """Counts of tumbling windows fired early every `every` and finally at the end.

    One row per firing from the first whose count is above 0:
    window_start, fire_time, orders, is_final.
    """
    keys = keys or []
    n = size_seconds // every_seconds
    t = F.unix_micros(F.col(ts))
    size_us, every_us = size_seconds * 1_000_000, every_seconds * 1_000_000
    base = df.withColumns({
        "_ws": t - F.pmod(t, F.lit(size_us)),
        "_k": (F.pmod(t, F.lit(size_us)) / F.lit(every_us)).cast("int") + 1,
    })
    parts = base.groupBy(*keys, "_ws", "_k").agg(F.count(F.lit(1)).alias("_c"))
    # A window's firings run from its first non-empty step to the last step.
    first = parts.groupBy(*keys, "_ws").agg(F.min("_k").alias("_k0"))
    fires = first.select(*keys, "_ws", F.explode(F.sequence(F.col("_k0"), F.lit(n))).alias("_k"))
    w = Window.partitionBy(*keys, "_ws").orderBy("_k").rowsBetween(Window.unboundedPreceding, 0)
    out = (fires.join(parts, [*keys, "_ws", "_k"], "left")
                .select(*keys, F.timestamp_micros("_ws").alias("window_start"),
                        F.timestamp_micros(F.col("_ws") + F.col("_k").cast("bigint") * F.lit(every_us)).alias("fire_time"),
                        F.sum(F.coalesce("_c", F.lit(0))).over(w).cast("bigint").alias("orders"),
                        (F.col("_k") == F.lit(n)).alias("is_final")))
    return out


def count_blocks(df: DataFrame, key: str, order: list[str], n: int) -> DataFrame:
    """Number each key's rows in order and cut them into consecutive blocks of n.

    Adds _pos (1-based) and block_no; callers aggregate per (key, block_no) and
    drop incomplete final blocks.
    """
    from eventide.operators.running import running_count
    return (running_count(df, key, order, out="_pos")
              .withColumn("block_no", ((F.col("_pos") - 1) / n).cast("bigint") + 1))


def evict(df: DataFrame, key: str, order: list[str], keep_last: int | None = None,
          within_us: int | None = None) -> DataFrame:
    """Trim each key's rows before aggregating: keep the last `keep_last` rows in
    order (count evictor) and/or the rows within `within_us` of the key's latest
    row (time evictor; the first order column is the timestamp)."""
    out = df
    if keep_last is not None:
        w = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order])
        out = out.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= keep_last).drop("_rk")
    if within_us is not None:
        t = F.unix_micros(F.col(order[0]))
        latest = F.max(t).over(Window.partitionBy(key))
        out = out.withColumn("_lt", latest).where(t > F.col("_lt") - F.lit(within_us)).drop("_lt")
    return out
