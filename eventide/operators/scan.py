"""Ordered scans per key that stay parallel for hot keys.

lag/lead, running sums and maxima, and "next matching row" lookups are
computed per (key, time block) — a hot key's rows spread over its blocks —
and stitched across blocks through a small per-(key, block) table: one row per
block a key has, bounded by the time span, not by the key's row count.

All helpers take `order`, whose first column is the timestamp that defines the
blocks, so the order within a key agrees with the block order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def with_block(df: DataFrame, ts: str, block_us: int = HOUR_US) -> DataFrame:
    return df.withColumn("_blk", F.floor(F.unix_micros(F.col(ts)) / F.lit(block_us)).cast("bigint"))


def _keys(key):
    return [key] if isinstance(key, str) else list(key)


def lag_split(df: DataFrame, key, order: list[str], cols: list[str], prefix: str = "prev_",
              block_us: int = HOUR_US, lead: bool = False) -> DataFrame:
    """Add prefix+c = the previous (or, with lead=True, next) row's c within the key."""
    ks = _keys(key)
    d = with_block(df, order[0], block_us) if "_blk" not in df.columns else df
    w = Window.partitionBy(*ks, "_blk").orderBy(*order)
    fn = F.lead if lead else F.lag
    d = d.withColumns({prefix + c: fn(c).over(w) for c in cols})
    edge = F.row_number().over(Window.partitionBy(*ks, "_blk").orderBy(
        *[F.desc(c) for c in order])) if lead else F.row_number().over(w)
    d = d.withColumn("_edge", edge == 1)
    pick = F.min_by if lead else F.max_by
    ends = d.groupBy(*ks, "_blk").agg(pick(F.struct(*cols), F.struct(*order)).alias("_end"))
    wb = Window.partitionBy(*ks).orderBy("_blk")
    ends = ends.select(*ks, "_blk", (F.lead if lead else F.lag)("_end").over(wb).alias("_nb"))
    d = d.join(ends, [*ks, "_blk"])
    d = d.withColumns({prefix + c: F.when(F.col("_edge"), F.col(f"_nb.{c}")).otherwise(F.col(prefix + c))
                       for c in cols})
    return d.drop("_edge", "_nb")


def prefix_split(df: DataFrame, key, order: list[str], values: dict[str, Column], how: str = "sum",
                 inclusive: bool = True, block_us: int = HOUR_US) -> DataFrame:
    """Running sum or max of each value per key in order (inclusive or strictly before)."""
    ks = _keys(key)
    d = with_block(df, order[0], block_us) if "_blk" not in df.columns else df
    d = d.withColumns({f"_v_{n}": c for n, c in values.items()})
    agg = F.sum if how == "sum" else F.max
    w = Window.partitionBy(*ks, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                   0 if inclusive else -1)
    d = d.withColumns({f"_in_{n}": agg(f"_v_{n}").over(w) for n in values})
    tot = d.groupBy(*ks, "_blk").agg(*[agg(f"_v_{n}").alias(f"_t_{n}") for n in values])
    wb = Window.partitionBy(*ks).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    tot = tot.select(*ks, "_blk", *[agg(f"_t_{n}").over(wb).alias(f"_o_{n}") for n in values])
    d = d.join(tot, [*ks, "_blk"])
    if how == "sum":
        outs = {n: F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.coalesce(F.col(f"_in_{n}"), F.lit(0)) for n in values}
    else:
        outs = {n: F.greatest(F.col(f"_o_{n}"), F.col(f"_in_{n}")) for n in values}
    d = d.withColumns(outs)
    return d.drop(*[f"_{p}_{n}" for n in values for p in ("v", "in", "o")])


def next_match_split(df: DataFrame, key, order: list[str], picks: dict[str, Column],
                     block_us: int = HOUR_US) -> DataFrame:
    """Add, per name, the smallest (first) value of a struct expression over the rows
    strictly after each row within the key (null where none): "the next row that
    satisfies a condition", when the expression is null for other rows."""
    ks = _keys(key)
    d = with_block(df, order[0], block_us) if "_blk" not in df.columns else df
    d = d.withColumns({f"_p_{n}": c for n, c in picks.items()})
    w = Window.partitionBy(*ks, "_blk").orderBy(*order).rowsBetween(1, Window.unboundedFollowing)
    d = d.withColumns({f"_in_{n}": F.min(f"_p_{n}").over(w) for n in picks})
    tot = d.groupBy(*ks, "_blk").agg(*[F.min(f"_p_{n}").alias(f"_t_{n}") for n in picks])
    wb = Window.partitionBy(*ks).orderBy("_blk").rowsBetween(1, Window.unboundedFollowing)
    tot = tot.select(*ks, "_blk", *[F.min(f"_t_{n}").over(wb).alias(f"_o_{n}") for n in picks])
    d = d.join(tot, [*ks, "_blk"])
    d = d.withColumns({n: F.coalesce(F.col(f"_in_{n}"), F.col(f"_o_{n}")) for n in picks})
    return d.drop(*[f"_{p}_{n}" for n in picks for p in ("p", "in", "o")])


def segments_split(df: DataFrame, key, order: list[str], cols: list[str], is_new, out: str = "_seg",
                   block_us: int = HOUR_US) -> DataFrame:
    """Number segments per key in one pass: a row starts a new segment when
    `is_new(prev, cur)` holds, where prev and cur map each of `cols` to the
    previous and the current row's column (the key's first row always starts one).

    Within a (key, block) one sorted window gives the previous row and a running
    count of starts; a per-(key, block) table supplies each block's first-row
    decision and its offset.
    """
    ks = _keys(key)
    d = with_block(df, order[0], block_us) if "_blk" not in df.columns else df
    w = Window.partitionBy(*ks, "_blk").orderBy(*order)
    d = d.withColumns({f"_p_{c}": F.lag(c).over(w) for c in cols}).withColumn("_rn", F.row_number().over(w))
    local = F.when(F.col("_rn") == 1, F.lit(0)).otherwise(
        is_new({c: F.col(f"_p_{c}") for c in cols}, {c: F.col(c) for c in cols}).cast("long"))
    d = d.withColumn("_ln", local).withColumn("_lcum", F.sum("_ln").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    blocks = d.groupBy(*ks, "_blk").agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_first"),
                                        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"),
                                        F.sum("_ln").alias("_lsum"))
    wb = Window.partitionBy(*ks).orderBy("_blk")
    blocks = blocks.withColumn("_plast", F.lag("_last").over(wb))
    first_new = F.when(F.col("_plast").isNull(), F.lit(1)).otherwise(
        is_new({c: F.col(f"_plast.{c}") for c in cols}, {c: F.col(f"_first.{c}") for c in cols}).cast("long"))
    blocks = blocks.withColumn("_fn", first_new).withColumn("_tot", F.col("_fn") + F.col("_lsum"))
    blocks = blocks.select(*ks, "_blk", "_fn", F.coalesce(
        F.sum("_tot").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    d = d.join(blocks, [*ks, "_blk"])
    d = d.withColumn(out, F.col("_off") + F.col("_fn") + F.col("_lcum"))
    return d.drop("_rn", "_ln", "_lcum", "_fn", "_off", *[f"_p_{c}" for c in cols])


def sessions_split(df: DataFrame, key, ts: str, gap_us: int, tie: list[str] | None = None,
                   block_us: int = HOUR_US) -> DataFrame:
    """Add _session (a per-key session number): a new session starts where the gap to
    the previous row is more than gap_us."""

    def is_new(prev, cur):
        return (F.unix_micros(cur[ts]) - F.unix_micros(prev[ts])) > gap_us

    d = segments_split(df, key, [ts, *(tie or [])], [ts], is_new, out="_session", block_us=block_us)
    return d.drop("_blk")


def joined_intervals(df: DataFrame, key, start: str, end: str, tie: list[str], out: str = "_session") -> DataFrame:
    """Add a per-key number of the union of intervals that a row's [start, end] lies in.

    Intervals that overlap or touch belong together, also through others: a row
    starts a new union only if it begins after the largest end of all rows before.
    """
    d = prefix_split(df, key, [start, *tie], {"_reach": F.unix_micros(end)}, how="max", inclusive=False)
    new = F.coalesce(F.unix_micros(start) > F.col("_reach"), F.lit(True)).cast("long")
    return prefix_split(d, key, [start, *tie], {out: new}).drop("_blk", "_reach")


def range_window_split(df: DataFrame, key, ts: str, lookback_us: int, aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Aggregates over the frame (ts - lookback, ts] per key, peers at equal ts included.

    Time is cut into blocks as long as the lookback, so a frame is the start of
    its own block and the end of the block before. Each row is also copied into the
    next block, `lookback` later. One pass forward then gives the first part and one
    backward the second: the work on a busy key grows with its rows, not with
    the rows of every frame.
    `aggs` maps output -> ("sum" | "count" | "max" | "min", column).
    """
    ks = _keys(key)
    d = with_block(df, ts, lookback_us).withColumn("_ctx", F.explode(F.array(F.lit(False), F.lit(True))))
    d = d.withColumns({"_blk": F.col("_blk") + F.col("_ctx").cast("bigint"),
                       "_at": F.unix_micros(ts) + F.when(F.col("_ctx"), lookback_us).otherwise(0)})
    own = Window.partitionBy(*ks, "_blk").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*ks, "_blk").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    fns = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
    d = d.withColumns({f"_own_{n}": fns[fn](F.when(~F.col("_ctx"), F.col(c))).over(own) for n, (fn, c) in aggs.items()})
    d = d.withColumns({f"_before_{n}": fns[fn](F.when(F.col("_ctx"), F.col(c))).over(before) for n, (fn, c) in aggs.items()})

    def both(name, fn):
        a, b = F.col(f"_own_{name}"), F.col(f"_before_{name}")
        if fn in ("max", "min"):
            return (F.greatest if fn == "max" else F.least)(a, b)
        return F.coalesce(a + b, a, b).cast(d.schema[f"_own_{name}"].dataType)

    d = d.where(~F.col("_ctx")).withColumns({n: both(n, fn) for n, (fn, _) in aggs.items()})
    return d.drop("_ctx", "_blk", "_at", *[f"_{part}_{n}" for n in aggs for part in ("own", "before")])


def rows_window_split(df: DataFrame, key, order: list[str], preceding: int, aggs: dict[str, tuple[str, str]],
                      chunk_rows: int = 100_000, block_us: int = HOUR_US) -> DataFrame:
    """Aggregates over each row and the `preceding` rows before it within the key.

    Rows are numbered per key (a block-split running count) and cut into chunks
    of `chunk_rows`; the last `preceding` rows of a chunk are also copied into the
    next chunk as context, so every frame lies inside one chunk and a hot key is
    processed as many chunks. `aggs` maps output -> ("avg" | "sum" | "count" | "max" | "min", column).
    """
    ks = _keys(key)
    d = prefix_split(df, key, order, {"_idx": F.lit(1).cast("long")}, block_us=block_us).drop("_blk")
    pos = F.col("_idx") - 1
    chunk = F.floor(pos / F.lit(chunk_rows)).cast("bigint")
    tail = F.pmod(pos, F.lit(chunk_rows)) >= F.lit(chunk_rows - preceding)
    d = d.withColumn("_chunk", F.explode(F.when(tail, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))))
    d = d.withColumn("_ctx", F.col("_chunk") != chunk)
    w = Window.partitionBy(*ks, "_chunk").orderBy("_idx").rowsBetween(-preceding, 0)
    fns = {"avg": F.avg, "sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
    d = d.withColumns({n: fns[fn](F.col(c)).over(w) for n, (fn, c) in aggs.items()})
    return d.where(~F.col("_ctx")).drop("_chunk", "_ctx", "_idx")
