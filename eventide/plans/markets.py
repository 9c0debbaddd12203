"""Jobs over market prices (ticks)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.folds import v_shapes
from eventide.operators.scan import lag_split, segments_split
from eventide.sources.tables import read_table


def clean_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks with exact repeats removed and null prices skipped."""
    return read_table(spark, root, "ticks").dropDuplicates().where(F.col("price").isNotNull())


def momentum_signal(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Price relative to its 20-tick moving average, scaled by tanh of the volume z-score."""
    from eventide.operators.scan import rows_window_split
    t = clean_ticks(spark, root)
    stats = t.groupBy("symbol").agg(F.avg("volume").alias("_mv"), F.stddev_samp("volume").alias("_sv"))
    # The moving average is chunked per symbol, so a very active symbol is split over tasks.
    m = rows_window_split(t, "symbol", ["rowtime", "price", "volume"], n - 1, {"sma_20": ("avg", "price")})
    j = m.join(stats, "symbol")
    z = (F.col("volume") - F.col("_mv")) / F.col("_sv")
    return j.select(
        "symbol", "rowtime", "price", "volume", "sma_20",
        F.when(F.col("_sv").isNotNull() & (F.col("_sv") != 0),
               (F.col("price") / F.col("sma_20") - 1) * F.tanh(z)).alias("signal"))


def price_v_shapes(spark: SparkSession, root: str) -> DataFrame:
    """V-shaped price moves per symbol (START DOWN+ UP+), resuming after each match."""
    return v_shapes(clean_ticks(spark, root), "symbol", "rowtime", "price", ["volume"], skip="past_last")


def price_v_shapes_skip_next_row(spark: SparkSession, root: str) -> DataFrame:
    """V-shaped price moves resuming at the row after each match's start (overlapping matches)."""
    return v_shapes(clean_ticks(spark, root), "symbol", "rowtime", "price", ["volume"], skip="next_row")


def v_shape_pattern():
    """START DOWN+ UP+ for the general matcher, with measures of the V."""
    from eventide.operators.matcher import one, one_or_more
    pattern = [one("START"), one_or_more("DOWN"), one_or_more("UP")]
    define = {"DOWN": lambda r, m: m.prev() is not None and r["price"] < m.prev()["price"],
              "UP": lambda r, m: m.prev() is not None and r["price"] > m.prev()["price"]}
    measures = {
        "start_time": lambda m: m.first("START")["rowtime"], "start_price": lambda m: m.first("START")["price"],
        "bottom_time": lambda m: m.last("DOWN")["rowtime"], "bottom_price": lambda m: m.last("DOWN")["price"],
        "end_time": lambda m: m.last("UP")["rowtime"], "end_price": lambda m: m.last("UP")["price"],
        "downs": lambda m: len(m.rows_of("DOWN")), "ups": lambda m: len(m.rows_of("UP")),
    }
    schema = ("start_time timestamp, start_price double, bottom_time timestamp, bottom_price double, "
              "end_time timestamp, end_price double, downs int, ups int")
    return pattern, define, measures, schema


def v_shape_segments(ticks: DataFrame, ends: bool) -> DataFrame:
    """Ticks with `_seg`, which numbers stretches of a symbol that no V-shape crosses.

    Neighbours of equal price are never in one match. With `ends`, for matches that
    resume after their last row, a stretch also ends at a peak one rise after two
    falls: whichever row the match there starts at, that peak is its last.
    """
    order = ["rowtime", "price", "volume"]
    if not ends:
        same = lambda prev, cur: cur["price"] == prev["price"]
        return segments_split(ticks, "symbol", order, ["price"], same).drop("_blk")
    t = ticks
    for k, column in enumerate(["price", "_1_price", "_2__1_price"], 1):
        t = lag_split(t, "symbol", order, [column], prefix=f"_{k}_")
    lags = ["_1_price", "_2__1_price", "_3__2__1_price"]

    def apart(prev, cur):
        peak, low, fall, start = (prev[c] for c in ["price", *lags])
        ended = (start > fall) & (fall > low) & (low < peak) & (peak > cur["price"]) & ~F.isnan(peak)
        return (cur["price"] == prev["price"]) | F.coalesce(ended, F.lit(False))

    return segments_split(t, "symbol", order, ["price", *lags], apart).drop("_blk", *lags)


def row_pattern_match_general(spark: SparkSession, root: str, skip: str = "past_last",
                              max_rows: int | None = None) -> DataFrame:
    """General row-pattern matching over ticks, here with the V-shape pattern and its measures."""
    from eventide.operators.matcher import match_recognize
    pattern, define, measures, schema = v_shape_pattern()
    ticks = v_shape_segments(clean_ticks(spark, root), ends=skip == "past_last" and max_rows is None)
    out = match_recognize(ticks, "symbol", ["rowtime", "price", "volume"], pattern, define, measures, schema,
                          skip=skip, max_rows=max_rows, segment="_seg")
    return out.drop("match_number")


def daily_price_strays(spark: SparkSession, root: str, threshold: float = 0.02) -> DataFrame:
    """Per symbol and day: the ticks more than two percent away from the day's last price."""
    t = clean_ticks(spark, root).where(~F.isnan("price")).withColumn("day", F.to_date("rowtime"))
    last = t.groupBy("symbol", "day").agg(F.max_by("price", F.struct("rowtime", "price", "volume")).alias("last_price"))
    away = F.when(F.col("last_price") != 0,
                  F.round(F.abs(F.col("price") - F.col("last_price")) / F.col("last_price"), 6) > threshold)
    strayed = F.when(away, F.col("price"))
    return t.join(last, ["symbol", "day"]).groupBy("symbol", "day", "last_price").agg(
        F.count(F.lit(1)).alias("ticks"), F.count(strayed).alias("strays"), F.min(strayed).alias("lowest"),
        F.max(strayed).alias("highest"))


def price_swings(spark: SparkSession, root: str) -> DataFrame:
    """Valleys and peaks of each symbol's price, with the ends of the swings on both sides."""
    return turning_points(clean_ticks(spark, root).where(~F.isnan("price")))


def turning_points(ticks: DataFrame) -> DataFrame:
    """Ticks where a falling run meets a rising one, or the other way round.

    The run before a turning point begins, and the one after it ends, at the
    nearest tick where the price turns, stands still or has no neighbour.
    """
    order = ["rowtime", "price", "volume"]
    t = lag_split(ticks, "symbol", order, ["price"], prefix="_before_")
    t = lag_split(t, "symbol", order, ["price"], prefix="_after_", lead=True)
    into = F.coalesce(F.signum(F.col("price") - F.col("_before_price")), F.lit(0.0))
    out = F.coalesce(F.signum(F.col("_after_price") - F.col("price")), F.lit(0.0))
    ends = t.withColumns({"_in": into, "_out": out}).where((F.col("_in") != F.col("_out")) | (F.col("_in") == 0))
    ends = lag_split(ends, "symbol", order, ["rowtime", "price"], prefix="start_")
    ends = lag_split(ends, "symbol", order, ["rowtime", "price"], prefix="end_", lead=True)
    return ends.where(F.col("_in") * F.col("_out") < 0).select(
        "symbol", F.when(F.col("_in") < 0, "valley").otherwise("peak").alias("kind"),
        F.col("start_rowtime").alias("start_time"), "start_price", F.col("rowtime").alias("turn_time"),
        F.col("price").alias("turn_price"), F.col("end_rowtime").alias("end_time"), "end_price")
