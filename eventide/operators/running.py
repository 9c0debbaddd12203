"""Running (rolling) reductions per key that stay exact for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_count(df: DataFrame, key: str, order: list[str], block_us: int = 86_400_000_000,
                  out: str = "running_count") -> DataFrame:
    """1-based position of each row within its key, in `order` (first column a timestamp).

    A single window per key would put a hot key's rows in one task. Rows are
    instead cut into time blocks: counts per (key, block) and a prefix sum over
    the key's few blocks give the offset, and numbering runs per (key, block).
    """
    first = order[0]
    d = df.withColumn("_blk", F.floor(F.unix_micros(F.col(first)) / F.lit(block_us)).cast("bigint"))
    per = d.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(key, "_blk", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    wi = Window.partitionBy(key, "_blk").orderBy(*order)
    d = d.withColumn("_i", F.row_number().over(wi)).join(per, [key, "_blk"])
    return d.withColumn(out, (F.col("_before") + F.col("_i")).cast("bigint")).drop("_blk", "_i", "_before")


def running_max_by(df: DataFrame, key: str, order: list[str], value: str, payload: str,
                   out_value: str, out_payload: str) -> DataFrame:
    """Largest value so far per key and the payload of the earliest row holding it."""
    from eventide.operators.scan import prefix_split
    d = running_count(df, key, order, out="_rn")
    d = prefix_split(d, key, order, how="max", values={
        "_best": F.struct(F.col(value), (-F.col("_rn")).alias("_neg"), F.col(payload).alias("_p"))})
    return d.withColumns({out_value: F.col(f"_best.{value}"), out_payload: F.col("_best._p")}).drop(
        "_rn", "_best", "_blk")
