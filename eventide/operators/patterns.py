"""Row-pattern building blocks: first-seen flags, runs, and sequence helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen_flag(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
    """Flag the first row (in `order`) of each combination of `keys`; null keys give false.

    An aggregate of the minimum (order) per key combination joined back — the
    work spreads by the full combination, not by its first column alone.
    """
    firsts = (df.where(F.col(keys[-1]).isNotNull())
                .groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first")))
    j = df.join(firsts, keys, "left")
    return j.withColumn(out, F.coalesce(F.struct(*order) == F.col("_first"), F.lit(False))).drop("_first")
