"""Reconciling a streamed aggregate with a full recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(streamed: DataFrame, recomputed: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: streamed, recomputed and delta = recomputed - streamed.

    A side missing a key counts 0 (a null-safe full outer join), so windows the
    stream never emitted are not lost. Keys where both sides are 0 are dropped.
    """
    s = streamed.select(*keys, F.col(value).alias("streamed"))
    r = recomputed.select(*keys, F.col(value).alias("recomputed"))
    j = s.join(r, keys, "full_outer").fillna(0, subset=["streamed", "recomputed"])
    j = j.withColumn("delta", F.col("recomputed") - F.col("streamed"))
    return j.where((F.col("streamed") != 0) | (F.col("recomputed") != 0))


def apply_corrections(streamed: DataFrame, corrections: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add each key's delta to the streamed value (additive merge)."""
    j = streamed.join(corrections.select(*keys, "delta"), keys, "full_outer")
    return j.select(*keys, (F.coalesce(F.col(value), F.lit(0)) + F.coalesce("delta", F.lit(0))).alias(value))
