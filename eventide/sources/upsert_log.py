"""Keyed upsert logs of JSON records: last value per key wins, a null value deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_upsert_log(df: DataFrame, key: str, value: Column, offset: str) -> DataFrame:
    """Records (key, value JSON text or null, offset) — the layout of a compacted topic."""
    return df.select(F.col(key).alias("key"), F.when(value.isNotNull(), F.to_json(value)).alias("value"),
                     F.col(offset).alias("offset"))


def read_upsert_log(log: DataFrame, offset: str, schema: str) -> DataFrame:
    """Current rows of an upsert log: per key the last record by offset; null values delete."""
    last = log.groupBy("key").agg(F.max_by("value", offset).alias("value"))
    return last.where(F.col("value").isNotNull()).select(F.from_json("value", schema).alias("r")).select("r.*")
