"""Deduplication: by id (redelivered copies), exact rows, and first-seen per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key where copies are identical (redeliveries).

    One hash-partitioned aggregate on the key; ids are high-cardinality, so
    hot users or merchants do not concentrate this shuffle.
    """
    return df.dropDuplicates(list(keys))


def first_seen(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Keep the first occurrence per key in the given order (copies may differ)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
