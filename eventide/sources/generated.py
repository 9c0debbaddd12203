"""Generated inputs: sequential ids and random keys, in batch or as a rate stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate(spark: SparkSession, rows: int, key_space: int | None = None, seed: int = 42,
             streaming: bool = False, rows_per_second: int = 1000) -> DataFrame:
    """Sequential ids from 1 (key_space None) or uniform random keys below key_space.

    Keys are a hash of the id and the seed, so a rerun produces the same keys.
    The stream form uses the rate source and numbers rows from 1 as well.
    """
    if streaming:
        base = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_second).load()
                .select((F.col("value") + 1).alias("id"), F.col("timestamp").alias("ts")))
    else:
        base = spark.range(1, rows + 1).withColumn("ts", F.current_timestamp())
    if key_space is None:
        return base
    return base.withColumn("key", F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(key_space)))
