"""Keyed replicas kept by streams of change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.changelog import with_position
from eventide.sources import sinks


def cdc_replica_sink(spark: SparkSession, path: str):
    """foreachBatch body that folds a batch of change envelopes into a keyed replica.

    Each batch's latest change per id (by log position) is written under the
    batch id; readers take the change with the largest position per id, so a
    replayed batch or a change seen twice cannot change the result, and a
    restart from the checkpoint resumes with nothing lost.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        chg = with_position(batch).where(F.col("id").isNotNull())
        latest = chg.groupBy("id").agg(F.max_by(F.struct("position", "op", "after"), "position").alias("_l"))
        rows = latest.select("id", F.col("_l.position").alias("position"), F.col("_l.op").alias("op"),
                             F.col("_l.after").alias("after"))
        sinks.write_upsert_table(rows, path, ["id", "position"], batch_id)

    return body


def read_cdc_replica(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of a replica written by cdc_replica_sink."""
    df = spark.read.parquet(path)
    cur = df.groupBy("id").agg(F.max_by(F.struct("op", "after"), "position").alias("_l"))
    img = [f.name for f in df.schema["after"].dataType.fields if f.name != "id"]
    return cur.where(F.col("_l.op") != "d").select("id", *[F.col(f"_l.after.{f}").alias(f) for f in img])
