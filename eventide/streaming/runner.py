"""Running streaming queries to completion over what has arrived (availableNow)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"


def state_partitions(spark: SparkSession) -> int:
    """Into how many partitions a new stream's state is dealt: those of the session, but only some for each core.

    Opening and saving a partition's store takes about a second in every batch,
    however few rows it has, and the number stays for the life of the checkpoint.
    """
    return min(int(spark.conf.get(PARTITIONS)), max(32, 2 * spark.sparkContext.defaultParallelism))


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                  fmt: str | None = None, path: str | None = None, output_mode: str = "append",
                  partition_by: list[str] | None = None, options: dict | None = None, name: str | None = None):
    """Process everything available now, then stop; restarts resume from the checkpoint.

    Either `sink(batch_df, batch_id)` (foreachBatch) or a file sink (fmt, path).
    """
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if sink is not None:
        w = w.foreachBatch(sink)
    else:
        w = w.format(fmt)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w = w.option("path", path)
    # Shuffles within a foreachBatch body take the stream's setting too, so it is left to them.
    spark, set_before = stream.sparkSession, stream.sparkSession.conf.get(PARTITIONS)
    if sink is None:
        spark.conf.set(PARTITIONS, state_partitions(spark))
    try:
        q = w.trigger(availableNow=True).start()  # the stream keeps a copy of the settings
    finally:
        spark.conf.set(PARTITIONS, set_before)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
