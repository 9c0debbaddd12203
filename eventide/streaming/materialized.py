"""Materialized tables: a query kept fresh from a stream, with suspend, resume,
manual full refresh and drop.

Continuous refresh runs the query as a streaming aggregation in update mode
and upserts each batch's changed keys into a keyed table (replay-safe per
batch id). A full refresh recomputes the query in batch into a new generation
folder and switches the table's pointer to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.sources import sinks


class MaterializedTable:
    def __init__(self, spark: SparkSession, base: str, query: Callable[[DataFrame], DataFrame], keys: list[str],
                 freshness: str = "1 minute"):
        self.spark, self.base, self.query, self.keys, self.freshness = spark, base, query, keys, freshness
        self.stream = None
        self._made: list[str] = []

    @property
    def _table(self) -> str:
        return f"{self.base}/continuous"

    def start(self, source: DataFrame, available_now: bool = False):
        """Run the continuous refresh; available_now processes what has arrived and stops."""
        table, keys = self._table, self.keys

        def upsert(batch: DataFrame, batch_id: int) -> None:
            sinks.write_upsert_table(batch, table, keys, batch_id)

        w = (self.query(source).writeStream.outputMode("update").foreachBatch(upsert)
             .option("checkpointLocation", f"{self.base}/checkpoint"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=self.freshness)
        self.stream = w.start()
        self._made.append(self.base)
        sinks.write_text(self.spark, f"{self.base}/_CURRENT", table)
        if available_now:
            self.stream.awaitTermination()
        return self.stream

    def suspend(self) -> None:
        if self.stream is not None and self.stream.isActive:
            self.stream.stop()

    def resume(self, source: DataFrame, available_now: bool = False):
        """Restart from the checkpoint; nothing is recomputed or lost."""
        return self.start(source, available_now)

    def full_refresh(self, batch_source: DataFrame) -> None:
        """Recompute in batch into a new generation and switch readers to it."""
        self.suspend()
        gen = f"{self.base}/full-{len(sinks.list_dirs(self.spark, self.base))}"
        self.query(batch_source).write.mode("error").parquet(gen)
        sinks.write_text(self.spark, f"{self.base}/_CURRENT", gen)

    def read(self) -> DataFrame:
        cur = sinks.current_location(self.spark, self.base)
        if cur == self._table:
            return sinks.read_upsert_table(self.spark, cur, self.keys)
        return self.spark.read.parquet(cur)

    def drop(self) -> None:
        """Stop refreshing and delete the folders this table created."""
        self.suspend()
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for d in self._made:
            p = jvm.org.apache.hadoop.fs.Path(d)
            p.getFileSystem(conf).delete(p, True)
        self._made.clear()
