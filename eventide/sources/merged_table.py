"""A keyed table that several streams write into, each its own columns.

Every column has a merge rule. A batch is reduced to one row per key, with the
column's partial value, and stored under its stream and batch id; reading merges
the partial values of all streams and batches. Partial values merge in any order,
so batches may arrive reordered, and a batch that is written again replaces itself.

Maxima, minima and latest values take repeated events in their stride. For sums an
event must count once: a stream with an event id keeps the ids it has counted, by
event day, and a batch is compared only with the days that it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.sinks import BATCH_COL, list_dirs, read_text, write_text


@dataclass(frozen=True)
class Rule:
    """How a column is merged: `value` per event, and the aggregate of values and of partial values."""

    value: Column
    merge: Callable[[Column | str], Column]
    result: Callable[[Column], Column] = lambda merged: merged


def total(value: Column, type_: str = "bigint") -> Rule:
    """The sum over all events, 0 for keys without any."""
    return Rule(value, F.sum, lambda merged: F.coalesce(merged, F.lit(0)).cast(type_))


def largest(value: Column) -> Rule:
    return Rule(value, F.max)


def smallest(value: Column) -> Rule:
    return Rule(value, F.min)


def latest(value: Column, by: Column) -> Rule:
    """The non-null value with the largest `by`; of several at one time the largest value."""
    return Rule(F.when(value.isNotNull(), F.struct(by.alias("by"), value.alias("value"))), F.max,
                lambda merged: merged["value"])


@dataclass(frozen=True)
class Stream:
    """The columns that a stream writes. Copies of an event share its `event_id` and its `event_time`."""

    columns: dict[str, Rule]
    event_id: str | None = None
    event_time: str | None = None


class MergedTable:
    def __init__(self, spark: SparkSession, path: str, key: str | list[str], streams: dict[str, Stream]):
        self.spark, self.path, self.streams = spark, path, streams
        self.key = [key] if isinstance(key, str) else key

    def write(self, stream: str, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch of one stream's events into the table."""
        spec, base = self.streams[stream], f"{self.path}/{stream}"
        columns = {name: rule.value.alias(name) for name, rule in spec.columns.items()}
        if spec.event_id:
            day = F.coalesce(F.to_date(spec.event_time), F.lit("1970-01-01").cast("date"))
            events = rows.select(*self.key, F.col(spec.event_id).alias("_id"), day.alias("_day"), *columns.values())
            events = events.dropDuplicates(["_id"])
            if list_dirs(self.spark, f"{base}/events"):
                days = [r[0] for r in events.select("_day").distinct().collect()]  # calendar days
                counted = self.spark.read.parquet(f"{base}/events").where(
                    F.col("_day").isin(days) & (F.col(BATCH_COL) != batch_id)).select("_id")
                events = events.join(counted, "_id", "left_anti")
            self._save(events, f"{base}/events", batch_id, ["_day"])
            if not list_dirs(self.spark, f"{base}/events"):
                return
            events = self.spark.read.parquet(f"{base}/events").where(F.col(BATCH_COL) == batch_id)
        else:
            events = rows.select(*self.key, *columns.values())
        partial = events.groupBy(*self.key).agg(*[rule.merge(n).alias(n) for n, rule in spec.columns.items()])
        self._save(partial, f"{base}/partial", batch_id)

    @staticmethod
    def _save(rows: DataFrame, path: str, batch_id: int, by: list[str] | None = None) -> None:
        (rows.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*(by or []), BATCH_COL).parquet(path))

    def sink(self, stream: str) -> Callable[[DataFrame, int], None]:
        """A foreachBatch body for the stream."""
        return lambda batch, batch_id: self.write(stream, batch, batch_id)

    def _partials(self, stream: str) -> DataFrame | None:
        path = f"{self.path}/{stream}"
        if not list_dirs(self.spark, f"{path}/partial"):
            return None
        rows, folded = self.spark.read.parquet(f"{path}/partial"), read_text(self.spark, f"{path}/_FOLDED")
        if folded:
            upto, folder = folded.strip().split("\n")
            return rows.where(F.col(BATCH_COL) > int(upto)).drop(BATCH_COL).unionByName(self.spark.read.parquet(folder))
        return rows.drop(BATCH_COL)

    def _merged(self, rows: DataFrame, columns: dict[str, Rule]) -> DataFrame:
        return rows.groupBy(*self.key).agg(*[rule.merge(n).alias(n) for n, rule in columns.items()])

    def compact(self, stream: str, upto_batch: int) -> None:
        """Merge the partial values of batches up to `upto_batch`, which must not be written again, into one table."""
        path = f"{self.path}/{stream}"
        rows = self.spark.read.parquet(f"{path}/partial").where(F.col(BATCH_COL) <= upto_batch).drop(BATCH_COL)
        self._merged(rows, self.streams[stream].columns).write.mode("error").parquet(f"{path}/folded-{upto_batch}")
        write_text(self.spark, f"{path}/_FOLDED", f"{upto_batch}\n{path}/folded-{upto_batch}")

    def changed(self, stream: str, batch_id: int) -> DataFrame:
        """The keys that a batch of the stream changed, for tables that are derived from this one."""
        if not list_dirs(self.spark, f"{self.path}/{stream}/partial"):
            return self.read().select(*self.key).limit(0)
        return self.spark.read.parquet(f"{self.path}/{stream}/partial").where(F.col(BATCH_COL) == batch_id).select(*self.key)

    def read(self) -> DataFrame:
        """One row for each key that any stream has written, with the columns of all streams written so far."""
        rows, columns = None, {}
        for name, spec in self.streams.items():
            part = self._partials(name)
            if part is not None:
                rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
                columns |= spec.columns
        if rows is None:
            raise FileNotFoundError(f"no stream has written to {self.path}")
        merged = self._merged(rows, columns)
        return merged.select(*self.key, *[rule.result(F.col(n)).alias(n) for n, rule in columns.items()])
