"""Keyed stateful processing on streams (transformWithStateInPandas), reading saved
state back as a table, and seeding a new job's state from it.

State lives in the RocksDB state store of the query's checkpoint, so it
survives restarts and executor loss; the checkpoint folder must be on shared
storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.streaming.keyed import bucket_of, key_tuples



class RunningCounter(StatefulProcessor):
    """Per key, number every incoming row. A bucket's value state holds its keys and their running counts.

    Rows of a key within one micro-batch are numbered in (order) order; batches
    are numbered in the order they are processed.
    """

    def __init__(self, key: T.StructField, order: list[str], id_col: str, out: str = "running_count"):
        self.key, self.order, self.id_col, self.out = T.StructType([key]), order, id_col, out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([
            T.StructField("keys", T.ArrayType(self.key.fields[0].dataType)), T.StructField("counts", T.ArrayType(T.LongType()))]))

    def _add(self, sizes: pd.Series) -> np.ndarray:
        """Raise the counts of these keys; returns what they were."""
        held = dict(zip(*(self.count.get() or ((), ()))))
        keys = [k for k, in key_tuples(sizes.index.to_frame(), self.key)]
        before = np.array([held.get(k, 0) for k in keys])
        held.update(zip(keys, (before + sizes.to_numpy()).tolist()))
        self.count.update((list(held), list(held.values())))
        return before

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        name = self.key.names[0]
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="mergesort")
        groups = batch.groupby(name, dropna=False, sort=False)
        counts = groups.cumcount().to_numpy() + 1 + self._add(groups.size())[groups.ngroup().to_numpy()]
        yield pd.DataFrame({self.id_col: batch[self.id_col].to_numpy(), name: batch[name].to_numpy(), self.out: counts})

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self._add(initialState.groupby(self.key.names[0], dropna=False)["count"].sum())

    def close(self) -> None:
        pass


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ensure_rocksdb(spark: SparkSession) -> None:
    """transformWithState keeps its state in the RocksDB state store provider."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def running_counter_stream(stream: DataFrame, key: str, order: list[str], id_col: str,
                           initial_state: DataFrame | None = None) -> DataFrame:
    """Apply RunningCounter per key; `initial_state` (key, count) seeds the counters."""
    ensure_rocksdb(stream.sparkSession)
    schema = f"{id_col} bigint, {key} bigint, running_count bigint"
    dealt = lambda rows: rows.withColumn("_bucket", bucket_of([key])).groupBy("_bucket")
    kwargs = {} if initial_state is None else {"initialState": dealt(initial_state)}
    return dealt(stream).transformWithStateInPandas(
        statefulProcessor=RunningCounter(stream.schema[key], order, id_col), outputStructType=schema,
        outputMode="Append", timeMode="None", **kwargs)


def running_counts(spark: SparkSession, checkpoint: str, key: str) -> DataFrame:
    """The counters (key, count) that a stopped running_counter_stream has saved."""
    held = read_state(spark, checkpoint, "count").select(F.explode(F.arrays_zip("value.keys", "value.counts")).alias("c"))
    return held.select(F.col("c.keys").alias(key), F.col("c.counts").alias("count"))


def read_state(spark: SparkSession, checkpoint: str, state_var: str, operator_id: int = 0) -> DataFrame:
    """A stopped query's saved keyed state as a table (key, value, partition_id)."""
    return (spark.read.format("statestore").option("path", checkpoint).option("operatorId", operator_id)
                 .option("stateVarName", state_var).load())


def state_metadata(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Operators and state stores recorded in a checkpoint."""
    return spark.read.format("state-metadata").load(checkpoint)
