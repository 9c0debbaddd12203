"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import io

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from eventide.session import run_dir


def save(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and return it reread.

    Cuts the lineage: lost executors repeat only what follows the table.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, name: str, array: np.ndarray) -> str:
    """Put an array where every task can map it; `published` takes the name returned.

    The file is written to the shared folder, and Spark copies it to each executor.
    """
    path = f"{run_dir(spark, name)}.npy"
    held = io.BytesIO()
    np.save(held, array)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = where.getFileSystem(spark._jsc.hadoopConfiguration()).create(where)
    out.write(held.getvalue())
    out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def published(name: str) -> np.ndarray:
    return np.load(SparkFiles.get(name), mmap_mode="r")
