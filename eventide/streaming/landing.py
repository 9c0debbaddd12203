"""Landing folders: a table's rows cut into arrival-ordered files, as a stream
source would receive them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_by_arrival(df: DataFrame, path: str, arrival: str, unit: str = "day", col: str = "_arrived") -> str:
    """Write rows into one folder per arrival `unit`, so a file stream replays them in batches.

    Tasks take equal shares of the rows in arrival order, so a busy unit is written by several.
    """
    (df.withColumn(col, F.date_format(F.date_trunc(unit, arrival), "yyyy-MM-dd'T'HH"))
       .repartitionByRange(arrival).write.mode("error").partitionBy(col).parquet(path))
    return path


def landing_schema(df: DataFrame, col: str = "_arrived") -> str:
    """DDL of a landing folder's rows, its arrival partition column included."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + f", `{col}` string"
