"""A table that gains columns while a stream keeps writing it.

Records arrive as JSON text. Every batch looks up the table's current schema, which
is kept with the table in versions, and compares it with the fields that the batch
holds. So a new field becomes a column without a restart; files written before read
as null there.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import unpack_row
from eventide.operators.schema import SchemaChangeError
from eventide.sources.sinks import BATCH_COL, list_dirs, read_text, write_text


class EvolvingTable:
    """`columns` are the record's first known fields, as DDL.

    A field that is not known yet becomes a column (`on_new_field` "evolve"), is
    left out ("ignore") or stops the stream ("fail"). Its type is that of its first
    values; a field that is only null is not new yet. Known columns keep their type,
    and values that do not fit it are null.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str, on_new_field: str = "evolve"):
        self.spark, self.path, self.columns, self.on_new_field = spark, path, columns, on_new_field

    def schema(self) -> T.StructType:
        """The record's fields known by now."""
        versions = list_dirs(self.spark, f"{self.path}/schemas")
        if versions:
            return T.StructType.fromJson(json.loads(
                read_text(self.spark, f"{self.path}/schemas/{versions[-1]}/fields")))
        return T.StructType.fromDDL(self.columns)

    def _new_fields(self, batch: DataFrame, record: str, known: T.StructType) -> list[T.StructField]:
        found = batch.agg(F.schema_of_variant_agg(F.try_parse_json(record))).first()[0]
        if not found or not found.startswith("OBJECT<"):
            return []
        fields = T._parse_datatype_string(found.replace("OBJECT<", "STRUCT<")).fields
        wide = lambda kind: T.DecimalType(38, max(kind.scale, 6)) if isinstance(kind, T.DecimalType) else kind
        return [T.StructField(f.name, wide(f.dataType)) for f in fields
                if f.name not in known.names and not isinstance(f.dataType, T.NullType)]

    def write(self, batch: DataFrame, record: str, batch_id: int) -> None:
        """Write a batch: the fields of the JSON column `record`, and the other columns as they are."""
        known = self.schema()
        new = self._new_fields(batch, record, known) if self.on_new_field != "ignore" else []
        if new and self.on_new_field == "fail":
            raise SchemaChangeError(f"new fields: {[f.name for f in new]}")
        if new:
            known = T.StructType([*known.fields, *new])
            version = len(list_dirs(self.spark, f"{self.path}/schemas"))
            write_text(self.spark, f"{self.path}/schemas/{version:06d}/fields", known.json())
        others = [c for c in batch.columns if c != record]
        (batch.withColumn("_record", unpack_row(record, known)).select(*others, "_record.*")
         .withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(f"{self.path}/rows"))

    def sink(self, record: str) -> Callable[[DataFrame, int], None]:
        """A foreachBatch body."""
        return lambda batch, batch_id: self.write(batch, record, batch_id)

    def read(self, others: str) -> DataFrame:
        """All rows with the columns known by now; `others` declares those beside the record."""
        schema = T.StructType([*T.StructType.fromDDL(others).fields, *self.schema().fields])
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows").drop(BATCH_COL)
