"""A user-defined source and sink on the Python Data Source API.

The source splits a Parquet folder into one input partition per row group, so
Spark reads them in parallel; the sink writes each task's rows to a staging
file and publishes all of a write's files in `commit` under the write's id, so
a repeated write with the same id replaces exactly what the first attempt
published (idempotent commit).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage


class RowGroupSplit(InputPartition):
    def __init__(self, path: str, group: int):
        self.path, self.group = path, group


class _Reader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns

    def partitions(self):
        import pyarrow.parquet as pq
        files = [self.path] if os.path.isfile(self.path) else sorted(
            os.path.join(d, f) for d, _, fs in os.walk(self.path) for f in fs if f.endswith(".parquet"))
        return [RowGroupSplit(f, g) for f in files for g in range(pq.ParquetFile(f).num_row_groups)] or [
            RowGroupSplit("", -1)]

    def read(self, partition: RowGroupSplit):
        import pyarrow.parquet as pq
        if partition.group < 0:
            return
        table = pq.ParquetFile(partition.path).read_row_group(partition.group, columns=self.columns)
        yield from table.to_batches()


class _Commit(WriterCommitMessage):
    def __init__(self, staged: str | None):
        self.staged = staged


class _Writer(DataSourceWriter):
    def __init__(self, path: str, write_id: str, schema):
        self.path, self.write_id, self.schema = path, write_id, schema

    def write(self, iterator):
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyspark.sql.pandas.types import to_arrow_schema
        from pyspark import TaskContext
        schema = to_arrow_schema(self.schema)
        rows = [r.asDict() for r in iterator]
        if not rows:
            return _Commit(None)
        stage = os.path.join(self.path, "_staging", self.write_id)
        os.makedirs(stage, exist_ok=True)
        part = TaskContext.get().partitionId()
        f = os.path.join(stage, f"part-{part:05d}-{uuid.uuid4().hex[:8]}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), f)
        return _Commit(f)

    def commit(self, messages):
        target = os.path.join(self.path, f"write={self.write_id}")
        os.makedirs(target, exist_ok=True)
        files = []
        for m in messages:
            if m is not None and m.staged:
                dest = os.path.join(target, os.path.basename(m.staged))
                os.replace(m.staged, dest)
                files.append(os.path.basename(dest))
        # The manifest names the files of the latest commit of this write id;
        # files of earlier attempts stay in place but are no longer listed.
        tmp = os.path.join(target, f"_MANIFEST.{uuid.uuid4().hex[:8]}")
        with open(tmp, "w") as fh:
            fh.write("\n".join(files))
        os.replace(tmp, os.path.join(target, "_MANIFEST"))

    def abort(self, messages):
        for m in messages:
            if m is not None and m.staged and os.path.exists(m.staged):
                os.remove(m.staged)


class ShopFiles(DataSource):
    """format("shop_files"): options path (and write_id for writes); schema as DDL."""

    @classmethod
    def name(cls):
        return "shop_files"

    def schema(self):
        return self.options["schema"]

    def reader(self, schema):
        return _Reader(self.options["path"], [f.name for f in schema.fields])

    def writer(self, schema, overwrite):
        return _Writer(self.options["path"], self.options.get("write_id", "0"), schema)


def register(spark) -> None:
    spark.dataSource.register(ShopFiles)


def committed_files(path: str, write_id: str) -> list[str]:
    """The files published by the latest commit of a write id."""
    target = os.path.join(path, f"write={write_id}")
    with open(os.path.join(target, "_MANIFEST")) as fh:
        return [os.path.join(target, n) for n in fh.read().split("\n") if n]
