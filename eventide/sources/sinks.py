"""Sinks: replay-safe keyed tables, partitioned files, multi-output writes,
partition commit markers and small-file compaction.

Every sink writes whole folders per batch id, so replaying a batch after a
failure overwrites exactly what the first attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, pointers) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            n += 1
    return n


def write_upsert_table(df: DataFrame, path: str, keys: list[str], batch_id: int,
                       partition_by: list[str] | None = None, op_col: str | None = None) -> None:
    """Write one batch of keyed rows; replaying the same batch id overwrites it.

    Rows land in partitions (partition_by..., _batch=batch_id); dynamic
    partition overwrite replaces exactly the partitions of that batch. Readers
    resolve each key to its row of the largest batch (read_upsert_table).
    """
    parts = [*(partition_by or []), BATCH_COL]
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*parts).parquet(path))


def read_upsert_table(spark: SparkSession, path: str, keys: list[str], op_col: str | None = None,
                      since_batch: int | None = None) -> DataFrame:
    """Current rows of a keyed table: per key the row of the latest batch; `op_col` = 'd' deletes.

    since_batch keeps only keys changed in later batches (an incremental read
    that prunes older batch partitions).
    """
    df = spark.read.parquet(path)
    if since_batch is not None:
        df = df.where(F.col(BATCH_COL) > since_batch)
    cols = [c for c in df.columns if c not in keys]
    cur = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("_r")).select(*keys, "_r.*")
    if op_col:
        cur = cur.where(F.coalesce(F.col(op_col) != "d", F.lit(True)))
    return cur.drop(BATCH_COL)


def write_all(df: DataFrame, outputs: dict[str, Callable[[DataFrame], DataFrame]], base: str,
              debug_rows: int = 0) -> dict[str, str]:
    """Write several outputs from one read: the input is persisted once and each
    output is derived from the cached copy. debug_rows > 0 also prints a sample."""
    cached = df.persist()
    paths = {}
    try:
        for name, make in outputs.items():
            path = f"{base}/{name}"
            make(cached).write.mode("overwrite").parquet(path)
            paths[name] = path
        if debug_rows:
            cached.show(debug_rows, truncate=False)
    finally:
        cached.unpersist()
    return paths


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], max_rows_per_file: int = 1_000_000,
                      mode: str = "overwrite") -> None:
    """Files partitioned by columns, rolled at a maximum number of rows per file."""
    (df.repartition(*partition_by).write.mode(mode).option("maxRecordsPerFile", max_rows_per_file)
       .partitionBy(*partition_by).parquet(path))


def commit_partitions(spark: SparkSession, path: str, committed: list[str], marker: str = "_SUCCESS") -> None:
    """Write a success marker into each committed partition folder (relative names)."""
    for rel in committed:
        write_text(spark, f"{path}/{rel}/{marker}", "")


def compact(spark: SparkSession, table: str, target_files: int) -> str:
    """Rewrite the table's current folder into `target_files` files at a new
    location, then switch the table's pointer to it. Rows are copied as they are.
    Returns the new folder."""
    cur = current_location(spark, table)
    gen = len(list_dirs(spark, table))
    new = f"{table}/v{gen:06d}"
    spark.read.parquet(cur).repartition(target_files).write.mode("error").parquet(new)
    write_text(spark, f"{table}/_CURRENT", new)
    return new


def create_pointer_table(spark: SparkSession, df: DataFrame, table: str, files: int | None = None,
                         by: list[str] | None = None) -> str:
    """Write a first version of a table behind a pointer file; `by` spreads rows over many files."""
    first = f"{table}/v000000"
    w = df.repartitionByRange(files, *by) if files and by else (df.repartition(files) if files else df)
    w.write.mode("error").parquet(first)
    write_text(spark, f"{table}/_CURRENT", first)
    return first


def current_location(spark: SparkSession, table: str) -> str:
    loc = read_text(spark, f"{table}/_CURRENT")
    if not loc:
        raise FileNotFoundError(f"no current version for {table}")
    return loc.strip()


def expire_commits(spark: SparkSession, log: str, key: str, seq: str, commit_col: str, upto) -> str:
    """Fold the commits of a change log up to `upto` into a snapshot (the latest change
    per key), recorded next to the log; readers then skip those commit partitions.

    Returns the snapshot folder. The folded commit files stay where they are, so
    this never deletes data written by another run; a retention policy may remove
    them once no reader needs them.
    """
    old = spark.read.parquet(log).where(F.col(commit_col) <= F.lit(upto))
    cols = [c for c in old.columns if c not in (key, commit_col)]
    snap = old.groupBy(key).agg(F.max_by(F.struct(*cols), seq).alias("_r")).select(key, "_r.*")
    folder = f"{log}_snapshot_upto_{str(upto).replace('-', '')}"
    snap.write.mode("error").parquet(folder)
    write_text(spark, f"{log}/_EXPIRED", f"{upto}\n{folder}")
    return folder


def read_log_current(spark: SparkSession, log: str, key: str, seq: str, commit_col: str,
                     op_col: str = "op", deletes: tuple = ("d",)) -> DataFrame:
    """Current rows of a change log with expired commits: snapshot plus later commits."""
    marker = read_text(spark, f"{log}/_EXPIRED")
    df = spark.read.parquet(log)
    if marker:
        upto, folder = marker.strip().split("\n")
        later = df.where(F.col(commit_col) > F.lit(upto)).drop(commit_col)
        df = spark.read.parquet(folder).unionByName(later)
    else:
        df = df.drop(commit_col)
    cols = [c for c in df.columns if c != key]
    cur = df.groupBy(key).agg(F.max_by(F.struct(*cols), seq).alias("_r")).select(key, "_r.*")
    return cur.where(~F.col(op_col).isin(*deletes))
