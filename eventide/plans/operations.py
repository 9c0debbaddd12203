"""Operational audits: checkpoint trace logs and delivered sequential ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

# A checkpoint trace record inside a log line.
TRACE_PATTERN = (r"\[ckpt-trace\]\s+ckpt=(\d+)\s+op=(\S+)\s+task=(\d+)/(\d+)\s+phase=(\S+)\s+t=(\d+)(?:\s|$)")


def parse_trace(lines: DataFrame, col: str = "line") -> DataFrame:
    """Trace records (ckpt, op, task, parallelism, phase, t) from raw log lines; other lines drop out."""
    c = F.col(col)
    ok = c.rlike(TRACE_PATTERN)

    def ex(i):
        return F.regexp_extract(c, TRACE_PATTERN, i)

    return lines.where(ok).select(ex(1).cast("bigint").alias("ckpt"), ex(2).alias("op"),
                                  ex(3).cast("int").alias("task"), ex(4).cast("int").alias("parallelism"),
                                  ex(5).alias("phase"), ex(6).cast("bigint").alias("t"))


def checkpoint_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each checkpoint's span from its first to its last traced phase."""
    r = parse_trace(read_table(spark, root, "trace_lines"))
    return r.groupBy("ckpt").agg(F.count(F.lit(1)).alias("records"), F.min("t").alias("first_t"),
                                 F.max("t").alias("last_t")).withColumn("total_ms", F.col("last_t") - F.col("first_t"))


def operator_snapshot_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean snapshot time per operator, pairing start and end per (checkpoint, task)."""
    r = parse_trace(read_table(spark, root, "trace_lines"))
    per = r.groupBy("ckpt", "op", "task").agg(
        F.min(F.when(F.col("phase") == "SNAPSHOT_START", F.col("t"))).alias("s"),
        F.max(F.when(F.col("phase") == "SNAPSHOT_END", F.col("t"))).alias("e"))
    per = per.where(F.col("s").isNotNull() & F.col("e").isNotNull()).withColumn("d", F.col("e") - F.col("s"))
    return per.groupBy("op").agg(F.count(F.lit(1)).alias("pairs"), F.avg("d").alias("avg_snapshot_ms"),
                                 F.max("d").alias("max_snapshot_ms"))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates and gaps among ids of a sequential producer; an empty input fails the job."""
    return audit_sequence(read_table(spark, root, "delivered_ids"), "id")


def audit_sequence(df: DataFrame, col: str) -> DataFrame:
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    a = per.agg(F.min(col).alias("min_id"), F.max(col).alias("max_id"),
                F.sum("_c").cast("bigint").alias("total_rows"), F.count(F.lit(1)).alias("distinct_ids"),
                F.count_if(F.col("_c") > 1).alias("duplicated_ids"))
    a = a.withColumns({"extra_deliveries": F.col("total_rows") - F.col("distinct_ids"),
                       "missing_ids": F.col("max_id") - F.col("min_id") + 1 - F.col("distinct_ids")})
    # A global aggregate of an empty input is one row of nulls: fail instead of passing.
    passed = F.when(F.coalesce(F.col("total_rows"), F.lit(0)) == 0,
                    F.raise_error(F.lit("delivery audit: no ids were delivered"))).otherwise(
        (F.col("duplicated_ids") == 0) & (F.col("missing_ids") == 0))
    return a.select("min_id", "max_id", "total_rows", "distinct_ids", "duplicated_ids", "extra_deliveries",
                    "missing_ids", passed.cast("boolean").alias("passed"))
