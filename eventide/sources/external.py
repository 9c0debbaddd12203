"""Message-broker topics and relational databases.

These need a Kafka connector jar or a JDBC driver and a reachable service at
run time; the functions only build the reads and writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest", ending: str = "latest",
               streaming: bool = False) -> DataFrame:
    """Records of a topic between start and stop offsets: key, value, headers, timestamp, partition, offset."""
    r = spark.readStream if streaming else spark.read
    r = (r.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
          .option("startingOffsets", starting).option("includeHeaders", "true"))
    if not streaming:
        r = r.option("endingOffsets", ending)
    return r.load().select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                           "headers", "timestamp", "partition", "offset")


def to_topic_records(df: DataFrame, key: Column, headers: dict[str, Column] | None = None,
                     timestamp: Column | None = None) -> DataFrame:
    """Rows as topic records: key, JSON value of the row, optional headers and timestamp."""
    cols = [key.cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value")]
    if headers:
        cols.append(F.array(*[F.struct(F.lit(k).alias("key"), v.cast("binary").alias("value"))
                              for k, v in headers.items()]).alias("headers"))
    if timestamp is not None:
        cols.append(timestamp.alias("timestamp"))
    return df.select(*cols)


def write_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Write records (at least once; deduplicate downstream by key)."""
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def read_jdbc(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int, n: int,
              props: dict | None = None) -> DataFrame:
    """Partitioned scan: n parallel range queries on split_col."""
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper, numPartitions=n,
                           properties=props or {})


def write_jdbc_upsert(df: DataFrame, url: str, table: str, keys: list[str], batch_id: int, run_sql,
                      props: dict | None = None) -> None:
    """Idempotent upsert: write the batch to a staging table named by batch id, then
    MERGE it into the target (run_sql executes a statement on the database)."""
    staging = f"{table}_stage_{batch_id}"
    df.write.jdbc(url, staging, mode="overwrite", properties={**(props or {}), "batchsize": "1000"})
    cols = df.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    run_sql(f"MERGE INTO {table} t USING {staging} s ON ({on}) WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
    run_sql(f"DROP TABLE {staging}")
