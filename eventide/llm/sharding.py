"""Shuffled training shards by a two-pass external shuffle.

First pass: a seeded hash scatters the records uniformly into buckets small
enough for memory. Second pass: each bucket is shuffled in memory by Fisher-Yates
(Spark's `shuffle`) and written. Laid end to end, the buckets are one random
order of all records, which is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventide.llm.storage import save
from eventide.sources.tables import read_table

#: Bytes of text in a bucket. The table of bucket sizes goes to every task, so
#: from MOST_BUCKETS on (a few bytes each) buckets grow instead of their number.
BUCKET_BYTES, MOST_BUCKETS = 16_000_000, 1_000_000


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 1, text_column: str = "text",
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every record in a random place of one of `shards` shards, whose row counts differ by one at most.

    Returns `row` (the record), shard (from 0) and slot (its place in the shard,
    from 0 without gaps). The columns of `docs` may have any names and hold nulls;
    repeated rows are shuffled like others. With fewer records than shards the
    last shards stay empty.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.coalesce(F.octet_length(F.col(f"`{text_column}`")), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), min(-(-size // bucket_bytes), MOST_BUCKETS))
    pick = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = (docs.select(F.struct(pick.alias("pick"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
                             .alias("record"))
                 .withColumn("bucket", F.pmod("record.pick", F.lit(buckets))).repartition("bucket"))
    shuffled = save(scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
                    .select("bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
                    .select("bucket", "place", "record.row"), "shuffled")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shuffled.groupBy("bucket").agg(F.count("*").alias("rows"))
              .select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    n = shuffled.count()
    less, longer = max(1, n // shards), n % shards
    place = F.col("start") + F.col("place")
    ahead = longer * (n // shards + 1)  # places in the shards that have a row more
    return (shuffled.join(F.broadcast(starts), "bucket").withColumn("at", place)
            .select("row",
                    F.when(F.col("at") < ahead, F.floor(F.col("at") / (n // shards + 1)))
                    .otherwise(longer + F.floor((F.col("at") - ahead) / less)).cast("int").alias("shard"),
                    F.when(F.col("at") < ahead, F.col("at") % (n // shards + 1))
                    .otherwise((F.col("at") - ahead) % less).cast("long").alias("slot")))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the records into a folder for each shard, with their slots."""
    sharded.select("row.*", F.col("slot").alias("_slot"), F.col("shard").alias("_shard")).write.partitionBy(
        "_shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, eight shards of equal row counts."""
    text = F.coalesce("row.text", F.lit(""))
    return shuffle_into_shards(read_table(spark, root, "documents").select("doc_id", "text")).select(
        F.col("row.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
