"""Jobs that write: replay-safe keyed tables, partitioned files with commit markers,
compaction, hybrid history-plus-live reads and catalog partition streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import norm_lower
from eventide.operators.dedup import distinct_by
from eventide.operators.watermarks import replay_watermark_pair, thresholds_passed
from eventide.session import run_dir
from eventide.sources import sinks
from eventide.sources.tables import read_table
from eventide.streaming.landing import land_by_arrival, landing_schema
from eventide.streaming.runner import run_available

HOUR_US = 3_600_000_000


def order_upsert_sink(spark: SparkSession, root: str) -> DataFrame:
    """Stream the orders into a keyed table partitioned by event date; batches may be replayed."""
    o = read_table(spark, root, "shop_orders").select("order_id", "user_id", "amount", "currency", "event_time",
                                                      "arrival_time")
    base = run_dir(spark, "order_upsert_sink")
    land = land_by_arrival(o, f"{base}/landing", "arrival_time")
    stream = spark.readStream.schema(landing_schema(o)).option("maxFilesPerTrigger", 8).parquet(land)
    table = f"{base}/table"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["order_id"]).withColumn("event_date", F.to_date("event_time")).drop(
            "_arrived", "arrival_time")
        sinks.write_upsert_table(rows, table, ["order_id"], batch_id, partition_by=["event_date"])

    run_available(stream, f"{base}/checkpoint", upsert)
    return sinks.read_upsert_table(spark, table, ["order_id"]).select("order_id", "user_id", "amount", "currency",
                                                                      "event_time")


def partitioned_action_sink(spark: SparkSession, root: str, max_rows_per_file: int = 100_000) -> DataFrame:
    """Write the action stream exactly once into files partitioned by event date and action.

    The file sink commits a batch's files only with its checkpoint, so a
    restart neither loses nor repeats rows; copies of an id are dropped with
    state bounded by a two-day watermark on arrival time.
    """
    a = read_table(spark, root, "user_actions")
    base = run_dir(spark, "partitioned_action_sink")
    land = land_by_arrival(a, f"{base}/landing", "arrival_time")
    s = (spark.readStream.schema(landing_schema(a)).parquet(land)
         .withWatermark("arrival_time", "2 days").dropDuplicatesWithinWatermark(["action_id"])
         .withColumns({"event_date": F.to_date("event_time"), "action": norm_lower("action")}).drop("_arrived"))
    out = f"{base}/actions"
    run_available(s, f"{base}/checkpoint", fmt="parquet", path=out, partition_by=["event_date", "action"],
                  options={"maxRecordsPerFile": max_rows_per_file})
    written = spark.read.parquet(out)
    return written.groupBy("event_date", "action").agg(F.count_distinct("action_id").alias("rows"))


def hourly_partition_commit(spark: SparkSession, root: str, delay_us: int = 5 * 60_000_000,
                            commit_delay_us: int = HOUR_US) -> DataFrame:
    """Mark hourly partitions complete once the watermark passes their end plus one hour."""
    a = distinct_by(read_table(spark, root, "user_actions"), "action_id").where(F.col("event_time").isNotNull())
    a = a.withColumn("partition_start", F.date_trunc("hour", "event_time"))
    w = replay_watermark_pair(a, "event_time", ["arrival_time", "action_id"], delay_us)
    lowest = a.agg(F.min("event_time")).scalar()
    passed = thresholds_passed(w.select("wm_before", "wm_after", "arrival_time"), "wm_before", "wm_after",
                               HOUR_US, offset_us=0, lowest=lowest, out="_edge")
    commits = passed.select(F.timestamp_micros(F.unix_micros("_edge") - F.lit(HOUR_US + commit_delay_us))
                            .alias("partition_start"), F.col("arrival_time").alias("commit_arrival"))
    per_hour = a.groupBy("partition_start").agg(F.count(F.lit(1)).alias("rows"))
    report = per_hour.join(commits, "partition_start", "left").select(
        "partition_start", "rows", F.col("commit_arrival").isNotNull().alias("committed"), "commit_arrival")
    base = run_dir(spark, "hourly_partition_commit")
    part = F.date_format("partition_start", "yyyy-MM-dd'T'HH")
    sinks.write_partitioned(a.withColumn("hour", part).drop("partition_start"), f"{base}/actions", ["hour"])
    done = [r.hour for r in report.where("committed").select(part.alias("hour")).collect()]
    sinks.commit_partitions(spark, f"{base}/actions", [f"hour={h}" for h in done])
    return report


def small_file_compaction(spark: SparkSession, root: str, small_files: int = 200, target_files: int = 4) -> DataFrame:
    """Rewrite a folder of many small files into a few large ones with exactly the same rows.

    The table is reached through a pointer to its current folder; compaction
    writes a new folder and then switches the pointer, so readers never see a
    half-written state.
    """
    cols = ["action_id", "user_id", "action", "event_time", "arrival_time", "props"]
    a = read_table(spark, root, "user_actions").select(*cols)
    table = run_dir(spark, "actions_table")
    sinks.create_pointer_table(spark, a, table, files=small_files, by=["arrival_time"])
    sinks.compact(spark, table, target_files)
    return spark.read.parquet(sinks.current_location(spark, table)).select(*cols)


def hybrid_backfill_counts(spark: SparkSession, root: str, cutover: str = "2025-03-17 00:00:00") -> DataFrame:
    """Daily action counts: history read in batch up to the cutover, then the live stream.

    History and live take complementary arrival-time ranges, so nothing is lost
    or counted twice at the switch.
    """
    a = read_table(spark, root, "user_actions")
    cut = F.lit(cutover).cast("timestamp")
    history = a.where(F.col("arrival_time") < cut)
    base = run_dir(spark, "hybrid_backfill_counts")
    land = land_by_arrival(a.where(F.col("arrival_time") >= cut), f"{base}/live", "arrival_time")

    def counts(df: DataFrame) -> DataFrame:
        d = df.where(F.col("event_time").isNotNull())
        return d.groupBy(F.to_date("event_time").alias("day"), norm_lower("action").alias("action")).agg(
            F.count(F.lit(1)).alias("actions"))

    hist_counts = counts(history.dropDuplicates(["action_id"]))
    live = (spark.readStream.schema(landing_schema(a)).parquet(land)
            .withWatermark("arrival_time", "2 days").dropDuplicatesWithinWatermark(["action_id"]))
    table = f"{base}/live_counts"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.write_upsert_table(batch, table, ["day", "action"], batch_id)

    run_available(counts(live), f"{base}/checkpoint", upsert, output_mode="update")
    live_counts = sinks.read_upsert_table(spark, table, ["day", "action"])
    both = hist_counts.unionByName(live_counts)
    return both.groupBy("day", "action").agg(F.sum("actions").cast("bigint").alias("actions"))


def catalog_partition_stream(spark: SparkSession, root: str, start: str = "2025-03-17") -> DataFrame:
    """Stream a catalog table partitioned by event date from a given partition onward.

    The table is registered in the session catalog; partitions arrive in two
    steps and the same streaming query (same checkpoint) picks up the new ones.
    The partition filter is applied when each batch's files are planned, so
    earlier partitions are listed but never read.
    """
    a = distinct_by(read_table(spark, root, "user_actions"), "action_id").where(F.col("event_time").isNotNull())
    a = a.withColumn("event_date", F.to_date("event_time")).select("action_id", "source", "event_date")
    base = run_dir(spark, "catalog_partition_stream")
    loc = f"{base}/table"
    name = "actions_by_date_" + base.rsplit("-", 1)[-1]
    days = sorted(r.event_date for r in a.select("event_date").distinct().collect())
    half = days[len(days) // 2] if days else None
    first = a.where(F.col("event_date") < F.lit(half)) if half else a
    first.write.partitionBy("event_date").parquet(loc)
    spark.sql(f"CREATE TABLE {name} (action_id BIGINT, source STRING, event_date DATE) USING parquet "
              f"PARTITIONED BY (event_date) LOCATION '{loc}'")
    out = f"{base}/counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        c = batch.groupBy("event_date", "source").agg(F.count(F.lit(1)).alias("rows"))
        sinks.write_upsert_table(c.withColumn("_b", F.lit(batch_id)), out, ["event_date", "source", "_b"], batch_id)

    def run() -> None:
        s = spark.readStream.schema("action_id BIGINT, source STRING, event_date DATE").parquet(loc).where(
            F.col("event_date") >= F.lit(start).cast("date"))
        run_available(s, f"{base}/checkpoint", sink)

    run()
    if half:
        a.where(F.col("event_date") >= F.lit(half)).write.mode("append").partitionBy("event_date").parquet(loc)
        spark.sql(f"REFRESH TABLE {name}")
        run()
    got = spark.read.parquet(out)
    return got.groupBy("event_date", "source").agg(F.sum("rows").cast("bigint").alias("rows"))


def action_bloom_dedup(spark: SparkSession, root: str, fpp: float = 0.01) -> DataFrame:
    """Deduplicate actions in bounded memory with Bloom filters reset every arrival day."""
    from eventide.operators.bloom import bloom_dedup
    a = read_table(spark, root, "user_actions").select("action_id", "user_id", "action", "event_time",
                                                        "arrival_time")
    a = a.withColumn("_day", F.to_date("arrival_time"))
    out = bloom_dedup(a, "action_id", "_day", fpp=fpp, capacity=200_000)
    return out.select("action_id", "user_id", "action", "event_time")


def custom_connector(spark: SparkSession, root: str) -> DataFrame:
    """Read the orders through the user-defined source (one split per row group), write them
    twice through the user-defined sink under the same write id, and read the result."""
    from eventide.sources.connector import committed_files, register
    from eventide.sources.tables import SCHEMAS, table_path
    register(spark)
    src = (spark.read.format("shop_files").option("path", table_path(root, "shop_orders"))
           .option("schema", SCHEMAS["shop_orders"]).load())
    daily = src.dropDuplicates(["order_id"]).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    out = run_dir(spark, "custom_sink")
    for _ in range(2):
        daily.write.format("shop_files").option("path", out).option("write_id", "daily").mode("append").save()
    return spark.read.parquet(*committed_files(out, "daily"))
