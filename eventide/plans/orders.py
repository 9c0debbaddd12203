"""Jobs over the order stream (shop_orders), alone or joined with dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import decimal_sum, epoch_us, ms_between, norm_lower, norm_upper, seconds_between
from eventide.operators.aggregates import exact_percentiles, median_by
from eventide.operators.dedup import distinct_by
from eventide.operators.joins import as_of_join, field_history, interval_join
from eventide.operators.watermarks import replay_watermark, thresholds_passed
from eventide.operators.windows import cumulate, early_firings, hop, tumble
from eventide.sources.tables import read_table

HOUR_US = 3_600_000_000
MIN_US = 60_000_000


def clean_orders(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Distinct orders: redelivered copies (same order_id, same row) count once.

    Copies are identical, so `where` runs before deduplication and reaches the scan.
    """
    o = read_table(spark, root, "shop_orders")
    return distinct_by(o if where is None else o.where(where), "order_id")


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """Each product's latest version (largest version_time)."""
    v = read_table(spark, root, "product_versions").drop("description", "embedding").dropDuplicates()
    latest = v.groupBy("product_id").agg(F.max_by(F.struct(*[c for c in v.columns if c != "product_id"]),
                                                  "version_time").alias("_v"))
    return latest.select("product_id", "_v.*")


def daily_currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and currency: count, sum, mean, minimum and maximum of order amounts."""
    o = clean_orders(spark, root).withColumns({"day": F.to_date("event_time"), "currency": norm_upper("currency")})
    return o.groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("orders"), decimal_sum("amount").alias("amount_sum"),
        F.avg(F.col("amount").cast("double")).alias("amount_avg"),
        F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max"))


def order_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Per currency: n, mean, sample deviation and interpolated p50, p90, p99 of amounts."""
    o = clean_orders(spark, root, where=F.col("amount").isNotNull()).withColumn("currency", norm_upper("currency"))
    pct = exact_percentiles(o, ["currency"], "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    stats = o.groupBy("currency").agg(F.avg(F.col("amount").cast("double")).alias("mean"),
                                      F.stddev_samp(F.col("amount").cast("double")).alias("stddev"))
    return pct.join(stats, "currency").select("currency", "n", "mean", "stddev", "p50", "p90", "p99")


def user_median_order_amount(spark: SparkSession, root: str) -> DataFrame:
    """Median order amount per user, by an aggregate UDF."""
    return median_by(clean_orders(spark, root), "user_id", "amount")


def largest_orders(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The n largest orders by amount (ties by order_id)."""
    o = clean_orders(spark, root, where=F.col("amount").isNotNull())
    top = o.orderBy(F.desc("amount"), "order_id").limit(n)
    w = Window.orderBy(F.desc("amount"), "order_id")
    return top.select(F.row_number().over(w).alias("rank"), "order_id", "user_id", "amount")


def top_products_per_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The five most ordered products of each current category."""
    counts = clean_orders(spark, root).groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    cat = current_products(spark, root).select("product_id", norm_lower("category").alias("category"))
    j = counts.join(cat, "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("orders"), "product_id")
    return j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "category", "rank", "product_id", "orders")


def rolling_user_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per order: the user's count and spend over the preceding 24 hours, and the previous amount."""
    from eventide.operators.scan import lag_split, range_window_split
    o = clean_orders(spark, root).select("order_id", "user_id", "event_time", "amount")
    r = range_window_split(o, "user_id", "event_time", 24 * HOUR_US,
                           {"orders_24h": ("count", "order_id"), "spend_24h": ("sum", "amount")})
    r = lag_split(r, "user_id", ["event_time", "order_id"], ["amount"], prefix="prev_").drop("_blk")
    return r.select("order_id", "user_id", F.col("orders_24h").cast("bigint"),
                    F.coalesce("spend_24h", F.lit(0)).cast("decimal(38,2)").alias("spend_24h"), "prev_amount")


def purchase_stream_union(spark: SparkSession, root: str) -> DataFrame:
    """App purchase events and placed orders as one purchase stream, duplicates kept."""
    a = read_table(spark, root, "user_actions").where(norm_lower("action") == "purchase").select(
        F.lit("app").alias("stream"), F.col("action_id").alias("id"), "user_id", "amount", "event_time")
    o = read_table(spark, root, "shop_orders").select(
        F.lit("orders").alias("stream"), F.col("order_id").alias("id"), "user_id", "amount", "event_time")
    return a.unionByName(o)


def order_side_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Every (order, tag) for the named outputs an order qualifies for."""
    from eventide.operators.routing import tag_rows
    from eventide.session import run_dir
    o = clean_orders(spark, root)
    tagged = tag_rows(o, {"big": F.col("amount") >= 1000,
                          "foreign_currency": norm_upper("currency") != "USD",
                          "missing_amount": F.col("amount").isNull()})
    # One folder per output: a row reaches every output whose condition it meets.
    base = run_dir(spark, "order_outputs")
    tagged.write.partitionBy("tag").parquet(base)
    return spark.read.parquet(base).select("order_id", "tag")


def hopping_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Order count and revenue in one-hour windows sliding every 15 minutes."""
    o = hop(clean_orders(spark, root), "event_time", "1 hour", "15 minutes")
    return o.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("orders"),
                                                       decimal_sum("amount", zero_if_none=True).alias("revenue"))


def cumulating_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue so far within each UTC day, at every hour step."""
    o = clean_orders(spark, root)
    c = cumulate(o, "event_time", 3600, 86400, {"orders": ("count", F.lit(1)), "revenue": ("sum", F.col("amount"))})
    return c.select("window_start", "window_end", F.col("orders").cast("bigint"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def early_firing_hourly_orders(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts fired every 15 minutes of event time, then finally at the window end."""
    return early_firings(clean_orders(spark, root), "event_time", 3600, 900)


def user_hourly_window_join(spark: SparkSession, root: str) -> DataFrame:
    """Each user's hourly order count joined with the same hour's payment count and sum."""
    o = tumble(clean_orders(spark, root), "event_time", "1 hour").groupBy("user_id", "window_start").agg(
        F.count(F.lit(1)).alias("orders"))
    p = tumble(distinct_by(read_table(spark, root, "card_payments"), "txn_id"), "event_time", "1 hour").groupBy(
        "user_id", "window_start").agg(F.count(F.lit(1)).alias("payments"), decimal_sum("amount").alias("paid"))
    return o.join(p, ["user_id", "window_start"]).select("user_id", "window_start", "orders", "payments", "paid")


def daily_totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), decimal_sum("amount").alias("revenue"))


def multi_sink_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Read the orders once; write a clean copy, daily totals and a debug sample."""
    from eventide.session import run_dir
    from eventide.sources.sinks import write_all
    outs = write_all(clean_orders(spark, root), {"clean": lambda d: d, "daily_totals": daily_totals},
                     run_dir(spark, "multi_sink_fanout"), debug_rows=5)
    return spark.read.parquet(outs["daily_totals"])


def order_dedup_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each order_id once, the first occurrence in arrival order winning."""
    from eventide.operators.dedup import first_seen
    return first_seen(read_table(spark, root, "shop_orders"), "order_id", ["arrival_time"])


def event_time_watermarks(spark: SparkSession, root: str, delay_us: int = 20_000_000) -> DataFrame:
    """Each order's bounded-delay watermark in force when it arrives."""
    o = clean_orders(spark, root)
    w = replay_watermark(o, "event_time", ["arrival_time", "order_id"], delay_us + 1000)
    return w.select("order_id", "arrival_time", "event_time", "watermark",
                    F.coalesce(F.col("event_time") <= F.col("watermark"), F.lit(False)).alias("is_behind"))


def classify_late(df: DataFrame, delay_us: int, window_us: int, lateness_us: int) -> DataFrame:
    """Add window_start/_end of the event's window and is_late against the replayed watermark."""
    w = replay_watermark(df, "event_time", ["arrival_time", "order_id"], delay_us + 1000)
    t = epoch_us("event_time")
    ws = t - F.pmod(t, F.lit(window_us))
    w = w.withColumns({"window_start": F.timestamp_micros(ws), "window_end": F.timestamp_micros(ws + window_us)})
    late = epoch_us("watermark") >= epoch_us("window_end") + F.lit(lateness_us - 1000)
    return w.withColumn("is_late", F.coalesce(late, F.lit(False)))


def late_order_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Split orders into accepted and too late for hourly windows with 30 minutes of allowed lateness.

    Late orders are written to their own archive, apart from the accepted ones, and
    counted per window; the returned rows classify every distinct order.
    """
    from eventide.session import run_dir
    c = classify_late(clean_orders(spark, root), 20_000_000, HOUR_US, 30 * MIN_US).select(
        "order_id", "user_id", "amount", "event_time", "arrival_time", "window_start", "is_late")
    base = run_dir(spark, "late_orders")
    c.write.partitionBy("is_late").parquet(f"{base}/orders")
    out = spark.read.schema(c.schema).parquet(f"{base}/orders")
    out.where("is_late").groupBy("window_start").agg(F.count("*").alias("late_orders")).write.parquet(f"{base}/late_counts")
    return out.select("order_id", "window_start", F.col("is_late").cast("boolean").alias("is_late"))


def allowed_lateness_refires(spark: SparkSession, root: str, delay_us: int = 20_000_000,
                             lateness_us: int = 30 * MIN_US) -> DataFrame:
    """Hourly counts fired when the watermark passes the window end, re-fired per allowed late order."""
    from eventide.operators.watermarks import replay_watermark_pair
    o = clean_orders(spark, root)
    c = replay_watermark_pair(o, "event_time", ["arrival_time", "order_id"], delay_us + 1000,
                              before="watermark", after="_wm_after")
    t = epoch_us("event_time")
    ws = t - F.pmod(t, F.lit(HOUR_US))
    late = F.coalesce(epoch_us("watermark") >= ws + F.lit(HOUR_US + lateness_us - 1000), F.lit(False))
    c = c.withColumns({"window_start": F.timestamp_micros(ws), "is_late": late,
                       "_key": F.struct("arrival_time", "order_id")})
    # The order whose watermark first reaches window_end - 1 ms fires that window.
    lowest = o.agg(F.min("event_time")).scalar()
    lifts = thresholds_passed(c.select("watermark", "_wm_after", "_key"), "watermark", "_wm_after", HOUR_US,
                              offset_us=-1000, lowest=lowest, out="_edge")
    lifts = lifts.select(F.timestamp_micros(epoch_us("_edge") + 1000 - HOUR_US).alias("window_start"),
                         F.col("_key").alias("_lift"))
    acc = c.where(~F.col("is_late")).select("window_start", "_key")
    j = acc.join(lifts, "window_start", "left")
    on_time = F.col("_lift").isNull() | (F.col("_key") <= F.col("_lift"))
    first = j.groupBy("window_start").agg(F.count_if(on_time).alias("_c0"))
    later = j.where(~on_time).withColumn(
        "_r", F.row_number().over(Window.partitionBy("window_start").orderBy("_key")))
    fired0 = first.where(F.col("_c0") > 0).select("window_start", F.lit(0).alias("firing"),
                                                   F.col("_c0").alias("orders"))
    refires = later.join(first, "window_start").select(
        "window_start",
        F.when(F.col("_c0") > 0, F.col("_r")).otherwise(F.col("_r") - 1).cast("int").alias("firing"),
        (F.col("_c0") + F.col("_r")).alias("orders"))
    return fired0.unionByName(refires).select("window_start", "firing", F.col("orders").cast("bigint"))


def window_reconciliation(spark: SparkSession, root: str, delay_us: int = 5 * MIN_US) -> DataFrame:
    """Hourly counts of a stream that drops late rows versus a full recount, with corrections."""
    o = clean_orders(spark, root)
    w = replay_watermark(o, "event_time", ["arrival_time", "order_id"], delay_us)
    t = epoch_us("event_time")
    w = w.withColumn("window_start", F.timestamp_micros(t - F.pmod(t, F.lit(HOUR_US))))
    dropped = epoch_us("watermark") >= epoch_us("window_start") + F.lit(HOUR_US)
    per = w.groupBy("window_start").agg(F.count_if(~F.coalesce(dropped, F.lit(False))).alias("streamed"),
                                        F.count(F.lit(1)).alias("recomputed"))
    from eventide.operators.reconcile import reconcile
    streamed = per.select("window_start", F.col("streamed").alias("value")).where("value > 0")
    recomputed = per.select("window_start", F.col("recomputed").alias("value"))
    r = reconcile(streamed, recomputed, ["window_start"], "value")
    return r.select("window_start", F.col("streamed").cast("bigint"), F.col("recomputed").cast("bigint"),
                    F.col("delta").cast("bigint"))


def order_amount_in_usd(spark: SparkSession, root: str) -> DataFrame:
    """Each order's amount in USD at the currency rate valid at its event time."""
    o = clean_orders(spark, root).withColumn("currency", norm_upper("currency"))
    fx = read_table(spark, root, "fx_rates").dropDuplicates(["currency", "update_time"])
    j = as_of_join(o, fx, ["currency"], "event_time", "update_time", ["rate"], how="inner")
    return j.select("order_id", "currency", "rate", (F.col("amount") * F.col("rate")).alias("amount_usd"))


def order_price_at_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Temporal join: each order priced with the product version valid at its event time."""
    o = clean_orders(spark, root)
    v = read_table(spark, root, "product_versions").drop("description", "embedding")
    j = as_of_join(o, v, ["product_id"], "event_time", "version_time", ["version_time", "category", "price", "active"],
                   how="inner", prefix="v_")
    j = j.where(F.col("v_active"))
    return j.select("order_id", "product_id", F.col("v_version_time").alias("version_time"),
                    norm_lower("v_category").alias("category"), F.col("v_price").alias("price"),
                    (F.col("quantity") * F.col("v_price")).alias("total"))


def order_product_regular_join(spark: SparkSession, root: str) -> DataFrame:
    """Regular left join of orders with the current product row."""
    o = clean_orders(spark, root)
    p = current_products(spark, root).select("product_id", "name", "category", "active")
    return o.join(p, "product_id", "left").select("order_id", "product_id", "name", "category", "active")


PROFILE_FIELDS = ["name", "email", "home_country", "segment"]


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Partial-update merge: each field's latest non-null value per user, and the last update time."""
    a = read_table(spark, root, "accounts")
    return a.groupBy("user_id").agg(
        F.max("updated_at").alias("updated_at"),
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("updated_at"))).alias(f) for f in PROFILE_FIELDS])


def order_profile_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the user's folded profile as it stood at the order's event time."""
    o = clean_orders(spark, root)
    hist = field_history(read_table(spark, root, "accounts"), "user_id", "updated_at", PROFILE_FIELDS)
    j = as_of_join(o, hist, ["user_id"], "event_time", "updated_at", PROFILE_FIELDS, prefix="p_")
    return j.select("order_id", "user_id", *[F.col(f"p_{f}").alias(f) for f in PROFILE_FIELDS])


def order_current_profile_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Lookup join of orders with the user's current profile; a miss gives nulls."""
    o = clean_orders(spark, root)
    p = current_profiles(spark, root).select("user_id", "segment", "home_country",
                                             norm_lower("email").alias("email"))
    return o.join(p, "user_id", "left").select("order_id", "user_id", "segment", "home_country", "email")


def segment_history(spark: SparkSession, root: str, field: str = "segment") -> DataFrame:
    """Versions of one profile field: the rows where it was set."""
    a = read_table(spark, root, "accounts").where(F.col(field).isNotNull())
    return a.select("user_id", "updated_at", field).dropDuplicates(["user_id", "updated_at"])


def daily_segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per customer segment, attributed to the segment held at order time."""
    o = clean_orders(spark, root)
    j = as_of_join(o, segment_history(spark, root), ["user_id"], "event_time", "updated_at", ["segment"])
    return j.groupBy(F.to_date("event_time").alias("day"), "segment").agg(
        F.count(F.lit(1)).alias("orders"), decimal_sum("amount", zero_if_none=True).alias("revenue"),
        F.count_distinct("user_id").alias("users"))


def above_segment_average_users(spark: SparkSession, root: str) -> DataFrame:
    """Users whose total spend exceeds the average total of their current segment."""
    totals = clean_orders(spark, root).groupBy("user_id").agg(decimal_sum("amount", zero_if_none=True).alias("total"))
    seg = current_profiles(spark, root).where(F.col("segment").isNotNull()).select("user_id", "segment")
    t = totals.join(seg, "user_id")
    avg = t.groupBy("segment").agg(F.avg(F.col("total").cast("double")).alias("segment_avg"))
    return t.join(avg, "segment").where(F.col("total").cast("double") > F.col("segment_avg")).select(
        "user_id", "segment", "total", "segment_avg")


def enriched_order_facts(spark: SparkSession, root: str, write: bool = True) -> DataFrame:
    """Order facts with product version, USD amount and segment as of event time, as a keyed table."""
    o = clean_orders(spark, root).withColumn("_cur", norm_upper("currency"))
    v = read_table(spark, root, "product_versions").drop("description", "embedding")
    j = as_of_join(o, v, ["product_id"], "event_time", "version_time", ["category", "price", "active"], prefix="v_")
    fx = read_table(spark, root, "fx_rates").dropDuplicates(["currency", "update_time"])
    j = as_of_join(j, fx, {"_cur": "currency"}, "event_time", "update_time", ["rate"], prefix="fx_")
    j = as_of_join(j, segment_history(spark, root), ["user_id"], "event_time", "updated_at", ["segment"])
    facts = j.select("order_id", "user_id", norm_lower("v_category").alias("category"),
                     F.col("v_price").alias("unit_price"), F.col("v_active").alias("active"),
                     (F.col("amount") * F.col("fx_rate")).alias("amount_usd"), "segment",
                     F.to_date("event_time").alias("event_date"))
    if not write:
        return facts.drop("event_date")
    from eventide.sources.sinks import read_upsert_table, write_upsert_table
    from eventide.session import run_dir
    path = run_dir(spark, "enriched_order_facts")
    write_upsert_table(facts, path, ["order_id"], partition_by=["event_date"], batch_id=0)
    return read_upsert_table(spark, path, ["order_id"]).drop("event_date")


def dynamic_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Each order evaluated against the alert rule versions in force at its event time."""
    from eventide.operators.rules import apply_rules
    o = clean_orders(spark, root)
    rules = read_table(spark, root, "alert_rules")
    return apply_rules(o, rules)


def order_risk_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Fraud score of every order from the user's running order history.

    Running counts and sums are block-split prefix scans, so a user with very
    many orders is spread over many tasks.
    """
    from eventide.operators.scan import lag_split, prefix_split
    o = clean_orders(spark, root)
    home = segment_history(spark, root, "home_country")
    o = as_of_join(o, home, ["user_id"], "event_time", "updated_at", ["home_country"])
    order = ["event_time", "order_id"]
    s = lag_split(o, "user_id", order, ["event_time"], prefix="_prev_")
    s = prefix_split(s, "user_id", order, {"orders_so_far": F.lit(1).cast("long"),
                                            "_gmv": F.col("amount").cast("decimal(38,2)")})
    s = prefix_split(s, "user_id", order, {"_n_before": F.col("amount").isNotNull().cast("long"),
                                            "_sum_before": F.col("amount").cast("double")}, inclusive=False)
    s = s.withColumns({"ms_since_prev": ms_between("event_time", "_prev_event_time"),
                       "_prior_mean": F.when(F.col("_n_before") > 0, F.col("_sum_before") / F.col("_n_before"))})
    rapid = F.coalesce(F.col("ms_since_prev") < 5000, F.lit(False))
    spike = F.coalesce(F.col("amount").cast("double") > F.col("_prior_mean") * 10, F.lit(False))
    abroad = F.col("ship_country").isNotNull() & (F.col("home_country").isNull()
                                                  | (F.col("ship_country") != F.col("home_country")))
    points = (F.when(rapid, 30).otherwise(0) + F.when(spike, 40).otherwise(0)
              + F.when(abroad, 20).otherwise(0)).cast("int")
    scored = s.select("order_id", "user_id", "event_time", F.col("orders_so_far").cast("bigint"),
                      F.col("_gmv").cast("decimal(38,2)").alias("gmv_so_far"),
                      "ms_since_prev", points.alias("points"), (points > 70).alias("alert"),
                      F.coalesce(F.col("ms_since_prev") < 1000, F.lit(False)).alias("anomaly"))
    from eventide.session import run_dir
    base = run_dir(spark, "order_risk")
    scored.write.parquet(f"{base}/scored")
    out = spark.read.parquet(f"{base}/scored")
    # Fraud alerts and anomalies go to outputs of their own.
    out.where("alert").write.parquet(f"{base}/alerts")
    out.where("anomaly").write.parquet(f"{base}/anomalies")
    return out


def category_revenue_windows(spark: SparkSession, root: str, delay_us: int = 30_000_000,
                             lateness_us: int = 10 * MIN_US) -> DataFrame:
    """Revenue per category in one-minute windows, priced at order time, with ten minutes of lateness."""
    o = clean_orders(spark, root)
    v = read_table(spark, root, "product_versions").drop("description", "embedding")
    # Orders without a version still move the watermark, so it is taken before the join.
    c = as_of_join(classify_late(o, delay_us, MIN_US, lateness_us), v, ["product_id"], "event_time", "version_time",
                   ["category", "price", "active"], how="inner", prefix="v_")
    priced = c.where(F.col("v_active") & F.col("v_price").isNotNull())
    windows = priced.where(~F.col("is_late")).groupBy(
        norm_lower("v_category").alias("category"), "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        decimal_sum(F.col("quantity") * F.col("v_price"), zero_if_none=True).alias("revenue"))
    from eventide.session import run_dir
    from eventide.sources.sinks import read_upsert_table, write_upsert_table
    base = run_dir(spark, "category_revenue")
    # Late orders are archived; window results form a table keyed by (category, window).
    priced.where("is_late").drop("watermark").write.parquet(f"{base}/late_orders")
    write_upsert_table(windows, f"{base}/windows", ["category", "window_start"], batch_id=0)
    return read_upsert_table(spark, f"{base}/windows", ["category", "window_start"]).select(
        "category", "window_start", "window_end", "orders", "units", "revenue")


def payment_order_interval_join(spark: SparkSession, root: str, upper_us: int = 10 * MIN_US) -> DataFrame:
    """Each card payment matched to the same user's orders placed up to ten minutes before it."""
    o = clean_orders(spark, root).select("order_id", "user_id", F.col("event_time").alias("ot"))
    p = distinct_by(read_table(spark, root, "card_payments"), "txn_id").select(
        "txn_id", F.col("user_id").alias("pu"), F.col("event_time").alias("pt"))
    j = interval_join(o, p, {"user_id": "pu"}, "ot", "pt", 0, upper_us)
    return j.select("order_id", "txn_id", "user_id", seconds_between("pt", "ot").alias("seconds_after"))


def user_order_summary_table(spark: SparkSession, root: str) -> DataFrame:
    """Materialized per-user order totals kept fresh from the order stream.

    The continuous refresh streams the orders (landed in arrival order) and
    upserts changed users per batch; the table is then read back. Files may arrive
    in any order: all order ids seen stay in the state store, none expires.
    """
    from eventide.session import run_dir
    from eventide.streaming.landing import land_by_arrival, landing_schema
    from eventide.streaming.materialized import MaterializedTable
    raw = read_table(spark, root, "shop_orders")
    base = run_dir(spark, "user_order_summary")
    land = land_by_arrival(raw, f"{base}/landing", "arrival_time")
    source = (spark.readStream.schema(landing_schema(raw)).option("maxFilesPerTrigger", 8).parquet(land)
              .dropDuplicates(["order_id"]))
    mt = MaterializedTable(spark, f"{base}/table", user_order_summary, ["user_id"])
    mt.start(source, available_now=True)
    return mt.read().select("user_id", "orders", "gmv", "first_order", "last_order")


def user_order_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                         decimal_sum("amount", zero_if_none=True).alias("gmv"),
                                         F.min("event_time").alias("first_order"),
                                         F.max("event_time").alias("last_order"))


def order_amount_approx_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order amounts per currency in one pass (bounded memory per currency)."""
    o = clean_orders(spark, root, where=F.col("amount").isNotNull()).withColumn("currency", norm_upper("currency"))
    q = o.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(
        F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who first ordered in a week, how many ordered in each later week."""
    o = clean_orders(spark, root, where=F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    weeks = o.select("user_id", F.date_trunc("week", "event_time").cast("date").alias("week")).distinct()
    # One row per user and week: a user's window is bounded by the time span.
    w = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    c = w.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(
        Window.partitionBy("cohort_week"))
    return c.withColumn("cohort_size", size).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"), "cohort_size",
        "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def order_rate_drop_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Minutes with less than half of the previous minute's orders, silent minutes included."""
    o = clean_orders(spark, root, where=F.col("event_time").isNotNull())
    per = o.groupBy(F.date_trunc("minute", "event_time").alias("minute_start")).agg(F.count(F.lit(1)).alias("orders"))
    last = o.agg(F.date_trunc("minute", F.max("event_time"))).scalar()
    # Only a minute after one with orders can alert, so silent stretches need no rows of their own.
    before = per.select((F.col("minute_start") + F.expr("INTERVAL 1 MINUTE")).alias("minute_start"),
                        F.col("orders").alias("previous_orders")).where(F.col("minute_start") <= last)
    j = before.join(per, "minute_start", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    return j.where(F.col("orders") * 2 < F.col("previous_orders")).select(
        "minute_start", "orders", "previous_orders", (1 - F.col("orders") / F.col("previous_orders")).alias("drop"))


def order_profile_as_of_with_ties(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the profile merged from all systems as of its event time.

    Of different values a field has at one time the largest text counts.
    """
    updates = read_table(spark, root, "accounts").unionByName(read_table(spark, root, "account_syncs"))
    hist = field_history(updates, "user_id", "updated_at", PROFILE_FIELDS)
    j = as_of_join(clean_orders(spark, root), hist, ["user_id"], "event_time", "updated_at", PROFILE_FIELDS, prefix="p_")
    return j.select("order_id", "user_id", *[F.col(f"p_{f}").alias(f) for f in PROFILE_FIELDS])
