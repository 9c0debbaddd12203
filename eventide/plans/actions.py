"""Jobs over the app event stream (user_actions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import (decimal_sum, epoch_us, json_field, json_is_object, norm_lower, norm_upper,
                                seconds_between)
from eventide.operators.aggregates import (count_min_estimate, count_min_params, count_min_sketch,
                                          distinct_sketch, exact_percentiles, merge_sketches, salted_aggregate)
from eventide.operators.dedup import distinct_by
from eventide.operators.joins import as_of_join, field_history
from eventide.operators.scan import (joined_intervals, lag_split, next_match_split, prefix_split, segments_split,
                                     sessions_split)
from eventide.operators.windows import tumble
from eventide.session import run_dir
from eventide.sources.tables import SCHEMAS, ensure_utc, read_files, read_table, table_path

ACTIONS = ["view", "search", "add_to_cart", "remove_from_cart", "purchase", "login_success", "login_fail",
           "logout", "password_change", "email_change", "phone_change"]


def clean_actions(spark: SparkSession, root: str, drop_null_time: bool = True, where=None) -> DataFrame:
    """Distinct actions (one per action_id) with action trimmed and lower-cased.

    Copies of an id are identical rows, so row filters (`where`, null event
    times) run before deduplication: they reach the scan and shrink the shuffle.
    """
    df = read_table(spark, root, "user_actions").withColumn("action", norm_lower("action"))
    if drop_null_time:
        df = df.where(F.col("event_time").isNotNull())
    if where is not None:
        df = df.where(where)
    return distinct_by(df, "action_id")


def user_activity_features(spark: SparkSession, root: str) -> DataFrame:
    """Per user: views, purchases, distinct products and a multiset of action types."""
    a = clean_actions(spark, root, drop_null_time=False).select("user_id", "action", "product_id")
    per_action = a.groupBy("user_id", "action").agg(F.count(F.lit(1)).alias("c"))
    counts = per_action.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("action", "c"))).alias("action_counts"),
        F.coalesce(F.sum(F.when(F.col("action") == "view", F.col("c"))), F.lit(0)).cast("bigint").alias("views"),
        F.coalesce(F.sum(F.when(F.col("action") == "purchase", F.col("c"))), F.lit(0)).cast("bigint")
         .alias("purchases"))
    products = a.groupBy("user_id").agg(F.count_distinct("product_id").alias("distinct_products"))
    return counts.join(products, "user_id").select("user_id", "views", "purchases", "distinct_products",
                                                   "action_counts")


def daily_distinct_users_sketch(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per UTC day; the whole-period row merges the daily sketches."""
    a = read_table(spark, root, "user_actions").where(F.col("event_time").isNotNull())
    daily = distinct_sketch(a.withColumn("day", F.to_date("event_time")), ["day"], "user_id")
    total = merge_sketches(daily, []).select(F.lit(None).cast("date").alias("day"), "sketch")
    both = daily.unionByName(total)
    return both.select("day", F.hll_sketch_estimate("sketch").cast("bigint").alias("users_estimate"))


def product_view_frequency_sketch(spark: SparkSession, root: str, epsilon: float = 0.001,
                                  delta: float = 0.01) -> DataFrame:
    """Approximate view counts per product from a Count-Min sketch of fixed size."""
    views = (read_table(spark, root, "user_actions")
             .where((norm_lower("action") == "view") & F.col("product_id").isNotNull())
             .select("product_id"))
    width, depth = count_min_params(epsilon, delta)
    sketch = count_min_sketch(views, "product_id", width, depth)
    items = views.distinct()
    return count_min_estimate(items, "product_id", sketch, width, depth).select(
        "product_id", F.col("estimate").cast("bigint"))


def salted_user_totals(spark: SparkSession, root: str, salts: int = 32) -> DataFrame:
    """Per-user action counts and spend in two stages (salted by action id), exact."""
    a = clean_actions(spark, root, drop_null_time=False)
    out = salted_aggregate(a, "user_id",
                           {"actions": F.count(F.lit(1)), "spend": F.sum("amount")},
                           {"actions": "sum", "spend": "sum"}, salts=salts, salt_col="action_id")
    return out.select("user_id", F.col("actions").cast("bigint"),
                      F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"))


def action_scalar_features(spark: SparkSession, root: str) -> DataFrame:
    """Row-wise string, date, hash, JSON-path and conditional features of each action."""
    a = distinct_by(read_table(spark, root, "user_actions"), "action_id")
    page = json_field("props", "page", "string")
    digits = F.regexp_extract(page, r"/p/(\d+)", 1)
    return a.select(
        "action_id",
        norm_upper("action").alias("action_upper"),
        page.alias("page"),
        F.when(digits != "", digits.try_cast("bigint")).alias("page_product"),
        F.md5(F.col("ip")).alias("ip_md5"),
        F.date_format("event_time", "yyyy-MM-dd").alias("event_day"),
        F.hour("event_time").alias("hour"),
        F.col("device").isin("ios", "android").alias("is_mobile"),
    )


def action_props_decode(spark: SparkSession, root: str) -> DataFrame:
    """Tolerant decode of the JSON payload into typed fields, flagging unparsable records."""
    a = distinct_by(read_table(spark, root, "user_actions"), "action_id")
    return a.select("action_id", json_field("props", "page", "string").alias("page"),
                    json_field("props", "ref", "string").alias("ref"),
                    json_field("props", "dwell_ms", "bigint").alias("dwell_ms"),
                    json_is_object("props").alias("parse_ok"))


def validate_actions(df: DataFrame) -> DataFrame:
    """Derived columns and the first failing check of each action (null when valid)."""
    d = df.withColumns({"action_norm": norm_lower("action"), "event_date": F.to_date("event_time")})
    reason = (F.when(F.col("event_time").isNull(), F.lit("null_event_time"))
               .when(~F.col("action_norm").isin(*ACTIONS), F.lit("unknown_action"))
               .when(F.col("props").isNotNull() & ~json_is_object("props"), F.lit("bad_props")))
    return d.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def action_ingest_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validate each distinct action; valid ones go to a clean table, others with their reason to a dead-letter folder."""
    ensure_utc(spark)
    files = read_files(spark, table_path(root, "user_actions"), schema=SCHEMAS["user_actions"])
    checked = validate_actions(distinct_by(files, "action_id"))
    path = run_dir(spark, "ingested_actions")
    output = F.when(F.col("valid"), "clean").otherwise("dead_letter")
    checked.withColumn("output", output).write.partitionBy("output").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select("action_id", "action_norm", "event_date", "valid", "reason")


def hourly_action_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling one-hour windows: events and distinct users per action type."""
    a = tumble(clean_actions(spark, root), "event_time", "1 hour")
    return a.groupBy("window_start", "window_end", "action").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def hourly_top_products(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n most purchased products in each hourly window."""
    p = clean_actions(spark, root, where=(F.col("action") == "purchase") & F.col("product_id").isNotNull())
    counts = tumble(p, "event_time", "1 hour").groupBy("window_start", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"))
    w = Window.partitionBy("window_start").orderBy(F.desc("purchases"), "product_id")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
                  .select("window_start", "rank", "product_id", "purchases"))


def user_sessions(spark: SparkSession, root: str, gap_us: int = 1_800_000_000) -> DataFrame:
    """Sessions per user split by more than 30 minutes of inactivity.

    Sessions are numbered per (user, hour block) and stitched across blocks, so
    a user active around the clock does not become one task.
    """
    a = sessions_split(clean_actions(spark, root), "user_id", "event_time", gap_us, tie=["action_id"])
    return a.groupBy("user_id", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.timestamp_micros(F.max(epoch_us("event_time")) + F.lit(gap_us)).alias("session_end"),
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("action") == "purchase").alias("purchases")).drop(
        "_session")


def session_funnel_conversion(spark: SparkSession, root: str, gap_us: int = 1_800_000_000) -> DataFrame:
    """Hourly funnel over sessions: sessions with a view, a cart add and a purchase."""
    a = sessions_split(clean_actions(spark, root), "user_id", "event_time", gap_us, tie=["action_id"])
    s = a.groupBy("user_id", "_session").agg(
        F.min("event_time").alias("session_start"),
        F.max((F.col("action") == "view").cast("int")).alias("v"),
        F.max((F.col("action") == "add_to_cart").cast("int")).alias("c"),
        F.max((F.col("action") == "purchase").cast("int")).alias("p"))
    return (s.groupBy(F.date_trunc("hour", "session_start").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("sessions"), F.sum("v").cast("bigint").alias("with_view"),
                  F.sum("c").cast("bigint").alias("with_cart"), F.sum("p").cast("bigint").alias("with_purchase"))
             .withColumn("conversion", F.col("with_purchase") / F.col("sessions")))


def hot_key_report(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The heaviest users and their share of all distinct actions."""
    a = distinct_by(read_table(spark, root, "user_actions").select("action_id", "user_id"), "action_id")
    per_user = a.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    total = per_user.agg(F.sum("actions")).scalar()
    top_users = per_user.orderBy(F.desc("actions"), "user_id").limit(top)
    w = Window.orderBy(F.desc("actions"), "user_id")
    return top_users.select(F.row_number().over(w).alias("rank"), "user_id", "actions",
                            (F.col("actions") / total).alias("share"))


def lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Arrival lag per ingest shard: p50, p99, p99.9 and maximum, for choosing a watermark delay."""
    a = clean_actions(spark, root).withColumn("lag", seconds_between("arrival_time", "event_time"))
    # The maximum is the percentile at p = 1, so one pass gives all four figures.
    pct = exact_percentiles(a, ["source"], "lag", {"p50": 0.5, "p99": 0.99, "p999": 0.999, "max_lag": 1.0})
    return pct.select("source", F.col("n").alias("rows"), "p50", "p99", "p999", "max_lag")


def source_progress_report(spark: SparkSession, root: str, idle_after: str = "1 hour",
                           max_drift: str = "30 minutes") -> DataFrame:
    """Per ingest shard: progress, idleness, drift and the combined watermark over active shards."""
    a = distinct_by(read_table(spark, root, "user_actions"), "action_id")
    per = a.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("max_event_time"),
                                  F.max("arrival_time").alias("last_arrival"))
    # One row per shard: the report itself is tiny, so a global window is fine here.
    w = Window.partitionBy()
    idle = F.col("last_arrival") < F.max("last_arrival").over(w) - F.expr(f"INTERVAL {idle_after}")
    per = per.withColumn("idle", idle)
    active_max = F.max(F.when(~F.col("idle"), F.col("max_event_time"))).over(w)
    active_min = F.min(F.when(~F.col("idle"), F.col("max_event_time"))).over(w)
    return per.select("source", "rows", "max_event_time", "last_arrival", "idle",
                      (~F.col("idle") & (F.col("max_event_time") < active_max - F.expr(f"INTERVAL {max_drift}")))
                      .alias("drifting"),
                      active_min.alias("combined_watermark"))


def stream_profile(spark: SparkSession, root: str) -> DataFrame:
    """Data-quality profile per column: nulls, blank strings, negatives and distinct values.

    Each row is unpivoted into (column, value) pairs and counted per distinct
    value first, so the second stage sees one row per distinct value.
    """
    df = read_table(spark, root, "user_actions")
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    numeric = {"long", "integer", "decimal", "double", "float", "short", "byte"}
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 (F.lit(kinds[c] == "string") & F.col(c).rlike(r"^\s*$")).alias("blank"),
                 ((F.col(c) < 0) if kinds[c] in numeric else F.lit(False)).alias("neg"))
        for c in df.columns]))
    long = df.select(cells.alias("x")).select("x.*")
    per_value = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("c"), F.max(F.coalesce("blank", F.lit(False))).alias("blank"),
        F.max(F.coalesce("neg", F.lit(False))).alias("neg"))
    return per_value.groupBy("column_name").agg(
        F.sum("c").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("c"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.coalesce(F.sum(F.when(F.col("neg"), F.col("c"))), F.lit(0)).cast("bigint").alias("negatives"),
        F.count("value").alias("distinct_values"))


def per_user_rate_limit(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """At most `limit` actions per user and UTC minute pass; the rest are counted as dropped."""
    a = clean_actions(spark, root)
    c = a.groupBy("user_id", F.date_trunc("minute", "event_time").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("n"))
    return c.select("user_id", "minute_start", F.least("n", F.lit(limit)).cast("bigint").alias("passed"),
                    F.greatest(F.col("n") - limit, F.lit(0)).cast("bigint").alias("dropped"))


def consecutive_failure_runs(spark: SparkSession, root: str, min_len: int = 3) -> DataFrame:
    """Runs of at least three adjacent failed logins in each user's action sequence."""
    a = clean_actions(spark, root).select("user_id", "action_id", "event_time", "action")
    fail = F.col("action") == "login_fail"

    def starts_run(prev, cur):
        return (cur["action"] == "login_fail") & (prev["action"] != "login_fail")

    d = segments_split(a, "user_id", ["event_time", "action_id"], ["action"], starts_run, out="_run")
    g = d.where(fail).groupBy("user_id", "_run").agg(
        F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("fails"))
    return g.where(F.col("fails") >= min_len).select("user_id", "run_start", "run_end", "fails")


def view_then_cart_next(spark: SparkSession, root: str) -> DataFrame:
    """A view immediately followed, in the user's own order, by adding that product to the cart."""
    a = clean_actions(spark, root).select("user_id", "action_id", "event_time", "action", "product_id")
    nxt = lag_split(a, "user_id", ["event_time", "action_id"], ["action", "product_id", "action_id", "event_time"],
                    prefix="_n_", lead=True)
    hit = (F.col("action") == "view") & F.col("product_id").isNotNull() & (F.col("_n_action") == "add_to_cart") & (
        F.col("_n_product_id") == F.col("product_id"))
    return nxt.where(hit).select("user_id", F.col("action_id").alias("view_id"), F.col("_n_action_id").alias("cart_id"),
                                 "product_id", seconds_between("_n_event_time", "event_time").alias("seconds_between"))


def view_then_purchase_relaxed(spark: SparkSession, root: str) -> DataFrame:
    """Each view with the first later purchase of the same product by the user within one day."""
    a = clean_actions(spark, root, where=F.col("product_id").isNotNull() & F.col("action").isin("view", "purchase")
                      ).select("user_id", "product_id", "action_id", "event_time", "action")
    nxt = F.when(F.col("action") == "purchase", F.struct("event_time", "action_id"))
    v = next_match_split(a, ["user_id", "product_id"], ["event_time", "action_id"], {"_p": nxt})
    v = v.where((F.col("action") == "view") & F.col("_p").isNotNull())
    v = v.where(epoch_us("_p.event_time") - epoch_us("event_time") <= 86_400_000_000)
    return v.select(F.col("action_id").alias("view_id"), F.col("_p.action_id").alias("purchase_id"),
                    "user_id", "product_id")


def view_then_any_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Every (view, later purchase of the same product by the user within one day) pair."""
    from eventide.operators.joins import interval_join
    a = clean_actions(spark, root, where=F.col("product_id").isNotNull() & F.col("action").isin("view", "purchase"))
    v = a.where(F.col("action") == "view").select(
        "user_id", "product_id", F.col("action_id").alias("view_id"), F.col("event_time").alias("vt"))
    p = a.where(F.col("action") == "purchase").select(
        F.col("user_id").alias("pu"), F.col("product_id").alias("pp"), F.col("action_id").alias("purchase_id"),
        F.col("event_time").alias("pt"))
    later = (F.col("pt") > F.col("vt")) | ((F.col("pt") == F.col("vt")) & (F.col("purchase_id") > F.col("view_id")))
    j = interval_join(v, p, {"user_id": "pu", "product_id": "pp"}, "vt", "pt", 0, 86_400_000_000, extra=later)
    return j.select("view_id", "purchase_id", "user_id", "product_id")


def abandoned_carts(spark: SparkSession, root: str, timeout_us: int = 3_600_000_000) -> DataFrame:
    """Add-to-cart rows with no purchase of the user in the following hour."""
    from eventide.operators.joins import interval_join
    a = clean_actions(spark, root, where=F.col("action").isin("add_to_cart", "purchase"))
    carts = a.where(F.col("action") == "add_to_cart").select("action_id", "user_id", "product_id",
                                                             F.col("event_time").alias("cart_time"))
    buys = a.where(F.col("action") == "purchase").select(F.col("user_id").alias("bu"),
                                                         F.col("event_time").alias("bt"))
    open_carts = interval_join(carts, buys, {"user_id": "bu"}, "cart_time", "bt", 0, timeout_us,
                               how="left_anti", lower_open=True)
    return open_carts.select("action_id", "user_id", "product_id", "cart_time",
                             F.timestamp_micros(epoch_us("cart_time") + F.lit(timeout_us)).alias("expired_at"))


def expiring_action_counter(spark: SparkSession, root: str, ttl_us: int = 1_800_000_000) -> DataFrame:
    """Running per-user counter that expires 30 minutes after its last write."""
    a = clean_actions(spark, root).select("action_id", "user_id", "event_time")
    order = ["event_time", "action_id"]

    def expired(prev, cur):
        return F.unix_micros(cur["event_time"]) - F.unix_micros(prev["event_time"]) >= ttl_us

    # A counter lives from a reset to the next one; count rows within each life.
    d = segments_split(a, "user_id", order, ["event_time"], expired).drop("_blk")
    d = prefix_split(d, ["user_id", "_seg"], order, {"live_count": F.lit(1).cast("long")})
    return d.select("action_id", "user_id", "event_time", F.col("live_count").cast("bigint"))


def inactivity_alerts(spark: SparkSession, root: str, timeout_us: int = 86_400_000_000) -> DataFrame:
    """An alert one day after a user's action when no further action followed within the day."""
    t = clean_actions(spark, root).select("user_id", "event_time").distinct()
    d = lag_split(t, "user_id", ["event_time"], ["event_time"], prefix="_n_", lead=True)
    due = d.where(F.col("_n_event_time").isNull()
                  | (epoch_us("_n_event_time") - epoch_us("event_time") >= timeout_us))
    return due.select("user_id", F.col("event_time").alias("last_event"),
                      F.timestamp_micros(epoch_us("event_time") + F.lit(timeout_us)).alias("alert_time"))


def write_heavy_counter(spark: SparkSession, root: str) -> DataFrame:
    """For every action, how many distinct actions its user has sent so far (by arrival)."""
    from eventide.operators.running import running_count
    a = distinct_by(read_table(spark, root, "user_actions").select("action_id", "user_id", "arrival_time"),
                    "action_id")
    return running_count(a, "user_id", ["arrival_time", "action_id"], out="running_count").select(
        "action_id", "user_id", "running_count")


def brute_force_logins(spark: SparkSession, root: str, min_fails: int = 3, within_us: int = 60_000_000) -> DataFrame:
    """Three or more adjacent failed logins followed by a success, all within one minute.

    Over the kept (fail/success) rows, every fail run is closed by the next
    success; the match at that success starts at the earliest fail of the run
    less than a minute before it.
    """
    a = clean_actions(spark, root, where=F.col("action").isin("login_fail", "login_success"))
    is_s = (F.col("action") == "login_success").cast("long")
    g = prefix_split(a, "user_id", ["event_time", "action_id"], {"_grp": is_s}, inclusive=False)
    succ = g.where(F.col("action") == "login_success").select(
        "user_id", "_grp", F.col("event_time").alias("success_time"), F.col("ip").alias("success_ip"))
    fails = g.where(F.col("action") == "login_fail").select("user_id", "_grp", "event_time")
    j = fails.join(succ, ["user_id", "_grp"])
    j = j.where(epoch_us("success_time") - epoch_us("event_time") < within_us)
    m = j.groupBy("user_id", "_grp", "success_time", "success_ip").agg(
        F.min("event_time").alias("first_fail"), F.count(F.lit(1)).cast("int").alias("fails"))
    return m.where(F.col("fails") >= min_fails).select("user_id", "first_fail", "fails", "success_time", "success_ip")


def account_takeover_chains(spark: SparkSession, root: str, min_amount: str = "500") -> DataFrame:
    """New-IP login, then password change within 5 min, contact change within 10 more, big purchase within 24 h."""
    from eventide.operators.patterns import first_seen_flag
    a = clean_actions(spark, root).select("user_id", "action_id", "event_time", "action", "ip", "amount")
    a = first_seen_flag(a, ["user_id", "ip"], ["event_time", "action_id"], "_new_ip")
    big = (F.col("action") == "purchase") & (F.col("amount") >= F.lit(min_amount).cast("decimal(10,2)"))

    def when_(cond):
        return F.when(cond, F.struct("event_time", "action_id"))

    steps = next_match_split(a, "user_id", ["event_time", "action_id"], {
        "_pw": when_(F.col("action") == "password_change"),
        "_ct": when_(F.col("action").isin("email_change", "phone_change")),
        "_bp": when_(big)}).drop("_blk")
    logins = steps.where((F.col("action") == "login_success") & F.col("ip").isNotNull() & F.col("_new_ip"))
    logins = logins.where(epoch_us("_pw.event_time") - epoch_us("event_time") <= 300_000_000)
    pw = steps.select(F.col("action_id").alias("_pid"), F.col("_ct").alias("_pct"))
    j = logins.join(pw, logins["_pw.action_id"] == pw["_pid"])
    j = j.where(epoch_us("_pct.event_time") - epoch_us("_pw.event_time") <= 600_000_000)
    ct = steps.select(F.col("action_id").alias("_cid"), F.col("_bp").alias("_cbp"))
    j = j.join(ct, j["_pct.action_id"] == ct["_cid"])
    j = j.where(epoch_us("_cbp.event_time") - epoch_us("_pct.event_time") <= 86_400_000_000)
    buys = a.select(F.col("action_id").alias("_bid"), F.col("amount").alias("_bamt"))
    j = j.join(buys, j["_cbp.action_id"] == buys["_bid"])
    return j.select("user_id", F.col("event_time").alias("login_time"), "ip",
                    F.col("_pw.event_time").alias("password_time"), F.col("_pct.event_time").alias("contact_time"),
                    F.col("_cbp.event_time").alias("purchase_time"), F.col("_bamt").alias("amount"))


def login_failure_cooldown(spark: SparkSession, root: str, gap_us: int = 600_000_000) -> DataFrame:
    """Failed-login notices pass only when more than ten minutes passed since the last passed one."""
    from eventide.operators.folds import cooldown
    a = clean_actions(spark, root, where=F.col("action") == "login_fail").select("action_id", "user_id",
                                                                                  "event_time")
    return cooldown(a, "user_id", "event_time", ["action_id"], gap_us, strict=True)


def periodic_purchase_report(spark: SparkSession, root: str, period_us: int = 3_600_000_000) -> DataFrame:
    """Per user, one report an hour after the first purchase of each period, with that period's purchases."""
    from eventide.operators.folds import cooldown
    p = clean_actions(spark, root, where=F.col("action") == "purchase").select("action_id", "user_id",
                                                                              "event_time", "amount")
    starts = cooldown(p.select("action_id", "user_id", "event_time"), "user_id", "event_time", ["action_id"],
                      period_us, strict=False).select("user_id", F.col("event_time").alias("period_start"))
    # Each purchase belongs to the latest period start at or before it: an as-of join.
    s = starts.distinct().withColumn("_ps", F.col("period_start"))
    j = as_of_join(p, s, ["user_id"], "event_time", "period_start", ["_ps"], how="inner")
    return j.groupBy("user_id", F.col("_ps").alias("period_start")).agg(
        F.count(F.lit(1)).alias("purchases"), decimal_sum("amount", zero_if_none=True).alias("spend")).select(
        "user_id", "period_start",
        F.timestamp_micros(epoch_us("period_start") + F.lit(period_us)).alias("emit_time"), "purchases", "spend")


def login_failure_blocks(spark: SparkSession, root: str, within_us: int = 60_000_000) -> DataFrame:
    """Every failed login that two more of the user follow in less than a minute, whatever lies between."""
    a = clean_actions(spark, root, where=F.col("action") == "login_fail").select("action_id", "user_id", "event_time")
    order = ["event_time", "action_id"]
    second = lag_split(a, "user_id", order, ["event_time"], prefix="_next_", lead=True)
    third = lag_split(second, "user_id", order, ["_next_event_time"], prefix="_next", lead=True)
    end = F.col("_next_next_event_time")
    return third.where(F.unix_micros(end) - epoch_us("event_time") < within_us).select(
        F.col("action_id").alias("first_id"), "user_id", F.col("event_time").alias("first_fail"), end.alias("third_fail"))


def purchase_funnel_timeouts(spark: SparkSession, root: str, within_us: int = 86_400_000_000) -> DataFrame:
    """How far each product view got: to the cart and to a purchase after that, each within a day of the view."""
    a = clean_actions(spark, root, where=F.col("product_id").isNotNull()
                      & F.col("action").isin("view", "add_to_cart", "purchase")).select(
        "action_id", "user_id", "product_id", "event_time", "action")
    key, order = ["user_id", "product_id"], ["event_time", "action_id"]
    bought = next_match_split(a, key, order, {
        "_buy": F.when(F.col("action") == "purchase", F.struct("event_time", "action_id"))})
    steps = next_match_split(bought, key, order, {
        "_cart": F.when(F.col("action") == "add_to_cart", F.struct("event_time", "action_id", "_buy"))})
    in_time = lambda t: F.when(F.unix_micros(t) - epoch_us("event_time") <= within_us, t)
    v = steps.where(F.col("action") == "view").select(
        F.col("action_id").alias("view_id"), "user_id", "product_id", F.col("event_time").alias("view_time"),
        in_time(F.col("_cart.event_time")).alias("cart_time"),
        in_time(F.col("_cart._buy.event_time")).alias("purchase_time"))
    return v.withColumns({
        "reached": F.when(F.col("purchase_time").isNotNull(), "purchase").when(F.col("cart_time").isNotNull(), "cart")
                    .otherwise("view"),
        "closed_at": F.coalesce("purchase_time", F.timestamp_micros(epoch_us("view_time") + F.lit(within_us)))})


def vip_sessions(spark: SparkSession, root: str, gap_us: int = 1_800_000_000, vip_gap_us: int = 3_600_000_000) -> DataFrame:
    """Sessions whose inactivity gap is longer for actions that the user took as a VIP."""
    updates = read_table(spark, root, "accounts").where(F.col("segment").isNotNull())
    history = field_history(updates, "user_id", "updated_at", ["segment"])
    a = as_of_join(clean_actions(spark, root).select("action_id", "user_id", "event_time"), history, ["user_id"],
                   "event_time", "updated_at", ["segment"])
    gap = F.when(F.col("segment") == "vip", vip_gap_us).otherwise(gap_us)
    a = a.withColumn("until", F.timestamp_micros(epoch_us("event_time") + gap))
    return joined_intervals(a, "user_id", "event_time", "until", ["action_id"]).groupBy("user_id", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("until").alias("session_end"),
        F.count("*").alias("actions")).drop("_session")


def rolling_watermark_delay(spark: SparkSession, root: str, days: int = 7, accuracy: int = 16_384) -> DataFrame:
    """Per ingest shard and day, the watermark delay that the arrival lags of the last seven days suggest.

    One quantile sketch per shard and day is stored; longer periods only merge
    these. `accuracy` is the sketch's k, here a rank error below 0.1 percent.
    """
    path = run_dir(spark, "lag_summaries")
    lag = seconds_between("arrival_time", "event_time")
    clean_actions(spark, root).groupBy("source", F.to_date("arrival_time").alias("day")).agg(
        F.count("*").alias("actions"), F.max(lag).alias("max_lag"),
        F.kll_sketch_agg_double(lag, accuracy).alias("lags")).write.parquet(path)
    daily = spark.read.parquet(path)
    covered = daily.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    p99 = F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("lags", accuracy), F.lit(0.99))
    seen = daily.select("source", "day")
    return covered.join(seen, ["source", "day"]).groupBy("source", "day").agg(
        F.sum("actions").alias("actions"), F.max("max_lag").alias("max_lag"), p99.alias("p99_lag")).withColumn(
        "delay", F.col("p99_lag") * 1.5)


def marker_closed_hours(spark: SparkSession, root: str, hour_us: int = 3_600_000_000) -> DataFrame:
    """Hourly counts per ingest shard, closed by markers: a logout says that everything before it was sent.

    Only markers move a shard's watermark. Late actions are counted apart.
    """
    a = clean_actions(spark, root).select("action_id", "source", "action", "event_time", "arrival_time")
    marked = F.when(F.col("action") == "logout", epoch_us("event_time"))
    a = prefix_split(a, "source", ["arrival_time", "action_id"], {"before": marked}, how="max", inclusive=False)
    hour = F.floor(epoch_us("event_time") / hour_us)
    late = F.coalesce(F.col("before") >= (hour + 1) * hour_us, F.lit(False))
    start = lambda h: F.timestamp_micros(h * hour_us)
    counts = a.groupBy("source", start(hour).alias("hour_start")).agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"))
    # A marker that lifts the watermark closes the hours that end in between.
    earliest = a.agg(F.min(hour)).scalar()
    first = F.coalesce(F.floor(F.col("before") / hour_us), earliest)
    closed = a.withColumn("marked", marked).where("marked > coalesce(before, marked - 1)").withColumn(
        "ended", F.floor(F.col("marked") / hour_us)).where(F.col("ended") > first).select(
        "source", F.explode(F.sequence(first, F.col("ended") - 1)).alias("h"), F.col("arrival_time").alias("closed_at"))
    return counts.join(closed.select("source", start(F.col("h")).alias("hour_start"), "closed_at"),
                       ["source", "hour_start"], "left")
