"""Jobs over card transactions (card_payments)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import epoch_us, haversine_km, seconds_between
from eventide.operators.dedup import distinct_by
from eventide.operators.joins import interval_join
from eventide.operators.running import running_max_by
from eventide.operators.scan import prefix_split
from eventide.operators.windows import count_blocks
from eventide.session import run_dir
from eventide.sources.tables import read_table

MIN_US = 60_000_000


def clean_payments(spark: SparkSession, root: str, where=None) -> DataFrame:
    """Distinct payments; copies are identical rows, so `where` runs before deduplication
    and reaches the scan."""
    p = read_table(spark, root, "card_payments")
    return distinct_by(p if where is None else p.where(where), "txn_id")


def running_largest_payment(spark: SparkSession, root: str) -> DataFrame:
    """For every payment, the card's largest payment so far and its txn (earliest on ties)."""
    p = clean_payments(spark, root)
    r = running_max_by(p, "card_id", ["event_time", "txn_id"], "amount", "txn_id", "max_amount", "max_txn")
    return r.select("txn_id", "card_id", "max_amount", "max_txn")


def card_count_windows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Mean amount of each full block of five consecutive payments of a card."""
    p = count_blocks(clean_payments(spark, root), "card_id", ["event_time", "txn_id"], n)
    g = p.groupBy("card_id", "block_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("txn_id", "_pos").alias("first_txn"),
        F.max_by("txn_id", "_pos").alias("last_txn"), F.avg(F.col("amount").cast("double")).alias("avg_amount"))
    return g.where(F.col("_n") == n).select("card_id", "block_no", "first_txn", "last_txn", "avg_amount")


def payment_broadcast_fx(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with the latest known rate of its currency (a small dimension)."""
    p = clean_payments(spark, root)
    fx = read_table(spark, root, "fx_rates")
    latest = fx.groupBy("currency").agg(F.max_by("rate", "update_time").alias("rate"))
    # The latest-rate table has one row per currency; adaptive execution
    # broadcasts it after measuring its size.
    j = p.join(latest, "currency", "left")
    return j.select("txn_id", "currency", "rate", (F.col("amount") * F.col("rate")).alias("amount_usd"))


def coordinated_fraud_pairs(spark: SparkSession, root: str, min_amount: int = 1000,
                            within_us: int = 5 * MIN_US, min_km: float = 1000.0) -> DataFrame:
    """Large payments by different users at one merchant within five minutes, over 1000 km apart."""
    p = clean_payments(spark, root, where=(F.col("amount") >= min_amount) & F.col("lat").isNotNull()
                       & F.col("lon").isNotNull())
    a = p.select("merchant_id", F.col("txn_id").alias("txn_a"), F.col("user_id").alias("user_a"),
                 F.col("event_time").alias("ta"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = p.select(F.col("merchant_id").alias("mb"), F.col("txn_id").alias("txn_b"), F.col("user_id").alias("user_b"),
                 F.col("event_time").alias("tb"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    extra = (F.col("txn_a") < F.col("txn_b")) & (F.col("user_a") != F.col("user_b"))
    j = interval_join(a, b, {"merchant_id": "mb"}, "ta", "tb", -within_us, within_us, extra=extra)
    j = j.withColumn("distance_km", haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")))
    return j.where(F.col("distance_km") > min_km).select(
        "merchant_id", "txn_a", "txn_b", "user_a", "user_b",
        F.abs(seconds_between("tb", "ta")).alias("seconds_apart"), "distance_km")


def card_testing_runs(spark: SparkSession, root: str, min_small: int = 3, within_us: int = 10 * MIN_US) -> DataFrame:
    """Three or more payments under 10 then one over 1000 on the same card within ten minutes.

    Each payment that is not small closes the run of small payments before it;
    when it is large, the match starts at the earliest small payment of the run
    less than ten minutes before it.
    """
    p = clean_payments(spark, root).select("card_id", "txn_id", "event_time", "amount")
    small = F.col("amount") < 10
    g = prefix_split(p, "card_id", ["event_time", "txn_id"], {"_grp": (~small).cast("long")}, inclusive=False)
    large = g.where(F.col("amount") > 1000).select("card_id", "_grp", F.col("txn_id").alias("large_txn"),
                                                   F.col("amount").alias("large_amount"),
                                                   F.col("event_time").alias("large_time"))
    smalls = g.where(small).select("card_id", "_grp", "txn_id", "event_time")
    j = smalls.join(large, ["card_id", "_grp"]).where(
        epoch_us("large_time") - epoch_us("event_time") < within_us)
    m = j.groupBy("card_id", "_grp", "large_txn", "large_amount", "large_time").agg(
        F.min_by("txn_id", F.struct("event_time", "txn_id")).alias("first_small_txn"),
        F.count(F.lit(1)).cast("int").alias("small_count"))
    return m.where(F.col("small_count") >= min_small).select(
        "card_id", "first_small_txn", "small_count", "large_txn", "large_amount", "large_time")


def spend_velocity_alerts(spark: SparkSession, root: str, limit: int = 1000, span_us: int = 5 * MIN_US,
                          quiet_us: int = MIN_US) -> DataFrame:
    """Alert when a user's five-minute card spend exceeds 1000, at most one alert per minute."""
    from eventide.operators.folds import cooldown
    p = clean_payments(spark, root).select("user_id", "txn_id", "event_time", "amount").withColumn(
        "_t", epoch_us("event_time"))
    frame = Window.partitionBy("user_id").orderBy("_t").rangeBetween(-span_us, 0)
    peers_after = Window.partitionBy("user_id", "_t").orderBy("txn_id").rowsBetween(1, Window.unboundedFollowing)
    total = (F.sum("amount").over(frame) - F.coalesce(F.sum("amount").over(peers_after), F.lit(0)))
    cand = p.withColumn("total_5min", total.cast("decimal(38,2)")).where(F.col("total_5min") > limit)
    alerts = cooldown(cand.drop("_t"), "user_id", "event_time", ["txn_id"], quiet_us, strict=False)
    return alerts.select("user_id", "txn_id", "event_time", "total_5min")


def new_ip_login_then_large_payment(spark: SparkSession, root: str, min_amount: int = 1000,
                                    within_us: int = 10 * MIN_US) -> DataFrame:
    """A login from a new IP followed within ten minutes by a payment of at least 1000 by the user."""
    from eventide.operators.patterns import first_seen_flag
    from eventide.plans.actions import clean_actions
    a = clean_actions(spark, root).select("user_id", "action_id", "event_time", "action", "ip")
    a = first_seen_flag(a, ["user_id", "ip"], ["event_time", "action_id"], "_new")
    logins = a.where((F.col("action") == "login_success") & F.col("ip").isNotNull() & F.col("_new")).select(
        "user_id", F.col("action_id").alias("login_id"), "ip", F.col("event_time").alias("lt"))
    pay = clean_payments(spark, root, where=F.col("amount") >= min_amount).select(
        F.col("user_id").alias("pu"), "txn_id", F.col("event_time").alias("pt"))
    j = interval_join(logins, pay, {"user_id": "pu"}, "lt", "pt", 0, within_us)
    return j.select("user_id", "login_id", "txn_id", "ip", seconds_between("pt", "lt").alias("seconds_after"))


def suspect_payment_triples(spark: SparkSession, root: str, below: int = 10, within_us: int = 10 * MIN_US) -> DataFrame:
    """Every three payments under 10 on one card within less than ten minutes.

    Both joins run on card and time bucket, so a busy card is spread over many tasks.
    """
    p = clean_payments(spark, root, where=F.col("amount") < below)

    def side(n: int) -> DataFrame:
        return p.select(F.col("card_id").alias(f"card_{n}"), F.col("txn_id").alias(f"txn_{n}"),
                        F.col("event_time").alias(f"t{n}"), F.col("amount").alias(f"a{n}"))

    def after(n: int):
        return F.struct(F.col(f"t{n}"), F.col(f"txn_{n}").alias("x")) > F.struct(
            F.col(f"t{n - 1}").alias(f"t{n}"), F.col(f"txn_{n - 1}").alias("x"))
    pairs = interval_join(side(1), side(2), {"card_1": "card_2"}, "t1", "t2", 0, within_us, upper_open=True,
                          extra=after(2))
    j = interval_join(pairs, side(3), {"card_1": "card_3"}, "t1", "t3", 0, within_us, upper_open=True, extra=after(3))
    return j.select(F.col("card_1").alias("card_id"), "txn_1", "txn_2", "txn_3",
                    (F.col("a1") + F.col("a2") + F.col("a3")).cast("decimal(38,2)").alias("total"))


def fraud_cases(spark: SparkSession, root: str) -> DataFrame:
    """One case per user with any alert: failed-login attacks, account takeovers, card tests and coordinated payments."""
    from eventide.plans.actions import account_takeover_chains, brute_force_logins

    def alerts(rows: DataFrame, kind: str, time: str) -> DataFrame:
        return rows.select("user_id", F.lit(kind).alias("kind"), F.col(time).alias("alert_time"))
    tests = card_testing_runs(spark, root).select(F.col("large_txn").alias("txn_id"), F.lit("card_tests").alias("kind"))
    pairs = coordinated_fraud_pairs(spark, root).select(
        F.explode(F.array("txn_a", "txn_b")).alias("txn_id"), F.lit("coordinated").alias("kind"))
    paid = tests.unionByName(pairs).join(clean_payments(spark, root).select("txn_id", "user_id", "event_time"), "txn_id")
    path = run_dir(spark, "fraud_alerts")
    (alerts(brute_force_logins(spark, root), "brute_force", "success_time")
     .unionByName(alerts(account_takeover_chains(spark, root), "takeovers", "purchase_time"))
     .unionByName(paid.select("user_id", "kind", F.col("event_time").alias("alert_time"))).write.parquet(path))
    return spark.read.parquet(path).groupBy("user_id").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("brute_force", "takeovers", "card_tests", "coordinated")],
        F.min("alert_time").alias("first_alert"), F.max("alert_time").alias("last_alert"))
