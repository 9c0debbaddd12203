"""Evaluating events against a versioned, updatable rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def rule_days(rules: DataFrame, horizon) -> DataFrame:
    """Rule versions as validity intervals, spread over the UTC days they cover.

    The day becomes an equi-join key, so evaluating events is a hash join on
    (day) with a range check instead of a join without keys. Open intervals end
    at `horizon` (a timestamp column, e.g. the latest event as a scalar).
    """
    w = Window.partitionBy("rule_id").orderBy("version_time")
    iv = rules.dropDuplicates(["rule_id", "version_time"]).withColumn("_to", F.lead("version_time").over(w))
    start = F.floor(F.unix_micros("version_time") / DAY_US)
    end = F.floor((F.unix_micros(F.coalesce("_to", horizon)) - 1) / DAY_US)
    return iv.where(start <= end).withColumn("_day", F.explode(F.sequence(start, end)))


def apply_rules(events: DataFrame, rules: DataFrame, ts: str = "event_time", key: str = "order_id") -> DataFrame:
    """One row per (event, rule) whose version in force at the event's time fires.

    A version fires when enabled, its country is null or equals ship_country,
    and the metric (amount or quantity) compares true with the threshold.
    """
    horizon = events.agg(F.max(ts)).scalar() + F.expr("INTERVAL 1 DAY")
    rd = rule_days(rules, horizon)
    e = events.withColumn("_day", F.floor(F.unix_micros(ts) / DAY_US))
    j = e.join(rd, (e["_day"] == rd["_day"]) & (e[ts] >= rd["version_time"])
               & (rd["_to"].isNull() | (e[ts] < rd["_to"])))
    value = (F.when(F.col("metric") == "amount", F.col("amount").cast("decimal(38,2)"))
              .when(F.col("metric") == "quantity", F.col("quantity").cast("decimal(38,2)")))
    th = F.col("threshold").cast("decimal(38,2)")
    cmp = (F.when(F.col("comparator") == ">", value > th)
            .when(F.col("comparator") == ">=", value >= th)
            .when(F.col("comparator") == "<", value < th))
    fires = (F.col("enabled") & (F.col("country").isNull() | (F.col("country") == F.col("ship_country")))
             & F.coalesce(cmp, F.lit(False)))
    return j.where(fires).select(key, "rule_id", "version_time", "severity", value.alias("value"))
