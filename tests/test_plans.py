"""Plan checks: no join without keys, pruned scans and pushed filters."""

from __future__ import annotations

import re

import pytest

from eventide.plans import actions, orders, payments


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, root):
    plan = executed(orders.order_price_at_event_time(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("description" not in s and "embedding" not in s for s in schemas)
    plan = executed(actions.hourly_action_counts(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("props" not in s and "ip:" not in s for s in schemas)


def test_filters_reach_the_scan(spark, root):
    plan = executed(actions.hourly_top_products(spark, root))
    assert "IsNotNull(event_time)" in plan and "IsNotNull(product_id)" in plan
    plan = executed(payments.coordinated_fraud_pairs(spark, root))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(lat\)", plan)


def test_watermark_replay_has_no_unpartitioned_window_over_rows(spark, root):
    # Only the per-block table (bounded by the time span) may be ranked without partitions.
    df = orders.event_time_watermarks(spark, root)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [l for l in plan.split("\n") if "Window [" in l]
    unpartitioned = [l for l in windows if "windowspecdefinition(_blk" in l and "ROWS BETWEEN" in l]
    assert windows and len(unpartitioned) <= 1
