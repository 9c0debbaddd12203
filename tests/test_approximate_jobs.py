"""Sketches, indexes and models checked against their stated error bounds."""

from __future__ import annotations

import numpy as np

from eventide.plans import actions, sinks
from tests import brute


def test_daily_distinct_users_within_error(spark, root):
    got = {r.day: r.users_estimate for r in actions.daily_distinct_users_sketch(spark, root).collect()}
    a = brute.load(root, "user_actions")
    a = a[a["event_time"].notna()]
    exact = a.groupby(a["event_time"].dt.date)["user_id"].nunique().to_dict()
    exact[None] = a["user_id"].nunique()
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (3 if n < 60 else 0.05 * n), (day, got[day], n)


def test_view_frequency_sketch_bounds(spark, root):
    got = actions.product_view_frequency_sketch(spark, root).toPandas().set_index("product_id")["estimate"]
    a = brute.load(root, "user_actions")
    v = a[(a["action"].str.strip(" ").str.lower() == "view") & a["product_id"].notna()]
    exact = v.groupby("product_id").size()
    n = len(v)
    assert set(got.index) == set(exact.index.astype("int64"))
    err = got.loc[exact.index.astype("int64")].to_numpy() - exact.to_numpy()
    assert (err >= 0).all()
    assert (err <= n * 0.002).mean() >= 0.99


def test_bloom_dedup_bounds(spark, root):
    out = sinks.action_bloom_dedup(spark, root).toPandas()
    a = brute.load(root, "user_actions")
    assert not out["action_id"].duplicated().any()
    ids = a["action_id"].nunique()
    assert len(out) >= 0.98 * ids
    src = a.drop_duplicates("action_id").set_index("action_id")
    joined = out.set_index("action_id").join(src, rsuffix="_src")
    assert (joined["user_id"] == joined["user_id_src"]).all()


def test_approx_percentiles_within_rank_error(spark, root):
    from eventide.plans import orders
    got = orders.order_amount_approx_percentiles(spark, root).toPandas().set_index("currency")
    o = brute.load(root, "shop_orders").drop_duplicates("order_id")
    o = o[o["amount"].notna()]
    o["currency"] = o["currency"].str.strip(" ").str.upper()
    for cur, g in o.groupby("currency"):
        xs = np.sort(g["amount"].astype(float).to_numpy())
        n = len(xs)
        assert got.loc[cur, "n"] == n
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            lo = xs[max(0, int(np.floor((p - 0.01) * (n - 1))))]
            hi = xs[min(n - 1, int(np.ceil((p + 0.01) * (n - 1))))]
            assert lo <= got.loc[cur, name] <= hi
