"""Fraud cases against the alerts' own reference SQL, and merged quantile sketches against all values."""

from __future__ import annotations

import numpy as np

from eventide.plans import actions, payments
from eventide.plans.sql import load
from tests.compare import diff, duck, duck_rows, spark_rows

ALERTS = ["brute_force_logins", "account_takeover_chains", "card_testing_runs", "coordinated_fraud_pairs"]
CASES = """
WITH p AS (SELECT DISTINCT ON (txn_id) txn_id, user_id, event_time FROM card_payments),
t AS (SELECT large_txn AS txn_id, 'c' AS kind FROM card_testing_runs UNION ALL SELECT txn_a, 'p' FROM coordinated_fraud_pairs
  UNION ALL SELECT txn_b, 'p' FROM coordinated_fraud_pairs),
a AS (SELECT user_id, 'b' AS kind, success_time AS alert_time FROM brute_force_logins UNION ALL
  SELECT user_id, 't', purchase_time FROM account_takeover_chains UNION ALL SELECT user_id, kind, event_time FROM t JOIN p USING (txn_id))
SELECT user_id, count(*) FILTER (WHERE kind = 'b') AS brute_force, count(*) FILTER (WHERE kind = 't') AS takeovers,
  count(*) FILTER (WHERE kind = 'c') AS card_tests, count(*) FILTER (WHERE kind = 'p') AS coordinated, min(alert_time) AS first_alert, max(alert_time) AS last_alert
FROM a GROUP BY 1
"""


def test_fraud_cases(spark, root):
    con = duck(root)
    for name in ALERTS:
        con.execute(f"CREATE VIEW {name} AS {load(name)}")
    found = payments.fraud_cases(spark, root)
    columns, expected = duck_rows(con, CASES)
    assert found.columns == columns and len(expected) > 5
    assert diff(spark_rows(found), expected) is None


def test_merged_sketches_keep_their_rank(spark, root):
    lags = duck(root).execute("""SELECT source, CAST(arrival_time AS DATE) AS day, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS lag
        FROM (SELECT DISTINCT ON (action_id) * FROM user_actions) WHERE event_time IS NOT NULL""").df()
    found = actions.rolling_watermark_delay(spark, root).toPandas()
    assert len(found) == len(lags[["source", "day"]].drop_duplicates())
    by_source = {s: g for s, g in lags.groupby("source")}
    for r in found.itertuples():
        own, day = by_source[r.source], np.datetime64(r.day)
        days = own["day"].to_numpy().astype("datetime64[D]")
        covered = own["lag"].to_numpy()[(days <= day) & (days > day - np.timedelta64(7, "D"))]
        assert r.actions == len(covered) and r.max_lag == covered.max() and r.delay == r.p99_lag * 1.5
        assert np.abs(covered - r.p99_lag).min() < 1e-6
        assert (covered <= r.p99_lag).mean() >= 0.989 and (covered < r.p99_lag).mean() <= 0.991
