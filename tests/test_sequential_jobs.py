"""Sequential jobs (folds, matchers, replayed watermarks) against brute-force loops."""

from __future__ import annotations

import pytest

from eventide.plans import actions, commands, markets, orders, payments
from tests import brute
from tests.compare import _norm, diff, spark_rows


def rows(xs):
    return [tuple(_norm(v) for v in r) for r in xs]


CASES = {
    "login_failure_cooldown": (actions.login_failure_cooldown, brute.login_failure_cooldown),
    "periodic_purchase_report": (actions.periodic_purchase_report, brute.periodic_purchase_report),
    "spend_velocity_alerts": (payments.spend_velocity_alerts, brute.spend_velocity_alerts),
    "event_sourced_orders": (commands.event_sourced_orders, brute.event_sourced_orders),
    "place_pay_pairing": (commands.place_pay_pairing, brute.place_pay_pairing),
    "place_pay_retracting_join": (commands.place_pay_retracting_join, brute.place_pay_retracting_join),
    "price_v_shapes": (markets.price_v_shapes, lambda r: brute.price_v_shapes(r, "past_last")),
    "price_v_shapes_skip_next_row": (markets.price_v_shapes_skip_next_row,
                                     lambda r: brute.price_v_shapes(r, "next_row")),
    "allowed_lateness_refires": (orders.allowed_lateness_refires, brute.allowed_lateness_refires),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force(spark, name, scale):
    import os
    from tests.conftest import data_root
    r = data_root("sf0.01") if scale == "sf0.01" else os.path.join(os.path.dirname(data_root()), "odd")
    job, ref = CASES[name]
    problem = diff(spark_rows(job(spark, r)), rows(ref(r)))
    assert problem is None, problem
