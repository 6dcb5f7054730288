"""Order versions, reconciliation with the event queue and products bought together."""

from __future__ import annotations

import itertools
import json
from collections import Counter

import pytest

from ledgerline.operators import order_audits
from ledgerline.operators.orders import parse_order_snapshot
from ledgerline.plans import orders as plans
from tests.oracle import assert_same_rows, run_sql

REQUESTS = "seq long, received_at timestamp, method string, order_id long, body string"
ORDERS = "id long, order_number string, items string, amount double, delivery_address string, status string"


@pytest.mark.parametrize("name,sql", [("order_event_reconciliation", order_audits.ORDER_EVENT_RECONCILIATION_SQL),
                                      ("items_bought_together", order_audits.ITEMS_BOUGHT_TOGETHER_SQL)])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, path), run_sql(path, sql), rel=1e-9)


def test_requests_without_a_change_start_no_version(spark):
    # Requests made up for the test: one changes nothing, one is refused, one is delivered twice.
    bodies = [("PUT", 1, {"status": "new"}), ("PUT", 1, {"status": "sent"}), ("PUT", 1, {"amount": -1}), ("PUT", 1, {}),
              ("PUT", 1, {"items": [{"name": "pen", "quantity": 1}]}), ("PUT", 1, {"amount": "2.5"}), ("DELETE", 1, None)]
    log = [(i + 1, None, method, key, body and json.dumps(body)) for i, (method, key, body) in enumerate(bodies)]
    orders = parse_order_snapshot(spark.createDataFrame([(1, "N1", '["pen"]', 1.0, "Long street 10", "new")], ORDERS))
    got = order_audits.order_history(orders, spark.createDataFrame(log + log[1:2], REQUESTS)).collect()
    assert sorted((r.version, r.from_seq, r.to_seq, r.status, r.amount) for r in got) == [
        (1, None, 2, "new", 1.0), (2, 2, 6, "sent", 1.0), (3, 6, 7, "sent", 2.5)]


def test_very_long_orders_are_paired_in_blocks(spark):
    baskets = [[f"item {i:02}" for i in range(23)], [" item 01 ", "item 01", "", "Item 01", "item 07"], [], ["item 02"]]
    rows = [(i, str(i), json.dumps(names), 1.0, "", "") for i, names in enumerate(baskets)]
    got = order_audits.items_bought_together(spark.createDataFrame(rows, ORDERS), names_at_once=4).collect()
    sets = [{n.strip() for n in names} - {""} for names in baskets]
    held = Counter(n for s in sets for n in s)
    want = Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    assert {(r.item_a, r.item_b): (r.orders, round(r.lift, 9)) for r in got} == {
        (a, b): (n, round(n * 4 / (held[a] * held[b]), 9)) for (a, b), n in want.items()}
    assert len(got) == len(want)
