"""Order store reads against plain SQL, plus the item and order-number rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import items as it
from ledgerline.operators import orders as ops
from ledgerline.plans import orders as plans
from tests.oracle import assert_same_rows, run_sql

CASES = [
    ("parse_order_snapshot", ops.PARSE_ORDER_SNAPSHOT_SQL, False),
    ("order_listing", ops.ORDER_LISTING_SQL, False),
    ("format_order_items", ops.FORMAT_ORDER_ITEMS_SQL, False),
    ("order_total_quantity", ops.ORDER_TOTAL_QUANTITY_SQL, False),
    ("order_totals", ops.ORDER_TOTALS_SQL, False),
    ("legacy_item_names", ops.LEGACY_ITEM_NAMES_SQL, False),
    ("items_sold_by_name", ops.ITEMS_SOLD_BY_NAME_SQL, False),
    ("remove_item_at", ops.REMOVE_ITEM_AT_SQL, False),
    ("append_item", ops.APPEND_ITEM_SQL, False),
    ("orders_by_status", ops.ORDERS_BY_STATUS_SQL, True),
    ("page_orders", ops.PAGE_ORDERS_SQL, True),
    ("orders_by_id", ops.ORDERS_BY_ID_SQL, False),
    ("orders_by_number", ops.ORDERS_BY_NUMBER_SQL, False),
    ("missing_order_ids", ops.MISSING_ORDER_IDS_SQL, False),
    ("revenue_by_status", ops.REVENUE_BY_STATUS_SQL, False),
    ("requests_per_hour", ops.REQUESTS_PER_HOUR_SQL, False),
    ("order_number_check", ops.ORDER_NUMBER_CHECK_SQL, False),
    ("order_status_transitions", ops.ORDER_STATUS_TRANSITIONS_SQL, False),
    ("add_status_column_default", plans.ADD_STATUS_COLUMN_DEFAULT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, path), run_sql(path, sql), ordered=ordered, rel=1e-9)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_items_parse_forms(spark):
    assert _one(spark, it.parse_items(F.col("v")), '[{"quantity": 2, "name": "a b"}, {"name":"\\u0436","quantity":1}]') \
        == [("a b", 2), ("ж", 1)]
    assert _one(spark, it.parse_items(F.col("v")), '["mouse", "laptop"]') == [("mouse", 1), ("laptop", 1)]
    assert _one(spark, it.parse_items(F.col("v")), "[]") == []


def test_format_and_quantity_of_empty(spark):
    empty = spark.createDataFrame([([],)], "v array<struct<name:string,quantity:int>>")
    r = empty.select(it.format_items(F.col("v")).alias("t"), it.total_quantity(F.col("v")).alias("q")).first()
    assert (r.t, r.q) == ("", 0)
    two = spark.createDataFrame([([("a", 10), ("b", 2)],)], "v array<struct<name:string,quantity:int>>")
    assert two.select(it.format_items(F.col("v"))).first()[0] == "a (10), b (2)"


def test_add_and_remove_item(spark):
    df = spark.createDataFrame([([("a", 1)],)], "v array<struct<name:string,quantity:int>>")
    out = df.select(it.add_item(F.col("v"), "  a\t", 3).alias("x"), it.add_item(F.col("v"), " \n ").alias("y"),
                    it.remove_item(F.col("v"), 0).alias("z"), it.remove_item(F.col("v"), 5).alias("w")).first()
    assert out.x == [("a", 1), ("a", 3)] and out.y == [("a", 1)] and out.z == [] and out.w == [("a", 1)]


def test_split_item_lines(spark):
    assert _one(spark, it.split_item_lines(F.col("v")), "a\r\n \n b\t") == ["a", "b"]


@pytest.mark.parametrize("number,valid", [("ORD-001", True), ("Ж_1", True), ("--", False), ("a b", False),
                                          ("A1\n", False), ("", False)])
def test_order_number_rule(spark, number, valid):
    assert _one(spark, it.is_valid_order_number(F.col("v")), number) is valid


def test_money_text(spark):
    assert _one(spark, it.format_money(F.col("v")), 1234.5, "v double") == "$1,234.50"
    assert _one(spark, it.format_money(F.col("v")), 0.125, "v double") == "$0.12"


def test_items_json_round_trip(spark, odd_dir):
    rows = plans.items_json_round_trip(spark, odd_dir).collect()
    for r in rows:
        back = [(d["name"], d["quantity"]) for d in json.loads(r.items_json)]
        assert back == [tuple(x) for x in r["items"]]


def test_dashboard(spark, sf_mid):
    d = plans.order_dashboard(spark, sf_mid).first()
    t = run_sql(sf_mid, ops.ORDER_TOTALS_SQL).iloc[0]
    assert d.total_orders == t.total_orders and d.total_items_sold == t.total_items_sold
    assert d.revenue_text == "$" + f"{t.total_revenue:,.2f}"
    want = run_sql(sf_mid, ops.ORDERS_BY_STATUS_SQL)
    assert [(s.status, s.order_count) for s in d.status_counts] == list(want.itertuples(index=False, name=None))


def test_split_item_lines_job(spark, sf_mid):
    rows = plans.split_item_lines(spark, sf_mid).collect()
    assert rows and all(all(n == n.strip() and n for n in r.item_names) for r in rows)


def test_previous_in_group_across_partitions(spark):
    from ledgerline.operators.ordered import previous_in_group
    rows = [(1, s, f"v{s}") for s in range(1, 40)] + [(2, 5, "a"), (2, 7, "b"), (3, 1, "x")]
    df = spark.createDataFrame(rows, "g bigint, s bigint, v string")
    for parts in (1, 4, 9):
        got = {(r.g, r.s): r.p for r in previous_in_group(df, "g", "s", "v", "p", partitions=parts).collect()}
        assert got[(1, 1)] is None and got[(2, 5)] is None and got[(3, 1)] is None
        assert all(got[(1, s)] == f"v{s - 1}" for s in range(2, 40)) and got[(2, 7)] == "a"
