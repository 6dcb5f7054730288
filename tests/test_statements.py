"""Column profile, account statements, credit scorecard and daily product demand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.operators import credit, order_audits, statements
from ledgerline.operators.orders import parse_order_snapshot
from ledgerline.plans import credit as credit_plans
from ledgerline.plans import fraud as fraud_plans
from tests.oracle import assert_same_rows, run_sql

CLIENTS = "client_id long, credit_score long, income long, debt long, overdue string"


@pytest.mark.parametrize("job,sql", [(fraud_plans.transaction_profile, statements.TRANSACTION_PROFILE_SQL),
                                     (fraud_plans.account_statements, statements.ACCOUNT_STATEMENTS_SQL),
                                     (credit_plans.credit_scorecard, credit.CREDIT_SCORECARD_SQL)])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), run_sql(path, sql), rel=1e-9)


def test_profile_of_empty_and_null_columns(spark):
    rows = spark.createDataFrame([(None, "", None), (None, "a", 2), (None, "a", -1)], "a double, b string, c int")
    assert [tuple(r) for r in statements.column_profile(rows).collect()] == [
        ("a", 3, 0, 0, None, None), ("b", 0, 2, 2, None, None), ("c", 1, 2, 1, -1.0, 2.0)]
    assert [tuple(r)[1:] for r in statements.column_profile(rows.limit(0)).collect()] == [(0, 0, 0, None, None)] * 3


def test_payments_to_oneself_and_unbooked_ones(spark):
    rows = [(1, 24, " cash_in ", 5.0, "A", "B"), (1, 24, " cash_in ", 5.0, "A", "B"), (2, 25, "TRANSFER", 2.0, "A", "A"),
            (3, 25, "GIFT", 9.0, "A", "B"), (4, 25, None, 9.0, "A", "B"), (5, 25, "DEBIT", None, "A", "B"), (6, 49, "DEBIT", 1.5, "A", "B")]
    booked, unbooked = statements.split_bookable(
        spark.createDataFrame(rows, "tx_id long, step int, type string, amount double, nameOrig string, nameDest string"))
    assert {r.tx_id for r in unbooked.collect()} == {3, 4, 5}
    assert {tuple(r) for r in statements.account_statements(booked).collect()} == {
        ("A", 1, 1, 5.0, 0.0, 5.0), ("B", 1, 1, 0.0, 5.0, -5.0), ("A", 2, 1, 2.0, 2.0, 5.0),
        ("A", 3, 1, 0.0, 1.5, 3.5), ("B", 3, 1, 1.5, 0.0, -3.5)}


def test_scorecard_of_few_clients(spark):
    rows = [(1, 500, None, 7, " YES"), (2, 500, None, 7, "no"), (3, None, None, 7, "No"), (4, 600, 1, 1, "maybe"), (5, 600, 1, 1, None)]
    got = credit.credit_scorecard(spark.createDataFrame(rows, CLIENTS)).collect()
    assert {tuple(r)[:6] for r in got} == {("credit_score", 0, None, None, 0, 1), ("credit_score", 1, 500, 500, 1, 1),
                                           ("income", 0, None, None, 1, 2), ("debt", 1, 7, 7, 1, 2)}
    assert credit.credit_scorecard(spark.createDataFrame([], CLIENTS)).count() == 0


def test_demand_of_days_without_orders(spark):
    # Requests made up for the test: a taken number, a repeated delivery, and a name in white space.
    def create(seq, day, number, items):
        body = {"order_number": number, "amount": 1, "delivery_address": "Long street 10", "items": [{"name": n, "quantity": q} for n, q in items]}
        return seq, dt.datetime(2024, 1, day, 23, 59, tzinfo=dt.timezone.utc), "POST", None, json.dumps(body)

    log = [create(1, 3, "N2", [("pen", 2), (" pen ", 1)]), create(2, 9, "N1", [("pen", 50)]), create(3, 1, "N3", [("Pen", 4)]),
           create(4, 9, "N2", [("pen", 50)]), create(5, 4, "N5", [("pen", 3)])]
    orders = parse_order_snapshot(spark.createDataFrame([(1, "N1", "[]", 1.0, "Long street 10", "new")],
                                                        "id long, order_number string, items string, amount double, delivery_address string, status string"))
    requests = spark.createDataFrame(log + log[:1], "seq long, received_at timestamp, method string, order_id long, body string")
    got = {(r.name, r.day.day): (r.units, r.avg_7_days) for r in order_audits.daily_item_demand(orders, requests).collect()}
    assert got == {("pen", 1): (0, 0.0), ("pen", 2): (0, 0.0), ("pen", 3): (3, 1.0), ("pen", 4): (3, 1.5),
                   ("Pen", 1): (4, 4.0), ("Pen", 2): (0, 2.0), ("Pen", 3): (0, 4 / 3), ("Pen", 4): (0, 1.0)}
    assert order_audits.daily_item_demand(orders, requests.limit(0)).count() == 0


def test_large_tables_are_dealt_to_more_tasks(spark, sf_small, monkeypatch):
    tx = fraud_plans.payments(spark, sf_small)
    monkeypatch.setattr(statements, "ROWS_A_TASK", 100)
    tasks = statements.tasks_for(tx)
    assert tasks == -(-tx.count() // 100)
    assert fraud_plans.account_statements(spark, sf_small).rdd.getNumPartitions() == tasks
