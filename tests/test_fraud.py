"""Fraud analyses against plain SQL over the same tables, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import fraud as ops
from ledgerline.plans import fraud as plans
from tests.oracle import assert_same_rows, run_sql

CASES = [
    ("totals_by_type", ops.TOTALS_BY_TYPE_SQL, True),
    ("fraud_rate_by_type", ops.FRAUD_RATE_BY_TYPE_SQL, True),
    ("drained_accounts", ops.DRAINED_ACCOUNTS_SQL, True),
    ("transactions_of_types", ops.TRANSACTIONS_OF_TYPES_SQL, False),
    ("amount_outliers", ops.AMOUNT_OUTLIERS_SQL, True),
    ("frauds_per_step", ops.FRAUDS_PER_STEP_SQL, True),
    ("amount_per_step", ops.AMOUNT_PER_STEP_SQL, True),
    ("amount_stats_by_type", ops.AMOUNT_STATS_BY_TYPE_SQL, False),
    ("flag_confusion", ops.FLAG_CONFUSION_SQL, False),
    ("top_receivers", ops.TOP_RECEIVERS_SQL, True),
    ("fraud_rate_by_step_type", ops.FRAUD_RATE_BY_STEP_TYPE_SQL, False),
    ("duplicate_transactions", ops.DUPLICATE_TRANSACTIONS_SQL, False),
    ("balance_mismatch", ops.BALANCE_MISMATCH_SQL, False),
    ("transfer_then_cashout", ops.TRANSFER_THEN_CASHOUT_SQL, False),
    ("receiver_fan_in", ops.RECEIVER_FAN_IN_SQL, False),
    ("late_transaction_rows", ops.LATE_TRANSACTION_ROWS_SQL, False),
    ("transaction_row_count", ops.TRANSACTION_ROW_COUNT_SQL, False),
    ("transaction_preview", ops.TRANSACTION_PREVIEW_SQL, True),
    ("receiver_risk_profile", ops.RECEIVER_RISK_PROFILE_SQL, False),
    ("fraud_rate_by_hour_of_day", ops.FRAUD_RATE_BY_HOUR_OF_DAY_SQL, False),
    ("sender_balance_breaks", ops.SENDER_BALANCE_BREAKS_SQL, False),
    ("receiver_balance_breaks", ops.RECEIVER_BALANCE_BREAKS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, path), run_sql(path, sql), ordered=ordered, rel=1e-7)


def _tx(spark, rows):
    cols = ops.TX_ALL
    full = [dict(zip(cols, [i + 1, 1, "T", None, "C1", 0.0, 0.0, "C2", 0.0, 0.0, 0, 0])) | r
            for i, r in enumerate(rows)]
    schema = ("tx_id bigint, step int, type string, amount double, nameOrig string, "
              "oldbalanceOrg double, newbalanceOrig double, nameDest string, oldbalanceDest double, "
              "newbalanceDest double, isFraud int, isFlaggedFraud int")
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def test_outliers_use_population_deviation(spark):
    amounts = [10.0] * 9 + [30.0, 110.0]
    tx = _tx(spark, [{"amount": a} for a in amounts])
    got = [r.amount for r in ops.amount_outliers(tx).collect()]
    assert got == [110.0]


def test_outliers_none_for_equal_or_single(spark):
    assert ops.amount_outliers(_tx(spark, [{"amount": 5.0}])).count() == 0
    assert ops.amount_outliers(_tx(spark, [{"amount": 5.0}] * 4)).count() == 0


def test_fraud_percent_one_in_three(spark):
    tx = _tx(spark, [{"isFraud": 1}, {}, {}])
    assert ops.fraud_rate_by_type(tx).first().fraud_percent == 33.33


def test_flag_confusion_counts(spark):
    pairs = [(1, 1), (1, 0), (0, 1), (0, 1), (0, 0), (None, 1)]
    tx = _tx(spark, [{"isFlaggedFraud": f, "isFraud": y} for f, y in pairs])
    r = ops.flag_confusion(tx).first()
    assert (r.true_positives, r.false_positives, r.false_negatives) == (1, 1, 2)


def test_flag_confusion_empty_is_null(spark):
    r = ops.flag_confusion(_tx(spark, [{}]).filter(F.lit(False))).first()
    assert r.true_positives is None


def test_late_rows_independent_of_partitions(spark):
    rows = [{"step": s} for s in [1, 3, 2, 5, 5, 4, 9, 1]]
    tx = _tx(spark, rows)
    want = [(3, 2, 3, 1), (6, 4, 5, 1), (8, 1, 9, 8)]
    for parts in (1, 3, 8):
        got = sorted(tuple(r) for r in ops.late_transaction_rows(tx, partitions=parts).collect())
        assert got == want
