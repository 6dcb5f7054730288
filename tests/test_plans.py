"""Physical plan properties: pushdown, pruning, partial aggregation, no Python in SQL jobs."""

from __future__ import annotations

import pytest

from ledgerline.plans import fraud, orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_type_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(fraud.transactions_of_types(spark, sf_small))
    assert "PushedFilters: [In(type" in plan


def test_only_needed_columns_are_read(spark, sf_small):
    plan = _plan(fraud.top_receivers(spark, sf_small))
    assert "ReadSchema: struct<type:string,amount:double,nameDest:string>" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, sf_small):
    plan = _plan(fraud.top_receivers(spark, sf_small))
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [fraud.totals_by_type, fraud.amount_outliers, fraud.receiver_fan_in,
                                 fraud.transfer_then_cashout, orders.order_listing, orders.order_dashboard])
def test_no_python_evaluation(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
