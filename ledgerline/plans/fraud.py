"""Fraud analytics jobs over the ``payments`` table of a table folder.

Each function takes a session and the folder holding ``payments.parquet`` and
returns the analysis as a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import fraud as ops
from ledgerline.operators import graph, models, sketches, statements, velocity
from ledgerline.session import work_path
from ledgerline.sources.tables import read_table


def payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payments")


def totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return ops.totals_by_type(payments(spark, folder))


def fraud_rate_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fraud_rate_by_type(payments(spark, folder))


def drained_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drained_accounts(payments(spark, folder))


def transactions_of_types(spark: SparkSession, folder: str) -> DataFrame:
    return ops.transactions_of_types(payments(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.amount_outliers(payments(spark, folder))


def frauds_per_step(spark: SparkSession, folder: str) -> DataFrame:
    return ops.frauds_per_step(payments(spark, folder))


def amount_per_step(spark: SparkSession, folder: str) -> DataFrame:
    return ops.amount_per_step(payments(spark, folder))


def amount_stats_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return ops.amount_stats_by_type(payments(spark, folder))


def flag_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return ops.flag_confusion(payments(spark, folder))


def top_receivers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_receivers(payments(spark, folder))


def fraud_rate_by_step_type(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fraud_rate_by_step_type(payments(spark, folder))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.duplicate_transactions(payments(spark, folder))


def balance_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return ops.balance_mismatch(payments(spark, folder))


def transfer_then_cashout(spark: SparkSession, folder: str) -> DataFrame:
    return ops.transfer_then_cashout(payments(spark, folder))


def receiver_fan_in(spark: SparkSession, folder: str) -> DataFrame:
    return ops.receiver_fan_in(payments(spark, folder))


def late_transaction_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.late_transaction_rows(payments(spark, folder))


def transaction_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.row_count(payments(spark, folder))


def transaction_preview(spark: SparkSession, folder: str) -> DataFrame:
    return ops.preview(payments(spark, folder))


def fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.fraud_classifier(payments(spark, folder))


def money_flow_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.money_flow_components(payments(spark, folder))


def hops_from_fraud(spark: SparkSession, folder: str) -> DataFrame:
    return graph.hops_from_fraud(payments(spark, folder))


def receiver_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.receiver_pagerank(payments(spark, folder))


def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_senders(payments(spark, folder))


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_amount_quantiles_by_type(payments(spark, folder))


def approx_heavy_receivers(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_receivers(payments(spark, folder))


def receiver_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.receiver_risk_profile(payments(spark, folder))


def fraud_rate_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return ops.fraud_rate_by_hour_of_day(payments(spark, folder))


def sender_balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return ops.sender_balance_breaks(payments(spark, folder))


def receiver_balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return ops.receiver_balance_breaks(payments(spark, folder))


def stolen_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    return graph.stolen_money_trail(payments(spark, folder))


def payment_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return velocity.payment_velocity(payments(spark, folder))


def fraud_rule_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return velocity.fraud_rule_scorecard(payments(spark, folder))


def transaction_profile(spark: SparkSession, folder: str) -> DataFrame:
    return statements.column_profile(payments(spark, folder))


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statements; transactions that can't be booked are written to a table of their own."""
    tx = payments(spark, folder)
    tasks = statements.tasks_for(tx)
    booked, unbooked = statements.split_bookable(tx, tasks)
    unbooked.write.parquet(work_path(spark, "unbooked_transactions"))
    return statements.account_statements(booked, tasks)
