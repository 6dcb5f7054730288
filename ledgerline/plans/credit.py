"""Credit-risk jobs over the ``credit_clients`` table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import credit as ops
from ledgerline.operators import models, release
from ledgerline.session import work_path
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_table

# The report endpoint's portfolio size.
REPORT_PORTFOLIO_SIZE = 100_000


def clients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "credit_clients")


def report_with_json(report: DataFrame, path: str) -> DataFrame:
    """Write the report as one JSON object and return the flat report row."""
    sinks.write_json_report(ops.report_json(report), path)
    return report


def credit_report(spark: SparkSession, folder: str) -> DataFrame:
    report = ops.credit_report(clients(spark, folder)).cache()
    return report_with_json(report, work_path(spark, "credit_report_json"))


def generate_credit_clients(spark: SparkSession, folder: str, n: int = REPORT_PORTFOLIO_SIZE) -> DataFrame:
    """``n`` random clients in the stored portfolio's column layout."""
    return ops.generate_credit_clients(spark, n).select(*clients(spark, folder).columns)


def credit_report_generated(spark: SparkSession, folder: str) -> DataFrame:
    report = ops.credit_report(generate_credit_clients(spark, folder)).cache()
    return report_with_json(report, work_path(spark, "credit_report_generated_json"))


def median_credit_score(spark: SparkSession, folder: str) -> DataFrame:
    return ops.median_credit_score(clients(spark, folder))


def mode_overdue(spark: SparkSession, folder: str) -> DataFrame:
    return ops.mode_overdue(clients(spark, folder))


def approx_median_credit_score(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_median_credit_score(clients(spark, folder))


def overdue_rate_by_score_band(spark: SparkSession, folder: str) -> DataFrame:
    return ops.overdue_rate_by_score_band(clients(spark, folder))


def debt_to_income_by_overdue(spark: SparkSession, folder: str) -> DataFrame:
    return ops.debt_to_income_by_overdue(clients(spark, folder))


def credit_segments(spark: SparkSession, folder: str) -> DataFrame:
    return ops.credit_segments(clients(spark, folder))


def overdue_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.overdue_risk_model(clients(spark, folder))


def credit_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return ops.credit_scorecard(clients(spark, folder))


def anonymous_credit_release(spark: SparkSession, folder: str) -> DataFrame:
    return release.anonymous_credit_release(clients(spark, folder))
