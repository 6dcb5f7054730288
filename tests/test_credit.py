"""Credit report, generator, bands, segments and the two models."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import credit as ops
from ledgerline.operators import models
from ledgerline.plans import credit as plans
from ledgerline.plans import fraud as fraud_plans
from tests.oracle import assert_same_rows, run_sql

CASES = [
    ("credit_report", ops.CREDIT_REPORT_SQL),
    ("median_credit_score", ops.MEDIAN_CREDIT_SCORE_SQL),
    ("mode_overdue", ops.MODE_OVERDUE_SQL),
    ("overdue_rate_by_score_band", ops.OVERDUE_RATE_BY_SCORE_BAND_SQL),
    ("debt_to_income_by_overdue", ops.DEBT_TO_INCOME_BY_OVERDUE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(plans, name)(spark, path), run_sql(path, sql), rel=1e-9)


def _clients(spark, scores, overdue=None):
    overdue = overdue or ["no"] * len(scores)
    rows = [(i + 1, s, 50_000, 1_000, o) for i, (s, o) in enumerate(zip(scores, overdue))]
    return spark.createDataFrame(rows, "client_id bigint, credit_score bigint, income bigint, debt bigint, overdue string")


def test_even_median_and_tied_mode(spark):
    df = _clients(spark, [300, 500, 601, 850], ["yes", "no", "yes", "no"])
    r = ops.credit_report(df).first()
    assert r.median_credit_score == 550.5 and r.mode_overdue == "no" and r.sample_size == 4


def test_report_json_shape(spark):
    df = _clients(spark, [300, 500, None], ["yes", None, "yes"])
    doc = json.loads(ops.report_json(ops.credit_report(df)).first().report)
    assert doc == {"status": "success", "metrics": {"median_credit_score": 400.0, "mode_overdue": "yes"},
                   "sample_size": 3}


def test_generator_ranges_rate_and_layout_independence(spark):
    a = ops.generate_credit_clients(spark, 100_000, seed=42, partitions=3)
    b = ops.generate_credit_clients(spark, 100_000, seed=42, partitions=11)
    assert a.exceptAll(b).count() == 0
    s = a.agg(F.min("credit_score"), F.max("credit_score"), F.avg("credit_score"), F.avg("income"),
              F.avg("debt"), F.avg((F.col("overdue") == "yes").cast("double")), F.count(F.lit(1))).first()
    assert s[0] == 300 and s[1] == 850 and abs(s[2] - 575) < 5.5
    assert abs(s[3] - 110_000) < 1_800 and abs(s[4] - 50_000) < 1_000
    assert abs(s[5] - 0.3) < 0.01 and s[6] == 100_000


def test_generated_report(spark, sf_small):
    r = plans.credit_report_generated(spark, sf_small).first()
    assert r.status == "success" and r.sample_size == 100_000 and r.mode_overdue == "no"
    assert abs(r.median_credit_score - 575) <= 5


def test_approx_median_rank_error(spark, sf_mid):
    approx = plans.approx_median_credit_score(spark, sf_mid).first().approx_median
    scores = sorted(r.credit_score for r in run_sql(sf_mid, "SELECT credit_score FROM credit_clients WHERE credit_score IS NOT NULL").itertuples())
    n = len(scores)
    ranks = [i + 1 for i, v in enumerate(scores) if v == approx]
    assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n


def test_band_850_goes_to_800(spark):
    df = _clients(spark, [800, 849, 850, 300], ["yes", " No ", "YES", "maybe"])
    got = {r.band_start: (r.clients, r.yes_count, r.no_count) for r in ops.overdue_rate_by_score_band(df).collect()}
    assert got == {800: (3, 2, 1), 300: (1, 0, 0)}


def test_segments_label_every_client(spark, sf_mid):
    seg = plans.credit_segments(spark, sf_mid)
    assert seg.count() == seg.select("client_id").distinct().count() == 4000
    assert seg.filter(F.col("segment").isNull()).count() == 0


def test_overdue_model_auc(spark, sf_mid):
    scored = plans.overdue_risk_model(spark, sf_mid)
    labels = spark.read.parquet(f"{sf_mid}/credit_clients.parquet").select(
        "client_id", F.lower(F.trim("overdue")).alias("o"))
    joined = scored.join(labels, "client_id").filter(F.col("o").isin("yes", "no")).withColumn(
        "y", (F.col("o") == "yes").cast("double"))
    assert scored.filter((F.col("p_overdue") < 0) | (F.col("p_overdue") > 1)).count() == 0
    assert models.roc_auc(joined, "p_overdue", "y") >= 0.7


def test_fraud_classifier_auc(spark, sf_mid):
    scored = fraud_plans.fraud_classifier(spark, sf_mid)
    tx = spark.read.parquet(f"{sf_mid}/payments.parquet").dropDuplicates(["tx_id"])
    joined = scored.join(tx.select("tx_id", "isFraud"), "tx_id")
    assert scored.count() == tx.filter(F.col("step") > 600).count()
    auc = models.roc_auc(joined, "fraud_score", "isFraud")
    assert auc >= 0.9, auc
