"""Supervised models on Spark ML: fraud scoring and overdue risk.

Training and scoring are distributed Spark ML stages (imputation, assembly,
scaling, logistic regression); features are built-in column expressions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import yes_no_flag
from ledgerline.operators.fraud import distinct_transactions

FRAUD_TRAIN_LAST_STEP = 600

_TX_TYPES = ["TRANSFER", "CASH_OUT", "PAYMENT", "CASH_IN", "DEBIT"]


def fraud_features(tx: DataFrame) -> DataFrame:
    """Per-row fraud features from the row's own columns (not its id or labels)."""
    amount = F.col("amount")
    old_o, new_o = F.col("oldbalanceOrg"), F.col("newbalanceOrig")
    old_d, new_d = F.col("oldbalanceDest"), F.col("newbalanceDest")
    kind = F.upper(F.trim(F.col("type")))
    feats = {f"is_{t.lower()}": (kind == t).cast("double") for t in _TX_TYPES}
    feats.update({
        "log_amount": F.log1p(F.greatest(amount, F.lit(0.0))),
        "log_old_orig": F.log1p(F.greatest(old_o, F.lit(0.0))),
        "log_old_dest": F.log1p(F.greatest(old_d, F.lit(0.0))),
        "drained": ((old_o > 0) & (new_o == 0)).cast("double"),
        "takes_all": (F.abs(amount - old_o) <= 0.01).cast("double"),
        "orig_error": F.signum(old_o - amount - new_o) * F.log1p(F.abs(old_o - amount - new_o)),
        "dest_error": F.signum(old_d + amount - new_d) * F.log1p(F.abs(old_d + amount - new_d)),
        "dest_merchant": F.col("nameDest").startswith("M").cast("double"),
        "empty_dest": ((old_d == 0) & (new_d == 0)).cast("double"),
    })
    feats["drain_transfer"] = F.col("is_transfer") * F.col("drained")
    out = tx
    for name, expr in feats.items():
        out = out.withColumn(name, expr.cast("double"))
    return out


FRAUD_FEATURES = [f"is_{t.lower()}" for t in _TX_TYPES] + [
    "log_amount", "log_old_orig", "log_old_dest", "drained", "takes_all", "orig_error", "dest_error",
    "dest_merchant", "empty_dest", "drain_transfer"]


def _scaled_logistic(features: list[str], label: str) -> Pipeline:
    imputed = [f"{c}_imp" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol=label, maxIter=100, regParam=1e-4),
    ])


def fraud_classifier(tx: DataFrame, last_train_step: int = FRAUD_TRAIN_LAST_STEP) -> DataFrame:
    """Train on hours up to ``last_train_step``, score every later transaction."""
    def rows(part):
        return fraud_features(distinct_transactions(tx.filter(part))).withColumn("_label", F.col("isFraud").cast("double"))

    train = rows(F.col("step") <= last_train_step).persist()
    model = _scaled_logistic(FRAUD_FEATURES, "_label").fit(train)
    train.unpersist()
    scored = model.transform(rows(F.col("step") > last_train_step))
    return scored.select("tx_id", vector_to_array("probability")[1].alias("fraud_score"))


CREDIT_FEATURES = ["credit_score", "income", "debt", "debt_to_income"]


def overdue_risk_model(credit: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Train on labelled clients with ``client_id % holdout_modulus != 0`` and
    return ``p_overdue`` for every held-out client."""
    rows = credit.select(
        "client_id",
        *[F.col(c).cast("double").alias(c) for c in ("credit_score", "income", "debt")],
        F.when(F.col("income") > 0, F.col("debt") / F.col("income")).alias("debt_to_income"),
        F.when(yes_no_flag(F.col("overdue")) == "yes", 1.0)
         .when(yes_no_flag(F.col("overdue")) == "no", 0.0).alias("_label"))
    held_out = F.col("client_id") % holdout_modulus == 0
    train = rows.filter(~held_out & F.col("_label").isNotNull())
    model = _scaled_logistic(CREDIT_FEATURES, "_label").fit(train)
    return model.transform(rows.filter(held_out)).select(
        "client_id", vector_to_array("probability")[1].alias("p_overdue"))


def roc_auc(scored: DataFrame, score_col: str, label_col: str) -> float:
    """Area under the ROC curve of ``score_col`` against a 0/1 ``label_col``."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol=label_col,
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score_col).cast("double").alias(score_col),
                                            F.col(label_col).cast("double").alias(label_col)))
