"""Money in motion: payment velocity per account and the score of each suspicion rule.

Both work on one row per ``tx_id``. Velocity depends only on the account and the hour,
so payments are first added up per account and hour. The windows that follow hold at
most one row per hour of an account, however many payments it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.fraud import (amount_outliers, balance_mismatch, distinct_transactions, drained_accounts,
                                        mule_sides)
from ledgerline.session import pin


def hourly_past(tx: DataFrame, account: str, prefix: str, hours: int) -> DataFrame:
    """Per ``account`` and hour with payments: their number and sum in the ``hours`` before, as ``<prefix>_payments`` and ``<prefix>_amount``."""
    past = Window.partitionBy(account).orderBy("step").rangeBetween(-hours, -1)
    return (tx.groupBy(account, "step").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
            .select(account, "step", F.coalesce(F.sum("_n").over(past), F.lit(0)).alias(f"{prefix}_payments"),
                    F.coalesce(F.sum("_sum").over(past), F.lit(0.0)).alias(f"{prefix}_amount")))


def hourly_senders(tx: DataFrame, hours: int) -> DataFrame:
    """``receiver_senders`` per ``nameDest`` and hour with payments: who paid it in the ``hours`` before, each sender once.

    A sender counts during the hours after each of its payments. Where these stretches
    meet they are one. Adding up the starts and ends of stretches gives the number of
    senders at any hour, without a list of them.
    """
    paid = tx.select("nameDest", "nameOrig", "step").distinct()
    by_sender = Window.partitionBy("nameDest", "nameOrig").orderBy("step")
    gaps = paid.select("nameDest", "step", (F.col("step") - F.lag("step").over(by_sender)).alias("_before"),
                       (F.lead("step").over(by_sender) - F.col("step")).alias("_after"))
    starts = gaps.where(F.col("_before").isNull() | (F.col("_before") > hours)).select("nameDest", (F.col("step") + 1).alias("step"), F.lit(1).alias("_change"))
    ends = gaps.where(F.col("_after").isNull() | (F.col("_after") > hours)).select("nameDest", (F.col("step") + hours + 1).alias("step"), F.lit(-1).alias("_change"))
    asked = gaps.select("nameDest", "step", F.lit(None).cast("int").alias("_change"))
    changes = (starts.union(ends).union(asked).groupBy("nameDest", "step")
               .agg(F.coalesce(F.sum("_change"), F.lit(0)).alias("_change"), F.max(F.col("_change").isNull()).alias("_asked")))
    so_far = Window.partitionBy("nameDest").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.withColumn("receiver_senders", F.sum("_change").over(so_far)).where("_asked").select("nameDest", "step", "receiver_senders")


def payment_velocity(tx: DataFrame, hours: int = 24) -> DataFrame:
    """What each payment's sender had paid and its receiver taken in during the ``hours`` before, and from how many senders.

    The payment's own hour doesn't count. Null amounts add 0; a payment without an
    account on one side has no past there.
    """
    once = distinct_transactions(tx.select("tx_id", "step", "amount", "nameOrig", "nameDest"))
    received = hourly_past(once, "nameDest", "receiver", hours).join(hourly_senders(once, hours), ["nameDest", "step"], "left")
    found = (once.join(hourly_past(once, "nameOrig", "sender", hours), ["nameOrig", "step"], "left")
             .join(received, ["nameDest", "step"], "left"))
    return found.select("tx_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in (
        "sender_payments", "sender_amount", "receiver_payments", "receiver_amount", "receiver_senders")])


PAYMENT_VELOCITY_SQL = """
WITH d AS (SELECT DISTINCT tx_id, step, amount, nameOrig, nameDest FROM payments),
s AS (SELECT a.tx_id, count(b.tx_id) AS n, coalesce(sum(b.amount), 0) AS total FROM d a LEFT JOIN d b
      ON b.nameOrig = a.nameOrig AND b.step BETWEEN a.step - 24 AND a.step - 1 GROUP BY a.tx_id),
h AS (SELECT DISTINCT nameDest, step FROM d),
r AS (SELECT h.nameDest, h.step, count(b.tx_id) AS n, coalesce(sum(b.amount), 0) AS total, count(DISTINCT b.nameOrig) AS senders
      FROM h LEFT JOIN d b ON b.nameDest = h.nameDest AND b.step BETWEEN h.step - 24 AND h.step - 1 GROUP BY h.nameDest, h.step)
SELECT d.tx_id, s.n AS sender_payments, s.total AS sender_amount, r.n AS receiver_payments, r.total AS receiver_amount,
       r.senders AS receiver_senders
FROM d JOIN s ON d.tx_id = s.tx_id JOIN r ON d.nameDest = r.nameDest AND d.step = r.step
"""


def mule_payments(tx: DataFrame, window: int = 24) -> DataFrame:
    """``tx_id`` of payments on either side of a transfer that is cashed out soon after, without listing the pairs."""
    transfers, cashouts, match = mule_sides(tx, window)
    return (transfers.join(cashouts, match, "left_semi").select(F.col("transfer_tx_id").alias("tx_id"))
            .union(cashouts.join(transfers, match, "left_semi").select("cashout_tx_id")).distinct())


def fraud_rule_scorecard(tx: DataFrame) -> DataFrame:
    """How much labelled fraud each suspicion rule catches, and how often it is wrong.

    One row per rule: ``legacy_flag``, ``drained``, ``outlier``, ``balance_mismatch``,
    ``mule_pair``, and ``any`` for payments that at least one of them flags. The distinct
    payments are stored once and every rule is judged on them. Rules that say which
    payments they keep are joined by ``tx_id``; one aggregate then counts all rules.
    """
    once = pin(distinct_transactions(tx))
    kept = {"drained": drained_accounts(once, limit=None), "outlier": amount_outliers(once, limit=None),
            "balance_mismatch": balance_mismatch(once), "mule_pair": mule_payments(once)}
    hits = reduce(DataFrame.union, [found.select("tx_id", F.lit(rule).alias("rule")) for rule, found in kept.items()])
    flags = hits.groupBy("tx_id").agg(*[F.max(F.col("rule") == rule).alias(rule) for rule in kept])
    judged = (once.select("tx_id", "amount", (F.col("isFraud") == 1).alias("_fraud"), (F.col("isFlaggedFraud") == 1).alias("legacy_flag"))
              .join(flags, "tx_id", "left").na.fill(False))
    rules = ["legacy_flag", *kept]
    judged = judged.withColumn("any", reduce(lambda a, b: a | b, map(F.col, rules)))
    scores = judged.agg(F.count_if("_fraud").alias("_frauds"), *[F.struct(
        F.lit(rule).alias("rule"), F.count_if(rule).alias("flagged"), F.count_if(F.col(rule) & F.col("_fraud")).alias("frauds"),
        F.sum(F.when(F.col(rule) & F.col("_fraud"), F.col("amount"))).alias("fraud_amount")).alias(rule) for rule in [*rules, "any"]])
    return (scores.select("_frauds", F.inline(F.array(*rules, "any")))
            .select("rule", "flagged", "frauds", F.try_divide("frauds", "flagged").alias("precision"),
                    F.try_divide("frauds", "_frauds").alias("recall"), "fraud_amount"))


FRAUD_RULE_SCORECARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM payments),
s AS (SELECT type, avg(amount) AS a, stddev_pop(amount) AS sd FROM d WHERE type IS NOT NULL GROUP BY type),
m AS (SELECT t.tx_id AS t, c.tx_id AS c FROM d t JOIN d c ON c.nameOrig = t.nameDest AND c.amount = t.amount
      WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.tx_id > t.tx_id AND c.step BETWEEN t.step AND t.step + 24),
f AS (
  SELECT 'legacy_flag' AS rule, tx_id FROM d WHERE isFlaggedFraud = 1
  UNION SELECT 'drained', tx_id FROM d WHERE newbalanceOrig = 0 AND amount > 0
  UNION SELECT 'outlier', tx_id FROM d JOIN s ON d.type = s.type WHERE amount > a + 3 * sd
  UNION SELECT 'balance_mismatch', tx_id FROM d WHERE type IN ('CASH_OUT', 'PAYMENT', 'TRANSFER', 'DEBIT')
    AND abs(oldbalanceOrg - amount - newbalanceOrig) > 0.01
  UNION SELECT 'mule_pair', t FROM m UNION SELECT 'mule_pair', c FROM m),
g AS (SELECT * FROM f UNION SELECT 'any', tx_id FROM f),
r AS (SELECT unnest(['legacy_flag', 'drained', 'outlier', 'balance_mismatch', 'mule_pair', 'any']) AS rule)
SELECT r.rule, count(d.tx_id) AS flagged, count(CASE WHEN isFraud = 1 THEN 1 END) AS frauds,
       count(CASE WHEN isFraud = 1 THEN 1 END) / nullif(count(d.tx_id), 0) AS precision,
       count(CASE WHEN isFraud = 1 THEN 1 END) / nullif((SELECT count(*) FROM d WHERE isFraud = 1), 0) AS recall,
       sum(CASE WHEN isFraud = 1 THEN amount END) AS fraud_amount
FROM r LEFT JOIN g ON r.rule = g.rule LEFT JOIN d ON g.tx_id = d.tx_id GROUP BY r.rule
"""
