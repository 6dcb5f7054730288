"""Fraud analytics over the typed transaction table.

Input is a DataFrame with the columns ``tx_id, step, type, amount, nameOrig,
oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest,
isFraud, isFlaggedFraud``. ``tx_id`` is the landing order and breaks every tie
before a limit, so results never depend on partition layout. ``type`` is
compared as stored.

All groupings are two-phase hash aggregates (partial aggregation before the
shuffle), so a hot account or type is pre-combined on the map side. Every SQL
constant states the same result in plain SQL over a view named ``payments``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TX_ALL = ["tx_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
          "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]

# Transaction types whose sender balance should move by the amount.
BALANCE_TYPES = ("CASH_OUT", "PAYMENT", "TRANSFER", "DEBIT")
# Types that move money to another customer account.
MONEY_MOVE_TYPES = ("TRANSFER", "CASH_OUT")


def _round2(col):
    return F.round(col, 2)


def totals_by_type(tx: DataFrame) -> DataFrame:
    """Count, total and mean amount per type, largest total first."""
    return (tx.groupBy("type")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("avg_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("type").asc_nulls_first()))


TOTALS_BY_TYPE_SQL = """
SELECT type, count(*) AS cnt, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM payments GROUP BY type
ORDER BY total_amount DESC NULLS LAST, type NULLS FIRST
"""


def fraud_rate_by_type(tx: DataFrame) -> DataFrame:
    """Labelled fraud share per type in percent, two decimals, highest first."""
    agg = (tx.groupBy("type")
           .agg(F.count(F.lit(1)).alias("total_tx"),
                F.sum("isFraud").cast("bigint").alias("fraud_tx")))
    return (agg.withColumn("fraud_percent",
                           _round2(F.lit(100.0) * F.col("fraud_tx") / F.col("total_tx")))
            .orderBy(F.col("fraud_percent").desc(), F.col("type").asc_nulls_first()))


FRAUD_RATE_BY_TYPE_SQL = """
SELECT type, count(*) AS total_tx, CAST(sum(isFraud) AS BIGINT) AS fraud_tx,
       round(100.0 * sum(isFraud)::DOUBLE / count(*), 2) AS fraud_percent
FROM payments GROUP BY type
ORDER BY fraud_percent DESC, type NULLS FIRST
"""


def drained_accounts(tx: DataFrame, limit: int | None = 20) -> DataFrame:
    """Rows that left the sender at zero after a positive amount, in landing order."""
    out = (tx.filter((F.col("newbalanceOrig") == 0) & (F.col("amount") > 0))
           .select("tx_id", "step", "type", "amount", "nameOrig", "oldbalanceOrg",
                   "newbalanceOrig", "isFraud")
           .orderBy("tx_id"))
    return out.limit(limit) if limit is not None else out


DRAINED_ACCOUNTS_SQL = """
SELECT tx_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, isFraud
FROM payments WHERE newbalanceOrig = 0 AND amount > 0
ORDER BY tx_id LIMIT 20
"""


def transactions_of_types(tx: DataFrame, types: Sequence[str] = MONEY_MOVE_TYPES) -> DataFrame:
    """Rows whose type equals one of ``types`` exactly (pushed to the scan)."""
    return tx.filter(F.col("type").isin(list(types)))


TRANSACTIONS_OF_TYPES_SQL = """
SELECT * FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT')
"""


def amount_stats_by_type(tx: DataFrame) -> DataFrame:
    """Mean and population standard deviation of amount per type."""
    return tx.groupBy("type").agg(F.avg("amount").alias("avg_amt"),
                                  F.stddev_pop("amount").alias("std_amt"))


AMOUNT_STATS_BY_TYPE_SQL = """
SELECT type, avg(amount) AS avg_amt, stddev_pop(amount) AS std_amt
FROM payments GROUP BY type
"""


def amount_outliers(tx: DataFrame, k: float = 3.0, limit: int | None = 50) -> DataFrame:
    """Rows whose amount exceeds the type mean by more than ``k`` population deviations.

    The per-type statistics are computed first, so the planner knows their size:
    it broadcasts them when they are small, and transactions aren't shuffled.
    """
    stats = (tx.filter(F.col("type").isNotNull())
             .groupBy("type")
             .agg(F.avg("amount").alias("_avg"), F.stddev_pop("amount").alias("_std"))
             .persist())
    stats.count()
    out = (tx.filter(F.col("type").isNotNull() & F.col("amount").isNotNull())
           .join(stats, "type")
           .filter(F.col("amount") > F.col("_avg") + F.lit(k) * F.col("_std"))
           .select("tx_id", "step", "type", "amount", "isFraud")
           .orderBy("tx_id"))
    return out.limit(limit) if limit is not None else out


AMOUNT_OUTLIERS_SQL = """
WITH s AS (
  SELECT type, avg(amount) AS a, stddev_pop(amount) AS sd
  FROM payments WHERE type IS NOT NULL GROUP BY type)
SELECT p.tx_id, p.step, p.type, p.amount, p.isFraud
FROM payments p JOIN s ON p.type = s.type
WHERE p.amount > s.a + 3 * s.sd
ORDER BY p.tx_id LIMIT 50
"""


def frauds_per_step(tx: DataFrame) -> DataFrame:
    """Number of labelled fraud rows per hour; hours without fraud are absent."""
    return (tx.filter(F.col("isFraud") == 1).groupBy("step")
            .agg(F.count(F.lit(1)).alias("frauds_per_step")).orderBy("step"))


FRAUDS_PER_STEP_SQL = """
SELECT step, count(*) AS frauds_per_step FROM payments WHERE isFraud = 1
GROUP BY step ORDER BY step
"""


def amount_per_step(tx: DataFrame) -> DataFrame:
    """Total amount per hour step (named ``daily_sum``; the grain is one hour)."""
    return tx.groupBy("step").agg(F.sum("amount").alias("daily_sum")).orderBy("step")


AMOUNT_PER_STEP_SQL = """
SELECT step, sum(amount) AS daily_sum FROM payments GROUP BY step ORDER BY step
"""


def flag_confusion(tx: DataFrame) -> DataFrame:
    """True positives, false positives and false negatives of the legacy flag."""
    flag, fraud = F.col("isFlaggedFraud"), F.col("isFraud")

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return tx.agg(count_if((flag == 1) & (fraud == 1)).alias("true_positives"),
                  count_if((flag == 1) & (fraud == 0)).alias("false_positives"),
                  count_if((flag == 0) & (fraud == 1)).alias("false_negatives"))


FLAG_CONFUSION_SQL = """
SELECT CAST(sum(CASE WHEN isFlaggedFraud = 1 AND isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS true_positives,
       CAST(sum(CASE WHEN isFlaggedFraud = 1 AND isFraud = 0 THEN 1 ELSE 0 END) AS BIGINT) AS false_positives,
       CAST(sum(CASE WHEN isFlaggedFraud = 0 AND isFraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS false_negatives
FROM payments
"""


def top_receivers(tx: DataFrame, types: Sequence[str] = MONEY_MOVE_TYPES, k: int = 10) -> DataFrame:
    """The ``k`` receivers with the most money through ``types``; ties by name."""
    return (tx.filter(F.col("type").isin(list(types)))
            .groupBy("nameDest")
            .agg(F.sum("amount").alias("total_received"), F.count(F.lit(1)).alias("tx_count"))
            .orderBy(F.col("total_received").desc_nulls_last(), F.col("nameDest").asc())
            .limit(k))


TOP_RECEIVERS_SQL = """
SELECT nameDest, sum(amount) AS total_received, count(*) AS tx_count
FROM payments WHERE type IN ('TRANSFER', 'CASH_OUT')
GROUP BY nameDest ORDER BY total_received DESC NULLS LAST, nameDest LIMIT 10
"""


def fraud_rate_by_step_type(tx: DataFrame) -> DataFrame:
    """Fraud counts and percent per (hour, type), for trend charts."""
    agg = (tx.groupBy("step", "type")
           .agg(F.count(F.lit(1)).alias("total_tx"),
                F.sum("isFraud").cast("bigint").alias("fraud_tx")))
    return agg.withColumn("fraud_percent",
                          _round2(F.lit(100.0) * F.col("fraud_tx") / F.col("total_tx")))


FRAUD_RATE_BY_STEP_TYPE_SQL = """
SELECT step, type, count(*) AS total_tx, CAST(sum(isFraud) AS BIGINT) AS fraud_tx,
       round(100.0 * sum(isFraud)::DOUBLE / count(*), 2) AS fraud_percent
FROM payments GROUP BY step, type
"""


def fraud_rate_by_hour_of_day(tx: DataFrame) -> DataFrame:
    """Fraud counts and percent per (hour of day, type); step 1 is hour 0 of day 1.

    Shows at which hours of the day fraud clusters, pooling all days.
    """
    hour = F.pmod(F.col("step") - F.lit(1), F.lit(24)).cast("int")
    agg = (tx.groupBy(hour.alias("hour_of_day"), "type")
           .agg(F.count(F.lit(1)).alias("total_tx"),
                F.sum("isFraud").cast("bigint").alias("fraud_tx")))
    return agg.withColumn("fraud_percent",
                          _round2(F.lit(100.0) * F.col("fraud_tx") / F.col("total_tx")))


FRAUD_RATE_BY_HOUR_OF_DAY_SQL = """
SELECT CAST(((step - 1) % 24 + 24) % 24 AS INTEGER) AS hour_of_day, type, count(*) AS total_tx,
       CAST(sum(isFraud) AS BIGINT) AS fraud_tx,
       round(100.0 * sum(isFraud)::DOUBLE / count(*), 2) AS fraud_percent
FROM payments GROUP BY 1, 2
"""


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction ids that landed more than once, with the number of copies."""
    return (tx.groupBy("tx_id").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


DUPLICATE_TRANSACTIONS_SQL = """
SELECT tx_id, count(*) AS copies FROM payments GROUP BY tx_id HAVING count(*) > 1
"""


def balance_mismatch(tx: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Rows whose sender balance does not move by the amount."""
    err = F.col("oldbalanceOrg") - F.col("amount") - F.col("newbalanceOrig")
    return (tx.filter(F.col("type").isin(list(BALANCE_TYPES)) & F.col("amount").isNotNull()
                      & F.col("oldbalanceOrg").isNotNull() & F.col("newbalanceOrig").isNotNull())
            .withColumn("error_orig", err)
            .filter(F.abs(F.col("error_orig")) > tolerance)
            .select("tx_id", "step", "type", "amount", "error_orig", "isFraud"))


BALANCE_MISMATCH_SQL = """
SELECT tx_id, step, type, amount, oldbalanceOrg - amount - newbalanceOrig AS error_orig, isFraud
FROM payments
WHERE type IN ('CASH_OUT', 'PAYMENT', 'TRANSFER', 'DEBIT')
  AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
  AND abs(oldbalanceOrg - amount - newbalanceOrig) > 0.01
"""


def distinct_transactions(tx: DataFrame) -> DataFrame:
    """One row per ``tx_id``; copies of a transaction are identical rows."""
    return tx.dropDuplicates(["tx_id"])


def mule_sides(tx: DataFrame, window: int) -> tuple[DataFrame, DataFrame, Column]:
    """Transfers, cash-outs, and the condition under which two of them are a mule pair.

    Time is cut into periods of ``window`` hours. A transfer appears in its own period
    and the next, a cash-out in its own, so both meet exactly once and the join key
    (account, amount, period) spreads a hot receiving account over amounts and time.
    """
    moves = tx.filter(F.col("type").isin("TRANSFER", "CASH_OUT") & F.col("amount").isNotNull())
    once = distinct_transactions(moves.select("tx_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"))
    period = F.floor(F.col("step") / F.lit(max(window, 1)))
    t = once.filter(F.col("type") == "TRANSFER").select(
        F.col("tx_id").alias("transfer_tx_id"), F.col("nameDest").alias("account"), F.col("amount"),
        F.col("step").alias("transfer_step"), F.col("isFraud").alias("_tf"), F.explode(F.array(period, period + 1)).alias("_transfer_period"))
    c = once.filter(F.col("type") == "CASH_OUT").select(
        F.col("tx_id").alias("cashout_tx_id"), F.col("nameOrig").alias("_cashout_account"), F.col("amount").alias("_cashout_amount"),
        F.col("step").alias("cashout_step"), F.col("isFraud").alias("_cf"), period.alias("_cashout_period"))
    match = ((F.col("account") == F.col("_cashout_account")) & (F.col("amount") == F.col("_cashout_amount"))
             & (F.col("_transfer_period") == F.col("_cashout_period")) & (F.col("cashout_tx_id") > F.col("transfer_tx_id"))
             & (F.col("cashout_step") >= F.col("transfer_step")) & (F.col("cashout_step") <= F.col("transfer_step") + F.lit(window)))
    return t, c, match


def transfer_then_cashout(tx: DataFrame, window: int = 24) -> DataFrame:
    """Transfers followed within ``window`` hours by a cash-out of the same amount
    from the receiving account: the mule pattern."""
    transfers, cashouts, match = mule_sides(tx, window)
    return transfers.join(cashouts, match).select(
        "transfer_tx_id", "cashout_tx_id", "account", "amount", "transfer_step", "cashout_step",
        ((F.col("_tf") == 1) & (F.col("_cf") == 1)).alias("both_fraud"))


TRANSFER_THEN_CASHOUT_SQL = """
WITH d AS (SELECT DISTINCT tx_id, step, type, amount, nameOrig, nameDest, isFraud FROM payments)
SELECT t.tx_id AS transfer_tx_id, c.tx_id AS cashout_tx_id, t.nameDest AS account, t.amount,
       t.step AS transfer_step, c.step AS cashout_step,
       (t.isFraud = 1 AND c.isFraud = 1) AS both_fraud
FROM d t JOIN d c ON c.nameOrig = t.nameDest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.tx_id > t.tx_id
  AND c.step >= t.step AND c.step <= t.step + 24
"""


def receiver_fan_in(tx: DataFrame) -> DataFrame:
    """Distinct senders, rows, money received and fraud rows per receiver."""
    return tx.groupBy("nameDest").agg(
        F.countDistinct("nameOrig").alias("senders"),
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_received"),
        F.sum("isFraud").cast("bigint").alias("fraud_tx"))


RECEIVER_FAN_IN_SQL = """
SELECT nameDest, count(DISTINCT nameOrig) AS senders, count(*) AS tx_count,
       sum(amount) AS total_received, CAST(sum(isFraud) AS BIGINT) AS fraud_tx
FROM payments GROUP BY nameDest
"""


def type_step_summary(tx: DataFrame) -> DataFrame:
    """Per-(hour, type) counts and sums; rolling these up over steps gives type totals."""
    return tx.groupBy("step", "type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_amount"))


TYPE_STEP_SUMMARY_SQL = """
SELECT step, type, count(*) AS tx_count, count(amount) AS amount_count, sum(amount) AS total_amount
FROM payments GROUP BY step, type
"""


def totals_from_summary(summary: DataFrame) -> DataFrame:
    """Roll a stored per-(hour, type) summary up to per-type totals."""
    return (summary.groupBy("type")
            .agg(F.sum("tx_count").cast("bigint").alias("cnt"),
                 F.sum("total_amount").alias("total_amount"),
                 (F.sum("total_amount") / F.sum("amount_count")).alias("avg_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("type").asc_nulls_first()))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows, the load check after ingest."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


TRANSACTION_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM payments"


def preview(tx: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in landing order."""
    return tx.select(*TX_ALL).orderBy("tx_id").limit(n)


TRANSACTION_PREVIEW_SQL = """
SELECT tx_id, step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest,
       oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
FROM payments ORDER BY tx_id LIMIT 10
"""


def late_transaction_rows(tx: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows that landed after a later hour had already landed.

    ``prior_max_step`` is a running maximum over the landing order. It is
    computed as a distributed prefix scan: rows are range-partitioned on
    ``tx_id``, each partition takes its own running maximum, and a carry per
    partition (one row per partition, so its size is bounded by the partition
    count) supplies the maximum of all earlier partitions.
    """
    from ledgerline.operators.ordered import prefix_max_before

    once = distinct_transactions(tx.select("tx_id", "step"))
    scanned = prefix_max_before(once, order_col="tx_id", value_col="step",
                                out_col="prior_max_step", partitions=partitions)
    return (scanned.filter(F.col("step") < F.col("prior_max_step"))
            .select("tx_id", "step", "prior_max_step",
                    (F.col("prior_max_step") - F.col("step")).alias("hours_late")))


LATE_TRANSACTION_ROWS_SQL = """
WITH d AS (SELECT DISTINCT tx_id, step FROM payments),
w AS (SELECT tx_id, step, max(step) OVER (ORDER BY tx_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_step FROM d)
SELECT tx_id, step, prior_max_step, prior_max_step - step AS hours_late
FROM w WHERE step < prior_max_step
"""



def receiver_risk_profile(tx: DataFrame, window: int = 24) -> DataFrame:
    """Per receiving account: distinct senders, rows, money received, fraud
    share, senders drained by the payment, and transfer-then-cash-out pairs
    in which the account is the mule.

    The mule-pair count is aggregated per account before it is joined, so
    the join is one row per account on each side.
    """
    drained = (F.col("oldbalanceOrg") > 0) & (F.col("newbalanceOrig") == 0)
    base = tx.groupBy("nameDest").agg(
        F.countDistinct("nameOrig").alias("senders"),
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_received"),
        F.sum("isFraud").cast("bigint").alias("fraud_tx"),
        F.count(F.when(drained, 1)).alias("drained_senders_tx"))
    pairs = (transfer_then_cashout(tx, window).groupBy(F.col("account").alias("nameDest"))
             .agg(F.count(F.lit(1)).alias("mule_pairs")))
    return (base.join(pairs, "nameDest", "left")
            .select("nameDest", "senders", "tx_count", "total_received", "fraud_tx",
                    (F.col("fraud_tx") / F.col("tx_count")).alias("fraud_share"),
                    "drained_senders_tx", F.coalesce("mule_pairs", F.lit(0)).cast("bigint").alias("mule_pairs")))


RECEIVER_RISK_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT tx_id, step, type, amount, nameOrig, nameDest, isFraud FROM payments),
pairs AS (
  SELECT t.nameDest AS account, count(*) AS mule_pairs
  FROM d t JOIN d c ON c.nameOrig = t.nameDest AND c.amount = t.amount
  WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND c.tx_id > t.tx_id
    AND c.step >= t.step AND c.step <= t.step + 24
  GROUP BY t.nameDest),
b AS (
  SELECT nameDest, count(DISTINCT nameOrig) AS senders, count(*) AS tx_count, sum(amount) AS total_received,
         CAST(sum(isFraud) AS BIGINT) AS fraud_tx,
         count(CASE WHEN oldbalanceOrg > 0 AND newbalanceOrig = 0 THEN 1 END) AS drained_senders_tx
  FROM payments GROUP BY nameDest)
SELECT b.nameDest, senders, tx_count, total_received, fraud_tx, fraud_tx::DOUBLE / tx_count AS fraud_share,
       drained_senders_tx, CAST(coalesce(mule_pairs, 0) AS BIGINT) AS mule_pairs
FROM b LEFT JOIN pairs ON b.nameDest = pairs.account
"""


def filter_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` (one value is an equality filter)."""
    values = list(values)
    cond = F.col(column) == values[0] if len(values) == 1 else F.col(column).isin(values)
    return df.filter(cond)


def balance_breaks(tx: DataFrame, account: str, opening: str, closing: str,
                   tolerance: float = 0.01) -> DataFrame:
    """Per account and day: how often a transaction's ``opening`` balance differs
    from the ``closing`` balance of the account's previous transaction.

    The previous transaction comes from a range-partitioned lag over
    (account, ``tx_id``), so one account with a third of all rows is still
    spread over many tasks. ``checked`` counts rows with both balances known;
    ``breaks`` those off by more than ``tolerance``; ``abs_drift`` sums the gaps.
    """
    from ledgerline.operators.ordered import previous_in_group

    once = distinct_transactions(tx.select("tx_id", "step", account, opening, closing))
    paired = previous_in_group(once, account, "tx_id", closing, "_prev_close")
    drift = F.col(opening) - F.col("_prev_close")
    day = (F.floor((F.col("step") - F.lit(1)) / F.lit(24)) + F.lit(1)).cast("int")
    return (paired.select(F.col(account).alias("account"), day.alias("day"), drift.alias("_drift"))
            .groupBy("account", "day")
            .agg(F.count(F.lit(1)).alias("transactions"), F.count("_drift").alias("checked"),
                 F.count(F.when(F.abs("_drift") > tolerance, 1)).alias("breaks"),
                 F.sum(F.abs("_drift")).alias("abs_drift")))


def sender_balance_breaks(tx: DataFrame) -> DataFrame:
    """Balance continuity of sending accounts (``oldbalanceOrg`` after ``newbalanceOrig``)."""
    return balance_breaks(tx, "nameOrig", "oldbalanceOrg", "newbalanceOrig")


def receiver_balance_breaks(tx: DataFrame) -> DataFrame:
    """Balance continuity of receiving accounts (``oldbalanceDest`` after ``newbalanceDest``)."""
    return balance_breaks(tx, "nameDest", "oldbalanceDest", "newbalanceDest")


def _balance_breaks_sql(account: str, opening: str, closing: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT tx_id, step, {account}, {opening}, {closing} FROM payments),
p AS (SELECT *, lag({closing}) OVER (PARTITION BY {account} ORDER BY tx_id) AS prev_close FROM d),
q AS (SELECT {account} AS account, CAST(floor((step - 1) / 24) + 1 AS INTEGER) AS day,
             {opening} - prev_close AS drift FROM p)
SELECT account, day, count(*) AS transactions, count(drift) AS checked,
       count(CASE WHEN abs(drift) > 0.01 THEN 1 END) AS breaks, sum(abs(drift)) AS abs_drift
FROM q GROUP BY account, day
"""


SENDER_BALANCE_BREAKS_SQL = _balance_breaks_sql("nameOrig", "oldbalanceOrg", "newbalanceOrig")
RECEIVER_BALANCE_BREAKS_SQL = _balance_breaks_sql("nameDest", "oldbalanceDest", "newbalanceDest")

