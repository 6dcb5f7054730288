"""Books of accounts: a profile of the transaction columns, and a daily statement for every account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerline.functions.text import strip_ws
from ledgerline.operators.fraud import distinct_transactions
from ledgerline.sources.tables import TX_COLUMNS

#: Types that move money from the receiving account to the one that orders them, and the other way.
INTO_ORIGIN = ("CASH_IN",)
OUT_OF_ORIGIN = ("CASH_OUT", "PAYMENT", "TRANSFER", "DEBIT")

#: Transactions a task is meant to handle; larger tables are dealt to more tasks.
ROWS_A_TASK = 500_000


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, distinct values, rows with the most frequent value, and the range of numbers.

    Each column is counted by itself from a scan that reads nothing else, so frequent
    values are combined before the shuffle and no row is copied per column.
    """
    def profile(name: str, number: bool) -> DataFrame:
        values = df.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        held = F.col("value").isNotNull()
        ends = [(f("value") if number else F.lit(None)).cast("double").alias(end) for f, end in ((F.min, "lowest"), (F.max, "highest"))]
        return values.agg(F.lit(name).alias("column_name"), F.coalesce(F.sum(F.when(~held, F.col("n"))), F.lit(0)).alias("nulls"),
                          F.count("value").alias("distinct_values"), F.coalesce(F.max(F.when(held, F.col("n"))), F.lit(0)).alias("top_rows"), *ends)

    return reduce(DataFrame.union, [profile(field.name, isinstance(field.dataType, NumericType)) for field in df.schema])


TRANSACTION_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, (SELECT count(*) FROM payments WHERE {name} IS NULL) AS nulls, count({name}) AS distinct_values,
       coalesce(max(n), 0) AS top_rows, {f"min({name})::DOUBLE" if name not in ("type", "nameOrig", "nameDest") else "NULL"} AS lowest,
       {f"max({name})::DOUBLE" if name not in ("type", "nameOrig", "nameDest") else "NULL"} AS highest
FROM (SELECT {name}, count(*) AS n FROM payments WHERE {name} IS NOT NULL GROUP BY {name})""" for name in ("tx_id", *TX_COLUMNS))


def tasks_for(tx: DataFrame) -> int:
    """How many tasks to deal ``tx`` to, so that the memory of one doesn't grow with the table."""
    return max(int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-tx.count() // ROWS_A_TASK))


def split_bookable(tx: DataFrame, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct transactions that can be booked, with ``_into_origin``, and those of another or no type or without an amount."""
    tx = tx.repartition(tasks, "tx_id") if tasks else tx
    kind = F.upper(strip_ws(F.col("type")))
    bookable = F.coalesce(kind.isin(*INTO_ORIGIN, *OUT_OF_ORIGIN), F.lit(False)) & F.col("amount").isNotNull()
    return (distinct_transactions(tx.where(bookable)).withColumn("_into_origin", kind.isin(*INTO_ORIGIN)),
            distinct_transactions(tx.where(~bookable)))


def account_statements(booked: DataFrame, tasks: int | None = None) -> DataFrame:
    """Payments, money in and out, and the running net of each account and day with a booked transaction.

    ``booked`` comes from ``split_bookable``. A payment to oneself counts once, and on both
    sides. Transactions are added up per account and day before the running sum, whose
    window so holds one row per day, however busy the account. Sides are dealt to
    ``tasks`` by account and day, which also spreads a busy account.
    """
    def side(account: str, receives: Column, counted: Column) -> Column:
        return F.struct(F.col(account).alias("account"), F.when(counted, 1).otherwise(0).alias("payments"),
                        F.when(receives, F.col("amount")).otherwise(0.0).alias("money_in"),
                        F.when(receives, 0.0).otherwise(F.col("amount")).alias("money_out"))

    day = (1 + F.floor((F.col("step") - 1) / 24)).cast("int").alias("day")
    sides = F.array(side("nameOrig", F.col("_into_origin"), F.lit(True)),
                    side("nameDest", ~F.col("_into_origin"), F.col("nameDest") != F.col("nameOrig")))
    lines = booked.select(day, F.inline(sides))
    daily = ((lines.repartition(tasks, "account", "day") if tasks else lines).groupBy("account", "day")
             .agg(*[F.sum(name).alias(name) for name in ("payments", "money_in", "money_out")]))
    daily = daily.repartition(tasks, "account") if tasks else daily
    so_far = Window.partitionBy("account").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("net_to_date", F.round(F.sum(F.col("money_in") - F.col("money_out")).over(so_far), 2))


ACCOUNT_STATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT tx_id, 1 + (step - 1) // 24 AS day, upper(trim(type)) AS type, amount, nameOrig, nameDest FROM payments
           WHERE amount IS NOT NULL AND upper(trim(type)) IN ('CASH_IN', 'CASH_OUT', 'PAYMENT', 'TRANSFER', 'DEBIT')),
m AS (SELECT tx_id, day, amount, CASE type WHEN 'CASH_IN' THEN nameDest ELSE nameOrig END AS payer,
             CASE type WHEN 'CASH_IN' THEN nameOrig ELSE nameDest END AS payee FROM d),
l AS (SELECT tx_id, day, payer AS account, 0.0::DOUBLE AS i, amount AS o FROM m UNION ALL SELECT tx_id, day, payee, amount, 0 FROM m),
g AS (SELECT account, CAST(day AS INTEGER) AS day, count(DISTINCT tx_id) AS payments, sum(i) AS money_in, sum(o) AS money_out FROM l GROUP BY ALL)
SELECT *, round(sum(money_in - money_out) OVER (PARTITION BY account ORDER BY day), 2) AS net_to_date FROM g
"""
