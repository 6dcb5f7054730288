"""Alerts for live transactions that touch an account known to have received stolen money.

The watchlist is written once, before the stream first starts, and read again after a
restart. Each micro-batch writes a folder of its own, so one that is run again replaces
its alerts. An alert for a publisher's retry whose original comes later is withdrawn, as
in the feed table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources import landing
from ledgerline.sources.tables import MESSAGE_SCHEMA
from ledgerline.streaming.common import list_children, read_stream, run_until_caught_up
from ledgerline.streaming.feed_ingest import feed_changes

_ALERTS_DDL = "seq long, role string, account string, known_frauds long, step int, type string, amount double, load_batch long"


def stolen_money_receivers(tx: DataFrame) -> DataFrame:
    """Accounts that labelled frauds paid, with the number of distinct frauds."""
    frauds = tx.where("isFraud = 1").select(F.col("nameDest").alias("account"), "tx_id").distinct()
    return frauds.groupBy("account").agg(F.count(F.lit(1)).alias("known_frauds"))


def run_watchlist_alerts(spark: SparkSession, source: str, tx: DataFrame, out_root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge the feed messages that have arrived in ``source``; return all alerts so far.

    There is one row per transaction and role, ``sender`` or ``receiver``, whose account is listed.
    """
    watched, alerts, withdrawn, checkpoint = (os.path.join(out_root, n) for n in ("watchlist", "alerts", "withdrawn", "checkpoint"))
    if "_SUCCESS" not in list_children(spark, watched):
        stolen_money_receivers(tx).write.mode("overwrite").parquet(watched)
    listed = spark.read.schema("account string, known_frauds long").parquet(watched)
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(name).alias("account"))
                      for role, name in (("sender", "nameOrig"), ("receiver", "nameDest"))])

    def judge(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("load_batch", F.lit(batch_id).cast("long")).persist()
        clean = landing.classify_cells(changes.where("stored").select(
            "seq", "load_batch", landing.split_cells(F.coalesce("payload", F.lit("")), ",").alias("_cells"))).where("reason IS NULL")
        found = clean.select("seq", "step", "type", "amount", "load_batch", F.inline(roles)).join(listed, "account")
        for rows, path in ((found, alerts), (changes.where("NOT stored").select("seq", "load_batch"), withdrawn)):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(path)
        changes.unpersist()

    stream = feed_changes(read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger))
    run_until_caught_up(stream.writeStream.foreachBatch(judge), checkpoint)
    late = spark.read.schema("seq long, load_batch long").parquet(withdrawn).select("seq")
    return spark.read.schema(_ALERTS_DDL).parquet(alerts).join(late, "seq", "left_anti").select(
        "seq", "role", "account", "known_frauds", "step", "type", "amount")


#: The same alerts from the whole feed at once; ``feed`` is the table of clean messages.
WATCHLIST_ALERTS_SQL = """
WITH w AS (SELECT nameDest AS account, count(DISTINCT tx_id) AS known_frauds FROM payments WHERE isFraud = 1 GROUP BY 1),
r AS (SELECT seq, 'sender' AS role, nameOrig AS account, step, type, amount FROM feed
      UNION ALL SELECT seq, 'receiver', nameDest, step, type, amount FROM feed)
SELECT seq, role, r.account, known_frauds, step, type, amount FROM r JOIN w ON r.account = w.account
"""
