"""Live counters over the transaction feed and the order event queue.

The feed is the ``tx-feed`` queue: each payload is one comma-separated
transaction in landing-file column order. The counters are streaming
aggregations whose state lives in the checkpoint, so a restart resumes the
counts without counting a message twice; no message is ever too late to count.
Each micro-batch writes the full,
small result table (one row per hour, per type, or one row) into a new
version folder, so a re-run batch rewrites its own version and readers always
see a complete table.

Order events keep one row per order, which grows with the store; that job
emits only the orders changed in a micro-batch and merges them into the
previous version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parsing import parse_double, parse_int
from ledgerline.operators.orders import status_events
from ledgerline.sources.tables import MESSAGE_SCHEMA
from ledgerline.streaming.common import latest_version, read_stream, run_until_caught_up, version_path

TX_FEED = "tx-feed"


def feed_cells(messages: DataFrame) -> DataFrame:
    """Typed ``step, type, amount, isFraud, isFlaggedFraud`` of each feed message."""
    cells = F.split(F.col("payload"), ",", -1)

    def cell(i: int):
        return F.trim(F.get(cells, i))

    return messages.filter(F.col("queue") == TX_FEED).select(
        "seq", "published_at",
        parse_int(cell(0)).alias("step"), cell(1).alias("type"), parse_double(cell(2)).alias("amount"),
        parse_int(cell(9)).alias("isFraud"), parse_int(cell(10)).alias("isFlaggedFraud"))


def frauds_per_step(feed: DataFrame) -> DataFrame:
    return (feed.filter((F.col("isFraud") == 1) & F.col("step").isNotNull())
            .groupBy("step").agg(F.count(F.lit(1)).alias("frauds_per_step")))


def amount_per_step(feed: DataFrame) -> DataFrame:
    return (feed.filter(F.col("step").isNotNull()).groupBy("step")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("amount").alias("daily_sum")))


def flag_confusion(feed: DataFrame) -> DataFrame:
    flag, fraud = F.col("isFlaggedFraud"), F.col("isFraud")
    return feed.agg(
        F.count(F.when((flag == 1) & (fraud == 1), 1)).alias("true_positives"),
        F.count(F.when((flag == 1) & (fraud == 0), 1)).alias("false_positives"),
        F.count(F.when((flag == 0) & (fraud == 1), 1)).alias("false_negatives"))


def type_totals(feed: DataFrame) -> DataFrame:
    return feed.groupBy("type").agg(F.count(F.lit(1)).alias("messages"),
                                    F.sum("amount").alias("total_amount"))


FEED_COUNTERS = {
    "frauds_per_step": frauds_per_step,
    "amount_per_step": amount_per_step,
    "flag_confusion": flag_confusion,
    "type_totals": type_totals,
}


def run_feed_counter(spark: SparkSession, source: str, counter: str, out_root: str) -> DataFrame:
    """Run one feed counter over the messages that have arrived in ``source``.

    ``out_root`` holds the checkpoint and the versioned result; the latest
    complete result is returned.
    """
    aggregate = FEED_COUNTERS[counter]
    stream = feed_cells(read_stream(spark, source, MESSAGE_SCHEMA))
    results = os.path.join(out_root, "results")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(results, batch_id))

    run_until_caught_up(aggregate(stream).writeStream.outputMode("complete").foreachBatch(write),
                        os.path.join(out_root, "checkpoint"))
    return latest_result(spark, results)


def latest_result(spark: SparkSession, results: str) -> DataFrame:
    version = latest_version(spark, results)
    if version is None:
        raise RuntimeError(f"no result has been committed under {results}")
    return spark.read.parquet(version_path(results, version))


def run_order_status(spark: SparkSession, source: str, out_root: str) -> DataFrame:
    """Keep the latest status per order from the order event queue.

    The streaming aggregate emits, per micro-batch, the orders whose latest
    event changed (update mode); they replace those orders' rows of the
    previous version.
    """
    stream = status_events(read_stream(spark, source, MESSAGE_SCHEMA))
    latest = stream.groupBy("order_id").agg(F.max(F.struct("seq", "status")).alias("_last"))
    results = os.path.join(out_root, "results")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("order_id", F.col("_last.status").alias("status"), F.col("_last.seq").alias("last_seq"))
        previous = latest_version(spark, results, below=batch_id)
        merged = changed
        if previous is not None:
            old = spark.read.parquet(version_path(results, previous))
            merged = old.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed)
        merged.write.mode("overwrite").parquet(version_path(results, batch_id))

    run_until_caught_up(latest.writeStream.outputMode("update").foreachBatch(merge),
                        os.path.join(out_root, "checkpoint"))
    return latest_result(spark, results)


def _feed_sql_base() -> str:
    from ledgerline.sources.landing import _sql_double, _sql_int
    return f"""
WITH m AS (SELECT DISTINCT seq, payload FROM queue_messages WHERE queue = 'tx-feed'),
c AS (SELECT seq, list_transform(string_split(payload, ','), lambda x: trim(x)) AS cells FROM m),
f AS (SELECT seq, {_sql_int("cells[1]")} AS step, cells[2] AS type, {_sql_double("cells[3]")} AS amount,
             {_sql_int("cells[10]")} AS isFraud, {_sql_int("cells[11]")} AS isFlaggedFraud FROM c)
"""


STREAM_FRAUDS_PER_STEP_SQL = _feed_sql_base() + """
SELECT step, count(*) AS frauds_per_step FROM f WHERE isFraud = 1 AND step IS NOT NULL GROUP BY step
"""

STREAM_AMOUNT_PER_STEP_SQL = _feed_sql_base() + """
SELECT step, count(*) AS messages, sum(amount) AS daily_sum FROM f WHERE step IS NOT NULL GROUP BY step
"""

STREAM_FLAG_CONFUSION_SQL = _feed_sql_base() + """
SELECT count(CASE WHEN isFlaggedFraud = 1 AND isFraud = 1 THEN 1 END) AS true_positives,
       count(CASE WHEN isFlaggedFraud = 1 AND isFraud = 0 THEN 1 END) AS false_positives,
       count(CASE WHEN isFlaggedFraud = 0 AND isFraud = 1 THEN 1 END) AS false_negatives
FROM f
"""

STREAM_TYPE_TOTALS_SQL = _feed_sql_base() + """
SELECT type, count(*) AS messages, sum(amount) AS total_amount FROM f GROUP BY type
"""

STREAM_ORDER_STATUS_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT seq, payload FROM queue_messages
  WHERE queue = 'order-events' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_extract_string(payload, '$.event') = 'status_changed'
    AND json_type(payload, '$.order_id') IN ('BIGINT', 'UBIGINT')
    AND json_type(payload, '$.status') = 'VARCHAR')
SELECT CAST(json_extract(payload, '$.order_id') AS BIGINT) AS order_id,
       arg_max(json_extract_string(payload, '$.status'), seq) AS status, max(seq) AS last_seq
FROM e GROUP BY 1
"""
