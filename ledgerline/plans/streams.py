"""Streaming and queue jobs over the tables of a folder.

The stored tables are read as streams (a table file is one arrival); each job
keeps its checkpoint and output in a fresh folder under the session's
checkpoint folder and returns its result once everything that has arrived is
processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import orders as order_ops
from ledgerline.session import work_path
from ledgerline.sources.tables import read_table
from ledgerline.streaming import feed, feed_ingest, landing_stream, order_stream, queue, upkeep, watchlist
from ledgerline.streaming.common import read_stream, run_until_caught_up
from ledgerline.sources.tables import MESSAGE_SCHEMA


def _table_file(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "queue_store")
    queue.publish_messages(read_table(spark, folder, "queue_messages"), root)
    return queue.read_store(spark, root)


def consume_messages(spark: SparkSession, source: str, queue_name: str, output: str, checkpoint: str) -> DataFrame:
    """Deliver the messages of one queue from a stream of stored messages, once."""
    stream = read_stream(spark, source, MESSAGE_SCHEMA).filter(F.col("queue") == queue_name) \
        .select("seq", "payload", "published_at")
    run_until_caught_up(stream.writeStream.format("parquet"), checkpoint, output)
    return queue.delivered(spark, output)


def consume_queue(spark: SparkSession, folder: str, queue_name: str = "smoke-queue") -> DataFrame:
    root = work_path(spark, "consumer")
    return consume_messages(spark, _table_file(folder, "queue_messages"), queue_name,
                            os.path.join(root, "out"), os.path.join(root, "checkpoint"))


def queue_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "queue_round_trip")
    return queue.round_trip(read_table(spark, folder, "queue_messages"), os.path.join(root, "store"),
                            os.path.join(root, "consumers"))


def messages_per_queue(spark: SparkSession, folder: str) -> DataFrame:
    return queue.messages_per_queue(read_table(spark, folder, "queue_messages"))


def _feed_counter(spark: SparkSession, folder: str, counter: str) -> DataFrame:
    return feed.run_feed_counter(spark, _table_file(folder, "queue_messages"), counter,
                                 work_path(spark, f"feed_{counter}"))


def stream_frauds_per_step(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_counter(spark, folder, "frauds_per_step").select("step", "frauds_per_step")


def stream_amount_per_step(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_counter(spark, folder, "amount_per_step").select("step", "messages", "daily_sum")


def stream_flag_confusion(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_counter(spark, folder, "flag_confusion").select(
        "true_positives", "false_positives", "false_negatives")


def stream_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_counter(spark, folder, "type_totals").select("type", "messages", "total_amount")


def stream_order_status_events(spark: SparkSession, folder: str) -> DataFrame:
    return feed.run_order_status(spark, _table_file(folder, "queue_messages"),
                                 work_path(spark, "order_status_events")).select("order_id", "status", "last_seq")


def incremental_landing_load(spark: SparkSession, folder: str) -> DataFrame:
    paths = landing_stream.landing_paths(work_path(spark, "incremental_load"))
    return landing_stream.run_incremental_load(spark, _table_file(folder, "payment_files"), paths["curated"],
                                               paths["quarantine"], paths["checkpoint"])


def stream_apply_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    base = order_ops.parse_order_snapshot(read_table(spark, folder, "shop_orders"))
    return order_stream.run_order_stream(spark, base, _table_file(folder, "order_requests"),
                                         work_path(spark, "order_stream"))


def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ingest.run_feed_ingest(spark, _table_file(folder, "queue_messages"), work_path(spark, "feed_ingest"))


def compact_step_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed files in four turns, then merge the small files this leaves in the hour folders."""
    table = upkeep.load_in_turns(read_table(spark, folder, "payment_files"), work_path(spark, "compaction"), turns=4)
    return upkeep.compact_table(spark, table)


def step_partition_health(spark: SparkSession, folder: str) -> DataFrame:
    paths = landing_stream.landing_paths(work_path(spark, "partition_health"))
    landing_stream.run_incremental_load(spark, _table_file(folder, "payment_files"), paths["curated"], paths["quarantine"], paths["checkpoint"])
    return upkeep.partition_health(spark, paths["curated"])


def stream_watchlist_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts on the live feed for accounts that earlier frauds paid."""
    return watchlist.run_watchlist_alerts(spark, _table_file(folder, "queue_messages"), read_table(spark, folder, "payments"),
                                          work_path(spark, "watchlist_alerts"))
