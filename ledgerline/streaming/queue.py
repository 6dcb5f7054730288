"""Durable message queues on files: publish, consume once, and queue statistics.

A queue store is a Parquet folder partitioned by queue name; publishing only
appends. A consumer is a streaming query over one queue's folder with its own
checkpoint: each message is delivered exactly once to the consumer's output,
and a restart delivers only messages it has not seen. Delivery carries
``seq``; equal payloads with different ``seq`` are separate messages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.streaming.common import list_children, read_stream, run_until_caught_up

STORED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("queue", T.StringType()),
])
DELIVERED_SCHEMA = T.StructType(STORED_SCHEMA.fields[:3])


def publish_messages(messages: DataFrame, root: str) -> None:
    """Append ``messages`` (seq, queue, payload, published_at) to the queue store."""
    (messages.select("seq", "payload", "published_at", "queue")
     .write.mode("append").partitionBy("queue").parquet(root))


def read_store(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(root).select("seq", "queue", "payload", "published_at")


def queue_names(spark: SparkSession, root: str) -> list[str]:
    """Queues present in the store, from its partition folders (no data scan)."""
    from urllib.parse import unquote
    return sorted(unquote(n[len("queue="):]) for n in list_children(spark, root) if n.startswith("queue="))


def _queue_folder(spark: SparkSession, root: str, queue: str) -> str:
    """The store folder of ``queue`` (Spark escapes some characters in folder names)."""
    from urllib.parse import unquote
    for name in list_children(spark, root):
        if name.startswith("queue=") and unquote(name[len("queue="):]) == queue:
            return os.path.join(root, name)
    raise ValueError(f"no messages were ever published to queue {queue!r}")


def consume_queue(spark: SparkSession, root: str, queue: str, output: str, checkpoint: str) -> DataFrame:
    """Deliver every not-yet-delivered message of ``queue`` to ``output`` once.

    Returns everything delivered to this consumer so far.
    """
    stream = read_stream(spark, _queue_folder(spark, root, queue), DELIVERED_SCHEMA)
    run_until_caught_up(stream.writeStream.format("parquet"), checkpoint, output)
    return delivered(spark, output)


def delivered(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(DELIVERED_SCHEMA).parquet(output)


def round_trip(messages: DataFrame, root: str, consumers_root: str) -> DataFrame:
    """Publish all messages, then consume every queue once with its own checkpoint.

    Returns the delivered messages (seq, queue, payload).
    """
    spark = messages.sparkSession
    publish_messages(messages, root)
    parts = []
    for name in queue_names(spark, root):
        base = os.path.join(consumers_root, f"queue={name}")
        got = consume_queue(spark, root, name, os.path.join(base, "out"), os.path.join(base, "checkpoint"))
        parts.append(got.select("seq", F.lit(name).alias("queue"), "payload"))
    if not parts:
        return spark.createDataFrame([], "seq bigint, queue string, payload string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def messages_per_queue(messages: DataFrame) -> DataFrame:
    """Per queue: messages, first and last ``seq``, and empty payloads."""
    return messages.groupBy("queue").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.when(F.col("payload") == "", 1)).alias("empty_payloads"))


MESSAGES_PER_QUEUE_SQL = """
SELECT queue, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
       count(CASE WHEN payload = '' THEN 1 END) AS empty_payloads
FROM queue_messages GROUP BY queue
"""
