"""Streams: queue hand-off, live counters, incremental ingest and the order job,
with arrivals split into parts and the jobs stopped and restarted between them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from ledgerline.operators import orders as order_ops
from ledgerline.plans import streams
from ledgerline.sources import landing
from ledgerline.streaming import feed, landing_stream, order_stream, queue
from tests.oracle import assert_same_rows, run_sql


def _scratch():
    return tempfile.mkdtemp(prefix="ledgerline-stream-test-")


def _arrive_file(df, landing_dir, part):
    """Land ``df`` as one Parquet file directly in ``landing_dir``."""
    tmp = os.path.join(landing_dir + "-tmp", f"p{part}")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    name = [n for n in os.listdir(tmp) if n.endswith(".parquet")][0]
    os.makedirs(landing_dir, exist_ok=True)
    os.replace(os.path.join(tmp, name), os.path.join(landing_dir, f"arrival-{part:03d}.parquet"))


def test_publish_consume_restart(spark):
    root, out = _scratch(), _scratch()
    rows = [(1, "q", "a", "2026-03-01 00:00:00"), (2, "q", "a", "2026-03-01 00:01:00"),
            (3, "other", "", "2026-03-01 00:02:00")]
    df = spark.createDataFrame(rows, "seq bigint, queue string, payload string, published_at string") \
        .withColumn("published_at", F.to_timestamp("published_at"))
    queue.publish_messages(df.filter(F.col("seq") <= 2), root)
    first = queue.consume_queue(spark, root, "q", out + "/o", out + "/c")
    assert sorted(r.seq for r in first.collect()) == [1, 2]
    queue.publish_messages(df.filter(F.col("seq") == 3).withColumn("queue", F.lit("q")), root)
    second = queue.consume_queue(spark, root, "q", out + "/o", out + "/c")
    assert sorted(r.seq for r in second.collect()) == [1, 2, 3]
    again = queue.consume_queue(spark, root, "q", out + "/o", out + "/c")
    assert again.count() == 3
    assert queue.read_store(spark, root).count() == 3


def test_round_trip_delivers_everything_once(spark, sf_mid):
    got = streams.queue_round_trip(spark, sf_mid)
    src = spark.read.parquet(f"{sf_mid}/queue_messages.parquet").select("seq", "queue", "payload")
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_messages_per_queue(spark, sf_mid):
    assert_same_rows(streams.messages_per_queue(spark, sf_mid), run_sql(sf_mid, queue.MESSAGES_PER_QUEUE_SQL))


COUNTERS = [
    ("stream_frauds_per_step", feed.STREAM_FRAUDS_PER_STEP_SQL),
    ("stream_amount_per_step", feed.STREAM_AMOUNT_PER_STEP_SQL),
    ("stream_flag_confusion", feed.STREAM_FLAG_CONFUSION_SQL),
    ("stream_type_totals", feed.STREAM_TYPE_TOTALS_SQL),
    ("stream_order_status_events", feed.STREAM_ORDER_STATUS_EVENTS_SQL),
]


@pytest.mark.parametrize("name,sql", COUNTERS, ids=[c[0] for c in COUNTERS])
def test_counters_match_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(streams, name)(spark, sf_mid), run_sql(sf_mid, sql), rel=1e-9)


def test_counters_survive_restarts(spark, sf_mid):
    msgs = spark.read.parquet(f"{sf_mid}/queue_messages.parquet")
    src, out, out2 = _scratch() + "/landing", _scratch(), _scratch()
    cuts = [0, 600, 1300, 10 ** 9]
    for i in range(3):
        _arrive_file(msgs.filter((F.col("seq") > cuts[i]) & (F.col("seq") <= cuts[i + 1])), src, i)
        amounts = feed.run_feed_counter(spark, src, "amount_per_step", out)
        status = feed.run_order_status(spark, src, out2)
    assert_same_rows(amounts.select("step", "messages", "daily_sum"),
                     run_sql(sf_mid, feed.STREAM_AMOUNT_PER_STEP_SQL), rel=1e-9)
    assert_same_rows(status.select("order_id", "status", "last_seq"),
                     run_sql(sf_mid, feed.STREAM_ORDER_STATUS_EVENTS_SQL))
    rerun = feed.run_feed_counter(spark, src, "amount_per_step", out)
    assert_same_rows(rerun.select("step", "messages", "daily_sum"),
                     run_sql(sf_mid, feed.STREAM_AMOUNT_PER_STEP_SQL), rel=1e-9)


def test_incremental_load_equals_batch_curation(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/payment_files.parquet")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    src = _scratch() + "/landing"
    root = landing_stream.landing_paths(_scratch())
    groups = [files[0::3], files[1::3], files[2::3]]
    for i, group in enumerate(groups):
        _arrive_file(lines.filter(F.col("file_name").isin(group)), src, i)
        got = landing_stream.run_incremental_load(spark, src, root["curated"], root["quarantine"], root["checkpoint"])
    want = run_sql(sf_mid, landing.CURATE_TRANSACTIONS_SQL)
    assert_same_rows(got, want)
    again = landing_stream.run_incremental_load(spark, src, root["curated"], root["quarantine"], root["checkpoint"])
    assert again.count() == len(want)


def test_stream_order_job_before_any_request(spark, sf_small):
    base = order_ops.parse_order_snapshot(spark.read.parquet(f"{sf_small}/shop_orders.parquet"))
    src = _scratch() + "/landing"
    os.makedirs(src)
    got = order_stream.run_order_stream(spark, base, src, _scratch())
    assert got.count() == base.count()
