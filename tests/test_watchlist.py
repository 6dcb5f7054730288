"""Watchlist alerts on the live feed, against SQL over the stored feed and over shuffled arrivals with restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.plans import streams
from ledgerline.sources.tables import MESSAGE_SCHEMA
from ledgerline.streaming import feed_ingest, watchlist


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    streams.stream_feed_ingest(spark, path).createOrReplaceTempView("feed")
    spark.read.parquet(f"{path}/payments.parquet").createOrReplaceTempView("payments")
    got, want = streams.stream_watchlist_alerts(spark, path), spark.sql(watchlist.WATCHLIST_ALERTS_SQL)
    rows = sorted(map(str, got.select(want.columns).collect()))
    assert rows and rows == sorted(map(str, want.collect()))


def test_restarts_and_late_originals(spark, tmp_path):
    # Messages and frauds made up for the test; message 2 repeats message 1, which arrives after it.
    payload = "5,{},{},{},0,0,{},0,0,{},0"
    first = [(2, payload.format("TRANSFER", 1.0, "A", "B", 0)), (3, payload.format("\\N", "\\N", "B", "A", 1)), (4, "bad")]
    second = [(1, first[0][1]), (5, payload.format("DEBIT", 2.0, "A", "A", 0)), (6, payload.format("DEBIT", 2.0, "b", "C", 1))]
    frauds = spark.createDataFrame([(1, "A", 1), (1, "A", 1), (2, "A", 1), (3, "B", 1), (4, "C", 0)], "tx_id long, nameDest string, isFraud int")
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for rows in (first, second, []):
        if rows:
            spark.createDataFrame([(seq, "tx-feed", text, dt.datetime(2024, 1, 1)) for seq, text in rows],
                                  MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        alerts = watchlist.run_watchlist_alerts(spark, source, frauds, out)
    assert sorted((r.seq, r.role, r.account, r.known_frauds, r.type, r.amount) for r in alerts.collect()) == [
        (1, "receiver", "B", 1, "TRANSFER", 1.0), (1, "sender", "A", 2, "TRANSFER", 1.0), (3, "receiver", "A", 2, None, None),
        (3, "sender", "B", 1, None, None), (5, "receiver", "A", 2, "DEBIT", 2.0), (5, "sender", "A", 2, "DEBIT", 2.0)]


def test_last_message_on_another_queue(spark, tmp_path):
    # Messages made up for the test: the second one opens a new block of numbers without any feed message.
    last = feed_ingest.BLOCK - 1
    messages = [(last, "tx-feed", "1,TRANSFER,1.0,A,0,0,B,0,0,0,0"), (last + 1, "smoke-queue", "hello")]
    spark.createDataFrame([(*m, dt.datetime(2024, 1, 1)) for m in messages], MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "feed"))
    frauds = spark.createDataFrame([(1, "A", 1)], "tx_id long, nameDest string, isFraud int")
    alerts = watchlist.run_watchlist_alerts(spark, str(tmp_path / "feed"), frauds, str(tmp_path / "out"))
    assert [(r.seq, r.role, r.account) for r in alerts.collect()] == [(last, "sender", "A")]
