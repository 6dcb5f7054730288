"""The live feed table: retries, bad messages, shuffled arrivals and restarts, against a plain version."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import streams
from ledgerline.sources.landing import classify_cells, split_cells
from ledgerline.sources.tables import MESSAGE_SCHEMA, TX_COLUMNS
from ledgerline.streaming import feed_ingest

GOOD, OTHER = "5,TRANSFER,10.0,C1,0,0,C2,0,0,1,0", "6, CASH_OUT ,\\N,C1,0,0,C2,0,0,0,0"


def first_of_runs(rows) -> dict[int, str]:
    """Feed messages that do not repeat the message numbered just before them."""
    payloads = {r[0]: r[2] for r in rows if r[1] == "tx-feed"}
    return {seq: p for seq, p in payloads.items() if payloads.get(seq - 1) != p}


def arrive(spark, source, rows):
    frame = spark.createDataFrame([(seq, queue, payload, dt.datetime(2024, 1, 1)) for seq, queue, payload in rows], MESSAGE_SCHEMA)
    frame.coalesce(1).write.mode("append").parquet(source)


@pytest.mark.parametrize("order", ["rising", "falling", "shuffled"])
def test_any_order_of_arrival(spark, tmp_path, order):
    # Messages made up for the test: runs of retries, bad and empty payloads, and other queues between them.
    rnd = random.Random(5)
    payloads = [GOOD, OTHER, "", ",".join(TX_COLUMNS), "7,PAYMENT", GOOD.replace("5", "\\N", 1), GOOD.replace("10.0", "ten")]
    rows, last = [], GOOD
    for seq in range(980, 1060):
        last = last if rnd.random() < 0.4 else rnd.choice(payloads)
        rows.append((seq, "tx-feed" if rnd.random() < 0.85 else "smoke-queue", last))
    want = first_of_runs(rows)
    arrivals = {"rising": rows, "falling": rows[::-1], "shuffled": rnd.sample(rows, len(rows))}[order]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    for start in range(0, len(rows), 27):
        arrive(spark, source, arrivals[start:start + 27])
        table = feed_ingest.run_feed_ingest(spark, source, out)
    bad = {seq for seq, p in want.items() if p not in (GOOD, OTHER)}
    assert sorted(r.seq for r in table.collect()) == sorted(want.keys() - bad)
    found = feed_ingest.read_feed_quarantine(spark, out).collect()
    assert {r.seq: r.payload for r in found} == {seq: want[seq] for seq in bad} and len(found) == len(bad)
    assert {(r.reason, r.column) for r in found} == {("field_count", None), ("bad_cell", "step"), ("bad_cell", "amount"), ("null_step", "step")}
    assert feed_ingest.run_feed_ingest(spark, source, out).count() == len(want) - len(bad)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_feed_of_a_folder(spark, request, folder):
    path = request.getfixturevalue(folder)
    messages = spark.read.parquet(f"{path}/queue_messages.parquet")
    want = first_of_runs([(r.seq, r.queue, r.payload) for r in messages.collect()])
    clean = classify_cells(messages.where(F.col("seq").isin(list(want))).select("seq", split_cells(F.col("payload"), ",").alias("_cells")))
    table = streams.stream_feed_ingest(spark, path)
    expected = clean.where("reason IS NULL").select(*table.columns)
    assert table.count() == expected.count() and table.exceptAll(expected).count() == 0


def test_block_without_feed_messages_of_its_own(spark, tmp_path):
    # Messages made up for the test: the last one opens a new block and belongs to another queue.
    last = feed_ingest.BLOCK - 1
    arrive(spark, str(tmp_path / "in"), [(last, "tx-feed", GOOD), (last + 1, "smoke-queue", "hello")])
    table = feed_ingest.run_feed_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [r.seq for r in table.collect()] == [last]
