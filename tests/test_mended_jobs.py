"""Late messages, chained creates, amount rules and the single-method order writes, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.orders import parse_order_snapshot
from ledgerline.sources.tables import MESSAGE_SCHEMA
from ledgerline.streaming import feed

REQUESTS = "seq long, received_at timestamp, method string, order_id long, body string"
NOON = dt.datetime(2024, 1, 10, 12)


def _message(seq: int, day: int, queue: str, payload: str) -> tuple:
    return seq, queue, dt.datetime(2024, 1, day), payload


@pytest.mark.parametrize("counter", [*feed.FEED_COUNTERS, "order_status"])
def test_a_message_several_days_old_still_counts(spark, tmp_path, counter):
    def run():
        source, out = str(tmp_path / "in"), str(tmp_path / counter)
        return feed.run_order_status(spark, source, out) if counter == "order_status" else feed.run_feed_counter(spark, source, counter, out)

    def arrive(*rows):
        names = "seq long, queue string, published_at timestamp, payload string"
        frame = spark.createDataFrame(list(rows), names).select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA])
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    paid, event = "5,TRANSFER,10.0,C1,0,0,C2,0,0,1,1", json.dumps({"event": "status_changed", "order_id": 1, "status": "a"})
    arrive(_message(1, 20, "tx-feed", paid), _message(2, 20, "order-events", event))
    run()
    arrive(_message(3, 21, "tx-feed", paid))
    run()
    arrive(_message(4, 9, "tx-feed", paid), _message(5, 9, "order-events", event.replace("1", "2")))
    rows = run().collect()
    if counter == "order_status":
        assert sorted(r.order_id for r in rows) == [1, 2]
    else:
        assert [r[0 if counter == "flag_confusion" else 1] for r in rows] == [3]


def _orders(spark, rows):
    table = spark.createDataFrame(rows, "id long, order_number string, items string, amount double, delivery_address string, status string")
    return parse_order_snapshot(table)


def _body(number: str, **other) -> str:
    return json.dumps({"order_number": number, "items": [{"name": "a", "quantity": 1}], "amount": 5, "delivery_address": "Long street 10"} | other)
