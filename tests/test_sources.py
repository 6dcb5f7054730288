"""Plain readers: a folder of delimited files and JSON order records."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.operators.fraud import filter_values
from ledgerline.sources.landing import read_delimited
from ledgerline.sources.tables import read_orders_json

HEADER = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig", "nameDest",
          "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]


def test_read_delimited_folder(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-landed-")
    rows = {
        "a.tsv": [HEADER, ["1", "PAYMENT", "10.5", "C1", "\\N", "0", "M1", "0", "0", "0", "0"],
                  ["2", "TRANSFER", "n/a", "C2", "5", "0", "C3", "0", "0", "1", "0"]],
        "b.tsv": [HEADER, ["3", " CASH_OUT ", "7", "C3", "7", "0", "C4", "0", "7", "1", "0"]],
    }
    for name, lines in rows.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join("\t".join(cells) for cells in lines) + "\n")
    df = read_delimited(spark, root, "\t")
    got = {r.step: r for r in df.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].oldbalanceOrg is None and got[1].amount == 10.5
    assert got[2].amount is None
    assert got[3].type == "CASH_OUT"


def test_read_orders_json(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-orders-")
    records = [
        {"id": 1, "order_number": "ORD-001", "items": [{"name": "мышь", "quantity": 10}], "amount": 1500,
         "delivery_address": "10 Lenin Street", "status": "новый"},
        {"id": 2, "order_number": "ORD-002", "items": [], "amount": 200.0, "delivery_address": "10 Lenin Street"},
    ]
    with open(os.path.join(root, "orders.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r, ensure_ascii=False) for r in records))
    got = {r.id: r for r in read_orders_json(spark, root).collect()}
    assert got[1]["items"] == [("мышь", 10)] and got[1].amount == 1500.0
    assert got[2]["items"] == [] and got[2].status is None


def test_filter_values(spark, sf_small):
    tx = spark.read.parquet(f"{sf_small}/payments.parquet")
    assert filter_values(tx, "type", ["PAYMENT"]).filter(F.col("type") != "PAYMENT").count() == 0
    both = filter_values(tx, "type", ["PAYMENT", "DEBIT"])
    assert both.count() == tx.filter(F.col("type").isin("PAYMENT", "DEBIT")).count()
