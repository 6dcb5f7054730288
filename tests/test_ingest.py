"""Landed-file parsing, quarantine, curation and storage layouts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import ingest
from ledgerline.sources import landing, sinks
from tests.oracle import assert_same_rows, run_sql

CASES = [
    ("read_landed_transactions", landing.READ_LANDED_TRANSACTIONS_SQL),
    ("quarantine_raw_lines", landing.QUARANTINE_RAW_LINES_SQL),
    ("curate_transactions", landing.CURATE_TRANSACTIONS_SQL),
    ("delimiter_audit", landing.DELIMITER_AUDIT_SQL),
    ("quarantine_summary", landing.QUARANTINE_SUMMARY_SQL),
    ("smoke_table_roundtrip", ingest.SMOKE_TABLE_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(ingest, name)(spark, path), run_sql(path, sql))


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


HEADER_TAB = "\t".join(["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                        "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"])


def test_headers_short_rows_and_bad_cells(spark):
    good = "1\tPAYMENT\t10.5\tC1\t\\N\t0\tM1\t0\t0\t0\t0"
    files = {
        "a.tsv": [HEADER_TAB, good, "2\tPAYMENT\tn/a\tC1\t1\t0\tM1\t0\t0\t0\t0", "3\tPAYMENT", ""],
        "b.csv": [HEADER_TAB.replace("\t", ","), "4,CASH_OUT ,1e400,C2,1,0,C3,0,0,1,0\r",
                  HEADER_TAB.replace("\t", ","), " 5 , TRANSFER,+2.5e1,C2,1,0,C3,0,0,1,0\r"],
    }
    lines = _lines(spark, files)
    typed = {(r.file_name, r.line_no): r for r in landing.read_landed_transactions(lines).collect()}
    assert set(typed) == {("a.tsv", 2), ("a.tsv", 3), ("a.tsv", 4), ("b.csv", 2), ("b.csv", 4)}
    assert typed[("a.tsv", 2)].oldbalanceOrg is None and typed[("a.tsv", 2)].amount == 10.5
    assert typed[("a.tsv", 3)].amount is None
    assert typed[("a.tsv", 4)].nameOrig is None and typed[("a.tsv", 4)].type == "PAYMENT"
    assert typed[("b.csv", 2)].type == "CASH_OUT" and typed[("b.csv", 2)].amount is None
    assert typed[("b.csv", 4)].step == 5 and typed[("b.csv", 4)].amount == 25.0
    bad = {(r.file_name, r.line_no): (r.reason, r.column) for r in landing.quarantine_raw_lines(lines).collect()}
    assert bad == {("a.tsv", 3): ("bad_cell", "amount"), ("a.tsv", 4): ("field_count", None),
                   ("b.csv", 2): ("bad_cell", "amount")}
    clean = {(r.file_name, r.line_no) for r in landing.clean_transactions(lines).collect()}
    assert clean == {("a.tsv", 2), ("b.csv", 4)}


def test_dynamic_overwrite_keeps_untouched_steps(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-test-")
    path = os.path.join(root, "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "step int, v string")
    sinks.write_partitioned(df.select("v", "step"), path, "step")
    sinks.write_partitioned(spark.createDataFrame([("c", 2)], "v string, step int"), path, "step")
    got = sorted((r.step, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "c")]


def test_write_by_step_round_trip(spark, sf_mid):
    back = ingest.write_transactions_by_step(spark, sf_mid)
    assert back.columns[-1] == "step"
    src = spark.read.parquet(f"{sf_mid}/payments.parquet").select(*back.columns)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_bucketed_table_groups_without_shuffle(spark, sf_mid):
    table = ingest.bucket_transactions_by_origin(spark, sf_mid)
    src = spark.read.parquet(f"{sf_mid}/payments.parquet")
    assert table.exceptAll(src).count() == 0 and src.exceptAll(table).count() == 0
    plan = table.groupBy("nameOrig").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_summary_rolls_up_to_type_totals(spark, sf_mid):
    from ledgerline.operators import fraud
    summary = ingest.type_step_summary(spark, sf_mid)
    rolled = fraud.totals_from_summary(summary).select("type", "cnt", "total_amount")
    direct = fraud.totals_by_type(spark.read.parquet(f"{sf_mid}/payments.parquet")).select(
        "type", "cnt", "total_amount")
    assert_same_rows(rolled, direct.toPandas(), rel=1e-9)


def test_csv_export_is_one_ordered_file(spark, sf_mid):
    back = ingest.export_hourly_amounts_csv(spark, sf_mid)
    steps = [r.step for r in back.collect()]
    assert steps == sorted(steps)
    assert_same_rows(back, run_sql(sf_mid, "SELECT step, sum(amount) AS daily_sum FROM payments GROUP BY step"))


def test_fraud_report_export(spark, sf_mid):
    back = ingest.fraud_report_export(spark, sf_mid)
    sql = landing.CURATE_TRANSACTIONS_SQL.rstrip().rsplit("SELECT", 1)[0] + \
        "SELECT step, sum(amount) AS daily_sum FROM q WHERE reason IS NULL GROUP BY step"
    assert_same_rows(back, run_sql(sf_mid, sql))


def test_smoke_rejects_long_names(spark):
    rows = spark.createDataFrame([(1, "x" * 50), (2, "y" * 51), (3, None)], "id int, name string")
    table, rejected = ingest.smoke_roundtrip(rows, "smoke_unit_db", tempfile.mkdtemp(prefix="ledgerline-db-"))
    assert sorted(r.id for r in table.collect()) == [1, 3]
    assert [r.id for r in rejected.collect()] == [2]
    assert table.filter(F.col("id") == 1).first().name == "x" * 50
