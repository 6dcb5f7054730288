"""Ingest and storage-layout jobs: landed files to curated Parquet, partitioned,
bucketed and summary tables, the CSV export and the whole fraud report job.

Output folders are fresh paths under the session's checkpoint folder (shared
storage on a cluster); each job returns what it wrote, read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import fraud as ops
from ledgerline.operators.ordered import global_row_number
from ledgerline.session import work_path
from ledgerline.sources import landing, sinks
from ledgerline.sources.tables import RAW_TX_SCHEMA, TX_COLUMNS, read_table

CURATED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [f for f in RAW_TX_SCHEMA.fields if f.name != "step"]
    + [T.StructField("step", T.IntegerType())])
CURATED_COLUMNS = ["file_name", "line_no", *TX_COLUMNS]

PAYMENTS_BY_STEP_SCHEMA = T.StructType(
    [T.StructField("tx_id", T.LongType())]
    + [f for f in RAW_TX_SCHEMA.fields if f.name != "step"]
    + [T.StructField("step", T.IntegerType())])

HOURLY_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()),
                              T.StructField("daily_sum", T.DoubleType())])


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payment_files")


# ---------------------------------------------------------------- library jobs

def curate(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Parse landed lines once, write bad ones to quarantine and clean ones to a
    Parquet table partitioned by step (replacing only the steps present).

    Returns the curated table read back, columns in landing order with lineage.
    """
    spark = lines.sparkSession
    classified = landing.classify_lines(lines).persist()
    landing.bad_lines(classified).write.mode("overwrite").parquet(quarantine_path)
    sinks.write_partitioned(landing.clean_lines(classified), table_path, "step", tiebreak=["file_name", "line_no"])
    classified.unpersist()
    return sinks.read_partitioned(spark, table_path, CURATED_SCHEMA).select(*CURATED_COLUMNS)


def with_landing_order_id(curated: DataFrame) -> DataFrame:
    """Give curated rows a ``tx_id`` that follows landing order (file, then line).

    Files are numbered by a distributed global row number over the one-row-
    per-file table; the id is that number shifted left 32 bits plus the line.
    """
    files = curated.select("file_name").distinct()
    numbered = global_row_number(files, "file_name", "_file_no")
    return (curated.join(numbered, "file_name")
            .withColumn("tx_id", (F.col("_file_no") * F.lit(1 << 32) + F.col("line_no")).cast("bigint"))
            .drop("_file_no"))


FRAUD_ANALYSES = {
    "totals_by_type": ops.totals_by_type,
    "fraud_rate_by_type": ops.fraud_rate_by_type,
    "drained_accounts": ops.drained_accounts,
    "frauds_per_step": ops.frauds_per_step,
    "top_receivers": ops.top_receivers,
    "amount_outliers": ops.amount_outliers,
    "flag_confusion": ops.flag_confusion,
}


def fraud_report(lines: DataFrame, out_root: str) -> DataFrame:
    """Whole analytics job: ingest, curate, run the seven fraud analyses, save
    each as Parquet, and export hourly sums as one CSV with a header.

    Returns the exported CSV read back.
    """
    spark = lines.sparkSession
    curated = curate(lines, os.path.join(out_root, "curated"), os.path.join(out_root, "quarantine"))
    tx = with_landing_order_id(curated)
    for name, analysis in FRAUD_ANALYSES.items():
        analysis(tx).write.mode("overwrite").parquet(os.path.join(out_root, "analyses", name))
    csv_path = os.path.join(out_root, "hourly_amounts_csv")
    sinks.export_csv(ops.amount_per_step(tx), csv_path, ["step"])
    return sinks.read_csv(spark, csv_path, HOURLY_SCHEMA)


# ---------------------------------------------------------- jobs over a folder

def read_landed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return landing.read_landed_transactions(landed_lines(spark, folder))


def quarantine_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantine_raw_lines(landed_lines(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landing.quarantine_summary(landed_lines(spark, folder))


def delimiter_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.delimiter_audit(landed_lines(spark, folder))


def curate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    root = work_path(spark, "curate_transactions")
    return curate(landed_lines(spark, folder), os.path.join(root, "curated"), os.path.join(root, "quarantine"))


def fraud_report_export(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_report(landed_lines(spark, folder), work_path(spark, "fraud_report"))


def write_transactions_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Payments as Parquet partitioned by step (step last), read back."""
    path = work_path(spark, "payments_by_step")
    tx = read_table(spark, folder, "payments")
    sinks.write_partitioned(tx.select(*[f.name for f in PAYMENTS_BY_STEP_SCHEMA.fields]), path, "step",
                            tiebreak=["tx_id"])
    return sinks.read_partitioned(spark, path, PAYMENTS_BY_STEP_SCHEMA)


def bucket_transactions_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Payments stored as a catalog table in 16 hash buckets on ``nameOrig``."""
    path = work_path(spark, "payments_by_origin")
    table = f"payments_by_origin_{uuid.uuid4().hex[:8]}"
    tx = read_table(spark, folder, "payments")
    return sinks.write_bucketed(tx, table, path, key="nameOrig", buckets=16).select(*ops.TX_ALL)


def type_step_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-(hour, type) counts and sums, stored partitioned by step, read back."""
    path = work_path(spark, "type_step_summary")
    summary = ops.type_step_summary(read_table(spark, folder, "payments"))
    sinks.write_partitioned(summary.select("type", "tx_count", "amount_count", "total_amount", "step"),
                            path, "step", tiebreak=["type"])
    schema = T.StructType([T.StructField("type", T.StringType()), T.StructField("tx_count", T.LongType()),
                           T.StructField("amount_count", T.LongType()),
                           T.StructField("total_amount", T.DoubleType()),
                           T.StructField("step", T.IntegerType())])
    return (sinks.read_partitioned(spark, path, schema)
            .select("step", "type", "tx_count", "amount_count", "total_amount"))


def export_hourly_amounts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly amount totals exported as one CSV with a header, read back."""
    path = work_path(spark, "hourly_amounts_csv")
    sinks.export_csv(ops.amount_per_step(read_table(spark, folder, "payments")), path, ["step"])
    return sinks.read_csv(spark, path, HOURLY_SCHEMA)


SMOKE_COLUMNS_DDL = "id INT, name VARCHAR(50)"


def smoke_roundtrip(rows: DataFrame, database: str, location: str) -> tuple[DataFrame, DataFrame]:
    """Create a database and table if missing, append the rows whose name fits
    50 characters, read the table back. Returns (table, rejected rows)."""
    spark = rows.sparkSession
    fits = F.col("name").isNull() | (F.char_length("name") <= 50)
    rejected = rows.filter(~fits)
    table = sinks.create_and_insert(spark, database, "smoke_rows", location,
                                    rows.filter(fits).select("id", "name"), SMOKE_COLUMNS_DDL)
    return table.select(F.col("id"), F.col("name").cast("string")), rejected


def smoke_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    database = f"ledgerline_smoke_{uuid.uuid4().hex[:8]}"
    table, _ = smoke_roundtrip(read_table(spark, folder, "smoke_rows"), database,
                               work_path(spark, "smoke_db"))
    return table


SMOKE_TABLE_ROUNDTRIP_SQL = """
SELECT id, name FROM smoke_rows WHERE name IS NULL OR length(name) <= 50
"""
