"""Writers: partitioned and bucketed Parquet, CSV export, JSON reports, catalog
tables and the relational store.

Writers never delete anything they did not create: partition replacement is
Spark's dynamic overwrite, which swaps only the partitions present in the
input and leaves the rest of the table folder alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] | str = "step",
                      tiebreak: Sequence[str] = (), partitions: int | None = None,
                      max_records_per_file: int = 5_000_000) -> None:
    """Write Parquet partitioned by ``by``, replacing only partitions present in ``df``.

    Rows are range-partitioned on ``by`` plus ``tiebreak`` first: each task
    then writes a contiguous block of partition folders (about one file per
    folder in total instead of one per task and folder), and a hot partition
    value is split across tasks by the tie-break columns.
    """
    cols = [by] if isinstance(by, str) else list(by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartitionByRange(n, *[F.col(c) for c in [*cols, *tiebreak]])
    (clustered.sortWithinPartitions(*cols).write
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*cols)
     .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned Parquet table with its declared schema (partition columns last)."""
    return spark.read.schema(schema).parquet(path)


def write_bucketed(df: DataFrame, table: str, path: str, key: str = "nameOrig", buckets: int = 16) -> DataFrame:
    """Store ``df`` as an external catalog table hash-bucketed by ``key``.

    Later groupings and joins on ``key`` read the buckets without a shuffle.
    Each task writes at most ``buckets`` files, so no shuffle is needed to
    write either, and a hot key does not funnel the write through one task.
    """
    (df.write.mode("overwrite").format("parquet")
     .bucketBy(buckets, key).sortBy(key)
     .option("path", path)
     .saveAsTable(table))
    return df.sparkSession.table(table)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a small result as one CSV file with a header, rows in ``order_by`` order.

    Meant for report-sized results (one row per hour, per type); large tables
    should be written with ``write_partitioned``.
    """
    (df.repartition(1).sortWithinPartitions(*order_by).write.mode("overwrite")
     .option("header", True).option("escape", '"').csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def write_json_report(report: DataFrame, path: str) -> None:
    """Write each report row as one JSON object per line."""
    report.coalesce(1).write.mode("overwrite").json(path)


def create_and_insert(spark: SparkSession, database: str, table: str, location: str,
                      rows: DataFrame, ddl_columns: str) -> DataFrame:
    """Create ``database`` and ``table`` if missing, append ``rows``, read the table back."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({ddl_columns}) USING parquet")
    rows.write.insertInto(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def jdbc_read(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Bulk-load a relational table in ``partitions`` parallel range reads on ``key``."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Save ``df`` to a relational table, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def key_bounds(df: DataFrame, key: str) -> DataFrame:
    """Smallest and largest ``key``: the bounds for a range-split bulk read."""
    return df.agg(F.min(key).alias("lower"), F.max(key).alias("upper"))
