"""Incremental ingest of landed files as a stream.

Landed files arrive in a folder as line tables ``(file_name, line_no, line)``,
each file whole. Every micro-batch is parsed, validated and quarantined exactly
as the batch curation job does, and its clean rows are added to their step
partitions. Rows are written under ``step=<hour>/load_batch=<micro-batch id>``
with dynamic partition overwrite: a late row lands in its hour's folder next
to the rows already there, nothing earlier is removed, and a micro-batch that
is re-run after a failure rewrites only its own folders, so each line is
stored exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.ingest import CURATED_COLUMNS, CURATED_SCHEMA
from ledgerline.sources import landing, sinks
from ledgerline.sources.tables import LANDED_LINE_SCHEMA
from ledgerline.streaming.common import read_stream, run_until_caught_up

#: How often an hour's folder can be merged again between two loads.
MERGES = 1 << 20

LOADED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("load_batch", T.LongType())])


def run_incremental_load(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process landed files not seen before; return the curated table so far."""
    stream = read_stream(spark, landing_dir, LANDED_LINE_SCHEMA, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        tagged = F.lit(batch_id).cast("bigint")
        classified = landing.classify_lines(batch).withColumn("load_batch", tagged).persist()
        sinks.write_partitioned(classified.filter("reason IS NULL").select(*CURATED_COLUMNS, "load_batch"), table_dir,
                                ["step", "load_batch"], tiebreak=["file_name", "line_no"])
        (landing.bad_lines(classified).withColumn("load_batch", tagged)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_batch").parquet(quarantine_dir))
        classified.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(load), checkpoint)
    return read_loaded(spark, table_dir)


def loaded_rows(spark: SparkSession, table_dir: str, *columns: str) -> DataFrame:
    """``step`` and ``columns`` of the rows in use; a column can be of file metadata.

    A folder ``load_batch=-(n * MERGES + m)`` holds merged rows and replaces all loads
    with numbers below ``n`` and earlier merges of its hour.
    """
    table = spark.read.schema(LOADED_SCHEMA).parquet(table_dir)
    merged = table.filter("load_batch < 0").groupBy("step").agg(F.min("load_batch").alias("_merged"))
    rows = table.select(F.col("step").alias("_step"), F.col("load_batch").alias("_load"), *[c for c in columns if c != "step"])
    in_use = F.col("_merged").isNull() | (F.col("_load") == F.col("_merged")) | (F.col("_load") * MERGES >= -F.col("_merged") - MERGES + 1)
    return (rows.join(merged.withColumnRenamed("step", "_merged_step"), F.col("_step") == F.col("_merged_step"), "left").filter(in_use)
            .withColumnRenamed("_step", "step").drop("_load", "_merged", "_merged_step"))


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table so far, each landed line once."""
    return loaded_rows(spark, table_dir, *CURATED_COLUMNS).select(*CURATED_COLUMNS)


def landing_paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in ("curated", "quarantine", "checkpoint")}
