"""Upkeep of the table that incremental loads fill: merging small files, and a report on its hour folders.

Loads write ``step=<hour>/load_batch=<number>``. A merge writes an hour's rows to a
folder of its own with a negative number, which stands for every load up to then.
Readers (:func:`ledgerline.streaming.landing_stream.read_loaded`) leave out what a merge
stands for. The folder appears with one rename, so a run that stops midway leaves each
hour either as it was or merged, and can be started again. Nothing is removed: files
that a merge has replaced can be deleted once no reader uses them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.ingest import CURATED_COLUMNS
from ledgerline.session import pin
from ledgerline.streaming.landing_stream import MERGES, landing_paths, loaded_rows, run_incremental_load

TARGET_BYTES = 128 << 20


def table_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """(step, file, load_batch, bytes, rows) of each data file in use, from file metadata alone."""
    rows = loaded_rows(spark, table_dir, "load_batch", "_metadata.file_path", "_metadata.file_size")
    return (rows.groupBy("step", F.col("file_path").alias("file"))
            .agg(F.max("load_batch").alias("load_batch"), F.max("file_size").alias("bytes"), F.count(F.lit(1)).alias("rows")))


def crowded_folders(files: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Hours with two or more files below a quarter of the target size: (step, merged, slices).

    ``merged`` is the number of the folder to write, ``slices`` how many files of about
    the target size it gets, always fewer than before.
    """
    last_load = F.greatest(F.max("load_batch"), F.max(F.floor(-F.col("load_batch") / MERGES) - 1))
    merges = F.max(F.when(F.col("load_batch") < 0, -F.col("load_batch") % MERGES + 1).otherwise(0))
    return (files.groupBy("step")
            .agg(F.count_if(F.col("bytes") < target_bytes / 4).alias("_small"), F.count(F.lit(1)).alias("_files"),
                 F.sum("bytes").alias("_bytes"), (-((last_load + 1) * MERGES + merges)).alias("merged"))
            .where("_small > 1")
            .select("step", "merged", F.greatest(F.lit(1), F.least(F.floor(F.col("_bytes") / target_bytes), F.col("_files") - 1)).alias("slices")))


def merge_folders(spark: SparkSession, table_dir: str, crowded: DataFrame) -> None:
    """Write the rows of the hours in ``crowded`` to merged folders; a large hour is shared among tasks by slices."""
    rows = loaded_rows(spark, table_dir, *CURATED_COLUMNS).join(crowded, "step")
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("file_name", "line_no"), "slices"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (sliced.repartition(tasks, "step", "_slice").select(*CURATED_COLUMNS, F.col("merged").alias("load_batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("step", "load_batch").parquet(table_dir))


def compact_table(spark: SparkSession, table_dir: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge small files until no hour has two of them: (step, rows, files_before, files_after).

    Hours without a second small file aren't touched, so another run changes nothing.
    """
    before = pin(table_files(spark, table_dir).groupBy("step").agg(F.count(F.lit(1)).alias("files_before")))
    while not (crowded := pin(crowded_folders(table_files(spark, table_dir), target_bytes))).isEmpty():
        merge_folders(spark, table_dir, crowded)
    after = table_files(spark, table_dir).groupBy("step").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files_after"))
    return after.join(before, "step").select("step", "rows", "files_before", "files_after")


def load_in_turns(lines: DataFrame, root: str, turns: int) -> str:
    """Let landed files arrive in ``turns`` groups, load each as it comes, and return the table's folder."""
    spark, paths, landing_dir = lines.sparkSession, landing_paths(root), os.path.join(root, "landing")
    for turn in range(turns):
        lines.filter(F.pmod(F.xxhash64("file_name"), F.lit(turns)) == turn).write.mode("append").parquet(landing_dir)
        run_incremental_load(spark, landing_dir, paths["curated"], paths["quarantine"], paths["checkpoint"])
    return paths["curated"]


def partition_health(spark: SparkSession, table_dir: str) -> DataFrame:
    """(step, rows, files, late_rows) of each hour folder.

    A row is late if a landed file with a smaller name has a row of the same hour, as if
    files had come one by one in the order of their names.
    """
    counts = pin(loaded_rows(spark, table_dir, "file_name", "_metadata.file_path").groupBy("step", "file_name", "file_path")
                 .agg(F.count(F.lit(1)).alias("rows")))
    landed = counts.groupBy("step", "file_name").agg(F.sum("rows").alias("rows"))
    late = landed.groupBy("step").agg(F.sum("rows").alias("rows"), F.min(F.struct("file_name", "rows"))["rows"].alias("_first"))
    files = counts.groupBy("step").agg(F.countDistinct("file_path").alias("files"))
    return late.join(files, "step").select("step", "rows", "files", (F.col("rows") - F.col("_first")).alias("late_rows"))
