"""Shared pieces of the streaming jobs: sources, runs, versioned snapshots.

Every job keeps a checkpoint folder paired with its output; stopping and
starting it again resumes from the last committed micro-batch. Jobs are run
with ``availableNow`` triggers here, which process everything that has
arrived and stop; the same queries run continuously with a processing-time
trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for ``path``.

    A folder is used as is. A single file becomes a glob that matches exactly
    that name (its last character as a one-letter class), since the source
    needs a folder or a pattern.
    """
    if is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, path))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Start the query with an ``availableNow`` trigger and wait for it to finish."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = w.start(path) if path is not None else w.start()
    query.awaitTermination()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def has_success_marker(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, os.path.join(path, "_SUCCESS"))
    return fs.exists(p)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest committed ``v=<n>`` folder under ``root`` (only ``n < below`` if given)."""
    versions = []
    for name in list_children(spark, root):
        if name.startswith("v=") and has_success_marker(spark, os.path.join(root, name)):
            n = int(name[2:])
            if below is None or n < below:
                versions.append(n)
    return max(versions) if versions else None


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version}")
