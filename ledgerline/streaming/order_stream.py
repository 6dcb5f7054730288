"""The order change job as a stream: keep the snapshot current as requests arrive.

Each micro-batch first appends its requests to a request log (one folder per
micro-batch, rewritten whole if the batch is re-run), then produces the next
snapshot version:

* when every new request is later than all requests applied so far, the batch
  engine applies just the new requests to the previous version;
* when a request arrives out of ``seq`` order, the whole log is replayed from
  the base snapshot, so the result always equals applying the distinct
  requests in ascending ``seq``.

A request delivered twice is applied once: rows whose ``seq`` is already in
the log are dropped before the batch is applied.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators import order_changes as oc
from ledgerline.sources.tables import ORDER_COLUMNS, REQUEST_SCHEMA
from ledgerline.streaming.common import latest_version, read_stream, run_until_caught_up, version_path


LOG_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + [T.StructField("batch", T.LongType())])


def _read_version(spark: SparkSession, root: str, version: int) -> tuple[DataFrame, DataFrame, int, int]:
    path = version_path(root, version)
    meta = spark.read.parquet(os.path.join(path, "meta")).first()
    return (spark.read.parquet(os.path.join(path, "snapshot")), spark.read.parquet(os.path.join(path, "rejects")),
            meta["hwm"], meta["applied_max_seq"])


def _write_version(root: str, version: int, snapshot: DataFrame, rejects: DataFrame, hwm: int,
                   applied_max: int) -> None:
    spark = snapshot.sparkSession
    path = version_path(root, version)
    snapshot.write.mode("overwrite").parquet(os.path.join(path, "snapshot"))
    rejects.write.mode("overwrite").parquet(os.path.join(path, "rejects"))
    spark.createDataFrame([(int(hwm), int(applied_max))], "hwm bigint, applied_max_seq bigint") \
        .write.mode("overwrite").parquet(os.path.join(path, "meta"))
    _mark_committed(spark, path)


def _mark_committed(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def run_order_stream(spark: SparkSession, base_orders: DataFrame, source: str, out_root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every request that has arrived in ``source`` to ``base_orders`` (typed).

    Returns the latest snapshot version.
    """
    log_dir = os.path.join(out_root, "request_log")
    versions = os.path.join(out_root, "snapshots")
    stream = read_stream(spark, source, REQUEST_SCHEMA, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select(*[f.name for f in REQUEST_SCHEMA.fields]).write.mode("overwrite").parquet(
            os.path.join(log_dir, f"batch={batch_id}"))
        log = spark.read.schema(LOG_SCHEMA).parquet(log_dir).withColumnRenamed("batch", "_batch")
        earlier = log.filter(F.col("_batch") < batch_id).select("seq").distinct()
        new = (log.filter(F.col("_batch") == batch_id).drop("_batch")
               .join(earlier, "seq", "left_anti").dropDuplicates(["seq"]))
        previous = latest_version(spark, versions, below=batch_id)
        stats = new.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if previous is None:
            current, old_rejects, hwm, applied_max = base_orders, None, None, None
        else:
            current, old_rejects, hwm, applied_max = _read_version(spark, versions, previous)
        if stats["lo"] is None:
            if previous is None:
                hwm = oc.high_water_mark(base_orders).first()["hwm"]
                empty = spark.createDataFrame([], "seq bigint, method string, order_id bigint, reasons array<string>")
                _write_version(versions, batch_id, base_orders.select(*ORDER_COLUMNS), empty, hwm, -1)
            else:
                _write_version(versions, batch_id, current, old_rejects, hwm, applied_max)
            return
        if previous is not None and stats["lo"] > applied_max:
            result, rejects, new_hwm = oc.apply_changes(current, new, hwm=hwm)
            rejects = old_rejects.unionByName(rejects)
            top = stats["hi"]
        else:
            everything = log.filter(F.col("_batch") <= batch_id).drop("_batch").dropDuplicates(["seq"])
            result, rejects, new_hwm = oc.apply_changes(base_orders, everything)
            top = everything.agg(F.max("seq")).first()[0]
        _write_version(versions, batch_id, result.select(*ORDER_COLUMNS), rejects, new_hwm,
                       max(top, applied_max if applied_max is not None else top))

    run_until_caught_up(stream.writeStream.foreachBatch(apply), os.path.join(out_root, "checkpoint"))
    latest = latest_version(spark, versions)
    if latest is None:
        return base_orders.select(*ORDER_COLUMNS)
    return spark.read.parquet(os.path.join(version_path(versions, latest), "snapshot")).select(*ORDER_COLUMNS)


def latest_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    versions = os.path.join(out_root, "snapshots")
    return spark.read.parquet(os.path.join(version_path(versions, latest_version(spark, versions)), "rejects"))
