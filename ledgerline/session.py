"""Session helpers and the shared working folder.

Jobs that write intermediate or output tables put them under the folder named
by ``spark.checkpoint.dir``: on a cluster that is shared storage every executor
can reach, so a lost executor never takes written data with it. Only a local
session with no such setting gets a fresh folder of its own under the system
temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "ledgerline", **extra: str) -> SparkSession:
    """Create or reuse a session with the settings these jobs are tuned for.

    A local session gets 8 shuffle partitions unless told otherwise; a cluster keeps its own setting.
    """
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = 8
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where unset.

    A cluster must name shared storage in ``spark.checkpoint.dir``; a local
    session without it gets a new folder under the temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running ledgerline jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
        spark.conf.set(_CHECKPOINT_KEY, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path for one run's output, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "ledgerline-work", f"{name}-{uuid.uuid4().hex[:12]}")


def pin(df):
    """Materialise ``df`` as a reliable checkpoint in the checkpoint folder.

    The plan is persisted first so the checkpoint write reads the computed
    rows instead of computing them a second time; the persisted copy is
    released once the checkpoint exists. The result reads only the
    checkpoint, so its lineage is cut and lost executors do not force
    earlier stages to be recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
