"""Distributed scans over a total order: running maxima and sums, and global row numbers.

A window over the whole table without ``PARTITION BY`` runs in one task. These
helpers range-partition on the order key instead, scan each partition on its
own, and add a per-partition carry. The carry table has one row per partition,
so its size is bounded by the partition count and it is safe to broadcast.

The range-partitioned input is checkpointed to the session's checkpoint folder
so both branches (the local scan and the carry) see the same partition
assignment, and so a lost executor does not force the sampling to be redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir, pin

_PID = "_range_pid"


def _cols(order_col):
    return [order_col] if isinstance(order_col, str) else list(order_col)


def _range_partitioned(df: DataFrame, order_col, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in _cols(order_col)])
              .sortWithinPartitions(*_cols(order_col))
              .withColumn(_PID, F.spark_partition_id()))
    return pin(ranged)


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique. The first row gets null.
    """
    ranged = _range_partitioned(df, order_col, partitions)
    before = Window.partitionBy(_PID).orderBy(*_cols(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_prior", F.max(value_col).over(before))
    carry = (ranged.groupBy(_PID).agg(F.max(value_col).alias("_part_max"))
             .withColumn("_carry", F.max("_part_max").over(
                 Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
             .select(_PID, "_carry"))
    return (local.join(F.broadcast(carry), _PID)
            .withColumn(out_col, F.greatest("_local_prior", "_carry"))
            .drop("_local_prior", "_carry", _PID))


def global_row_number(df: DataFrame, order_col, out_col: str, start: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending unique ``order_col``
    (a column name or a list of them)."""
    ranged = _range_partitioned(df, order_col, partitions)
    local = ranged.withColumn("_local_rn", F.row_number().over(
        Window.partitionBy(_PID).orderBy(*_cols(order_col))))
    offsets = (ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_part_rows"))
               .withColumn("_offset", F.coalesce(F.sum("_part_rows").over(
                   Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(_PID, "_offset"))
    return (local.join(F.broadcast(offsets), _PID)
            .withColumn(out_col, (F.col("_offset") + F.col("_local_rn") + F.lit(start - 1)).cast("bigint"))
            .drop("_local_rn", "_offset", _PID))


def sum_before(df: DataFrame, order_col, value_col: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows before this one in unique ``order_col`` order (0 for the first)."""
    ranged = _range_partitioned(df, order_col, partitions)
    before = Window.partitionBy(_PID).orderBy(*_cols(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    carry = (ranged.groupBy(_PID).agg(F.sum(value_col).alias("_part_sum"))
             .select(_PID, F.sum("_part_sum").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    return (ranged.withColumn("_local", F.sum(value_col).over(before)).join(F.broadcast(carry), _PID)
            .withColumn(out_col, F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
            .drop("_local", "_carry", _PID))


def previous_in_group(df: DataFrame, group_col: str, order_col: str, value_col: str, out_col: str,
                      partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the previous row of the same group in
    ``order_col`` order (null for a group's first row).

    Rows are range-partitioned on (group, order), so a group with a third of
    all rows is spread over several partitions instead of one window task.
    Inside a partition a window per (partition, group) takes the previous
    value; a group's first row in a partition takes the last row of the
    preceding non-empty partition when that row belongs to the same group
    (one carry row per partition, broadcast).
    """
    ranged = _range_partitioned(df, [group_col, order_col], partitions)
    w = Window.partitionBy(_PID, group_col).orderBy(order_col)
    local = (ranged.withColumn("_prev", F.lag(value_col).over(w))
             .withColumn("_rn", F.row_number().over(w)))
    last = (ranged.groupBy(_PID).agg(F.max(F.struct(group_col, order_col, value_col)).alias("_last"))
            .withColumn("_carry", F.lag("_last").over(Window.orderBy(_PID)))
            .select(_PID, "_carry"))
    carried = F.when(F.col("_carry")[group_col] == F.col(group_col), F.col("_carry")[value_col])
    return (local.join(F.broadcast(last), _PID, "left")
            .withColumn(out_col, F.when(F.col("_rn") == 1, carried).otherwise(F.col("_prev")))
            .drop("_prev", "_rn", "_carry", _PID))
