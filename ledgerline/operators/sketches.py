"""Approximate aggregates with bounded memory: distinct counts, quantiles and
heavy hitters.

``hll_sketch_agg`` (HyperLogLog) and ``percentile_approx`` (a
mergeable quantile summary) are Spark built-ins with partial aggregation.

Heavy receivers use Misra-Gries summaries: each partition keeps at most
``k`` counters, fed one Arrow batch at a time (exact counts of the batch are
added, then every counter is lowered by the (k+1)-th largest and the
non-positive ones dropped). That is the mergeable-summary reduction, so a
counter underestimates its key by at most n / (k + 1) over the n rows it saw,
and adding the partitions' summaries keeps the total error within N / (k + 1).
Memory per task is ``k`` counters plus one batch; the merged table has at most
``k`` rows per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import pin

# Registers of the distinct-count sketch as a power of two: a standard error of about 0.8 %.
DISTINCT_LG_REGISTERS = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct_senders(tx: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Estimated distinct senders per receiving account; accounts with few senders keep small sketches."""
    sketch = F.hll_sketch_agg("nameOrig", lg_registers)
    return tx.groupBy("nameDest").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("est_senders"))


def approx_amount_quantiles_by_type(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amount per type (rank error 1 / accuracy)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("type").agg(q.alias("_q"), F.count("amount").alias("_n"))
            .filter(F.col("_n") > 0)
            .select("type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def _misra_gries(batches: Iterator[pd.DataFrame], key: str, k: int) -> Iterator[pd.DataFrame]:
    summary = pd.Series(dtype="int64")
    rows = 0
    for pdf in batches:
        rows += len(pdf)
        summary = summary.add(pdf[key].value_counts(dropna=True), fill_value=0)
        if len(summary) > k:
            cut = summary.nlargest(k + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    out = pd.DataFrame({key: summary.index.astype(object), "count": summary.values.astype("int64"),
                        "rows": 0})
    totals = pd.DataFrame({key: [None], "count": [0], "rows": [rows]})
    yield pd.concat([out, totals], ignore_index=True)


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of all rows, none below ``share - slack``.

    Returns ``key, est_count`` with ``est_count`` within ``slack / 2`` of the
    exact row count as a share of all rows.
    """
    k = int(2.0 / slack)
    schema = f"{key} string, count long, rows long"
    summaries = df.select(F.col(key).cast("string").alias(key)).mapInPandas(
        lambda it: _misra_gries(it, key, k), schema)
    merged = pin(summaries.groupBy(key).agg(F.sum("count").alias("est_count"), F.sum("rows").alias("_rows")))
    total = merged.filter(F.col(key).isNull()).select("_rows").first()
    n = int(total[0]) if total else 0
    threshold = (share - slack / 2.0) * n
    return (merged.filter(F.col(key).isNotNull() & (F.col("est_count") >= F.lit(threshold)) & (F.lit(n) > 0))
            .select(key, F.col("est_count").cast("bigint")))


def approx_heavy_receivers(tx: DataFrame) -> DataFrame:
    """Receiving accounts with at least one percent of all transactions."""
    return heavy_hitters(tx, "nameDest", share=0.01, slack=0.001)
