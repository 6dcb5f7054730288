"""Helpers shared by the corpus operators: samples, blocks of rows, written intermediates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import work_path

SAMPLE_SLOTS = 1_000_003


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder, read back.

    Later steps start from the files, so a lost executor costs no earlier stage.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows chosen by a hash of ``key``; all rows when there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    slot = F.pmod(F.xxhash64(key), F.lit(SAMPLE_SLOTS))
    return df.where(slot < int(SAMPLE_SLOTS * rows / total))


def released(batches: Iterator) -> Iterator:
    """The same batches; before each one, Arrow returns memory that earlier batches and tasks left to the system.

    Workers live on from stage to stage, so what they hold on to would add up.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield batch


def row_blocks(df: DataFrame, rows: int) -> Iterator[list]:
    """The rows of ``df`` as lists of at most ``rows``, fetched one partition at a time."""
    block: list = []
    for row in df.toLocalIterator():
        block.append(row)
        if len(block) == rows:
            yield block
            block = []
    if block:
        yield block


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
