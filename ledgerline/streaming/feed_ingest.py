"""The live transaction feed as a table by hour, without publisher retries.

A retry repeats the payload of the message numbered just before it on the same queue.
Messages may arrive in any order, so the stream keeps what it needs to compare
neighbours: a digest of each payload, in blocks of consecutive numbers, until the
whole block has arrived. A message is stored as soon as it arrives, unless the message
before it is known to be the same. If that one comes later, the stored message is
withdrawn: its number goes to a list that readers leave out.

Every micro-batch writes folders of its own, so a batch that is run again after a
failure replaces just what it had written.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.sources import landing, sinks
from ledgerline.sources.tables import MESSAGE_SCHEMA, RAW_TX_SCHEMA, TX_COLUMNS
from ledgerline.streaming.common import read_stream, run_until_caught_up
from ledgerline.streaming.feed import TX_FEED

#: Consecutive message numbers whose digests are kept together.
BLOCK = 1_000

FEED_COLUMNS = ["seq", *TX_COLUMNS]
_FEED_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), *RAW_TX_SCHEMA.fields, T.StructField("load_batch", T.LongType())])
_QUARANTINE_DDL = "seq long, payload string, reason string, column string, load_batch long"
_WITHDRAWN_DDL = "seq long, load_batch long"
_CHANGES_DDL = "seq long, payload string, stored boolean"


def _settle_block(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """New messages of one block to store, and earlier ones to withdraw.

    ``state`` holds the numbers seen and their digests, or ``complete`` once every
    number of the block and the one before it have come. Messages of other queues count
    as seen, with an empty digest.
    """
    complete, numbers, digests = state.get if state.exists else (False, [], [])
    if complete:
        return
    known = dict(zip(numbers, digests))
    new = pd.concat(list(frames)).drop_duplicates("seq")
    new = new[~new["seq"].isin(known.keys())]
    fresh = dict(zip(new["seq"], new["digest"]))
    every = known | fresh
    first = key[0] * BLOCK
    own = new[(new["digest"] != "") & (new["seq"] >= first)]
    # .loc takes an empty list as no rows; plain brackets would take it as no columns
    stored = own.loc[[every.get(seq - 1) != digest for seq, digest in zip(own["seq"], own["digest"])]]
    late = [seq + 1 for seq, digest in fresh.items() if digest and known.get(seq + 1) == digest]
    if len(every) > BLOCK:
        state.update((True, [], []))
    else:
        state.update((False, [int(seq) for seq in every], list(every.values())))
    yield pd.DataFrame({"seq": [*stored["seq"], *late], "payload": [*stored["payload"], *[None] * len(late)],
                        "stored": [True] * len(stored) + [False] * len(late)})


def feed_changes(messages: DataFrame) -> DataFrame:
    """A stream of (seq, payload, stored): feed messages to store, and numbers to withdraw where ``stored`` is false."""
    on_feed = F.col("queue") == TX_FEED
    block = F.floor(F.col("seq") / BLOCK)
    last_of_block = F.col("seq") % BLOCK == BLOCK - 1
    seen = messages.select("seq", F.when(on_feed, F.col("payload")).alias("payload"),
                           F.when(on_feed, F.md5(F.coalesce("payload", F.lit("")))).otherwise("").alias("digest"),
                           F.explode(F.when(last_of_block, F.array(block, block + 1)).otherwise(F.array(block))).alias("block"))
    return seen.groupBy("block").applyInPandasWithState(
        _settle_block, _CHANGES_DDL, "complete boolean, numbers array<long>, digests array<string>", "append", GroupStateTimeout.NoTimeout)


def feed_paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in ("table", "quarantine", "withdrawn", "checkpoint")}


def run_feed_ingest(spark: SparkSession, source: str, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Store the feed messages that have arrived in ``source``; return the table so far."""
    paths = feed_paths(out_root)

    def load(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("load_batch", F.lit(batch_id).cast("long")).persist()
        judged = landing.classify_cells(changes.filter("stored").select(
            "seq", "payload", "load_batch", landing.split_cells(F.coalesce("payload", F.lit("")), ",").alias("_cells"))).persist()
        sinks.write_partitioned(judged.filter("reason IS NULL").select(*FEED_COLUMNS, "load_batch"), paths["table"],
                                ["step", "load_batch"], tiebreak=["seq"])
        bad = judged.filter("reason IS NOT NULL").select("seq", "payload", "reason", "column", "load_batch")
        withdrawn = changes.filter("NOT stored").select("seq", "load_batch")
        for rows, name in ((bad, "quarantine"), (withdrawn, "withdrawn")):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(paths[name]))
        judged.unpersist()
        changes.unpersist()

    stream = feed_changes(read_stream(spark, source, MESSAGE_SCHEMA, max_files_per_trigger))
    run_until_caught_up(stream.writeStream.foreachBatch(load), paths["checkpoint"])
    return read_feed_table(spark, out_root)


def _without_withdrawn(spark: SparkSession, rows: DataFrame, out_root: str) -> DataFrame:
    withdrawn = spark.read.schema(_WITHDRAWN_DDL).parquet(feed_paths(out_root)["withdrawn"])
    return rows.join(withdrawn.select("seq"), "seq", "left_anti")


def read_feed_table(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per clean message."""
    rows = spark.read.schema(_FEED_SCHEMA).parquet(feed_paths(out_root)["table"])
    return _without_withdrawn(spark, rows, out_root).select(*FEED_COLUMNS)


def read_feed_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """One row per bad message, with the reason and the column at fault."""
    rows = spark.read.schema(_QUARANTINE_DDL).parquet(feed_paths(out_root)["quarantine"])
    return _without_withdrawn(spark, rows, out_root).select("seq", "payload", "reason", "column")
