"""Documents drawn so that their words resemble those of a target text collection.

Each word falls into one of a fixed number of buckets by its CRC-32. A bucket's gain
says how much more frequent it is in the target than in the documents; a document's
weight is the mean gain of its words. Weights plus Gumbel noise give scores, and the
highest scores are a sample without replacement in proportion to the weights' powers.

Checksums are made for whole batches: different words of one length form the rows of a
byte matrix, and all their checksums advance together, one column at a time.

Null texts and texts without words have no features and weight 0. Repeated rows count
as often as they occur. With an empty target or no documents, all counts are 0.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import LETTERS_AND_DIGITS, binary_parts, find_words, text_slices
from ledgerline.operators.ordered import global_row_number

BUCKETS = 10_000
#: Longer words are rare; each gets its checksum on its own.
MATRIX_WORD_BYTES = 64


def _crc_table() -> np.ndarray:
    """How each byte changes a CRC-32 (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def checksums(words: pa.Array) -> np.ndarray:
    """The CRC-32 of each binary value."""
    data, ends = binary_parts(words)
    lengths = np.diff(ends)
    found = np.zeros(len(lengths), np.uint32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        if length > MATRIX_WORD_BYTES:
            found[rows] = [zlib.crc32(data[ends[i]:ends[i + 1]]) for i in rows]
            continue
        state = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in data[ends[rows] + np.arange(length)[:, None]]:
            state = _CRC[(state ^ column) & 0xFF] ^ state >> 8
        found[rows] = ~state
    return found


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every word of ``texts``: the place of its text, and its bucket."""
    owners, numbers, different = find_words(texts, LETTERS_AND_DIGITS)
    return owners, (checksums(different) % BUCKETS).astype(np.int64)[numbers]


def bucket_counts(df: DataFrame) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                total += np.bincount(word_buckets(part["text"])[1], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "words": total[used]})

    rows = df.select("text").mapInArrow(counted, "bucket long, words long").groupBy("bucket").agg(F.sum("words").alias("words"))
    total = np.zeros(BUCKETS, np.int64)
    for row in rows.collect():  # at most one row for each bucket
        total[row.bucket] = row.words
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the documents, rounded down."""
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((int(t) + 1) * all_documents / ((int(s) + 1) * all_target)))
                     for s, t in zip(documents, target)], np.int64)


def weigh(df: DataFrame, gains: np.ndarray) -> DataFrame:
    """``df`` with ``n_features`` and ``weight``, the mean gain of its words rounded down; columns of these names are replaced."""
    @F.arrow_udf("struct<n_features: long, weight: long>")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array([], pa.struct([("n_features", pa.int64()), ("weight", pa.int64())]))]
            for part in text_slices(pa.record_batch({"text": batch})):
                owners, buckets = word_buckets(part["text"])
                words = np.bincount(owners, minlength=len(part))
                total = np.zeros(len(part), np.int64)
                np.add.at(total, owners, gains[buckets])
                parts.append(pa.StructArray.from_arrays([pa.array(words), pa.array(total // np.maximum(words, 1))],
                                                        ["n_features", "weight"]))
            yield pa.concat_arrays(parts)

    return (df.withColumn("_weighed", weighed("text"))
            .withColumns({"n_features": F.col("_weighed.n_features"), "weight": F.col("_weighed.weight")}).drop("_weighed"))


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times standard Gumbel noise that depends only on ``seed`` and ``key``, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: int, min_words: int = 20,
             key: str = "doc_id") -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``documents``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn; ``rank`` counts from 1 at the highest score and is null for all others. Of
    equal scores the smaller key comes first. The numbers are given out by a sort over
    all tasks, on which only these columns travel.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    scored = (weigh(documents.select(key, "text"), gains).drop("text")
              .withColumn("score", F.col("weight") + gumbel_noise(F.col(key), seed)))
    order = scored.withColumns({"_short": F.col("n_features") < min_words, "_lowest": -F.col("score")})
    numbered = global_row_number(order, ["_short", "_lowest", key], "rank")
    drawn = numbered.where("not _short").count() * percent // 100
    return numbered.select(key, "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
