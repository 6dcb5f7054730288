"""Benchmark passages in documents, found by Wu-Manber search over words.

All passages of a search have the same number of words. A table tells for each pair
of neighbouring words how far the search may jump before a passage can end there;
pairs that end a passage lead to the few passages with that ending, which are
compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Benchmark items, and characters in them, that one search holds at most.
ITEMS_AT_ONCE, CHARACTERS_AT_ONCE = 50_000, 64_000_000


def folded_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class WuManber:
    """Search for many passages of ``length`` words at once."""

    def __init__(self, length: int, passages: dict[tuple[bytes, ...], set[int]]):
        self.length, self.block = length, min(2, length)
        self.jump: dict[tuple[bytes, ...], int] = {}
        self.endings: dict[tuple[bytes, ...], list] = defaultdict(list)
        for passage, items in passages.items():
            for end in range(self.block, length + 1):
                block = passage[end - self.block:end]
                self.jump[block] = min(length - end, self.jump.get(block, length))
            self.endings[passage[-self.block:]].append((passage, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """The start and the items of each occurrence, in order."""
        length, block, jump, end, last = self.length, self.block, self.jump, self.length, len(words)
        furthest = length - block + 1
        while end <= last:
            ending = tuple(words[end - block:end])
            step = jump.get(ending, furthest)
            if step:
                end += step
                continue
            found = tuple(words[end - length:end])
            for passage, items in self.endings[ending]:
                if passage == found:
                    yield end - length, items
            end += 1


def searches(items: list[tuple[int, str | None]], window: int) -> list[WuManber]:
    """One search for the ``window``-word passages of all items, and one for each shorter item length."""
    passages: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = folded_words(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            passages[length][tuple(words[start:start + length])].add(item)
    return [WuManber(length, found) for length, found in sorted(passages.items())]


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The (id, text) rows of ``items`` in bounded blocks, fetched as they are asked for; without rows, one empty block.

    Only an item that is longer than the bound by itself makes a larger block.
    """
    block, size = [], 0
    for item, text in items.toLocalIterator():
        if block and (len(block) == ITEMS_AT_ONCE or size + len(text) > CHARACTERS_AT_ONCE):
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def _search(shared, window: int):
    """A function giving a text's word count, hit word positions and found items."""

    @F.arrow_udf("struct<n_words: int, words: array<int>, items: array<bigint>>")
    def searched(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finders = searches(shared.value, window)
        for batch in texts:
            counts, words, items = [], [], []
            for value in batch:
                parts = folded_words(value.as_py())
                hit, named = np.zeros(len(parts), bool), set()
                for finder in finders:
                    for start, owners in finder.find(parts):
                        hit[start:start + finder.length] = True
                        named |= owners
                counts.append(len(parts))
                words.append(np.flatnonzero(hit).astype(np.int32))
                items.append(sorted(named))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int32()), pa.array(words, pa.list_(pa.int32())),
                 pa.array(items, pa.list_(pa.int64()))], ["n_words", "words", "items"])

    return searched


def find_passages(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = 10) -> DataFrame:
    """``df`` with the columns ``n_words``, ``hit_words`` (array<int>), ``hit_items`` (array<bigint>), ``contaminated``.

    A benchmark item is cut into all its passages of ``window`` words; a shorter one
    is a single passage. ``hit_words`` has the positions of document words inside any
    occurrence of a passage, ``hit_items`` the items that occur, both ascending. A
    null or empty text has no words, and an item without words or id finds nothing.
    Repeated items count once. Input columns with these names are replaced. Large
    benchmarks are searched in blocks of items, each bounded in size, in the same scan.
    """
    out = df.withColumn("hit_words", F.array().cast("array<int>")).withColumn("hit_items", F.array().cast("array<bigint>"))
    out = out.withColumn("n_words", F.lit(0))
    rows = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull()).select(item, item_text).distinct()
    for block in item_blocks(rows):
        shared = df.sparkSession.sparkContext.broadcast(block)
        out = (out.withColumn("hit_new", _search(shared, window)(text))
               .withColumn("n_words", F.col("hit_new.n_words"))
               .withColumn("hit_words", F.array_sort(F.array_union("hit_words", "hit_new.words")))
               .withColumn("hit_items", F.array_sort(F.array_union("hit_items", "hit_new.items")))
               .drop("hit_new"))
    return out.withColumn("contaminated", F.size("hit_words") > 0)
