"""Token counts of byte-level BPE without making the tokens.

A word starts as one symbol for each byte. The adjacent pair whose merge is oldest is
merged again and again, taken from a heap over a linked list of symbols. The count is
the number of bytes less the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bpe import WORD_PATTERN, printable_bytes

#: Words whose counts a worker remembers: those met lately, and as many from before.
REMEMBERED_WORDS = 50_000
#: Longer words are counted each time.
REMEMBERED_LENGTH = 40


class TokenCounter(dict):
    """Token counts by word, made when first asked for.

    ``definition`` is the JSON text of a byte-level BPE tokenizer whose merged tokens
    are numbered in merge order.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        number = spec["model"]["vocab"]
        self.symbols = [0] * 256
        for shown, byte in printable_bytes().items():
            self.symbols[byte] = number[shown]
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in spec["model"]["merges"])
        self.merges = {(number[a], number[b]): number[a + b] for a, b in pairs}
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.older: dict[str, int] = {}

    def count_word(self, word: bytes) -> int:
        """Merge the oldest pair, leftmost first, until none is left."""
        symbols = [self.symbols[byte] for byte in word]
        end = len(symbols)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        merge = self.merges.get
        heap = [(token, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (token := merge(pair)) is not None]
        heapq.heapify(heap)
        merged = 0
        while heap:
            token, i = heapq.heappop(heap)
            j = following[i]
            if symbols[i] is None or j == end or merge((symbols[i], symbols[j])) != token:
                continue  # one of the two has been merged since
            merged += 1
            symbols[i], symbols[j] = token, None
            after = following[i] = following[j]
            if after < end:
                previous[after] = i
                if (right := merge((token, symbols[after]))) is not None:
                    heapq.heappush(heap, (right, i))
            if (before := previous[i]) >= 0 and (left := merge((symbols[before], token))) is not None:
                heapq.heappush(heap, (left, before))
        return end - merged

    def __missing__(self, word: str) -> int:
        count = self.older.get(word)
        if count is None:
            count = self.count_word(word.encode())
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = count
        return count

    def count_text(self, text: str) -> int:
        """Tokens of a text; each special token written out in it counts once."""
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.words.findall(part))) for part in parts)


_counters: dict[int, TokenCounter] = {}


def count_tokens(df: DataFrame, vocabulary: str, text: str | Column = "text", count: str = "n_tokens") -> DataFrame:
    """``df`` with the column ``count`` (long): the number of BPE tokens of each whole text.

    ``vocabulary`` is the path of the tokenizer's JSON file, read where this function is
    called. A null text counts as empty and has no tokens. A column named like ``count``
    is replaced; all rows and other columns stay.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(definition.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(definition.value)
        counter = _counters[key]
        for batch in batches:
            yield pa.array([counter.count_text(t.as_py()) if t.is_valid else 0 for t in batch], pa.int64())

    return df.withColumn(count, counted(text))
