"""Byte-level BPE encoding and decoding by speculation and verification.

A word is first cut greedily into the longest tokens. That cut equals the result
of BPE merging exactly when every token survives merging alone and no merge ever
crosses the border between two neighbours. Both conditions are tested for whole
batches of distinct words with NumPy; only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import released
from ledgerline.llm.words import RecentWords

#: How byte-level BPE cuts text into words before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXTS_AT_ONCE = 100
LONG_WORD = 200
FIRST_BYTES = 5
REMEMBERED_WORDS = 150_000
NEVER = 1 << 40


def printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in vocabulary files."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _slices(numbers: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """``numbers`` as int32 bytes, cut into parts of the given sizes."""
    data, ends = numbers.astype(np.int32).tobytes(), (np.cumsum(sizes) * 4).tolist()
    return [data[start:end] for start, end in zip([0, *ends], ends)]


class BytePairCodec:
    """A vocabulary file's merges and tokens as tables, with encode and decode.

    ``definition`` is the JSON text of a byte-level BPE tokenizer whose merged
    tokens are numbered in merge order after the 256 bytes.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, to_byte = spec["model"], printable_bytes()
        self.ids = {bytes(to_byte[c] for c in token): i for token, i in model["vocab"].items()}
        self.reach: dict[bytes, int] = {}  # the longest token with these first bytes
        for token in self.ids:
            self.reach[token[:FIRST_BYTES]] = max(len(token), self.reach.get(token[:FIRST_BYTES], 0))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.pieces = [b""] * size
        for token, i in [*self.ids.items(), *((s.encode(), i) for s, i in self.special.items())]:
            self.pieces[i] = token
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        vocab = model["vocab"]
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.merged = {}
        for a, b in merges:
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.left[whole], self.right[whole] = left, right
            self.merged[left, right] = whole
        keys = np.array([a << 32 | b for a, b in self.merged], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ids = np.array(list(self.merged.values()), np.int64)[order]
        made = np.arange(256, 256 + len(merges))
        self.stable = np.ones(size, bool)
        self.stable[made] = self.border_holds(self.left[made], self.right[made], made)
        for token in made:  # parts have smaller numbers than the whole
            self.stable[token] &= self.stable[self.left[token]] and self.stable[self.right[token]]
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(WORD_PATTERN)
        self.cache = RecentWords(REMEMBERED_WORDS)

    def pair_merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or NEVER."""
        keys = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ids[at], NEVER)

    def border_holds(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether merging never joins the end of token ``a`` with the start of token ``b``.

        Merges are undone from the newest to the oldest. At each point in time the
        two pieces that touch the border must not form a merge older than the
        merges that took them away. Equal merges apply from left to right, so the
        left piece wins a tie and the right piece loses it.
        """
        holds = np.ones(len(a), bool)
        rows, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_ends = np.full(len(a), NEVER) if until is None else until.astype(np.int64)
        y_ends = np.full(len(a), NEVER)
        while len(rows):
            joined = self.pair_merge(x, y)
            crossed = (joined < x_ends) & (joined <= y_ends)
            holds[rows[crossed]] = False
            on = ~crossed & (np.maximum(x, y) >= 256)
            rows, x, y, x_ends, y_ends = rows[on], x[on], y[on], x_ends[on], y_ends[on]
            newer_left = x > y
            x_ends, y_ends = np.where(newer_left, x, x_ends), np.where(newer_left, y_ends, y)
            x, y = np.where(newer_left, self.right[x], x), np.where(newer_left, y, self.left[y])
        return holds

    def longest_tokens(self, word: bytes) -> list[int]:
        out, start, end, ids, reach = [], 0, len(word), self.ids, self.reach
        while start < end:
            stop = start + min(end - start, reach.get(word[start:start + FIRST_BYTES], FIRST_BYTES - 1))
            while (token := ids.get(word[start:stop])) is None:
                stop -= 1
            out.append(token)
            start = stop
        return out

    def merge_exactly(self, words: list[bytes]) -> list[bytes]:
        """BPE as defined, for many words at once: the int32 token numbers of each, as bytes.

        In every step each word applies its oldest merge, leftmost first; words without one are done.
        """
        out = [b""] * len(words)
        for i in [i for i, word in enumerate(words) if len(word) > LONG_WORD]:
            out[i] = np.array(self.merge_long([self.ids[words[i][k:k + 1]] for k in range(len(words[i]))]), np.int32).tobytes()
        place = np.array([i for i, word in enumerate(words) if len(word) <= LONG_WORD], np.int64)
        sizes = np.array([len(words[i]) for i in place], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words[i] for i in place), np.uint8)]
        merges = np.append(self.pair_merge(symbols[:-1], symbols[1:]), NEVER)[:len(symbols)]
        merges[np.cumsum(sizes) - 1] = NEVER  # the last symbol of a word
        while len(place):
            starts = np.cumsum(sizes) - sizes
            oldest = np.minimum.reduceat(merges, starts)
            done = oldest == NEVER
            if done.any():
                for i, part in zip(place[done], _slices(symbols[np.repeat(done, sizes)], sizes[done])):
                    out[i] = part
                on = np.repeat(~done, sizes)
                symbols, merges, place, sizes, oldest = symbols[on], merges[on], place[~done], sizes[~done], oldest[~done]
                continue
            owner = np.repeat(np.arange(len(place)), sizes)
            hits = np.flatnonzero(merges == oldest[owner])
            at = hits[np.diff(owner[hits], prepend=-1) > 0]
            ends_word = np.flatnonzero(at + 1 == starts + sizes - 1)
            symbols[at] = oldest
            left = np.ones(len(symbols), bool)
            left[at + 1] = False
            symbols, merges, sizes = symbols[left], merges[left], sizes - 1
            at -= np.arange(len(at))  # every word before has lost a symbol
            merges[at] = self.pair_merge(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
            merges[at[ends_word]] = NEVER
            inner = at[at > np.cumsum(sizes) - sizes]
            merges[inner - 1] = self.pair_merge(symbols[inner - 1], symbols[inner])
        return out

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a queue, in n log n steps: words can be whole texts without a space."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        merged, end = self.merged, len(parts)
        queue = [(m, i) for i in range(end - 1) if (m := merged.get((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            token, i = heapq.heappop(queue)
            j = after[i]
            if parts[i] < 0 or j >= end or merged.get((parts[i], parts[j])) != token:
                continue
            parts[i], parts[j], after[i] = token, -1, after[j]
            if after[j] < end:
                before[after[j]] = i
                if (m := merged.get((token, parts[after[j]]))) is not None:
                    heapq.heappush(queue, (m, i))
            if before[i] >= 0 and (m := merged.get((parts[before[i]], token))) is not None:
                heapq.heappush(queue, (m, before[i]))
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The int32 token numbers of each word, as bytes."""
        raw = [w.encode() for w in words]
        cuts = [self.longest_tokens(w) for w in raw]
        lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
        flat = np.fromiter((t for cut in cuts for t in cut), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(cuts)), lengths)
        good = np.ones(len(cuts), bool)
        good[owner[~self.stable[flat]]] = False
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        good[owner[inner[~self.border_holds(flat[inner], flat[inner + 1])]]] = False
        found = _slices(flat, lengths)
        failed = np.flatnonzero(~good)
        for i, exact in zip(failed, self.merge_exactly([raw[i] for i in failed])):
            found[i] = exact
        return found

    def encode_texts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token numbers of each text, special tokens included."""
        split = []
        for text in texts:
            parts = self.special_pattern.split(text) if self.special_pattern else [text]
            split.append([(p, None) if i % 2 else (None, self.words.findall(p)) for i, p in enumerate(parts)])
        needed = {w for parts in split for _, words in parts if words for w in words}
        new = self.cache.missing(needed)
        self.cache.update(zip(new, self.encode_words(new)))
        known = self.cache.__getitem__
        for parts in split:
            yield np.frombuffer(b"".join(
                np.int32(self.special[special]).tobytes() if words is None else b"".join(map(known, words))
                for special, words in parts), np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token numbers; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[int, BytePairCodec] = {}


def _codec(definition) -> BytePairCodec:
    """One codec for each worker and vocabulary."""
    key = hash(definition.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(definition.value)
    return _codecs[key]


def _shared_definition(df: DataFrame, vocabulary: str):
    with open(vocabulary, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(df: DataFrame, vocabulary: str, text: str | Column = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the column ``ids`` (array<int>): the BPE token numbers of each whole text.

    ``vocabulary`` is the path of a byte-level BPE tokenizer in JSON, read where
    this function is called. A null text counts as empty and gives an empty array.
    An input column named ``ids`` is replaced; every row and other column stays.
    """
    definition = _shared_definition(df, vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for batch in released(batches):
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                found = list(codec.encode_texts([t or "" for t in batch.slice(start, TEXTS_AT_ONCE).to_pylist()]))
                yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))

    return df.withColumn(ids, encoded(text))


def decode(df: DataFrame, vocabulary: str, ids: str | Column = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the column ``text``: what the token numbers in ``ids`` spell, special tokens included.

    A null array gives an empty text. An input column named like ``text`` is replaced.
    """
    definition = _shared_definition(df, vocabulary)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(definition)
        for batch in released(batches):
            yield pa.array([codec.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else ""
                            for row in batch], pa.string())

    return df.withColumn(text, decoded(ids))
