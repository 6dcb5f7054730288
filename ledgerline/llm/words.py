"""Words of whole columns of texts, cut with NumPy on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words that a worker remembers at once; as many from before are at hand.
REMEMBERED_WORDS = 60_000

#: Bytes of text that are looked at together, so that memory doesn't depend on the length of a batch.
TEXT_BYTES_AT_ONCE = 8 << 20


class RecentWords(dict):
    """Results for the words met lately, so that common words are worked out once and memory stays small."""

    def __init__(self, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.limit, self.older = limit, {}

    def missing(self, words: Iterable[str]) -> list[str]:
        """The ones among ``words`` without a result; the others can be looked up until the next call."""
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()
        new = [word for word in set(words) if word not in self]  # set methods would go through all remembered words
        self.update((word, self.older[word]) for word in new if word in self.older)
        return [word for word in new if word not in self.older]


def word_bytes(ascii_characters: bytes) -> np.ndarray:
    """What each byte becomes in a word: itself, its small letter, or 0 where it ends the word.

    Words consist of the given ASCII characters and of all characters beyond ASCII.
    Only the letters A to Z are made small.
    """
    table = np.zeros(256, np.uint8)
    table[128:] = np.arange(128, 256)
    for byte in ascii_characters:
        table[byte] = ord(chr(byte).lower())
    return table


_CAPITALS, _SMALL, _DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))
LETTERS = word_bytes(_CAPITALS + _SMALL)
LETTERS_AND_DIGITS = word_bytes(_CAPITALS + _SMALL + _DIGITS)


def text_slices(batch: pa.RecordBatch, size: int = TEXT_BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of bounded text size; a longer text makes a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(block)]):
        yield batch.slice(start, end - start)


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after another, and where each value starts and ends."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = pc.fill_null(values, b"")
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def find_words(texts: pa.Array, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every word of ``texts`` in order: the place of its text, its number in the list of different words, and that list.

    ``kept`` comes from :func:`word_bytes`. A null text has no words.
    """
    data, ends = binary_parts(texts)
    shown = kept[data]
    inside = shown > 0
    new_text = np.zeros(len(data) + 1, bool)
    new_text[ends] = True
    before = np.concatenate([[False], inside[:-1]]) & ~new_text[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~new_text[1:]
    starts = np.flatnonzero(inside & ~before[:len(inside)])
    lengths = np.flatnonzero(inside & ~after[:len(inside)]) + 1 - starts
    borders = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(borders), pa.py_buffer(np.ascontiguousarray(shown[inside]))])
    different = words.dictionary_encode()
    return (np.searchsorted(ends, starts, side="right") - 1, different.indices.to_numpy(zero_copy_only=False),
            different.dictionary)
