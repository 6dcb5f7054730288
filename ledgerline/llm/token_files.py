"""Token numbers in compressed shards that can be searched without unpacking them.

A shard holds the tokens of consecutive documents as a wavelet matrix: one plane of
bits for each binary digit of the token numbers, each plane ordered by the digits
above it, with running counts of ones. That is as small as the plain digits and still
gives the token at any place, the number of times a token occurs before a place, and
the place of its n-th occurrence.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.bpe import printable_bytes
from ledgerline.llm.words import RecentWords, binary_parts, text_slices

#: Bits between two running counts.
BLOCK = 512
REMEMBERED_WORDS = 150_000
TEXT_BYTES_AT_ONCE = 2 << 20
#: What the tokenizer keeps together with a quotation mark before it.
ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _number_type(digits: int) -> type:
    return np.uint16 if digits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of numbers below 2**``digits`` as bit planes with rank support."""

    def __init__(self, length: int, planes: np.ndarray, ones: np.ndarray):
        self.length, self.planes, self.ones = length, planes, ones
        self.zeros = length - ones[:, -1].astype(np.int64)

    @classmethod
    def build(cls, values: np.ndarray, digits: int) -> WaveletMatrix:
        length = len(values)
        width = -(-length // BLOCK) * BLOCK // 8
        planes = np.zeros((digits, width), np.uint8)
        values = values.astype(_number_type(digits))
        for level in range(digits):
            bits = (values >> (digits - 1 - level) & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            planes[level, :len(packed)] = packed
            values = np.concatenate([values[~bits], values[bits]])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(digits, -1, BLOCK // 64).sum(axis=2)
        ones = np.concatenate([np.zeros((digits, 1), np.uint32), np.cumsum(counts, axis=1, dtype=np.uint32)], axis=1)
        return cls(length, planes, ones)

    def to_bytes(self) -> bytes:
        """Length and number of planes, then the planes, then the running counts, all little-endian."""
        return struct.pack("<QQ", self.length, len(self.planes)) + self.planes.tobytes() + self.ones.astype("<u4").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        length, digits = struct.unpack_from("<QQ", data)
        blocks = -(-length // BLOCK)
        planes = np.frombuffer(data, np.uint8, digits * blocks * BLOCK // 8, 16).reshape(digits, -1)
        return cls(length, planes, np.frombuffer(data, "<u4", digits * (blocks + 1), 16 + planes.size).reshape(digits, -1))

    def _ones_before(self, level: int, place: int) -> int:
        block, rest = divmod(place, BLOCK)
        part = self.planes[level, block * BLOCK // 8:(block * BLOCK + rest + 7) // 8]
        return int(self.ones[level, block]) + int(np.unpackbits(part, count=rest, bitorder="little").sum() if rest else 0)

    def access(self, place: int) -> int:
        """The value at ``place``."""
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level, place // 8] >> (place % 8) & 1
            before = self._ones_before(level, place)
            place = int(self.zeros[level]) + before if bit else place - before
            value = value << 1 | int(bit)
        return value

    def _narrow(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where, below the last plane, the occurrences of ``value`` in [start, end) lie."""
        for level in range(len(self.planes)):
            ones = self._ones_before(level, start), self._ones_before(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = int(self.zeros[level]) + ones[0], int(self.zeros[level]) + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before ``end``."""
        low, high = self._narrow(value, 0, self.length if end is None else end)
        return high - low

    def locate(self, value: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``value``, from 0; -1 if there are fewer."""
        low, high = self._narrow(value, 0, self.length)
        if nth >= high - low:
            return -1
        place = low + nth
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            place = self._select(level, bit, place - int(self.zeros[level]) if bit else place)
        return place

    def _select(self, level: int, bit: int, nth: int) -> int:
        counts = self.ones[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * BLOCK - counts
        block = int(np.searchsorted(counts, nth, "right")) - 1
        bits = np.unpackbits(self.planes[level, block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[nth - counts[block]])

    def values(self) -> np.ndarray:
        """All values in order: planes are undone from the last to the first."""
        number = _number_type(len(self.planes))
        out = np.zeros(self.length, number)
        for level in reversed(range(len(self.planes))):
            bits = np.unpackbits(self.planes[level], count=self.length, bitorder="little").astype(bool)
            above, zeros = np.empty_like(out), self.zeros[level]
            above[~bits] = out[:zeros]
            above[bits] = out[zeros:] | number(1 << len(self.planes) - 1 - level)
            out = above
        return out.astype(np.uint32)


#: What a byte of small-letter text is to the tokenizer: parts of letters, single digits, runs of symbols.
SPACE, LETTER, DIGIT, SYMBOL = range(4)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, SYMBOL, np.uint8)
    kinds[[*b" \t\n\v\f\r"]] = SPACE
    kinds[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = LETTER
    kinds[ord("0"):ord("9") + 1] = DIGIT
    return kinds


BYTE_KINDS = _byte_kinds()
#: Texts with other characters go the tokenizer's whole way: those outside printable ASCII, white space and Latin
#: letters up to U+0233, the letter that becomes two when made small, and what may start a special token.
UNUSUAL = r"[^\t-\r -~\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{233}]|<\|"


def _letters_after(data: np.ndarray, places: np.ndarray, ending: bytes) -> np.ndarray:
    """Whether ``ending`` follows each of ``places`` in ``data``."""
    follows = np.ones(len(places), bool)
    for k, letter in enumerate(ending, 1):
        follows &= (places + k < len(data)) & (data[np.minimum(places + k, len(data) - 1)] == letter)
    return follows


class WordEncoder:
    """Token numbers of texts from a tokenizer that makes letters small and treats words, digits and symbols apart.

    Most texts are cut on their bytes for a whole batch, and the tokenizer's model sees
    each different word once. All others go the tokenizer's whole way.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = RecentWords(REMEMBERED_WORDS)
        self.shown = {byte: char for char, byte in printable_bytes().items()}

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """The token numbers of each part, as bytes."""
        model, cache = self.tokenizer.model, self.cache
        for part in cache.missing(parts):
            shown = part.decode() if part.isascii() else part.decode("latin-1").translate(self.shown)
            cache[part] = array("I", [token.id for token in model.tokenize(shown)]).tobytes()
        return [cache[part] for part in parts]

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Every part of small-letter ``texts`` in order: the place of its text, its number among the different parts, and those."""
        data, ends = binary_parts(texts)
        kinds = BYTE_KINDS[data]
        first = np.ones(len(data), bool)
        first[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        first[ends[:-1][ends[:-1] < len(data)]] = True
        quotes = np.flatnonzero((data == ord("'")) & first)
        text_end = ends[np.searchsorted(ends, quotes, side="right")]
        for ending in ENDINGS:  # one that follows a quotation mark belongs to it, and a new part starts behind
            found = quotes[_letters_after(data, quotes, ending) & (quotes + len(ending) < text_end)]
            first[found + 1] = False
            behind = found + 1 + len(ending)
            first[behind[behind < len(data)]] = True
        starts = np.flatnonzero(first & (kinds != SPACE))
        sizes = np.diff(np.append(np.flatnonzero(first), len(data)))[kinds[first] != SPACE]
        parts = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)), pa.py_buffer(data[kinds != SPACE])])
        different = parts.dictionary_encode()
        return np.searchsorted(ends, starts, side="right") - 1, different.indices.to_numpy(), different.dictionary

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token numbers of all ``texts`` one after another, and how many each text has."""
        texts = pc.fill_null(texts, "")
        unusual = pc.match_substring_regex(texts, UNUSUAL).to_numpy(zero_copy_only=False)
        owners, numbers, different = self.cut(pc.utf8_lower(pc.if_else(pa.array(unusual), "", texts)))
        known = self.encode_parts(different.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, counts = np.cumsum(sizes) - sizes, sizes[numbers]
        shift = np.repeat(starts[numbers] - np.cumsum(counts) + counts, counts)
        tokens = np.frombuffer(b"".join(known), np.uint32)[shift + np.arange(len(shift))]
        lengths = np.bincount(owners, counts, minlength=len(texts)).astype(np.int64)
        if unusual.any():
            found = self.tokenizer.encode_batch_fast(texts.filter(pa.array(unusual)).to_pylist(), add_special_tokens=False)
            pieces = np.split(tokens, np.cumsum(lengths)[:-1])
            for i, encoded in zip(np.flatnonzero(unusual), found):
                pieces[i], lengths[i] = np.array(encoded.ids, np.uint32), len(encoded.ids)
            tokens = np.concatenate(pieces)
        return tokens, lengths


def write_token_files(df: DataFrame, vocabulary: str, path: str, end_id: int, key: str = "doc_id", text: str = "text",
                      shard_tokens: int = 2_000_000) -> None:
    """Encode whole texts and write them to ``path`` in ascending ``key`` order, ``end_id`` after each.

    ``vocabulary`` is a tokenizer in JSON whose tokens never span white space. A null
    text counts as empty. Null keys come first, and rows with equal keys in any order.
    A shard ends with the document that fills it, so each document lies in one shard.
    """
    spark = df.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ordered = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "key")
               .sortWithinPartitions("key"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = WordEncoder(definition.value), TaskContext.get().partitionId(), 0
        digits = max(encoder.tokenizer.get_vocab_size(), end_id + 1).bit_length()
        end, keys, found, held = np.array([end_id], np.uint32), [], [], 0

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(f) for f in found])
            matrix = WaveletMatrix.build(np.concatenate(found), digits)
            return pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "tokens": [held], "keys": [keys], "ends": [ends],
                 "matrix": [matrix.to_bytes()]}, schema=SHARD)

        for batch in batches:
            for some in text_slices(batch, TEXT_BYTES_AT_ONCE):
                tokens, lengths = encoder.encode(some["text"])
                for name, ids in zip(some["key"].to_pylist(), np.split(tokens, np.cumsum(lengths)[:-1])):
                    keys.append(name)
                    found.append(np.concatenate([ids, end]))
                    held += len(ids) + 1
                    if held >= shard_tokens:
                        yield shard()
                        keys, found, held, number = [], [], 0, number + 1
        if keys:
            yield shard()

    ordered.mapInArrow(packed, SHARD_COLUMNS).write.parquet(path)


SHARD_COLUMNS = "part int, number int, tokens bigint, keys array<bigint>, ends array<bigint>, matrix binary"
SHARD = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("tokens", pa.int64()), ("keys", pa.list_(pa.int64())),
                   ("ends", pa.list_(pa.int64())), ("matrix", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, ids) of each document: ``start`` counts the tokens of all documents before it."""
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.groupBy("part").agg(F.sum("tokens").alias("held"))
    parts = sizes.select("part", F.coalesce(F.sum("held").over(earlier.orderBy("part")), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("tokens").over(earlier.partitionBy("part").orderBy("number")), F.lit(0))
    places = (shards.select("part", "number", "tokens").withColumn("inside", inside).join(parts, "part")
              .select("part", "number", (F.col("before") + F.col("inside")).alias("first")))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                values = WaveletMatrix.from_bytes(batch["matrix"][row].as_py()).values().view(np.int32)
                ends = batch["ends"][row].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                ids = pa.ListArray.from_arrays(np.append(starts, ends[-1]).astype(np.int32), values)
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][row].values, pa.array(starts + batch["first"][row].as_py()), ids], ["key", "start", "ids"])

    return (shards.select("part", "number", "keys", "ends", "matrix").join(F.broadcast(places), ["part", "number"])
            .mapInArrow(unpacked, "key bigint, start bigint, ids array<int>"))
