"""Language of texts by prediction by partial matching (PPM) over bytes.

For each language a tree of contexts of up to three bytes counts which byte follows.
A byte costs the code length that its longest known context gives it; where that
context has never seen the byte, an escape is paid and the next shorter context
decides. With frozen counts these lengths are a table, so a whole text is scored by
looking up each byte, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import SAMPLE_SLOTS

ORDER = 3
#: Bytes scored at once, so that long texts need no more memory than short ones.
SLICE = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Code lengths in bits: ``lengths[rows[context] * width + symbol, language]``.

    Every byte seen in training is a symbol of its own; one more stands for bytes never
    seen. ``lengths`` holds contexts that occur, and ``rows`` leads from any three symbols
    to the longest of them.
    """

    languages: list[str]
    width: int
    symbols: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray

    def score(self, text: str) -> np.ndarray:
        """The length in bits of a text's code in each language."""
        read = self.symbols[np.frombuffer(b" " * ORDER + text.encode().lower(), np.uint8)]
        total = np.zeros(len(self.languages))
        for start in range(0, len(read) - ORDER, SLICE):
            part = read[start:start + SLICE + ORDER]
            context = (part[:-3] * self.width + part[1:-2]) * self.width + part[2:-1]
            total += self.lengths[self.rows[context] * self.width + part[ORDER:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        bits = self.score(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _lower(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities by (context, symbol, language): counted ones, or an escape to the ``shorter`` context."""
    seen, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
    whole = np.maximum(seen + distinct, 1)
    return np.where(seen == 0, shorter, np.where(counts > 0, counts / whole, distinct / whole * shorter)).astype(np.float32)


def build_model(grams: np.ndarray, language: np.ndarray, counts: np.ndarray, languages: list[str]) -> LanguageModel:
    """A model from counts of four-byte sequences (as big-endian numbers) in each language."""
    if not languages:
        return LanguageModel([], 1, np.zeros(256, np.int64), np.zeros(0, np.int32), np.zeros((0, 0)))
    parts = [(grams >> shift) & 255 for shift in (24, 16, 8, 0)]
    seen = np.unique(np.concatenate(parts))
    width, kinds = len(seen) + 1, len(languages)
    symbols = np.full(256, len(seen), np.int64)
    symbols[seen] = np.arange(len(seen))
    a, b, c, d = (symbols[p] for p in parts)

    def table(contexts: int, context: np.ndarray) -> np.ndarray:
        cell = (context * width + d) * kinds + language
        return np.bincount(cell, counts, contexts * width * kinds).reshape(contexts, width, kinds)

    none = table(1, np.zeros_like(d))
    chance = ((none + 1) / (none.sum(axis=1, keepdims=True) + width)).astype(np.float32)
    one = _lower(table(width, c), chance)
    pairs, place = np.unique(b * width + c, return_inverse=True)
    two = _lower(table(len(pairs), place), one[pairs % width])
    triples, place = np.unique((a * width + b) * width + c, return_inverse=True)
    three = _lower(table(len(triples), place), two[np.searchsorted(pairs, triples % width**2)])
    rows = np.tile(np.arange(width, dtype=np.int32), width)
    rows[pairs] = width + np.arange(len(pairs), dtype=np.int32)
    rows = np.tile(rows, width)
    rows[triples] = width + len(pairs) + np.arange(len(triples), dtype=np.int32)
    lengths = -np.log2(np.concatenate([one, two, three]).reshape(-1, kinds))
    return LanguageModel(languages, width, symbols, rows, lengths)


def train_languages(df: DataFrame, text: str = "text", language: str = "lang", texts_each: int = 3000) -> LanguageModel:
    """Count byte contexts in about ``texts_each`` texts of each language, chosen by a hash of the text.

    Rows with a null text or language are left out. The texts are chosen and counted
    where they are read. What reaches the driver is one row for each distinct four-byte
    sequence and language, however long the texts.
    """
    known = df.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    totals = known.groupBy(F.col(language).alias("language")).agg(F.count("*").alias("texts")).collect()
    if not totals:
        return build_model(*[np.zeros(0, np.int64)] * 3, [])
    slots = F.create_map(*[F.lit(v) for row in totals for v in (row["language"], -(-texts_each * SAMPLE_SLOTS // row["texts"]))])
    chosen = (known.select(F.col(text).alias("text"), F.col(language).alias("language"))
              .where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_SLOTS)) < slots[F.col("language")]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["language"].to_pylist()
            for name in set(names):
                found = np.concatenate([_grams(t.as_py()) for t, n in zip(batch["text"], names) if n == name])
                grams, counts = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": [name] * len(grams), "gram": grams, "n": counts})

    rows = (chosen.mapInArrow(counted, "language string, gram bigint, n bigint")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")).orderBy("language", "gram").toPandas())
    languages = sorted(rows["language"].unique())
    index = rows["language"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    return build_model(rows["gram"].to_numpy(), index, rows["n"].to_numpy(), languages)


def _grams(text: str) -> np.ndarray:
    read = np.frombuffer(b" " * ORDER + text.encode().lower(), np.uint8).astype(np.int64)
    return read[:-3] << 24 | read[1:-2] << 16 | read[2:-1] << 8 | read[3:]


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the probability of that language given equal odds beforehand.

    A null text, or one without a letter, is ``und`` with score 0; so is every text
    if the model knows no language. Input columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["language", "score"])

    return (df.withColumn("lang_pred", identified(text)).withColumn("score", F.col("lang_pred.score"))
            .withColumn("lang_pred", F.col("lang_pred.language")))
