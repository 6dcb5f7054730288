"""Quality grades from ordinal regression on hashed text features.

One weight vector, shared by all grades, scores a text; ordered thresholds cut the
score into grades: P(grade <= k) = sigmoid(threshold[k] - score). The model is fitted
on rated texts and gives every text its expected grade and the probability of
reaching the top grades.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import bounded_sample, released
from ledgerline.llm.words import RecentWords

BUCKETS = 1 << 18
SYMBOLS = re.compile(r"[^\w\s]+")
WORD_ENDS = re.compile(r"\A[\W_]+|[\W_]+\Z")


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % BUCKETS


def text_features(text: str, cache: RecentWords) -> list[int]:
    """Distinct hashed features: words and their starts, runs of symbols, and the share of repeated neighbours.

    A start joins the forms of a word; the whole word, without symbols at its ends,
    tells it from others that start alike.
    """
    words = text.lower().split()
    repeats = sum(map(eq, words, words[1:]))
    found = {_bucket(run) for run in set(SYMBOLS.findall(text))}
    found.add(_bucket(f" repeats {10 * repeats // max(1, len(words))}"))
    distinct = set(words)
    for word in cache.missing(distinct):
        cache[word] = _bucket(word[:5]), _bucket(f" word {WORD_ENDS.sub('', word)}")
    for word in distinct:
        found.update(cache[word])
    return list(found)


@dataclass(frozen=True)
class GradeModel:
    """Weights of hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold k (columns)."""
        return sigmoid(scores[:, None] - self.thresholds[None, :])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def evidence(index: np.ndarray, grades: np.ndarray, reached: list[float]) -> np.ndarray:
    """How much each feature tells, at least, about reaching some grade; 0 for what may be chance.

    ``index`` has the features of all texts and ``grades`` the grade of each one's text.
    For each grade it is the log odds ratio between texts with the feature and all
    texts, less two standard errors.
    """
    total, most = np.bincount(index, minlength=BUCKETS), np.zeros(BUCKETS)
    for k, share in enumerate(reached):
        above = np.bincount(index[grades > k], minlength=BUCKETS)
        with_it, without = above + share, total - above + 1 - share
        ratio = np.log(with_it / without) - np.log(share / (1 - share))
        most = np.maximum(most, np.abs(ratio) - 2 * np.sqrt(1 / with_it + 1 / without))
    return most


def fit_grades(features: list[np.ndarray], grades: np.ndarray, levels: int, least_texts: int = 5,
               penalty: float = 1e-3, steps: int = 200, rate: float = 0.05) -> GradeModel:
    """Maximum likelihood with an L2 penalty, by Adam over all rated texts.

    Features count by their evidence, so that the few words that tell a grade aren't
    lost among the many that all texts share. Those that tell nothing, or that fewer
    than ``least_texts`` texts have, keep weight 0. Without any rated text nothing counts against a text: every grade is certain to be reached.
    """
    if not len(grades):
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(levels - 1, -30.0))
    sizes = [len(f) for f in features]
    index, text = np.concatenate(features).astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
    reached = [(grades > k).mean().clip(0.01, 0.99) for k in range(levels - 1)]
    scale = np.where(np.bincount(index, minlength=BUCKETS) >= least_texts, evidence(index, grades[text], reached), 0.0)
    telling = scale[index] > 0
    known, index = np.unique(index[telling], return_inverse=True)
    text, scale, n, size = text[telling], scale[known], len(grades), len(known)
    values = np.concatenate([np.zeros(size), -np.log(np.array(reached) / (1 - np.array(reached)))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, cuts = values[:size], np.concatenate([[-60.0], values[size:], [60.0]])
        scores = np.bincount(text, (scale * weights)[index], n)
        upper, lower = sigmoid(cuts[grades + 1] - scores), sigmoid(cuts[grades] - scores)
        likelihood = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        slope = scale * np.bincount(index, ((up - down) / n)[text], size) + penalty * weights
        cut_slope = [(down[grades == k + 1].sum() - up[grades == k].sum()) / n for k in range(levels - 1)]
        slope = np.concatenate([slope, cut_slope])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        values[size:] = np.sort(values[size:])
    weights = np.zeros(BUCKETS, np.float32)
    weights[known] = scale * values[:size]
    return GradeModel(weights, values[size:])


def train_grades(documents: DataFrame, ratings: DataFrame, levels: int, key: str = "doc_id", text: str = "text",
                 rating: str = "rating", sample_rows: int = 12_000) -> GradeModel:
    """Fit a model on about ``sample_rows`` rated documents, chosen by a hash of their key.

    ``ratings`` has ``key`` and an integer ``rating`` from 0 to ``levels`` - 1; rows
    with a null in either, or another rating, are left out, as are null texts. The
    bound keeps both the broadcast ratings and the fit on the driver small.
    """
    rated = ratings.where(F.col(key).isNotNull() & F.col(rating).between(0, levels - 1)).select(
        F.col(key).alias("rated_key"), F.col(rating).cast("int").alias("grade")).distinct()
    rated = bounded_sample(rated, F.col("rated_key"), sample_rows)

    @F.arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = RecentWords()
        for batch in released(batches):
            yield pa.array([text_features(t.as_py(), cache) for t in batch], pa.list_(pa.int32()))

    rows = (documents.where(F.col(text).isNotNull())
            .select(F.col(key).alias("rated_key"), F.col(text).alias("rated_text"))
            .join(F.broadcast(rated), "rated_key")
            .select("rated_key", "grade", features("rated_text").alias("features")).toArrow())
    lists = rows["features"].combine_chunks()
    order = np.lexsort((rows["grade"].to_numpy(), rows["rated_key"].to_numpy(zero_copy_only=False)))
    grades = rows["grade"].to_numpy()[order].astype(np.int64)
    return fit_grades([lists[int(i)].values.to_numpy() for i in order], grades, levels)


def grade(df: DataFrame, model: GradeModel, text: str = "text", top: int | None = None,
          least_probability: float = 0.5) -> DataFrame:
    """``df`` with the columns ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is the probability that a text reaches grade ``top`` (the
    highest one by default); a text is kept from ``least_probability`` on. A null
    text, or one without any word, has grade 0, probability 0 and isn't kept. Input
    columns with these names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    cut = -1 if top is None else top - 1

    @F.arrow_udf("struct<expected_grade: double, tail_probability: double>")
    def graded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, cache = shared.value, RecentWords()
        for batch in released(batches):
            texts = (t.as_py() or "" for t in batch)
            scores = np.array([model.weights[text_features(t, cache)].sum(dtype=np.float64)
                               if t and not t.isspace() else -np.inf for t in texts])
            above = np.where(np.isneginf(scores)[:, None], 0.0, model.above(scores))
            yield pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, cut])],
                                             ["expected_grade", "tail_probability"])

    return (df.withColumn("expected_grade", graded(text))
            .withColumn("tail_probability", F.col("expected_grade.tail_probability"))
            .withColumn("expected_grade", F.col("expected_grade.expected_grade"))
            .withColumn("kept", F.col("tail_probability") >= least_probability))
