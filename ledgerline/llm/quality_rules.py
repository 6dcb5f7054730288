"""Quality rules: fixed limits on text statistics, and robust outliers among them.

All of it is DataFrame expressions. Statistics of each text form a vector. For each
language and source, the minimum covariance determinant gives a centre and a spread
that junk cannot move: starting from medians, it keeps the closest part of the texts,
takes their mean and covariance, and repeats. The same is done for all texts together,
and each group's estimate leans on that one the more, the fewer texts it has. Texts far
from the centre in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import written

WINDOW = 5
#: The least standard deviation of each statistic: most good texts have none of what some of them count.
STATISTICS = {"x_words": 0.5, "x_length": 0.5, "x_symbols": 0.6, "x_capitals": 0.4}
#: Distances beyond the chi-square quantile of one in a million, for four statistics.
FURTHEST = 35.0
MEDIAN_CHI_SQUARE = 3.357
#: Name of the group that holds every text; the others are JSON arrays.
EVERY = "every"


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text.

    Words are runs of anything but ASCII white space. A null text has no words.
    Repeated words are those inside any five-word window that stands twice or more
    in the text. Input columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = df.withColumn("_words", F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    words = words.withColumn("_lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    hashed = words.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
                          F.size("_words").alias("_count"))
    windows = F.transform(F.sequence(F.lit(0), F.col("_count") - WINDOW),
                          lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    found = hashed.withColumn("_windows", F.when(F.col("_count") > WINDOW, windows))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = found.withColumn("_sorted", F.when(repeated, F.array_sort(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda w, k: (w["h"] == F.get("_sorted", k - 1)["h"]).eqNullSafe(True)
                     | (w["h"] == F.get("_sorted", k + 1)["h"]).eqNullSafe(True))
    starts = placed.withColumn("_starts", F.sort_array(F.transform(twice, lambda w: w["i"])))
    covered = F.aggregate(F.transform("_starts", lambda s, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - s, F.lit(WINDOW)))), F.lit(0), lambda total, n: total + n)
    return (starts.withColumn("n_words", F.col("_count").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_hashes", "_count", "_windows", "_sorted", "_starts"))


def _vector(df: DataFrame, text: str) -> DataFrame:
    """The transformed statistics; capitals count against all characters of words."""
    share = F.greatest(F.col("word_chars"), F.lit(1))
    capitals = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^A-Z]+", ""))
    return (df.withColumn("x_words", F.log1p("n_words"))
            .withColumn("x_length", F.log1p(F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))) * 3)
            .withColumn("x_symbols", F.log1p(F.lit(1000.0) * F.col("n_symbols") / share))
            .withColumn("x_capitals", F.log1p(F.lit(30.0) * capitals / share)))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, by forward substitution through the covariance's factors."""
    rest: list[Column] = []
    for i, name in enumerate(names):
        rest.append(F.col(name) - F.col(f"m{i}") - reduce(add, [F.col(f"l{i}{k}") * rest[k] for k in range(i)], F.lit(0.0)))
    return reduce(add, [r * r / F.col(f"d{i}") for i, r in enumerate(rest)])


def _factors(moments: DataFrame, floors: list[float]) -> DataFrame:
    """``moments`` with columns l and d, which give the covariance c as L D L'."""
    for i, floor in enumerate(floors):
        for j in range(i):
            inner = reduce(add, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") * F.col(f"d{k}") for k in range(j)], F.lit(0.0))
            moments = moments.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - inner) / F.col(f"d{j}"))
        inner = reduce(add, [F.col(f"l{i}{k}") ** 2 * F.col(f"d{k}") for k in range(i)], F.lit(0.0))
        moments = moments.withColumn(f"d{i}", F.greatest(F.col(f"c{i}{i}") - inner, F.lit(floor**2 / 4)))
    return moments


def robust_spread(df: DataFrame, group: str, statistics: dict[str, float], part: float = 0.75, steps: int = 3) -> DataFrame:
    """One row for each ``group``: its number of ``rows``, and centre m and covariance c of the closest ``part`` of them.

    The squares of the least deviations are added to the variances. ``scale`` is the factor
    for c that makes the median distance that of a normal distribution.
    """
    names, floors = list(statistics), list(statistics.values())
    medians = df.groupBy(group).agg(*[F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(n) for n in names])
    start = [F.col(n)[1].alias(f"m{i}") for i, n in enumerate(names)]
    spread = [(((F.col(n)[2] - F.col(n)[0]) / 1.35) ** 2 + floors[i] ** 2).alias(f"c{i}{i}") for i, n in enumerate(names)]
    apart = [F.lit(0.0).alias(f"c{i}{j}") for i in range(len(names)) for j in range(i)]
    fitted = written(_factors(medians.select(group, *start, *spread, *apart), floors), "spread")
    for _ in range(steps):
        measured = df.join(fitted, group).select(group, *names, _distance(names).alias("distance"))
        limits = written(measured.groupBy(group).agg(F.percentile_approx("distance", part).alias("limit")), "limits")
        close = measured.join(limits, group).where("distance <= limit")
        moments = close.groupBy(group).agg(
            *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
            *[(F.covar_pop(names[i], names[j]) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c{i}{j}")
              for i in range(len(names)) for j in range(i + 1)])
        fitted = written(_factors(moments, floors), "spread")
    measured = df.join(fitted, group).select(group, _distance(names).alias("distance"))
    scale = measured.groupBy(group).agg(
        F.count("*").alias("rows"),
        F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN_CHI_SQUARE, F.lit(1.0)).alias("scale"))
    return written(fitted.join(scale, group), "spread")


def _shrunk(spread: DataFrame, floors: list[float], prior_texts: int) -> DataFrame:
    """Estimates of each ``_group`` as if ``prior_texts`` texts with the centre and covariance of all texts were added to it."""
    every = spread.where(F.col("_group") == EVERY).first()
    if every is None:
        return spread
    own = F.col("rows") / (F.col("rows") + prior_texts)
    size = range(len(floors))
    means = [(own * F.col(f"m{i}") + (1 - own) * every[f"m{i}"]).alias(f"m{i}") for i in size]
    spreads = [(own * F.col("scale") * F.col(f"c{i}{j}") + (1 - own) * every["scale"] * every[f"c{i}{j}"]).alias(f"c{i}{j}")
               for i in size for j in range(i + 1)]
    return spread.where(F.col("_group") != EVERY).select("_group", *means, *spreads)


def apply_rules(df: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", source: str = "source",
                prior_texts: int = 100) -> DataFrame:
    """(key, the five statistics, ``base_failed``, ``distance``, ``kept``) for every row of ``df``.

    ``base_failed`` marks texts of fewer than 10 words or with more than a fifth of
    their words in repeated windows. The others are kept unless they are outliers of
    their language and source. One formula serves groups of every size: the estimate of
    a group of ``prior_texts`` texts lies halfway between its own and that of all texts,
    and a single text is judged almost wholly by all texts. Nulls in ``language`` or
    ``source`` form groups of their own; a null or empty text fails.
    """
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    named = df.select(F.col(key).alias("_key"), F.col(text).alias("_text"),
                      F.to_json(F.array(F.col(language).cast("string"), F.col(source).cast("string"))).alias("_group"))
    about = written(_vector(text_statistics(named, "_text"), "_text").withColumn("base_failed", failed).drop("_text"), "statistics")

    floors = list(STATISTICS.values())
    judged = about.where("not base_failed").select(F.explode(F.array("_group", F.lit(EVERY))).alias("_group"), *STATISTICS)
    spread = written(_factors(_shrunk(robust_spread(judged, "_group", STATISTICS), floors, prior_texts), floors), "spread")
    distance = F.when(~F.col("base_failed"), _distance(list(STATISTICS)))
    return (about.join(spread, "_group", "left")
            .select(F.col("_key").alias(key), *columns, "base_failed", distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= FURTHEST)))
