"""How the words of each source differ from those of other sources in the same language.

Terms are counted under 64-bit digests, so that only numbers travel when the terms in
enough documents are looked for. Strings are fetched in a second reading of the texts,
for these terms alone: where the smallest and the largest string of a digest differ,
several terms share it, and each is counted on its own. The strings are joined to the
result for the terms that it lists.

All arithmetic is exact: shares are whole billionths, rounded down after division of
decimals. Null texts, languages and sources count as empty strings; repeated rows count
as documents of their own. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.shared import written
from ledgerline.llm.words import LETTERS, find_words, text_slices

#: What tells terms apart. ``split`` is empty, or the term itself where several share a digest.
TERM_KEY = ["lang", "digest", "split"]
#: Size of the table of frequent digests that sorts out most other words before any join: 8 MB at any scale.
FILTER_BITS = 1 << 26


def digests(terms: pa.Array) -> np.ndarray:
    """A 64-bit digest of each binary value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, terms.to_pylist()), np.uint64, len(terms)).view(np.int64)


def _counted(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, the sum of their amounts, and how often each occurs."""
    found, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, place, amounts)
    return found, total, times


def frequent_digests(texts: DataFrame, min_documents: int, digest: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """(lang, digest) of terms in at least ``min_documents`` documents of a language."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                owners, numbers, different = find_words(part["text"], LETTERS)
                size, langs = max(len(different), 1), part["lang"].dictionary_encode()
                in_text = np.unique(owners * size + numbers)
                lang_of = langs.indices.to_numpy().astype(np.int64)
                found, documents = np.unique(lang_of[in_text // size] * size + in_text % size, return_counts=True)
                yield pa.record_batch({"lang": langs.dictionary.take(pa.array(found // size)),
                                       "digest": digest(different)[found % size], "documents": documents})

    return (texts.select("lang", "text").mapInArrow(counted, "lang string, digest long, documents long")
            .groupBy("lang", "digest").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents).select("lang", "digest"))


def digest_filter(frequent: DataFrame) -> np.ndarray:
    """One bit for each remainder of a digest, set where a frequent digest has it; the lowest bit of a byte comes first."""
    bit = F.pmod("digest", F.lit(FILTER_BITS))
    words = (frequent.groupBy(F.shiftright(bit, 6).alias("place"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))).toArrow()
    table = np.zeros(FILTER_BITS // 64, "<i8")
    table[words["place"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def counted_terms(texts: DataFrame, wanted: DataFrame, digest: Callable[[pa.Array], np.ndarray], name_all: bool = False) -> DataFrame:
    """(lang, source, digest, term, occurrences, documents): counts of parts of each task, to be added up.

    All terms whose digest is in ``wanted`` are counted, and a few others. Only one of a
    part's rows with the same term gives its string, unless ``name_all`` is set.
    """
    bits = texts.sparkSession.sparkContext.broadcast(digest_filter(wanted))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                owners, numbers, different = find_words(part["text"], LETTERS)
                number = digest(different)
                bit = number % FILTER_BITS
                chosen, size = (bits.value[bit >> 3] >> (bit & 7) & 1).astype(bool)[numbers], max(len(different), 1)
                in_text, occurrences = np.unique(owners[chosen] * size + numbers[chosen], return_counts=True)
                langs, sources = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
                group_of = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                found, total, documents = _counted(group_of[in_text // size] * size + in_text % size, occurrences)
                (lang, source), term = np.divmod(found // size, len(sources.dictionary)), found % size
                unnamed = np.full(len(term), not name_all)
                unnamed[np.unique(term, return_index=True)[1]] = False
                yield pa.record_batch({"lang": langs.dictionary.take(pa.array(lang)),
                                       "source": sources.dictionary.take(pa.array(source)), "digest": number[term],
                                       "term": different.take(pa.array(term, mask=unnamed)).cast(pa.string()),
                                       "occurrences": total, "documents": documents})

    return texts.mapInArrow(counted, "lang string, source string, digest long, term string, occurrences long, documents long")


def _share(occurrences: Column, all_occurrences: Column, terms: Column) -> Column:
    """1 + floor(10^9 (n + 2) / (N + 2 V)), exactly."""
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (occurrences + 2).cast("decimal(20,0)")
    below = (all_occurrences + 2 * terms).cast("decimal(20,0)")
    return F.when(below == 0, 1).otherwise(1 + F.call_function("div", above, below)).cast("long")


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def frequent_terms(texts: DataFrame, min_documents: int,
                   digest: Callable[[pa.Array], np.ndarray]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The terms in at least ``min_documents`` documents of a language, their counts by source, and their strings.

    Terms are (lang, digest, split, occurrences), counts also have ``source``, and
    strings are (digest, term) for digests of a single term.
    """
    parts = written(counted_terms(texts, written(frequent_digests(texts, min_documents, digest), "frequent-digests"), digest), "term-parts")
    strings = written(parts.where("term is not null").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last_term")),
                      "term-strings")
    shared = strings.where("term != last_term").select("digest")
    whole = parts.drop("term").withColumn("split", F.lit(""))
    if not shared.isEmpty():
        apart = counted_terms(texts, shared, digest, name_all=True).join(shared, "digest", "left_semi")
        whole = whole.join(shared, "digest", "left_anti").unionByName(apart.withColumnRenamed("term", "split"))
    by_source = written(whole.groupBy("source", *TERM_KEY).agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")), "terms-by-source")
    terms = written(by_source.groupBy(*TERM_KEY).agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents).drop("documents"), "terms")
    return terms, written(by_source.drop("documents").join(terms, TERM_KEY, "left_semi"), "term-counts"), strings.drop("last_term")


def source_distances(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed distance between each two sources of a language over all its terms.

    A task holds one row of shares for each of a few thousand terms and one column for
    each source, and adds up a table of sources by sources, as the result has it.
    """
    numbered = groups.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sources = numbered.groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "unseen"))), lambda s: s["unseen"]).alias("unseen"))
    rows = (counts.join(numbered, ["lang", "source"])
            .withColumn("share", _share(F.col("occurrences"), F.col("all_occurrences"), F.col("terms")))
            .groupBy(*TERM_KEY).agg(F.collect_list("place").alias("places"), F.collect_list("share").alias("shares")))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                part = batch.filter(pc.equal(langs.indices, number))
                unseen = np.array(part["unseen"][0].as_py(), np.int64)
                lengths = part["places"].value_lengths().to_numpy(zero_copy_only=False)
                shares = np.tile(unseen, (len(part), 1))
                shares[np.repeat(np.arange(len(part)), lengths), part["places"].flatten().to_numpy()] = part["shares"].flatten().to_numpy()
                total = totals.setdefault(lang, np.zeros((len(unseen), len(unseen)), np.int64))
                for i, own in enumerate(shares.T):
                    difference = shares - own[:, None]
                    total[i] += (difference * difference // (shares + own[:, None])).sum(axis=0)
        for lang, total in totals.items():
            a, b = np.indices(total.shape).reshape(2, -1)
            yield pa.record_batch({"lang": pa.array([lang] * len(a), pa.string()), "a": a, "b": b, "value": total.ravel()})

    sums = (rows.join(sources, "lang").select("lang", "unseen", "places", "shares")
            .mapInArrow(added, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    first = numbered.select("lang", "source", F.col("place").alias("a"))
    second = numbered.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    return (first.join(second, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))


def typical_terms(groups: DataFrame, terms: DataFrame, counts: DataFrame, strings: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): the ``top`` terms that a source uses more than its language does, and all that tie with them."""
    whole = groups.groupBy("lang").agg(F.sum("all_occurrences").alias("lang_occurrences"))
    usual = terms.withColumnRenamed("occurrences", "lang_count").join(whole, "lang")
    rated = (counts.join(usual, TERM_KEY).join(groups, ["lang", "source"])
             .withColumns({"p": _share(F.col("occurrences"), F.col("all_occurrences"), F.col("terms")),
                           "q": _share(F.col("lang_count"), F.col("lang_occurrences"), F.col("terms"))})
             .where("occurrences > 0 and p > q").withColumn("value", _distance(F.col("p"), F.col("q"))))
    place = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    best = rated.withColumn("place", place).where(F.col("place") <= top)
    return (best.join(strings, "digest", "left")
            .select("lang", "source", F.when(F.col("split") == "", F.col("term")).otherwise(F.col("split")).alias("item"), "value"))


def source_divergence(documents: DataFrame, min_documents: int = 10, top: int = 10,
                      digest: Callable[[pa.Array], np.ndarray] = digests) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each language and source of ``documents``.

    Rows of part ``pair`` name each other source of the language with its distance, the
    furthest first. Rows of part ``term`` name the ``top`` terms that set the source
    apart from its language. Of equal values the smaller item comes first.
    """
    texts = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    terms, counts, strings = frequent_terms(texts, min_documents, digest)
    groups = written(
        texts.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("occurrences").alias("all_occurrences")), ["lang", "source"], "left")
        .join(terms.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left")
        .na.fill(0, ["all_occurrences", "terms"])
        .withColumn("unseen", _share(F.lit(0), F.col("all_occurrences"), F.col("terms"))), "term-groups")
    both = (source_distances(groups, counts).withColumn("part", F.lit("pair"))
            .unionByName(typical_terms(groups, terms, counts, strings, top).withColumn("part", F.lit("term"))))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (both.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
