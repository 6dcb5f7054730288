"""Source divergence, token counts and resampling, against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import jobs, resampling, token_counts
from ledgerline.llm.source_divergence import digests, source_divergence

SMALL = {i: i + 32 for i in range(65, 91)}
TERM, WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, term string, rank int"


def odd_documents(spark):
    """Texts made up for the tests: nulls, ties, repeated rows, long texts and other alphabets."""
    common = ["The cat sat.", "the Dog sat", "ÄPFEL äpfel 12a", "", None, "one-two_three", "日本語 text", "x" * 70 + " cat", "ΣΑΣ İ cat"]
    rows = [(i, common[i % len(common)], ["en", "de", None][i % 3], f"s{i * i % 5}" if i % 7 else None, "own", i) for i in range(150)]
    rows += [(200, "cat " * 30_000 + "sat", "en", "long", "own", 1)] + rows[:5] + [(201, "nothing here", "xx", "lone", None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


def plain_divergence(rows, least=10, top=10):
    texts = [(r.lang or "", r.source or "", Counter(TERM.findall((r.text or "").translate(SMALL)))) for r in rows]
    held, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, words in texts:
        groups[lang].add(source)
        held[lang].update(words.keys())
        counts[lang, source].update(words)
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-apart(own[s][t], usual[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]
            for part, ranked in ("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top]):
                found |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("digest", [digests, lambda terms: np.array([len(t) for t in terms.to_pylist()], np.int64)], ids=["digests", "shared digests"])
def test_divergence_equals_its_definition(spark, digest):
    documents = odd_documents(spark)
    got = source_divergence(documents, digest=digest).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_divergence(documents.collect())


def test_divergence_of_a_folder(spark, sf_small):
    want = plain_divergence(spark.read.parquet(f"{sf_small}/documents.parquet").collect())
    assert set(map(tuple, jobs.source_audit(spark, sf_small).collect())) == want


def plain_sample(documents, target, percent, seed, least=20):
    def features(texts):
        return [[zlib.crc32(w.encode()) % 10_000 for w in WORD.findall((t or "").translate(SMALL))] for t in texts]

    own, other = features(r.text for r in documents), features(r.text for r in target)
    s, t = (Counter(b for f in fs for b in f) for fs in (own, other))
    size, aim = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    found = []
    for row, buckets in zip(documents, own):
        gains = [math.floor(1000 * math.log((t[b] + 1) * size / ((s[b] + 1) * aim))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{row.doc_id}".encode()).hexdigest()[:8], 16)
        found.append((row.doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((-f[3], f[0]) for f in found if f[1] >= least)
    rank = {key: i + 1 for i, (_, key) in enumerate(order[:percent * len(order) // 100])}
    return {(*f, rank.get(f[0])) for f in found}


def test_sample_equals_its_definition(spark, sf_small):
    documents, target = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "benchmark"))
    want = plain_sample(documents.collect(), target.collect(), 10, 2024)
    got = list(map(tuple, jobs.benchmark_like_documents(spark, sf_small).collect()))
    assert len(got) == len(want) and set(got) == want and any(row[-1] for row in got)


def test_sample_of_odd_documents(spark):
    documents = odd_documents(spark).dropDuplicates(["doc_id"])
    target = documents.where("doc_id % 2 = 0")
    got = resampling.resample(documents, target, percent=50, seed=7, min_words=2).collect()
    assert set(map(tuple, got)) == plain_sample(documents.collect(), target.collect(), 50, 7, least=2)
    repeated = resampling.resample(odd_documents(spark), target, percent=50, seed=7, min_words=2).collect()
    ranks = sorted(r["rank"] for r in repeated if r["rank"])
    assert len(repeated) == 157 and ranks == list(range(1, len(ranks) + 1))


def test_token_counts_equal_the_tokenizers(spark, sf_small):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["<|endoftext|>twice<|endoftext|>", " \n\n  two", "a" * 50_000, "naïve 日本語  x", "it's they'll", "\r\n\t", "🙂🙂"]
    texts = odd_documents(spark).select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    rows = token_counts.count_tokens(texts.withColumn("n_tokens", F.lit("replaced")), path).collect()
    assert [r.n_tokens for r in rows] == [len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in rows]
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for row in jobs.document_token_counts(spark, sf_small).collect():
        count = len(tokenizer.encode(documents[row.doc_id], add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(documents[row.doc_id].encode()), count, count > 1024)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert source_divergence(nothing).count() == 0
    assert resampling.resample(nothing, nothing, percent=10, seed=1).count() == 0
    alone = resampling.resample(odd_documents(spark), nothing, percent=0, seed=1)
    assert alone.where("rank is not null").count() == 0 and alone.count() == 157
