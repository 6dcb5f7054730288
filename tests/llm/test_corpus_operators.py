"""Corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import (bpe, decontamination, jobs, languages, near_duplicates, page_text, quality, quality_rules,
                            token_files, url_filter)

ODD = [(1, None), (2, ""), (3, " \t\n "), (4, "x" * 30_000), (5, "<|endoftext|> á \U0001f600 it's"), (5, "again"), (None, "no id")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def _sentence(generator: random.Random, words: int) -> str:
    return " ".join("".join(generator.choices("abcdefghij", k=4)) for _ in range(words))


def test_bpe_equals_the_tokenizer_and_decodes(odd):
    path = jobs.vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(odd, path), path).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.encode(odd.limit(0), path).count() == 0


def test_token_files_round_trip_and_search(spark, odd, tmp_path):
    path = jobs.vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(odd, path, str(tmp_path / "tokens"), end_id=2, shard_tokens=50)
    rows = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.key for r in rows] == [None, 1, 2, 3, 4, 5, 5]
    assert [r.start for r in rows] == list(np.cumsum([0] + [len(r.ids) for r in rows])[:-1])
    wanted = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for _, t in ODD)
    assert sorted(r.ids for r in rows) == wanted
    values = np.random.default_rng(1).integers(0, 9, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(values, 4).to_bytes())
    for place in (0, 511, 512, 2999):
        value = int(values[place])
        before = int((values[:place] == value).sum())
        assert (matrix.access(place), matrix.count(value, place), matrix.locate(value, before)) == (value, before, place)
    assert matrix.locate(12, 0) == -1 and (matrix.values() == values).all()


def test_near_duplicates_equal_brute_force(spark):
    generator, rows = random.Random(4), []
    for group in range(12):
        words = _sentence(generator, 60).split()
        for copy in range(8):
            changed = list(words)
            for _ in range(copy // 2):
                changed[generator.randrange(60)] = "new"
            rows.append((group * 8 + copy, " ".join(changed)))
    rows += [(200, None), (201, ""), (202, "Two words"), (203, "two  WORDS"), (203, "two words"), (None, "two words")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for i, t in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), group[row.doc_id])
            assert row.kept == (row.doc_id == row.component_id)


def test_different_texts_with_one_id_are_kept(spark):
    generator = random.Random(8)
    a, b, c, d = (_sentence(generator, 40) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (1, c), (2, d), (3, d), (4, b), (None, a), (None, a)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in corpus_pipeline.keep_distinct(spark, df, "").collect()]
    assert sorted(text for _, text in kept) == sorted([a, b, c, d, a, a])
    assert set(kept) <= set(rows) and (2, d) in kept


def test_benchmark_passages(spark, odd):
    passage = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(7, passage), (7, passage), (8, "Short one!"), (9, None), (10, "...")], "item_id long, text string")
    texts = spark.createDataFrame([(1, f"So: {passage.upper()}, twelve"), (2, "a short ONE here"), (3, passage[:40])],
                                  "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.hit_words, r.hit_items) for r in decontamination.find_passages(texts, items).collect()}
    assert found == {1: (13, list(range(1, 12)), [7]), 2: (4, [1, 2], [8]), 3: (8, [], [])}
    assert decontamination.find_passages(odd, items).where("contaminated").count() == 0
    assert decontamination.find_passages(texts, items.limit(0)).where("contaminated").count() == 0


def test_benchmark_items_in_blocks_of_bounded_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CHARACTERS_AT_ONCE", 25)
    items = spark.createDataFrame([(i, f"item {i} abc") for i in range(5)] + [(5, "long " * 9)], "item_id long, text string")
    assert [len(block) for block in decontamination.item_blocks(items.coalesce(1))] == [2, 2, 1, 1]
    texts = spark.createDataFrame([(1, "An item 0 abc, item 4 abc"), (2, "item 9 abc")], "doc_id long, text string")
    found = {r.doc_id: (r.hit_words, r.hit_items) for r in decontamination.find_passages(texts, items).collect()}
    assert found == {1: ([1, 2, 3, 4, 5, 6], [0, 4]), 2: ([], [])}


def test_url_rules_and_wildcards(spark):
    urls = [("https://A.example.com/en/1?x", "example.com/en/", "block"), ("http://www.example.com/en/", "www.example.com/en/", "allow"),
            ("http://big-casino.example.org", None, "block"), ("http://fine.org/x.example.com/en/", None, "allow"),
            ("nothing", None, "allow"), (None, None, "allow"), ("http://com", None, "allow"), ("", None, "allow")]
    df = spark.createDataFrame([(u, i) for i, (u, _, _) in enumerate(urls)], "url string, verdict long")
    found = url_filter.filter_urls(df, jobs.SITE_RULES).collect()
    assert sorted((r.url or "", r.rule or "", r.verdict) for r in found) == sorted((u or "", r or "", v) for u, r, v in urls)


def test_main_text_of_varied_pages(spark):
    page = ("<nav><a href=x>Home</a></nav><div class='post-content'><h2>Title</h2><p>First &amp; long enough to be read,\n by all."
            "<p>Second one.<div class=advert>Buy this now, it is good.</div></div><ol class=comments><li>Nice text, thanks!</ol>"
            "<script>var a = '<p>no</p>';</script><footer>&copy; 2020</footer><p")
    df = spark.createDataFrame([(page,), (None,), ("",), ("<<<>>&#0;&",)], "html string")
    texts = [r.text for r in page_text.extract_text(df, page_text.train_extractor(df)).collect()]
    assert texts[:3] == ["Title\n\nFirst & long enough to be read, by all.\n\nSecond one.", "", ""]


@pytest.mark.parametrize("html, texts", [
    ("<p>One<p class='visually-hidden'>Two</p><div id=overflow-hidden>Three</div><p>Four", ["One", "Two", "Three", "Four"]),
    ("<div hidden><p class=hidden>No</p>No</div><p>Yes", ["Yes"]),
    ("<html><head><meta charset=utf-8><title>No</title><style>p {}</style><body><p>Yes", ["Yes"]),
    ("<head><title>No</title><span>Yes</span>", ["Yes"]),
    ("<head><title>No</title>\n Yes</head><p>Too", ["Yes", "Too"]),
])
def test_blocks_of_pages_with_hidden_names_and_open_heads(html, texts):
    assert [text for _, text, _ in page_text.page_blocks(html)] == texts


def test_languages_of_held_out_texts(spark):
    generator = random.Random(2)
    letters = {"aa": "abcdeo", "bb": "nopqro", "cc": "uvwxyo"}
    rows = [(" ".join("".join(generator.choices(letters[k], k=5)) for _ in range(12)), k) for _ in range(40) for k in letters]
    df = spark.createDataFrame(rows, "text string, lang string")
    model = languages.train_languages(df.limit(90))
    found = languages.identify(df, model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {(r.lang_pred, r.score) for r in languages.identify(odd, model).collect()} == {("und", 0.0)}
    assert languages.identify(df, languages.train_languages(df.limit(0))).where("lang_pred != 'und'").count() == 0


def test_languages_in_scripts_of_their_own(spark):
    generator = random.Random(8)
    starts = {"el": 0x3B1, "ru": 0x430, "hy": 0x561, "ka": 0x10D0, "hi": 0x915, "th": 0xE01, "am": 0x1200, "ko": 0xAC00}
    rows = [(" ".join("".join(chr(first + generator.randrange(20)) for _ in range(5)) for _ in range(6)), name)
            for _ in range(20) for name, first in starts.items()]
    df = spark.createDataFrame(rows, "text string, lang string")
    model = languages.train_languages(df.limit(80), texts_each=1000)
    seen = {b for text, _ in rows[:80] for b in f" {text}".lower().encode()}
    assert len({model.symbols[b] for b in seen}) == len(seen) == model.width - 1
    assert all(r.lang_pred == r.lang for r in languages.identify(df, model).collect())


def test_quality_grades_of_held_out_texts(spark, odd):
    generator = random.Random(3)
    marks = ["*** ", "badword ", ""]
    rows = [(i, marks[i % 3] * (3 if i % 3 < 2 else 0) + _sentence(generator, 20), i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rating int")
    model = quality.train_grades(df.drop("rating"), df.where("doc_id < 200").select("doc_id", "rating"), levels=3)
    graded = quality.grade(df.where("doc_id >= 200"), model).collect()
    assert sum(r.kept == (r.rating == 2) for r in graded) >= 0.95 * len(graded)
    assert not any(r.kept for r in quality.grade(odd.where("doc_id < 4"), model).collect())


def test_quality_grades_tell_words_that_start_alike(spark):
    generator = random.Random(6)
    words = ["stammgift", "(stammgift),", "stammbaum", "stammbaum."]
    rows = [(i, f"{_sentence(generator, 20)} {words[i % 4]} {_sentence(generator, 20)}", i % 4 // 2) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rating int")
    model = quality.train_grades(df.drop("rating"), df.where("doc_id < 200").select("doc_id", "rating"), levels=2)
    graded = quality.grade(df.where("doc_id >= 200"), model).collect()
    assert sum(r.kept == (r.rating == 1) for r in graded) >= 0.95 * len(graded)


def test_grades_by_few_words_among_many():
    random_features = np.random.default_rng(7)
    grades = np.arange(2000) % 10 // 9
    texts = [np.unique(np.append(random_features.integers(0, 3000, 300), 5000 + random_features.integers(0, 20) if g else 4000))
             for g in grades]
    model = quality.fit_grades(texts[:1000], grades[:1000], levels=2)
    scores = np.array([model.weights[t].sum() for t in texts[1000:]])
    reached = model.above(scores)[:, 0] >= 0.5
    assert (reached == grades[1000:]).mean() >= 0.95


def test_statistics_and_outliers(spark):
    generator = random.Random(5)
    rows = [(i, _sentence(generator, 30 + i % 20), "en", None) for i in range(150)]
    junk = " ".join(f"{w}###" for w in _sentence(generator, 40).split())
    rows += [(500, junk, "en", None), (501, "a b c d e f g a b c d e x\n\nq\nq", "xx", "s"), (502, None, None, None), (502, "", None, None)]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows) and all(by_id[i].kept for i in range(150))
    assert not by_id[500].base_failed and not by_id[500].kept
    few = by_id[501]
    assert (few.n_words, few.word_chars, few.n_dup_lines, few.n_repeat_words, few.base_failed) == (15, 15, 1, 10, True)
    assert by_id[502].base_failed and not by_id[502].kept
    assert quality_rules.apply_rules(spark.createDataFrame(rows[:1], "doc_id long, text string, lang string, source string")
                                     .where(F.lit(False))).count() == 0


def test_outliers_in_groups_of_any_size(spark):
    generator = random.Random(9)
    junk = " ".join(f"{w}###" for w in _sentence(generator, 40).split())
    rows = [(i, _sentence(generator, 30 + i % 20), "en", f"s{min(i, 60)}") for i in range(120)]
    rows += [(500 + i, junk, "en", source) for i, source in enumerate(["s1", "s60", "alone", None])]
    found = quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not base_failed and not kept").collect()} == {500, 501, 502, 503}


def test_vocabulary_folder_comes_from_the_environment():
    assert jobs.vocabulary("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")
