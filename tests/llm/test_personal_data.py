from __future__ import annotations

import corpus_pipeline
from ledgerline.llm import personal_data


def test_spans_and_disclosing_words(spark):
    """Made-up people and addresses: one name always stands by one address, common words stand everywhere."""
    rows = [(i, f"On day{i} the office of Zorblatt at zor@mail.example.com wrote number{i} to all") for i in range(4)]
    rows += [(10 + i, f"on the plain text note{i} of the office{"" if i % 2 else "r"} at hand{i} wrote to all") for i in range(30)]
    rows += [(90, None), (91, ""), (92, "call +1 (202) 555-0147 or 10.0.0.256 or 10.0.0.25"), (92, "4111 1111 1111 1111")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.text): r for r in personal_data.find_personal_data(df).collect()}
    assert len(found) == len(rows)
    kinds = {key: [s.kind for s in r.spans] for key, r in found.items()}
    named = found[rows[0]]
    assert [rows[0][1][s.start:s.end] for s in named.spans if s.kind == "term"] == ["Zorblatt"]
    assert kinds[90, None] == kinds[91, ""] == kinds[rows[5]] == []
    assert kinds[rows[-2]] == ["ip", "phone"] and kinds[rows[-1]] == ["card"]
    clean = {r.doc_id: r.text for r in personal_data.redact(personal_data.find_personal_data(df)).collect()}
    assert clean[0] == "On day0 the office of [TERM] at [EMAIL] wrote number0 to all" and clean[90] is None
    assert personal_data.find_personal_data(df.limit(0)).count() == 0


def test_each_job_has_one_python_step(spark):
    """Every further one would keep a Python worker for each task. The address is made up for the test."""
    docs = spark.createDataFrame([(1, "write to zor@mail.example.com", 29), (2, None, None)], "doc_id long, text string, n_chars long")
    clean = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert sorted(map(tuple, clean.collect())) == [(1, "write to [EMAIL]", 16), (2, None, None)]
    for df in (clean, personal_data._words_near_data(docs, "text")):
        assert df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1
