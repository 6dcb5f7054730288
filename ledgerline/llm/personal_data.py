"""Personal data in texts, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each
distinct value is a protected entity. A word near an entity discloses it as far as the
corpus says so: of all distinct contexts of the word, the share that contains the
entity is p(entity | word), and the information the word reveals is the entity's own
information content plus log2 of that share. Words above the thresholds are
generalised or removed along with the data itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.shared import released, row_blocks, written

KINDS = ("email", "ip", "card", "phone", "term")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]+")
#: Words on each side that count as near.
REACH = 5
#: Disclosing pairs that one pass over the texts marks.
PAIRS_AT_ONCE = 200_000

SPANS = "array<struct<kind: string, start: int, end: int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses by their @: from there, going left is linear where a pattern would be quadratic."""
    done = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind and start; kinds may overlap each other."""
    found = [("email", start, end) for start, end in _emails(text)]
    found += [("ip", *m.span()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _words_around(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The spans of up to REACH words before and after a span, within 200 characters."""
    before = [m.span() for m in WORD.finditer(text, max(0, start - 200), start)][-REACH:]
    after = []
    for m in WORD.finditer(text, end, end + 200):
        after.append(m.span())
        if len(after) == REACH:
            break
    return before + after


def _entity(kind: str, value: str) -> str:
    return f"{kind}:{value.lower()}"


def _context(text: str, start: int, end: int) -> int:
    """A fingerprint of a word's neighbours: copies of a passage count as one context."""
    around = " ".join(text[a:b].lower() for a, b in _words_around(text, start, end))
    return xxh3_64_intdigest(around) - (1 << 63)


def find_base(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``spans``: kind, start and end (code points, end exclusive) of personal data; null text has none."""

    @F.arrow_udf(SPANS)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            yield _span_array([base_spans(t.as_py() or "") for t in batch])

    return df.withColumn("spans", found(text))


def _span_array(rows: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in rows],
                    pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def _contexts_of(shared):
    """A function giving each shared term in a text with its context, once for each context of a task.

    With a term goes the most contexts it may have and still disclose something. A
    task that has seen more has settled the matter and reads on without that term,
    so common words cost next to nothing.
    """

    @F.arrow_udf("array<struct<term: string, context: bigint>>")
    def contexts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("term", pa.string()), ("context", pa.int64())]))
        limits, seen = dict(shared.value), defaultdict(set)
        for texts in released(batches):
            rows = []
            for value in texts:
                text, row = value.as_py() or "", []
                if limits and not limits.keys().isdisjoint({w.lower() for w in set(WORD.findall(text))}):
                    for match in WORD.finditer(text):
                        term = match[0].lower()
                        if term in limits and (context := _context(text, *match.span())) not in seen[term]:
                            seen[term].add(context)
                            row.append({"term": term, "context": context})
                            if len(seen[term]) > limits[term]:
                                del limits[term], seen[term]
                rows.append(row)
            yield pa.array(rows, kind)

    return contexts


def _words_near_data(df: DataFrame, text: str) -> DataFrame:
    """(entity, term, context): the words around personal data in ``df``, found from the texts in one Python step."""

    @F.arrow_udf("array<struct<entity: string, term: string, context: bigint>>")
    def near(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string()), ("context", pa.int64())]))
        for texts in released(batches):
            yield pa.array([[{"entity": _entity(data, t[start:end]), "term": t[a:b].lower(), "context": _context(t, a, b)}
                             for data, start, end in base_spans(t) for a, b in _words_around(t, start, end)]
                            for t in (value.as_py() or "" for value in texts)], kind)

    return df.select(F.explode(near(text)).alias("n")).select("n.*")


def disclosing_terms(df: DataFrame, text: str = "text", least_contexts: int = 3, least_share: float = 0.5) -> DataFrame:
    """(entity, term, share): words of ``df`` that reveal a protected entity, a value of personal data.

    A word needs ``least_contexts`` distinct contexts with the entity, and these must
    be ``least_share`` of all its contexts in the corpus: it then reveals all but
    -log2(share) bits of the entity's information.
    """
    together = (_words_near_data(df, text).distinct()
                .groupBy("entity", "term").agg(F.count("*").alias("near")).where(F.col("near") >= least_contexts))
    together = written(together, "near-terms")

    totals = None
    for block in row_blocks(together.groupBy("term").agg(F.max("near").alias("near")), PAIRS_AT_ONCE):
        shared = df.sparkSession.sparkContext.broadcast({row.term: int(row.near / least_share) for row in block})

        part = (df.select(F.explode(_contexts_of(shared)(text)).alias("c")).select("c.*").distinct()
                .groupBy("term").agg(F.count("*").alias("contexts")))
        totals = part if totals is None else totals.union(part)
    if totals is None:
        return together.select("entity", "term", F.lit(0.0).alias("share"))
    return (together.join(totals, "term").select("entity", "term", (F.col("near") / F.col("contexts")).alias("share"))
            .where(F.col("share") >= least_share))


def _with_terms(shared):
    """A function adding to a text's spans the nearby words that disclose them."""

    @F.arrow_udf(SPANS)
    def extended(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        terms = shared.value
        for texts, spans in released(batches):
            rows = []
            for value, found in zip(texts, spans.to_pylist()):
                known = [(s["kind"], s["start"], s["end"]) for s in found]
                if known:
                    t = value.as_py()
                    data = [s for s in known if s[0] != "term"]
                    extra = {("term", a, b) for kind, start, end in data for a, b in _words_around(t, start, end)
                             if t[a:b].lower() in terms.get(_entity(kind, t[start:end]), ())
                             and not any(a < e and s < b for _, s, e in data)}
                    known = data + sorted(extra | {s for s in known if s[0] == "term"}, key=lambda s: s[1])
                rows.append(known)
            yield _span_array(rows)

    return extended


def find_personal_data(df: DataFrame, text: str = "text", least_contexts: int = 3, least_share: float = 0.5) -> DataFrame:
    """``df`` with ``spans``: all personal data and, as kind ``term``, the nearby words that disclose it.

    Spans stand by kind (email, ip, card, phone, term), then start. A null text has
    none. An input column named ``spans`` is replaced.
    """
    df = find_base(df, text)
    terms = disclosing_terms(df, text, least_contexts, least_share)
    for block in row_blocks(terms.select("entity", "term"), PAIRS_AT_ONCE):
        by_entity = defaultdict(set)
        for entity, term in block:
            by_entity[entity].add(term)
        shared = df.sparkSession.sparkContext.broadcast(dict(by_entity))

        df = df.withColumn("spans", _with_terms(shared)(text, "spans"))
    return df


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with every span of ``spans`` in ``text`` generalised: data to its kind, words to [TERM].

    Where spans overlap, the part that an earlier one leaves is covered too. A null text stays null.
    """

    @F.arrow_udf("string")
    def redacted(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in released(batches):
            out = []
            for value, found in zip(texts, spans.to_pylist()):
                t = value.as_py()
                if found:
                    parts, done = [], 0
                    for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                        if s["start"] >= done:
                            parts += [t[done:s["start"]], f"[{s['kind'].upper()}]"]
                        done = max(done, s["end"])
                    t = "".join([*parts, t[done:]])
                out.append(t)
            yield pa.array(out, pa.string())

    return df.withColumn(text, redacted(text, "spans"))
