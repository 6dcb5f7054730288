"""URL filter: site rules and wildcard patterns, all matched in one pass over each URL.

Patterns are packed into the bits of a few 64-bit words, one bit for each point in a
pattern. Reading a character shifts all bits at once and keeps those whose pattern
expects that character; bits at a wildcard also stay where they are. A batch of URLs
is read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in host names that mark sites without usable text.
BLOCKED_HOST_WORDS = ("adult", "bets", "casino", "porn", "poker", "spam", "viagra", "xxx")


class WildcardSet:
    """Patterns in which ``*`` stands for any characters but ``/``, and ``**`` for any at all."""

    def __init__(self, patterns: Sequence[str]):
        points: list[tuple[int, int]] = []  # the byte that leads to each point, and the wildcard at it: 1 for *, 2 for **
        self.starts, self.ends = [], []
        for pattern in patterns:
            self.starts.append(len(points))
            points.append((-1, 0))
            data = pattern.encode()
            for byte in data.replace(b"**", b"\xff"):  # 0xFF is in no UTF-8 text
                if byte in (0x2A, 0xFF):
                    points[-1] = points[-1][0], max(points[-1][1], 2 if byte == 0xFF else 1)
                else:
                    points.append((byte, 0))
            self.ends.append(len(points) - 1)
        self.words = len(points) // 64 + 1
        self.step, self.stay = np.zeros((256, self.words), np.uint64), np.zeros((256, self.words), np.uint64)
        for i, (byte, wildcard) in enumerate(points):
            bit = np.uint64(1 << i % 64)
            if byte >= 0:
                self.step[byte, i // 64] |= bit
            if wildcard:
                self.stay[:, i // 64] |= bit
            if wildcard == 1:
                self.stay[ord("/"), i // 64] &= ~bit
        self.begin = np.zeros(self.words, np.uint64)
        for i in self.starts:
            self.begin[i // 64] |= np.uint64(1 << i % 64)

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text (rows) and pattern (columns), whether the whole text fits."""
        data = [t.encode() for t in texts]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        order = np.argsort(-lengths, kind="stable")
        flat, offsets = np.frombuffer(b"".join(data), np.uint8), np.cumsum(lengths) - lengths
        state, offsets, sizes = np.tile(self.begin, (len(data), 1)), offsets[order], lengths[order]
        active = len(data)
        for place in range(int(sizes[0]) if len(data) else 0):
            active = int(np.searchsorted(-sizes[:active], -place))  # longest first, so those that go on stand in front
            read, now = flat[offsets[:active] + place], state[:active]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = shifted & self.step[read] | now & self.stay[read]
        ends = np.array(self.ends, np.int64)
        fits = np.empty((len(data), len(ends)), bool)
        fits[order] = state[:, ends // 64] >> (ends % 64).astype(np.uint64) & np.uint64(1) != 0
        return fits


def filter_urls(df: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url",
                host_words: Sequence[str] = BLOCKED_HOST_WORDS) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``verdict`` and ``matched``.

    ``rules`` are pairs of a verdict and a site such as ``example.com/en/``: its host
    with all subdomains, and the start of the path. The longest rule that fits
    decides; otherwise a URL is blocked if its host has one of ``host_words``, named
    in ``matched``, and allowed if not. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Input columns with these names are replaced.
    """
    sites = [(f"*.{site}**", site, verdict) for verdict, site in sorted(rules, key=lambda r: (-len(r[1]), r[1]))]
    blocked = [(pattern, word) for word in host_words for pattern in (f"*{word}*", f"*{word}*/**")]

    @F.arrow_udf("struct<rule: string, verdict: string, matched: array<string>>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = WildcardSet([p for p, _, _ in sites] + [p for p, _ in blocked])
        for batch in batches:
            out = []
            for row in patterns.match(batch.to_pylist()):
                rule = next((i for i in np.flatnonzero(row[:len(sites)])), None)
                words = sorted({blocked[i][1] for i in np.flatnonzero(row[len(sites):])})
                verdict = sites[rule][2] if rule is not None else "block" if words else "allow"
                out.append({"rule": None if rule is None else sites[rule][1], "verdict": verdict, "matched": words})
            yield pa.array(out, pa.struct([("rule", pa.string()), ("verdict", pa.string()),
                                           ("matched", pa.list_(pa.string()))]))

    address = F.coalesce(F.col(url), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    named = (df.withColumn("path", F.regexp_extract(address, parts, 2))
             .withColumn("host", F.translate(F.regexp_extract(address, parts, 1), upper, lower)))
    found = named.withColumn("verdict", judged(F.concat(F.lit("."), "host", "path")))
    return (found.withColumn("rule", F.col("verdict.rule")).withColumn("matched", F.col("verdict.matched"))
            .withColumn("verdict", F.col("verdict.verdict")))
