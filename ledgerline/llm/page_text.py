"""Main text of web pages: a linear-chain conditional random field over blocks.

A page is read as a chain of leaf blocks. What counts for a block are the names of the
elements around it, the words in their class and id, and a few facts about its text.
The model learns from pages that mark their article themselves, shown again with other
common names for the same parts, and labels each page's blocks by its best chain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import bounded_sample

INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head noscript script style svg template textarea title select object iframe math canvas".split())
#: What a head can have in it; anything else ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements that end an open one of the same group when they start.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th")}
PLAIN = frozenset("html body div p h1 h2 h3 h4 h5 h6 ul ol li blockquote table tbody tr td".split())
NAME_WORD = re.compile(r"[a-z]+")
OPEN_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")

#: Common elements and names for the article, and for what surrounds it or stands in it.
ARTICLE_PARTS = ("article", "main", "div content", "div post", "div entry content", "div article body", "section story",
                 "div main text", "div post body", "td content")
OTHER_PARTS = ("nav", "header", "footer", "aside", "form", "div menu", "div nav", "ul menu", "div navigation", "div breadcrumb",
               "div header", "div top bar", "div footer", "div copyright", "div sidebar", "div widget", "div related", "div notice",
               "div cookie banner", "div consent", "div alert", "div ad", "div ads", "div advert", "div advertisement", "div banner",
               "div sponsored", "div promo", "div newsletter", "div subscribe", "div login", "div search", "div share", "div social",
               "div comments", "section comments", "div comment list", "ol comment", "div respond", "div replies", "div disqus")


class _Blocks(HTMLParser):
    """Collects (names of the elements around, text, characters in links) of each leaf block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.blocks: list[tuple[list[str], str, int]] = []
        self.parts: list[str] = []
        self.linked = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            around = [name for tag, names, _ in self.open if tag not in INLINE for name in (tag, *names)]
            self.blocks.append((around, text, self.linked))
        self.parts, self.linked = [], 0

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self.end_head()
        if tag in INLINE:
            self.parts.append(" " if tag == "br" else "")
        else:
            self.end_block()
            ends = SIBLINGS.get(tag, ("p",))
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ends:
                    self.close_to(i)
                elif self.open[i][0] not in INLINE:
                    break
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
            unseen = tag in UNSEEN or hidden
            self.open.append((tag, tuple(NAME_WORD.findall(named)) + ("hidden",) * hidden, unseen))
            self.unseen += unseen

    def close_to(self, place: int) -> None:
        self.unseen -= sum(unseen for _, _, unseen in self.open[place:])
        del self.open[place:]

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if any(name not in INLINE for name, _, _ in self.open[i:]):
                    self.end_block()
                return self.close_to(i)
        if tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            if any(tag == "a" for tag, _, _ in self.open[-4:]):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[list[str], str, int]]:
    """The leaf blocks of a page in order; a tag that the page's end cuts off is no text."""
    parser = _Blocks()
    parser.feed(OPEN_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks


def _text_features(text: str, linked: int) -> list[str]:
    return [f"size {min(8, len(text).bit_length())}", f"links {4 * linked // max(1, len(text))}",
            f"ends {text[-1] in '.!?…'}", f"mark {'©' in text or '|' in text[:80]}"]


def _around_features(around: list[str]) -> list[str]:
    """All names around a block, and again the nearest: an advert in an article isn't part of it."""
    telling = [name for name in around if name not in PLAIN]
    return [f"in {name}" for name in sorted(set(telling))] + [f"near {name}" for name in telling[-1:]] + [f"leaf {name}" for name in around[-1:]]


@dataclass(frozen=True)
class ChainModel:
    """Weights for a block being main text, and ``moves[from, to]`` between other (0) and main text (1)."""

    weights: dict[str, float]
    moves: np.ndarray

    def label(self, chain: list[list[str]]) -> list[int]:
        """The best chain of labels, by Viterbi."""
        best, back = [0.0, 0.0], []
        (a, b), (c, d) = self.moves.tolist()
        for features in chain:
            score = sum(self.weights.get(f, 0.0) for f in features)
            zero, one = (best[0] + a, best[1] + c), (best[0] + b, best[1] + d)
            back.append((int(zero[1] > zero[0]), int(one[1] > one[0])))
            best = [max(zero), max(one) + score]
        state, labels = int(best[1] > best[0]), []
        for step in reversed(back):
            labels.append(state)
            state = step[state]
        return labels[::-1]


def fit_chain(chains: list[list[tuple[list[str], int]]], steps: int = 80, rate: float = 0.15, penalty: float = 1e-4) -> ChainModel:
    """Maximum likelihood of labelled chains: forward-backward over all chains at once, steps by Adam."""
    names = {f: i for i, f in enumerate(sorted({f for chain in chains for fs, _ in chain for f in fs}))}
    n, longest = len(chains), max(map(len, chains), default=0)
    lengths = np.array([len(c) for c in chains])
    cell = np.array([i * longest + t for i, c in enumerate(chains) for t, (fs, _) in enumerate(c) for _ in fs], np.int64)
    index = np.array([names[f] for c in chains for fs, _ in c for f in fs], np.int64)
    inside = np.arange(longest)[None, :] < lengths[:, None]
    gold = np.zeros((n, longest), np.int64)
    for i, chain in enumerate(chains):
        gold[i, :len(chain)] = [label for _, label in chain]
    before = np.concatenate([np.zeros((n, 1), np.int64), gold[:, :-1]], axis=1)
    true_moves = np.bincount((before * 2 + gold)[inside], minlength=4)
    values, mean, spread = (np.zeros(len(names) + 4) for _ in range(3))
    for step in range(1, steps + 1):
        moves = values[-4:].reshape(2, 2)
        emit = np.zeros((n, longest, 2))
        emit[:, :, 1] = np.bincount(cell, values[index], n * longest).reshape(n, longest)
        forward, backward = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        last = np.tile([0.0, -1e9], (n, 1))  # a chain starts from other text
        for t in range(longest):
            last = forward[:, t] = np.logaddexp.reduce(last[:, :, None] + moves, axis=1) + emit[:, t]
        for t in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(moves + (emit[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where((t + 1 < lengths)[:, None], ahead, 0.0)
        total = np.logaddexp.reduce(forward[np.arange(n), lengths - 1], axis=1)
        chance = np.exp(np.clip(forward[:, :, 1] + backward[:, :, 1] - total[:, None], -60, 0)) * inside
        start = np.concatenate([np.tile([0.0, -1e9], (n, 1))[:, None], forward[:, :-1]], axis=1)
        pairs = np.exp(np.clip(start[..., None] + moves + (emit + backward)[:, :, None, :] - total[:, None, None, None], -60, 0))
        expected = (pairs * inside[:, :, None, None]).sum(axis=(0, 1)).ravel()
        slope = np.concatenate([np.bincount(index, (chance - gold).ravel()[cell], len(names)), expected - true_moves]) / n
        slope += penalty * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return ChainModel(dict(zip(names, values.tolist())), values[-4:].reshape(2, 2))


def _labelled(blocks: list[tuple[list[str], str, int]]) -> list[tuple[list[str], list[str], int]] | None:
    """Blocks of a page with one marked article: in it is main text, unless a part in it says otherwise."""
    if not any("article" in around for around, _, _ in blocks):
        return None
    return [(around, _text_features(text, linked),
             int("article" in around and not set(around) & {"nav", "aside", "footer", "form", "header"}))
            for around, text, linked in blocks]


def _varied(page: list, random: np.random.Generator) -> list[tuple[list[str], int]]:
    """A labelled page with other names for its parts, and other parts set around and into its article."""
    def part(names: tuple[str, ...]) -> list[str]:
        return names[random.integers(len(names))].split(" ")

    article, outer, chain = part(ARTICLE_PARTS), ["div"] * int(random.integers(3)), []
    texts = [text for _, text, _ in page]
    for _, text, label in page:
        leaf = ["p"] if random.random() < 0.8 else [("h1", "h2", "li", "blockquote", "td", "div")[random.integers(6)]]
        if label:
            chain.append((_around_features([*outer, *article, *leaf]) + text, 1))
        if not label or random.random() < 0.3:
            inner = [*outer, *article] if label else outer
            other = part(OTHER_PARTS)
            for _ in range(int(random.integers(1, 4))):
                shown = text if not label else texts[random.integers(len(texts))]
                chain.append((_around_features([*inner, *other, *leaf]) + shown, 0))
    return chain


def train_extractor(pages: DataFrame, html: str = "html", sample_pages: int = 400, blocks_each: int = 60) -> ChainModel:
    """Fit the chain on about ``sample_pages`` pages, chosen by a hash, that have an ``article`` element.

    The first ``blocks_each`` blocks of each are used, once as they are and three times
    with varied parts. If no page marks its article, two small pages made up here
    stand in for them.
    """
    kind = "array<struct<around: array<string>, text: array<string>, label: int>>"

    @F.arrow_udf(kind)
    def labelled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = pa.struct([("around", pa.list_(pa.string())), ("text", pa.list_(pa.string())), ("label", pa.int32())])
        for batch in batches:
            found = [_labelled(page_blocks(page.as_py())[:blocks_each]) for page in batch]
            yield pa.array([page and [{"around": a, "text": t, "label": y} for a, t, y in page] for page in found],
                           pa.list_(fields))

    sample = bounded_sample(pages.where(F.col(html).contains("<article")), F.col(html), sample_pages)
    rows = sample.select(labelled(html).alias("page")).where("page is not null").collect()
    marked = sorted([(b["around"], b["text"], b["label"]) for b in row.page] for row in rows if row.page)
    if not marked:
        long, short = _text_features("A sentence of the text, long enough to be read. " * 4, 0), _text_features("Home", 4)
        marked = [[(["nav"], short, 0), (["article"], long, 1), (["article"], long, 1), (["footer"], short, 0)]] * 100
    random = np.random.default_rng(5)
    chains = [[(_around_features(around) + text, label) for around, text, label in page] for page in marked]
    return fit_chain(chains + [_varied(page, random) for page in marked for _ in range(3)])


def main_text(html: str | None, model: ChainModel) -> str:
    blocks = page_blocks(html)
    labels = model.label([_around_features(around) + _text_features(text, linked) for around, text, linked in blocks])
    return "\n\n".join(text for (_, text, _), label in zip(blocks, labels) if label)


def extract_text(df: DataFrame, model: ChainModel, html: str = "html", text: str = "text") -> DataFrame:
    """``df`` with ``text``: the main text of each whole page, its blocks parted by an empty line.

    Character references are decoded and white space in a block is one space. A null
    or empty page, or one without main text, gives an empty text. An input column
    named like ``text`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py(), shared.value) for page in batch], pa.string())

    return df.withColumn(text, extracted(html))
