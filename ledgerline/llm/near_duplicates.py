"""Near-duplicate texts: MinHash bands propose families, full shingle sets confirm links.

1. Texts with equal shingle sets form one class, and only its smallest id goes on.
2. Many universal hash minima for each class are cut into bands. Classes that agree
   on a whole band are candidates; their connected components are the families, so
   every link lies inside a family.
3. In a family, signatures rule out pairs far below the threshold and the full sets
   decide the others. Large families are compared block by block in separate tasks.
4. Connected components of the confirmed links give every text its group.

Components come from alternating large-star and small-star steps, so no task ever
holds the links of a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerline.llm.shared import released, written
from ledgerline.session import pin

#: At a similarity of 0.8, 45 bands of 6 minima miss one pair in about 800,000.
BANDS, BAND_ROWS = 45, 6
BLOCK_CLASSES = 500
SHINGLES_AT_ONCE = 4096
#: Bits of the map that keeps texts without a family out of the comparison; Spark builds it in parts of 4 KB.
SLOTS, BITMAP_BYTES = 1 << 24, 4096

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32)
PLACES = _random.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    A-Z count as lower case and only ASCII white space parts words. A text of fewer
    words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    span = min(width, len(words))
    count = len(words) - span + 1
    mixed = np.full(count, span, np.uint64)
    for place in range(span):
        mixed = (mixed ^ hashes[place:place + count]) * PLACES[place % len(PLACES)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set that isn't empty."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(keys), SHINGLES_AT_ONCE):
        part = keys[None, start:start + SHINGLES_AT_ONCE] * FACTORS[:, None] + OFFSETS[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _described(df: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(id, shingles, content, bands): the set's size, its fingerprint and its band keys."""

    @F.arrow_udf("struct<shingles: bigint, content: binary, bands: array<bigint>>")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in released(batches):
            sizes, contents, bands = [], [], []
            for value in batch:
                found = shingle_set(value.as_py(), width)
                sizes.append(len(found))
                contents.append(_fingerprint(found) if len(found) else None)
                bands.append([xxh3_64_intdigest(row.tobytes(), seed=i) - (1 << 63) for i, row in
                              enumerate(minima(found).reshape(BANDS, BAND_ROWS))] if len(found) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["shingles", "content", "bands"])

    return df.select(F.col(key).alias("id"), described(text).alias("about")).select("id", "about.*")


def _fingerprint(shingles: np.ndarray) -> bytes:
    data = shingles.tobytes()
    return b"".join(xxh3_64_intdigest(data, seed=s).to_bytes(8, "little") for s in (0, 1))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches.

    ``links`` has the columns ``a`` and ``b``. A large-star step links every larger
    neighbour of an id to the smallest id around it; a small-star step does so for
    the smaller neighbours. They alternate until the links stay as they are.
    """
    links = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = _state(links)
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        # the link to the smallest neighbour stays, the other neighbours are linked to it too
        small = large.join(least, "a").select(F.when(F.expr("b = m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b"))
        links = pin(small.distinct())
        if (now := _state(links)) == state:
            return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        state = now


def _proposed(banded: DataFrame) -> DataFrame:
    """(a, b): each id with the smallest one that has the same band ``value``.

    Sorting by value and id over ranges spreads the ids of a common value over many
    tasks. Each task links the ids of a value to the first it reads; a value at the
    edge of a range is reported too, and these few firsts are linked in the end.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, first = None, None
        for batch in released(batches):
            values, ids = batch["value"].to_numpy(), batch["id"].to_numpy()
            if not len(ids):
                continue
            starts = np.concatenate([[True], values[1:] != values[:-1]])
            firsts = ids[np.maximum.accumulate(np.where(starts, np.arange(len(ids)), 0))]
            if value is None:
                yield pa.RecordBatch.from_pydict({"a": ids[:1], "b": ids[:1], "edge": values[:1]})
            elif values[0] == value:
                firsts[values == value] = first
            value, first = values[-1], firsts[-1]
            apart = ids != firsts
            yield pa.RecordBatch.from_pydict({"a": ids[apart], "b": firsts[apart], "edge": pa.nulls(apart.sum(), pa.int64())})
        if value is not None:
            yield pa.RecordBatch.from_pydict({"a": [first], "b": [first], "edge": [value]},
                                             schema=pa.schema([("a", pa.int64()), ("b", pa.int64()), ("edge", pa.int64())]))

    tasks = int(banded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = banded.repartitionByRange(tasks, "value", "id").sortWithinPartitions("value", "id")
    found = written(ranged.mapInArrow(linked, "a bigint, b bigint, edge bigint"), "proposed")
    edges = found.where("edge is not null").select("a", "edge")
    return found.where("edge is null").select("a", "b").union(
        edges.join(edges.groupBy("edge").agg(F.min("a").alias("b")), "edge").select("a", "b"))


def _among(rows: DataFrame) -> Column:
    """Whether ``id`` may be in ``rows``: a bitmap of fixed size, so false alarms grow, not memory.

    It keeps most texts out of the shuffle that brings families together.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    slots = rows.select(slot.alias("slot"))
    maps = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    bits = np.zeros(SLOTS // 8 + 2 * BITMAP_BYTES, np.uint8)
    for part in maps:
        bits[part["part"] * BITMAP_BYTES:(part["part"] + 1) * BITMAP_BYTES] = np.frombuffer(part["bits"], np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits)
    offset = BITMAP_BYTES * 8

    @F.arrow_udf("boolean")
    def marked(places: pa.Array) -> pa.Array:
        place = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[place // 8] >> (place % 8) & 1).astype(bool))

    return marked(F.bitmap_bucket_number(slot) * offset + F.bitmap_bit_position(slot))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _confirmed(sets: list[np.ndarray], first: int, similarity: float) -> list[tuple[int, int]]:
    """Links that join all similar sets, between the first ``first`` sets and the others.

    With ``first`` equal to the number of sets, all pairs are compared. Pairs that
    earlier links already join need no comparison of their own.
    """
    signatures = np.array([minima(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    among = first == len(sets)
    # five standard errors below the threshold, so that an estimate never rules out a link
    floor = similarity - 5 * np.sqrt(similarity * (1 - similarity) / signatures.shape[1])
    group, links = np.arange(len(sets)), []
    for i in range(first):
        start = i + 1 if among else first
        others = start + np.flatnonzero(
            (group[start:] != group[i])
            & (np.minimum(sizes[start:], sizes[i]) >= similarity * np.maximum(sizes[start:], sizes[i]) - 1e-9)
            & ((signatures[start:] == signatures[i]).mean(axis=1) >= floor))
        for j in others:
            if group[i] == group[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= round(100 * similarity) * (sizes[i] + sizes[j] - shared):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _family_links(families: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    """(a, b): confirmed links between the classes of each family."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    placed = (families.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "component", F.col("block") .alias("own"), F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    rows = (placed.join(texts, "id")
            .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "own", "id"))

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, own, sets in _groups(frames, width):
            first = own.count(own[0]) if own else 0
            links = _confirmed(sets, first, similarity)
            yield pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    return rows.mapInPandas(compared, "a bigint, b bigint")


def _groups(frames: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[list, list, list]]:
    """The rows of each pair of blocks, which stand together, as (ids, own blocks, shingle sets)."""
    last, ids, own, sets = None, [], [], []
    for frame in frames:
        for id_, component, block, low, high, text in frame[["id", "component", "own", "low", "high", "text"]].itertuples(
                index=False, name=None):
            if (component, low, high) != last:
                if ids:
                    yield ids, own, sets
                last, ids, own, sets = (component, low, high), [], [], []
            ids.append(id_)
            own.append(block)
            sets.append(shingle_set(text, width))
    if ids:
        yield ids, own, sets


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``df``.

    Two texts are linked when their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of ``similarity`` or more; ``component_id`` is the smallest
    key reachable over links, and ``kept`` marks that one text of each group. Keys
    are whole numbers. A null or empty text has no shingles and no links. Rows with
    the same key count as one text for links, and each is returned. A row with a
    null key is linked with nothing, has a null ``component_id`` and is kept.
    """
    about = written(_described(df, key, text, shingle_words), "shingles")
    named = about.where("id is not null and content is not null")
    classes = named.groupBy("content").agg(F.min("id").alias("class"))
    members = written(named.select("id", "content").join(classes, "content").select("id", "class"), "classes")

    families = connected_components(_proposed(named.select("id", F.explode("bands").alias("value"))))
    leaders = written(families.join(members.where("id = class").select("id").distinct(), "id"), "families")
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null and text is not null")
    links = _family_links(leaders, texts.where(_among(leaders)), shingle_words, similarity)
    same = members.where("id != class").select(F.col("id").alias("a"), F.col("class").alias("b"))
    groups = connected_components(links.union(same))
    return (about.join(groups, "id", "left")
            .select(F.col("id").alias(key), F.col("shingles").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
