"""Find test items that training documents contain.

A test item is short and a document may be long, so their MinHash similarity
is tiny even when the document holds the whole item. Items are therefore
parted by size, and each size class compares them with document passages of
about one and a half times its largest item: an item that a document contains
lies in one of those passages and makes up a fair share of it. MinHash values
of the passages propose (document, item) pairs; the share of the item's
shingles that the document really has decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.keyset import KeySet
from repolens.llm.words import ALPHANUMERIC, FOLDED_CODES, blocks, mix, split_words, windows
from repolens.session import checkpoint_root

SHINGLE_WORDS = 5

#: MinHash functions; a passage that shares a quarter of its shingles with an
#: item is missed with probability 0.75 ** 40, one in 100,000.
FUNCTIONS = 40
_random = np.random.default_rng(411)
_MULTIPLIERS = _random.integers(1, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEEDS = _random.integers(0, 2**63, FUNCTIONS, dtype=np.uint64)


def size_class(shingles: int) -> int:
    """Class c holds the items of more than 2 ** ((c - 1) / 2) and up to 2 ** (c / 2) shingles."""
    return math.ceil(2 * math.log2(shingles) - 1e-9)


def half_passage(size: int) -> int:
    """Shingles in half of the largest item of a size class; a passage has three such halves."""
    return math.ceil(2 ** (size / 2) / 2)


def _bands(lowest: np.ndarray, function: int, size: int) -> np.ndarray:
    return mix(lowest + np.uint64(size * FUNCTIONS + function))


def _items(benchmark: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, data, at in blocks(batch.column(1)):
                words = split_words(data, at, ALPHANUMERIC, FOLDED_CODES)
                first, key = windows(words, SHINGLE_WORDS)
                ends = np.searchsorted(first, words.first)
                for i, item in enumerate(batch.column(0)[part].to_pylist()):
                    own = np.unique(key[ends[i] : ends[i + 1]])
                    if not len(own):
                        continue
                    size = size_class(len(own))
                    lowest = [((own ^ s) * m).min(keepdims=True) for s, m in zip(_SEEDS, _MULTIPLIERS, strict=True)]
                    bands = np.concatenate([_bands(x, k, size) for k, x in enumerate(lowest)])
                    rows.append((item, size, own.view(np.int64), bands.view(np.int64)))
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * 4
            types = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            names = ["item_id", "size", "shingles", "bands"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "item_id long, size int, shingles array<long>, bands array<long>"
    return benchmark.select("item_id", "text").mapInArrow(sketch, schema)


def _passage_hits(key: np.ndarray, ends: np.ndarray, sizes: list[int], bands: KeySet) -> tuple[np.ndarray, np.ndarray]:
    """(document, band) wherever a passage's MinHash value is one that an item has."""
    counts = np.diff(ends)
    owners, found = [], []
    plans = []
    for size in sizes:
        half = half_passage(size)
        halves = -(-counts // half)
        doc = np.repeat(np.arange(len(counts)), halves)
        within = np.arange(len(doc)) - np.repeat(np.cumsum(halves) - halves, halves)
        follows = [np.minimum(np.arange(len(doc)) + k, (np.cumsum(halves) - 1)[doc]) for k in (1, 2)]
        plans.append((size, doc, ends[:-1][doc] + within * half, follows))
    for function in range(FUNCTIONS if len(key) else 0):
        value = (key ^ _SEEDS[function]) * _MULTIPLIERS[function]
        for size, doc, start, (second, third) in plans:
            low = np.minimum.reduceat(value, start)
            low = np.minimum(np.minimum(low, low[second]), low[third])
            band = _bands(low, function, size)
            hit = np.flatnonzero(bands.has(band))
            owners.append(doc[hit])
            found.append(band[hit])
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(found)


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, text_key, item_id, containment) for each item that a document contains to ``threshold`` or more.

    Containment is the share of the item's distinct five-word shingles that
    the document has. Words are runs of letters and digits and ignore ASCII
    case. ``text_key`` is ``xxhash64(text)`` and tells documents with one id
    apart. Null and empty texts and those of fewer than five words contain
    nothing and are contained nowhere. Repeated documents or items give one
    row; where one ``item_id`` has several texts, the best match counts.
    """
    checkpoint_root(docs.sparkSession)
    items = _items(benchmark).checkpoint()
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())  # two per doubling of item length
    bands = KeySet(items, F.explode("bands"))
    shingles = KeySet(items, F.explode("shingles"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in blocks(batch.column(2)):
                words = split_words(data, at, ALPHANUMERIC, FOLDED_CODES)
                first, key = windows(words, SHINGLE_WORDS)
                ends = np.searchsorted(first, words.first)
                owner, band = _passage_hits(key, ends, sizes, bands)
                known = shingles.has(key)
                hits = np.unique(owner)
                order = np.argsort(owner, kind="stable")
                cuts = np.searchsorted(owner[order], [hits, hits + 1])
                out = [
                    [np.unique(band[order[a:b]]).view(np.int64) for a, b in cuts.T],
                    [np.unique(key[ends[d] : ends[d + 1]][known[ends[d] : ends[d + 1]]]).view(np.int64) for d in hits],
                ]
                ids = [batch.column(c)[rows].take(pa.array(hits)) for c in (0, 1)]
                lists = [pa.array(x, pa.list_(pa.int64())) for x in out]
                yield pa.RecordBatch.from_arrays([*ids, *lists], ["doc_id", "text_key", "bands", "shingles"])

    schema = "doc_id long, text_key long, bands array<long>, shingles array<long>"
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(scan, schema).checkpoint()
    proposed = (
        found.select("doc_id", "text_key", F.explode("bands").alias("band"))
        .join(items.select("item_id", F.explode("bands").alias("band")), "band")
        .select("doc_id", "text_key", "item_id")
        .distinct()
        .alias("p")
    )
    share = F.size(F.array_intersect("f.shingles", "i.shingles")) / F.size("i.shingles")
    return (
        proposed.join(
            found.alias("f"),
            F.expr("p.doc_id <=> f.doc_id and p.text_key = f.text_key"),
        )
        .join(items.alias("i"), F.expr("p.item_id <=> i.item_id"))
        .select("p.doc_id", "p.text_key", "p.item_id", share.alias("containment"))
        .where(F.col("containment") >= threshold)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no test item, unchanged and in full."""
    hit = contaminated(docs, benchmark, threshold).select("doc_id", "text_key").distinct().alias("h")
    same = F.expr("d.doc_id <=> h.doc_id and xxhash64(d.text) = h.text_key")
    return docs.alias("d").join(hit, same, "left_anti")
