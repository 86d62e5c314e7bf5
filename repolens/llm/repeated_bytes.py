"""Remove long byte strings that occur more than once, by merging suffix orders of parts of the corpus.

Sorting all suffixes of a large corpus is out of reach, so each text is first
parsed into phrases that begin where the text itself says so: equal strings
fall into equal phrases, wherever they stand. Every shard of the corpus sorts
the suffixes of its own phrases once and keeps their Burrows-Wheeler transform.

Merging the shards needs no further sort. All suffixes start as one block; each
round puts the transform's phrase in front of the suffixes of a block, which
parts them into finer blocks of one more common phrase. The shards' counts of a
block add up to its width in the merged order. Blocks of width one have no
repeated prefix and drop out, so each round handles less. What is left after
three rounds is every place where a long repeated string can be, and there the
strings are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repolens.llm.keyset import KeySet
from repolens.llm.repeats import Task, Units, anchors, covered, inside, repeated_ranges, with_ranges
from repolens.llm.words import byte_codes, blocks, mix
from repolens.session import checkpoint_root

STRING_BYTES = 400

#: A phrase begins at the lowest 8-byte key among 64 neighbours. Two copies of a
#: string may be parsed differently up to 127 bytes from its ends, which leaves
#: at least three whole phrases of a 400-byte string in common.
KEY_BYTES, NEIGHBOURS = 8, 64
ROUNDS = 3

_ANCHOR_BYTES, _LONG_ANCHOR_BYTES = 256, 384
_FACTOR = np.uint64(0x9FB21C651E98DF25)
_SHARD_BYTES = 2 << 20

#: Bits of a block's key that are left out where blocks are counted. Keys only choose where strings are compared
#: in full, so two that fall together cost a comparison and lose nothing.
_SPARE_BITS = 24


def _bytes(data: np.ndarray, at: np.ndarray) -> Units:
    return Units(byte_codes(data), at)


def phrases(units: Units) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, 32-bit key) of each phrase; key 0 stands between texts and after the last one."""
    size = KEY_BYTES + NEIGHBOURS - 1
    if len(units.codes) < size:
        return np.zeros(1, np.int64), np.zeros(1, np.uint64)
    keys, place = anchors(units, size, KEY_BYTES)
    begins = np.zeros(len(keys), bool)
    begins[place[inside(units, size)]] = True
    begins[units.first[:-1][units.first[:-1] < len(keys)]] = True
    start = np.flatnonzero(begins)
    key = np.maximum(mix(np.add.reduceat(keys, start)) >> np.uint64(32), np.uint64(1))
    border = np.searchsorted(start, units.first[1:])
    return np.insert(start, border, units.first[1:]), np.insert(key, border, 0)


def deeper(front: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The block of suffixes that begin with ``front`` and go on like those of ``block``."""
    return mix(front * _FACTOR + block)


def transform(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of one shard: the phrase before each sorted suffix, and that longer suffix's rank."""
    follows = [np.append(key[k:], np.zeros(k, np.uint64)) for k in range(ROUNDS)]
    order = np.lexsort(follows[::-1])
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return key[order - 1], rank[order - 1]


def refine(before: np.ndarray, longer: np.ndarray, repeated: list[KeySet]) -> np.ndarray:
    """Blocks of a shard's suffixes after one round more than ``repeated`` has results for; 0 for those dropped."""
    block = np.zeros(len(before), np.uint64)
    alive = np.ones(len(before), bool)
    for known in [None, *repeated]:
        if known is not None:
            alive = (block != 0) & known.has(block)
        ahead = np.flatnonzero(alive & (before != 0))
        finer = np.zeros_like(block)
        finer[longer[ahead]] = deeper(before[ahead], block[ahead])
        block = finer
    return block


def repeated_blocks(docs: DataFrame) -> KeySet:
    """Blocks of three phrases that the merged suffix order holds more than once."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, at in blocks(batch.column(0), _SHARD_BYTES):
                before, longer = transform(phrases(_bytes(data, at))[1])
                lists = [pa.array([before.astype(np.uint32).view(np.int32)]), pa.array([longer])]
                yield pa.RecordBatch.from_arrays(lists, ["before", "longer"])

    shards = docs.select("text").mapInArrow(build, "before array<int>, longer array<int>").checkpoint()
    repeated: list[KeySet] = []
    for _ in range(ROUNDS):

        def widths(batches: Iterator[pa.RecordBatch], repeated: list[KeySet] = repeated) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    before, longer = (batch.column(c)[row].values.to_numpy() for c in (0, 1))
                    block = refine(before.view(np.uint32).astype(np.uint64), longer, repeated)
                    spare = np.uint64(_SPARE_BITS)
                    block, count = np.unique(block[block != 0] >> spare << spare, return_counts=True)
                    columns = [pa.array(block.view(np.int64)), pa.array(count)]
                    yield pa.RecordBatch.from_arrays(columns, ["block", "width"])

        merged = shards.mapInArrow(widths, "block long, width long").groupBy("block").sum("width")
        repeated = [*repeated, KeySet(merged.where("`sum(width)` > 1"), "block")]
    return repeated[-1]


def _near(repeated: KeySet):
    def likely(units: Units, windows: np.ndarray) -> np.ndarray:
        """Keep the windows that hold three phrases of a repeated block."""
        start, key = phrases(units)
        if len(key) <= ROUNDS:
            return windows & False
        block = np.zeros(len(key), np.uint64)
        whole = key != 0
        for _ in range(ROUNDS):
            block = np.where(whole, deeper(key, block), 0)
            done, block, whole = block, np.append(block[1:], np.uint64(0)), whole & np.append(whole[1:], False)
        # ``done`` is of a phrase and the two after it.
        found = np.flatnonzero((done[:-ROUNDS] != 0) & repeated.has(done[:-ROUNDS]))
        low, high = start[found + ROUNDS] - STRING_BYTES, start[found]
        fits = high >= low
        marks = np.zeros(len(windows) + 1, np.int64)
        np.add.at(marks, np.clip(low[fits], 0, len(windows)), 1)
        np.add.at(marks, np.clip(high[fits] + 1, 0, len(windows)), -1)
        return windows & (np.cumsum(marks)[:-1] > 0)

    return likely


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): the UTF-8 bytes of each text that no repeated string covers.

    A repeated string is 400 bytes that also start anywhere else, in the same
    text or another; strings never cross texts, and texts are judged as they are
    in the input. All copies go, the first one too. ``n_spans`` counts the
    removed stretches. Null texts are empty; repeated rows are texts of their
    own and so remove each other.
    """
    checkpoint_root(docs.sparkSession)
    task = Task(_bytes, _near(repeated_blocks(docs)), STRING_BYTES, _ANCHOR_BYTES)
    ranges = repeated_ranges(docs, task, (_LONG_ANCHOR_BYTES,), earlier_only=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in blocks(batch.column(2)):
                gone = covered(batch.column(3)[rows], at)
                removed, begins = (np.append(0, np.cumsum(x)) for x in (gone, gone & ~np.append(False, gone[:-1])))
                first = at[:-1][at[:-1] < at[1:]]
                joined = np.zeros(len(at) - 1, np.int64)  # a stretch that begins with its text
                joined[at[:-1] < at[1:]] = gone[first] & (first > 0) & gone[first - 1]
                left = np.arange(len(data) + 1) - removed
                kept = pa.Array.from_buffers(
                    pa.binary(),
                    len(at) - 1,
                    [None, pa.py_buffer(left[at].astype(np.int32)), pa.py_buffer(data[~gone])],
                )
                counts = [np.diff(at), np.diff(removed[at]), np.diff(begins[at]) + joined]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], *map(pa.array, counts), kept],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_ranges(docs, ranges).mapInArrow(cut, schema)
