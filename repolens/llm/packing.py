"""Pack tokenized documents into training sequences of one length.

Documents longer than a sequence are cut; what remains of each is shorter than
one. The remainders are counted by length, and a non-negative least squares fit
finds how often each combination of up to three lengths that fills a sequence
should be used so that the counts are met. The fractions are rounded down and
the few pieces left over are packed greedily, longest first. Only the counts by
length reach the driver; which piece goes where follows from the rank of the
piece among those of its length.

Pieces of more than half a sequence leave gaps where few short ones are there
to fill them. If padding would take more than a small share of all sequences,
as many such pieces as leave a gap are cut once more, and a second plan places
all pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.words import Words, blocks, distinct, split_words
from repolens.session import checkpoint_root

SEQUENCE = 2048

#: Where a piece that leaves a gap is cut.
HALF = SEQUENCE // 2

#: Share of padding in a sequence, and in all of them together, from which on pieces are cut to avoid it.
MOST_PADDING = 0.02

#: Lengths are told apart to this many tokens, rounded up.
STEP = 16

END_OF_DOCUMENT = 1

#: Words whose ids a worker remembers.
MOST_WORDS = 1_000_000

#: Pieces of one length that are numbered together.
RANKED_TOGETHER = 2_000

#: Letters at the start of a word that no accent can follow, so that a token ends with them.
_LETTERS = re.compile(r"[A-Za-z]*+(?![^\x00-\x7F])")


class WordIds:
    """Token ids by word; texts of a tokenizer that drops white space are the ids of their words in a row.

    The tokenizer has to lower-case ASCII letters and to part them from other ASCII characters that follow. Its model
    is then asked for the letters directly, which takes a third of the time of the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # there is a task for every core already
        self.full = Tokenizer.from_str(tokenizer_json)
        self.model = self.full.model
        self.forget()

    def forget(self) -> None:
        self.keys, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.array([END_OF_DOCUMENT], np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        heads = [m[0] if (m := _LETTERS.match(t)) else "" for t in texts]
        rests = [t[len(head) :] for t, head in zip(texts, heads, strict=True)]
        others, known = list(dict.fromkeys(rests)), {}
        for low in range(0, len(others), 10_000):
            part = others[low : low + 10_000]
            coded = self.full.encode_batch_fast(part, add_special_tokens=False)
            known |= {t: encoding.ids for t, encoding in zip(part, coded, strict=True)}
        letters = self.model.tokenize
        lists = [[*(t.id for t in letters(h.lower())), *known[r]] for h, r in zip(heads, rests, strict=True)]
        size = np.fromiter(map(len, lists), np.int64, len(lists))
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in lists for i in x), np.uint32, size.sum())])
        place = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.size = (
            np.insert(old, place, new)
            for old, new in ((self.keys, keys), (self.start, start), (self.size, size))
        )

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, each closed by the end id; the end of each text in them)."""
        example, number = distinct(words)
        keys = words.key[example]
        if len(self.keys) + len(keys) > MOST_WORDS:
            self.forget()
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero((place == len(self.keys)) | (self.keys[np.minimum(place, len(self.keys) - 1)] != keys)) \
            if len(self.keys) else np.arange(len(keys))
        if len(new):
            self._learn(keys[new], [words.text(i).decode() for i in example[new]])
            place = np.searchsorted(self.keys, keys)
        start = np.insert(self.start[place][number], words.first[1:], 0)
        size = np.insert(self.size[place][number], words.first[1:], 1)
        ends = np.cumsum(size)
        ids = self.ids[np.arange(ends[-1]) - np.repeat(ends - size - start, size)]
        return ids, ends[words.first[1:] + np.arange(len(words.first) - 1)]


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def pieces(docs: DataFrame, tokenizer_json: str, keep_ids: bool = False) -> DataFrame:
    """Every document as pieces of at most one sequence, in order, with a checksum of their ids.

    Pieces between half a sequence and a whole one also have the checksums of
    the two parts that a cut at ``HALF`` would make.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _word_ids(tokenizer_json)
        for batch in batches:
            for rows, data, at in blocks(batch.column(1)):
                ids, ends = coder.of(split_words(data, at))
                tokens = np.diff(ends, prepend=0)
                count = -(-tokens // SEQUENCE)
                doc = np.repeat(np.arange(len(tokens)), count)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * SEQUENCE
                length = np.minimum(tokens[doc] - start, SEQUENCE)
                low = (ends - tokens)[doc] + start
                stored = ids.astype("<u4", copy=False)
                crc = [zlib.crc32(stored[a : a + n]) for a, n in zip(low, length, strict=True)]
                head, tail = np.zeros((2, len(doc)), np.int64)
                for i in np.flatnonzero((length > HALF) & (length < SEQUENCE)):
                    middle = low[i] + HALF
                    head[i] = zlib.crc32(stored[low[i] : middle])
                    tail[i] = zlib.crc32(stored[middle : low[i] + length[i]])
                columns = [batch.column(0)[rows].take(pa.array(doc)), start, length, crc, tokens[doc], head, tail]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "head_crc32", "tail_crc32"]
                if keep_ids:  # the pieces of a block follow each other without gaps
                    borders = np.append(low, len(ids)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays(arrays, names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, head_crc32 long, tail_crc32 long"
    schema += ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that brings ``a @ x`` closest to ``b`` (active-set method of Lawson and Hanson)."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(slope))
        if slope[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[best] = True
        while True:
            wanted = np.zeros_like(x)
            wanted[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if (wanted[used] > 0).all():
                break
            down = used & (wanted <= 0)
            share = (x[down] / np.maximum(x[down] - wanted[down], 1e-300)).min()
            x += share * (wanted - x)
            used &= x > 1e-12
            x[~used] = 0
            if not used.any():
                return x
        x = wanted
    return x


def plan_sequences(histogram: dict[int, int]) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths in steps) of sequences that take up every counted piece exactly once."""
    full = SEQUENCE // STEP
    left = np.zeros(full + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    present = np.flatnonzero(left)
    mixes = [
        m
        for a in present
        for m in ([(a,)] if a == full else []) + [(a, b) for b in present if b >= a and a + b == full]
        + [(a, b, full - a - b) for b in present if b >= a and full - a - b >= b and left[full - a - b]]
    ]
    plan: list[tuple[int, tuple[int, ...]]] = []
    if mixes:
        uses = np.zeros((full + 1, len(mixes)))
        for column, mix in enumerate(mixes):
            np.add.at(uses[:, column], list(mix), 1)
        for repeats, mix in zip(non_negative_least_squares(uses, left.astype(float)), mixes, strict=True):
            need = np.bincount(mix, minlength=full + 1)
            repeats = int(min(repeats + 1e-6, (left[need > 0] // need[need > 0]).min()))
            if repeats:
                plan.append((repeats, tuple(int(m) for m in mix)))
                left -= repeats * need
    while left.any():  # each turn uses up a length or the room for it
        room, mix, spare = full, [], left.copy()
        while len(fits := np.flatnonzero(spare[: room + 1])):
            mix.append(int(fits[-1]))
            spare[fits[-1]] -= 1
            room -= int(fits[-1])
        need = np.bincount(mix, minlength=full + 1)
        repeats = int((left[need > 0] // need[need > 0]).min())
        plan.append((repeats, tuple(mix)))
        left -= repeats * need
    return plan


def sizes_to_halve(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, int]:
    """How many pieces of each length a second plan should cut at ``HALF``; none if this one pads little."""
    full, half = SEQUENCE // STEP, HALF // STEP
    padding = sum(repeats * (full - sum(mix)) for repeats, mix in plan)
    cuts: dict[int, int] = {}
    if padding > MOST_PADDING * full * sum(repeats for repeats, _ in plan):
        for repeats, mix in plan:
            if max(mix) > half and full - sum(mix) > MOST_PADDING * full:
                cuts[max(mix)] = cuts.get(max(mix), 0) + repeats
    return cuts


def _ranked(cut: DataFrame, total: int) -> DataFrame:
    """``cut`` with the rank of each piece, from 0, among those of its size."""
    groups = max(1, total // RANKED_TOGETHER)
    grouped = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("size", "part").count()
    offsets = offsets.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("size", "part").orderBy("doc_id", "start", "ids_crc32")
    ranked = grouped.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["size", "part"])
    return ranked.withColumn("rank", F.col("rank") + F.col("earlier")).drop("part", "earlier")


def _halved(ranked: DataFrame, cuts: dict[int, int], keep_ids: bool) -> DataFrame:
    """The pieces, of each size the first ``cuts[size]`` cut at ``HALF``."""

    def piece(start: Column, length: Column, crc: str, first: int) -> Column:
        ids = [F.slice("ids", F.lit(first), length.cast("int")).alias("ids")] * keep_ids
        return F.struct(start.alias("start"), length.alias("length"), F.col(crc).alias("ids_crc32"), *ids)

    start, length = F.col("start"), F.col("length")
    two = F.array(
        piece(start, F.lit(HALF).cast("long"), "head_crc32", 1), piece(start + HALF, length - HALF, "tail_crc32", HALF + 1)
    )
    limit = F.create_map(*[F.lit(number) for pair in cuts.items() for number in pair])[F.col("size")]
    parts = F.when(F.col("rank") < limit, two).otherwise(F.array(piece(start, length, "ids_crc32", 1)))
    return ranked.select("doc_id", "doc_tokens", F.explode(parts).alias("piece")).select("doc_id", "doc_tokens", "piece.*")


def packed(docs: DataFrame, tokenizer_json: str, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document: where it starts there, and in which sequence it lies at which offset.

    ``tokenizer_json`` is the content of a tokenizer file whose tokenizer drops
    white space between words. Every document ends with id 1, so null and empty
    texts are pieces of one token. Repeated rows and ids are packed as often as
    they occur. ``keep_ids`` adds the token ids themselves.
    """
    checkpoint_root(docs.sparkSession)
    size = F.ceil(F.col("length") / STEP).cast("int").alias("size")
    cut = pieces(docs, tokenizer_json, keep_ids).select("*", size).checkpoint()
    histogram = {r["size"]: r["count"] for r in cut.groupBy("size").count().collect()}  # 128 lengths at most
    sequences = plan_sequences(histogram)
    if cuts := sizes_to_halve(sequences):
        cut = _halved(_ranked(cut, sum(histogram.values())), cuts, keep_ids).select("*", size).checkpoint()
        histogram = {r["size"]: r["count"] for r in cut.groupBy("size").count().collect()}
        sequences = plan_sequences(histogram)
    places, first, taken = [], 0, dict.fromkeys(histogram, 0)
    for repeats, mix in sequences:
        for slot, length in enumerate(mix):
            places.append((length, taken[length], taken[length] + repeats, first, slot))
            taken[length] += repeats
        first += repeats
    plan = docs.sparkSession.createDataFrame(
        places, "size int, from_rank long, to_rank long, first_sequence long, slot int"
    )

    placed = _ranked(cut, sum(histogram.values())).alias("r").join(
        F.broadcast(plan).alias("p"),  # a few rows for each of the 128 lengths
        F.expr("r.size = p.size and r.rank >= p.from_rank and r.rank < p.to_rank"),
    )
    sequence = (F.col("first_sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id")
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return placed.select(*columns, *["ids"] * keep_ids, sequence, "slot").select(
        *columns, "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"), *["ids"] * keep_ids
    )
