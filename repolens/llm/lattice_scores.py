"""Probability of texts under a subword model that sums over all segmentations.

The pieces of an existing vocabulary span a lattice over every word: each path
is one way to cut the word. A unigram model gives each piece a probability, and
the forward recursion adds up all paths, so a word is as likely as all its
segmentations together. The vocabulary's own order gives the first
probabilities; expected piece counts over the distinct words of the training
texts refine them. A word that the training texts have is one more path through
its lattice: its discounted frequency joins the sum, and what the discounts free
goes to the paths through pieces, which are all that a new word has.

Each distinct word goes through the lattice once. The most frequent words, whose
number is bounded by their share of all tokens, travel to every task; all others
meet their documents in a join, where none of them is frequent enough to weigh
on a task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import Words, blocks, distinct, per_text, span_keys, split_words
from repolens.session import checkpoint_root

#: Rounds of re-estimating the piece probabilities.
ROUNDS = 2

#: Expected uses added to each piece.
PRIOR = 0.1

#: Words with at least this share of all tokens are looked up in each task: 500,000 at most.
FREQUENT = 2e-6

#: Cells of the forward table handled at once.
_CELLS = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary_pieces(tokenizer_json: str) -> list[tuple[bytes, bool]]:
    """(bytes, closes a word) of each piece of a vocabulary with word ends, in the vocabulary's order."""
    model = json.loads(tokenizer_json)["model"]
    mark, letters = model["end_of_word_suffix"], byte_letters()
    pieces = []
    for piece in sorted(model["vocab"], key=model["vocab"].get):
        closes = piece.endswith(mark)
        text = piece[: -len(mark)] if closes else piece
        if text and all(c in letters for c in text) and not text.startswith("<|"):
            pieces.append((bytes(letters[c] for c in text), closes))
    return pieces


class Lattice:
    """Trie of the pieces; ``score[0]`` and ``score[1]`` are log10 probabilities of inner and closing pieces by node."""

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        children: list[dict[int, int]] = [{}]
        rank: dict[tuple[int, int], int] = {}
        all_bytes = [(bytes([b]), closes) for b in range(256) for closes in (False, True)]
        for number, (piece, closes) in enumerate([*pieces, *all_bytes]):
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            rank.setdefault((int(closes), node), number)
        edges = sorted((node * 256 + byte, to) for node, out in enumerate(children) for byte, to in out.items())
        self.edges, self.targets = (np.array(c, np.int64) for c in zip(*edges, strict=True))
        self.score = np.full((2, len(children)), -np.inf)
        for (closes, node), number in rank.items():
            self.score[closes, node] = -np.log10(number + 10.0)
        self._normalize(10**self.score)

    def _normalize(self, weight: np.ndarray) -> None:
        with np.errstate(divide="ignore"):
            self.score = np.log10(weight / weight.sum())

    def learn(self, uses: np.ndarray) -> None:
        """Set the probabilities from the expected uses of each piece."""
        self._normalize(np.where(np.isfinite(self.score), uses + PRIOR, 0))

    def words(
        self, data: np.ndarray, start: np.ndarray, size: np.ndarray, learn: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each word and, if asked for, expected uses of all pieces in them."""
        out, uses = np.zeros(len(start)), np.zeros(self.score.shape)
        order = np.argsort(size, kind="stable")
        sizes = size[order]
        low = 0
        while low < len(order):
            longest = int(sizes[low]) * 3 // 2 + 8  # words of similar size share a table
            high = min(np.searchsorted(sizes, longest, "right"), low + max(1, _CELLS // longest))
            part = order[low:high]
            out[part] = self._run(data, start[part], size[part], uses if learn else None)
            low = high
        return out, uses

    def _run(self, data: np.ndarray, start: np.ndarray, size: np.ndarray, uses: np.ndarray | None) -> np.ndarray:
        longest = int(size[-1])
        forward = np.full((longest + 1, len(start)), -np.inf)
        forward[0] = 0
        steps = []
        for i in range(longest):
            word = np.arange(np.searchsorted(size, i, "right"), len(start))
            node = np.zeros(len(word), np.int64)
            j = i
            while len(word):
                wanted = node * 256 + data[start[word] + j]
                edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
                found = self.edges[edge] == wanted
                word, node = word[found], self.targets[edge[found]]
                j += 1
                closes = (size[word] == j).astype(np.int64)
                score = self.score[closes, node]
                usable = np.isfinite(score)
                w = word[usable]
                forward[j, w] = _add(forward[j, w], forward[i, w] + score[usable])
                if uses is not None:
                    steps.append((i, j, w, closes[usable], node[usable]))
                more = closes == 0
                word, node = word[more], node[more]
        total = forward[size, np.arange(len(start))]
        if uses is not None:
            backward = np.full_like(forward, -np.inf)
            backward[size, np.arange(len(start))] = 0
            for i, j, w, closes, node in reversed(steps):
                score = self.score[closes, node] + backward[j, w]
                backward[i, w] = _add(backward[i, w], score)
                share = 10 ** (forward[i, w] + score - total[w])
                uses += np.bincount(closes * uses.shape[1] + node, share, uses.size).reshape(uses.shape)
        return total


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """log10(10 ** a + 10 ** b), where b is finite."""
    high = np.maximum(a, b)
    return high + np.log10(1 + 10 ** (np.minimum(a, b) - high))


def _lower_words(data: np.ndarray, at: np.ndarray) -> Words:
    return split_words(_LOWER[data], at)


def _counted_words(docs: DataFrame) -> DataFrame:
    """(key, word, count in training texts) of every distinct word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = ~batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for rows, data, at in blocks(batch.column(0), 16 << 20):
                words = _lower_words(data, at)
                example, number = distinct(words)
                times = np.bincount(number, train[rows][words.owner()], len(example)).astype(np.int64)
                size = words.end[example] - words.start[example]
                ends = np.append(0, np.cumsum(size))
                text = words.data[np.arange(ends[-1]) + np.repeat(words.start[example] - ends[:-1], size)]
                column = pa.Array.from_buffers(
                    pa.binary(), len(example), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)]
                )
                yield pa.RecordBatch.from_arrays([column, pa.array(times)], ["word", "count"])

    words = docs.select("text", "held_out").mapInArrow(count, "word binary, count long")
    return words.groupBy("word").agg(F.sum("count").alias("count"))


def _word_arrays(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), at[:-1], at[1:]


def _expected_uses(words: DataFrame, lattice: Lattice) -> np.ndarray:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(lattice.score.shape)
        for batch in batches:
            data, start, end = _word_arrays(batch.column(0))
            uses += lattice.words(data, start, end - start, learn=True)[1]
        place = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(uses.ravel()[place])], ["place", "uses"])

    found = words.where("count > 0").select("word").mapInArrow(expect, "place long, uses double")
    rows = found.groupBy("place").agg(F.sum("uses").alias("uses")).toArrow()  # two for each node of the vocabulary
    uses = np.zeros(lattice.score.size)
    uses[rows["place"].to_numpy()] = rows["uses"].to_numpy()
    return uses.reshape(lattice.score.shape)


def text_scores(docs: DataFrame, held_out: Column, tokenizer_json: str) -> DataFrame:
    """log10 probabilities of every whole text, learnt from the texts that ``held_out`` does not mark.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    one end per text; null and empty texts have the end alone. ``base_score``
    comes from the words' own smoothed frequencies, ``score`` from the lattice.
    Repeated rows and ids get a row each, with the same scores for the same text.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = _counted_words(docs).checkpoint()
    texts = docs.where("not held_out").count()
    sums = [F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)]
    tokens, kinds, once, twice = counted.where("count > 0").agg(*sums).first()
    tokens = (tokens or 0) + texts
    discount = once / (once + 2 * twice) if once and twice else 0.75
    freed = max(discount * kinds, 0.5) / max(tokens, 1)  # what new words share

    lattice = Lattice(vocabulary_pieces(tokenizer_json))
    for _ in range(ROUNDS):
        lattice.learn(_expected_uses(counted, lattice))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, start, end = _word_arrays(batch.column(0))
            key = span_keys(data, start, end).view(np.int64)
            own = np.maximum(batch.column(1).to_numpy() - discount, 0) / max(tokens, 1)
            value = lattice.words(data, start, end - start)[0] + np.log10(freed)
            value = np.where(own > 0, _add(value, np.log10(np.maximum(own, 1e-300))), value)
            columns = [pa.array(key), batch.column(1), pa.array(value)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "count", "score"])

    scored = counted.select("word", "count").mapInArrow(score, "key long, count long, score double").checkpoint()
    rows = scored.where(F.col("count") >= max(2, FREQUENT * tokens)).toArrow().sort_by("key")
    top_key, top_count, top_score = (rows[c].to_numpy() for c in ("key", "count", "score"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in blocks(batch.column(1)):
                words = _lower_words(data, at)
                key = words.key.view(np.int64)
                place = np.minimum(np.searchsorted(top_key, key), max(0, len(top_key) - 1))
                known = top_key[place] == key if len(top_key) else np.zeros(len(key), bool)
                value = lambda of: np.where(known, of[place], 0) if len(of) else np.zeros(len(key))
                rest = np.flatnonzero(~known)
                size = np.append(0, np.cumsum(np.bincount(words.owner()[rest], minlength=len(at) - 1)))
                ids = [batch.column(c)[part] for c in (0, 2)]
                sums = [
                    np.diff(words.first) + 1,
                    per_text(words, known.astype(np.int64)),
                    per_text(words, np.log10(value(top_count) + 0.1) * known),
                    per_text(words, value(top_score)),
                ]
                rare = pa.ListArray.from_arrays(pa.array(size.astype(np.int32)), pa.array(key[rest]))
                yield pa.RecordBatch.from_arrays(
                    [*ids, *map(pa.array, sums), rare],
                    ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare"],
                )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, rare array<long>"
    # Rows of a checkpoint keep their places, so their numbers tell repeated documents apart.
    seen = docs.mapInArrow(look_up, schema).checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = (
        seen.select("row", F.explode("rare").alias("key"))
        .join(scored, "key")
        .groupBy("row")
        .agg(
            F.sum((F.col("count") > 0).cast("long")).alias("rare_known"),
            F.sum(F.log10(F.col("count") + 0.1)).alias("rare_logs"),
            F.sum("score").alias("rare_score"),
        )
    )
    or_none = lambda column: F.coalesce(column, F.lit(0))
    end = float(np.log10(max(texts, 0.5) / max(tokens, 1)))
    base = F.col("logs") + or_none("rare_logs") + float(np.log10(texts + 0.1))
    return seen.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + or_none("rare_known") + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (kinds + (texts > 0) + 1)))).alias("base_score"),
        (F.col("score") + or_none("rare_score") + end).alias("score"),
    )
