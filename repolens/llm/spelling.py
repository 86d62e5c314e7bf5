"""Group spelling variants: words that differ by one letter from a far more frequent word.

Words one edit apart have nearly the same letters: their letter counts differ
by 1 in one place, or in two. So words are compared in blocks of adjacent
lengths, where one matrix product gives the squared distances between all
letter counts, and only pairs at most 2 apart are looked at letter by letter.

A block that holds too many words is halved: one edit leaves at least one half
of a word as it was, so pairs are looked for among words that share the first
half, and among words that share the second. Halving goes on inside the other
half until every block is small, however common a beginning or an ending is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import blocks, split_words
from repolens.session import checkpoint_root

#: Words have at least this many letters and occurrences.
SHORTEST = 7
FEWEST = 2

#: A variant's form is at least this many times as frequent.
RATIO = 10

#: One occurrence in this many loses a letter before counting; 0 counts texts as they are.
THINNING = 31

#: Rows of a block above which it is halved, and of small blocks multiplied together.
BLOCK_ROWS = 1024
TOGETHER = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True

#: Column of each letter (a to z, and the range from À to ÿ) in a table of letter counts.
_COLUMN = np.zeros(256, np.int64)
_COLUMN[97:123] = np.arange(26)
_COLUMN[192:256] = np.arange(26, 90)


def counted_words(docs: DataFrame, thinning: int = THINNING) -> DataFrame:
    """``word`` and ``n`` of all runs of letters in the texts, with A to Z lower-cased.

    Where the CRC-32 of ``<doc_id>:<run>`` is divisible by ``thinning``, the run
    loses the letter at that number modulo its length, which gives a corpus
    without misspellings some.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = [zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column(0).to_pylist()]
            for rows, data, at in blocks(batch.column(1)):
                second = np.zeros(len(data), bool)  # of the two bytes of a letter from À to ÿ
                second[1:] = data[:-1] == 0xC3
                inside = _LETTERS[data] | second | (data == 0xC3)
                words = split_words(np.where(inside, _LOWER[data], np.uint8(32)), at)
                letters = np.concatenate([[0], np.cumsum(~second)])
                size = letters[words.end] - letters[words.start]
                long = np.flatnonzero(size >= SHORTEST)
                raw, prefix = words.data.tobytes(), np.array(start[rows])[words.owner()[long]]
                spans = list(zip(words.start[long].tolist(), words.end[long].tolist(), strict=True))
                found: dict[str, int] = {}
                if thinning:
                    crc = np.array([zlib.crc32(raw[a:b], p) for (a, b), p in zip(spans, prefix.tolist(), strict=True)])
                    hit = np.flatnonzero(crc % thinning == 0) if len(crc) else np.zeros(0, np.int64)
                    for i in hit.tolist():
                        word = raw[slice(*spans[i])].decode()
                        gone = int(crc[i]) % len(word)
                        if len(word) > SHORTEST:
                            word = word[:gone] + word[gone + 1 :]
                            found[word] = found.get(word, 0) + 1
                    long = np.delete(long, hit)
                _, example, n = np.unique(words.key[long], return_index=True, return_counts=True)
                whole = [words.text(i).decode() for i in long[example]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*whole, *found], pa.string()), pa.array([*n.tolist(), *found.values()], pa.int64())],
                    ["word", "n"],
                )

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _small_blocks(words: DataFrame) -> DataFrame:
    """Words with the blocks in which to compare them: ``size``, ``low``, ``high`` and the ``block``'s key.

    A block holds words of ``size`` letters and of one more that agree outside
    the letters from ``low`` to ``high``, where their edit must lie.
    """
    size = F.explode(F.sequence(F.greatest(F.char_length("word") - 1, F.lit(SHORTEST)), F.char_length("word")))
    open_rows = words.select("word", "n", size.alias("size"), F.lit(0).alias("low")).withColumn("high", F.col("size"))
    small = []
    while True:
        outside = (F.expr("left(word, low)"), F.expr("right(word, size - high)"))
        keyed = open_rows.withColumn("block", F.xxhash64("size", "low", "high", *outside))
        crowded = keyed.where("high - low > 1").groupBy("block").count().where(F.col("count") > BLOCK_ROWS)
        marked = keyed.join(crowded.select("block", F.lit(True).alias("crowded")), "block", "left").checkpoint()
        small.append(marked.where("crowded is null").drop("crowded"))
        rest = marked.where("crowded")
        if rest.isEmpty():
            break
        middle = F.expr("(low + high) div 2").cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        open_rows = rest.select("word", "n", "size", F.explode(halves).alias("half")).select("word", "n", "size", "half.*")
    out = small[0]
    for rows in small[1:]:
        out = out.unionByName(rows)
    return out


def _edit_place(a: bytes, b: bytes) -> int:
    """Where the only edit between two different words lies, the shorter one first; -1 if they differ by more."""
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return at if a[at + (len(a) == len(b)) :] == b[at + 1 :] else -1


def _near_rows(words: list[bytes], size: np.ndarray, low: np.ndarray, high: np.ndarray, block: np.ndarray):
    """Pairs of rows of the same block that are one edit apart, the shorter word first."""
    length = np.fromiter(map(len, words), np.int64, len(words))
    row = np.repeat(np.arange(len(words)), length)
    letters = _COLUMN[np.frombuffer(b"".join(words), np.uint8)]
    exact = np.float32 if length.max() < 2000 else np.float64
    counts = np.bincount(row * 90 + letters, minlength=90 * len(words)).reshape(-1, 90).astype(exact)
    squares = np.einsum("ij,ij->i", counts, counts)
    for top in range(0, len(words), BLOCK_ROWS):
        part = slice(top, top + BLOCK_ROWS)
        # |a - b|² = |a|² + |b|² - 2ab
        distance = squares[part, None] + squares - 2 * (counts[part] @ counts.T)
        a, b = np.nonzero(distance <= 2)
        a += top
        first = (length[a] == size[a]) & ((length[a] < length[b]) | ((length[a] == length[b]) & (a < b)))
        keep = first & (block[a] == block[b])
        for i, j in zip(a[keep].tolist(), b[keep].tolist(), strict=True):
            place = _edit_place(words[i], words[j])
            # Words can share several blocks; a pair counts in the one that its edit lies in.
            if low[i] <= place < high[i] or place == high[i] == size[i]:
                yield i, j


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted batches, cut only between blocks and only where about ``TOGETHER`` rows lie before."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not len(rows):
            continue
        key = rows.column("block").to_numpy()
        begins = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)
        at = 0
        while at < begins[-1]:
            stop = int(begins[max(np.searchsorted(begins, at + TOGETHER, "right") - 1, np.searchsorted(begins, at, "right"))])
            yield rows.slice(at, stop - at)
            at = stop
        held = rows.slice(at)
    if held is not None:
        yield held


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one edit apart, in both directions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            text, n = rows.column("word"), rows.column("n")
            encoded = [word.encode("latin-1") for word in text.to_pylist()]
            places = (rows.column(name).to_numpy() for name in ("size", "low", "high", "block"))
            pairs = np.array(list(_near_rows(encoded, *places)), np.int64).reshape(-1, 2)
            one, other = np.concatenate([pairs, pairs[:, ::-1]]).T
            yield pa.RecordBatch.from_arrays([text.take(one), text.take(other), n.take(other)], ["word", "near", "near_n"])

    sorted_rows = _small_blocks(words).repartition("block").sortWithinPartitions("block")
    return sorted_rows.mapInArrow(compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a form: the last word that following forms leads to.

    Forms grow more frequent at every step, so there are no circles; each round
    doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(further, "root", "left").checkpoint()
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, thinning: int = THINNING) -> DataFrame:
    """One row per word of ``SHORTEST`` letters and ``FEWEST`` occurrences, with the word it is a variant of.

    ``form`` is the most frequent word one edit away, the first in code-point
    order of equally frequent ones, if it occurs ``RATIO`` times as often;
    ``root`` is where following forms ends, the word itself if it has none.
    ``n_near`` counts all words one edit away. Null and empty texts hold no
    words, a null ``doc_id`` reads as an empty one, repeated rows count again and
    other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    words = counted_words(docs, thinning).where(F.col("n") >= FEWEST).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("near").alias("n_near"), best)
    far = F.coalesce(-F.col("best.n") >= RATIO * F.col("n"), F.lit(False))
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(far, F.col("best.word")).alias("form"),
        F.when(far, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    rooted = judged.join(_roots(judged.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
