"""Draw documents that resemble a target collection, by importance resampling.

Both collections are described by how often the words and word sequences of
their texts fall into hashed buckets. A document's weight is the mean log-ratio
of its features' shares in the target and in the documents; adding Gumbel noise
to the weights and keeping the highest sums draws without replacement in
proportion to importance. The noise depends on the id alone, so a repeated run
draws the same documents.

Tasks work on whole Arrow columns: words are dictionary-encoded, a sequence is
a pair of the sequence before it and its last word, and only distinct pairs
are hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import blocks
from repolens.operators.ids import consecutive_ids
from repolens.session import checkpoint_root

#: What separates words after lower-casing: ASCII other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SCALE = 1000


def _features(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each sequence length from 1: (its place among the texts, CRC-32) of every feature, in text order."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    kept = pc.greater(pc.binary_length(words), 0)
    coded = pc.dictionary_encode(pc.filter(words, kept))
    owner, word = pc.filter(owner, kept).to_numpy(), coded.indices.to_numpy().astype(np.int64)
    entries = [entry.encode() for entry in coded.dictionary.to_pylist()]
    crc = np.array([zlib.crc32(entry) for entry in entries], np.int64)
    sequence = word
    yield owner, crc[sequence]
    for size in range(2, longest + 1):
        whole = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1])
        # Each sequence of the length before is one number, so a longer one is a pair of numbers.
        pair = sequence[whole] * max(1, len(entries)) + word[whole + size - 1]
        distinct, number = np.unique(pair, return_inverse=True)
        before, last = np.divmod(distinct, max(1, len(entries)))
        joined = zip(crc[before].tolist(), last.tolist(), strict=True)
        crc = np.array([zlib.crc32(b" " + entries[w], c) for c, w in joined], np.int64)
        sequence = np.full(len(owner), -1)
        sequence[whole] = number
        yield owner[whole], crc[number]


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket; only ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for rows, _, _ in blocks(batch.column(0)):
                for _, crc in _features(batch.column(0)[rows], longest):
                    total += np.bincount(crc % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = counts.toArrow()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of a bucket's share in the target and in the raw texts, one added to each count."""
    everything, wanted = float(raw.sum() + len(raw)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * everything / ((s + 1.0) * wanted) for s, t in zip(raw.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down, of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = (np.zeros(len(batch), np.int64) for _ in range(3))
            for rows, _, _ in blocks(batch.column(1)):
                texts = np.arange(rows.stop - rows.start + 1)
                for size, (owner, crc) in enumerate(_features(batch.column(1)[rows], longest)):
                    first = np.searchsorted(owner, texts)
                    sums = np.concatenate([[0], np.cumsum(gains[crc % len(gains)])])
                    total[rows] += np.diff(sums[first])
                    n_features[rows] += np.diff(first)
                    if not size:
                        n_words[rows] = np.diff(first)
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select("doc_id", "text").mapInArrow(weigh, schema)


def resampled(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    fewest_words: int = 20,
    percent: int = 10,
    seed: str = "2024",
) -> DataFrame:
    """Every document with its weight and score, and its rank where it is drawn.

    ``target`` holds texts to resemble; features are all runs of up to
    ``longest`` words. Of the documents with at least ``fewest_words`` words,
    ``percent`` in a hundred are drawn, rounded down: those of the highest
    score, equal scores by the smaller ``doc_id``, null first. Texts without
    words, null included, weigh 0. Repeated rows each count and take part; other
    columns are ignored. An empty target favours no document for its words.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    scores = weighted(docs, gains, longest).withColumn("score", F.col("weight") + noise).checkpoint()
    long_enough = F.col("n_words") >= fewest_words
    drawn = scores.where(long_enough).count() * percent // 100
    ranked = consecutive_ids(scores.where(long_enough), [F.desc("score"), F.asc("doc_id")], 0, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scores.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
