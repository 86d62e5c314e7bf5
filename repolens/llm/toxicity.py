"""Score texts for toxicity with two Kneser-Ney language models.

One model learns the characters of toxic texts, the other those of ordinary
texts. Each predicts a character from those before it in its word, so inflected
and compound forms of an expression support each other. Where a class has seen little, its
model falls back to a model of both classes and that to continuation counts, so
a rare expression says little about either. The classes also differ in what
they happen to write about and in which language, which shifts every word a
little; a word therefore counts by how far its log-likelihood ratio exceeds
such shifts. The mean over the words of a text, calibrated on texts that the
models did not learn from, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import ALPHANUMERIC, FOLDED_CODES, Words, blocks, distinct, per_text, split_words

#: Bytes of a character sequence, the predicted one included; earlier ones are 0 at a word's start.
ORDER = 8
DISCOUNT = 0.75

#: Weight of the shared model in each class, as a number of observations of a context.
SHARED = 20.0

#: Log-likelihood ratio that chance differences between the classes reach.
CHANCE = 1.5

#: The models learn from about this many labelled texts at most, chosen by a hash of their id.
MOST_TEXTS = 20_000

#: Texts scoring at least this are predicted to be toxic.
THRESHOLD = 0.3

#: Bytes of text scored at once; every byte takes up to a hundred of memory meanwhile.
SCORED_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Model(NamedTuple):
    """Log-likelihood ratios of sequences and of contexts, by sorted key, and the calibration."""

    grams: np.ndarray
    gram_ratio: np.ndarray
    contexts: np.ndarray
    context_ratio: np.ndarray
    weights: np.ndarray


def _grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the chosen word, packed sequence) for each byte of the chosen words."""
    length = words.end[chosen] - words.start[chosen]
    word = np.repeat(np.arange(len(chosen)), length)
    within = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    byte = _LOWER[words.data[words.start[chosen][word] + within]].astype(np.int64)
    packed = byte.copy()
    for back in range(1, ORDER):
        packed[back:] |= np.where(within[back:] >= back, byte[:-back], 0) << (8 * back)
    return word, packed


def _counted(sample: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for rows, data, at in blocks(batch.column(0)):
                words = split_words(data, at, ALPHANUMERIC, FOLDED_CODES)
                example, number = distinct(words)
                once = np.unique(words.owner() * len(words.key) + number)  # a word counts once per text
                text, number = np.divmod(once, max(1, len(words.key)))
                bad = toxic[rows][text]
                word, gram = _grams(words, example)
                keys, place = np.unique(gram, return_inverse=True)
                sums = [
                    np.bincount(place, np.bincount(number[bad == c], minlength=len(example))[word], len(keys))
                    for c in (True, False)
                ]
                columns = [pa.array(keys), *(pa.array(s.astype(np.int64)) for s in sums)]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "toxic", "ordinary"])

    counts = sample.select("text", "toxic").mapInArrow(count, "gram long, toxic long, ordinary long")
    return counts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, sum of values for each, the place of each key)."""
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, values, len(found)), place


def fit_ratios(gram: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> Model:
    """The two interpolated models as ratios; a sequence unseen in both classes needs only its context's."""
    order = np.argsort(gram)
    gram, classes = gram[order], (toxic[order].astype(float), ordinary[order].astype(float))
    both = classes[0] + classes[1]
    contexts, total, context = _by(gram >> 8, both)
    kinds = np.bincount(context, minlength=len(contexts))
    # The lowest order asks in how many contexts a byte occurs, not how often.
    byte_kinds = np.bincount(gram & 255, minlength=256)
    lowest = (byte_kinds / max(1, len(gram)))[gram & 255]
    shared = (np.maximum(both - DISCOUNT, 0) + DISCOUNT * kinds[context] * lowest) / total[context]
    likelihoods, backoffs = [], []
    for count in classes:
        seen = np.bincount(context, count, len(contexts))
        different = np.bincount(context, count > 0, len(contexts))
        backoff = (DISCOUNT * different + SHARED) / (seen + SHARED)
        own = np.maximum(count - DISCOUNT, 0) / (seen + SHARED)[context]
        likelihoods.append(np.log(own + backoff[context] * shared))
        backoffs.append(np.log(backoff))
    ratio, context_ratio = likelihoods[0] - likelihoods[1], backoffs[0] - backoffs[1]
    return Model(gram, ratio.astype(np.float32), contexts, context_ratio.astype(np.float32), np.zeros(2))


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.float32), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[place], keys[place] == wanted


def evidence(model: Model, column: pa.Array) -> np.ndarray:
    """Mean over each text's words of what their log-likelihood ratio has above ``CHANCE``; 0 without words."""
    out = np.zeros(len(column))
    for rows, data, at in blocks(column, SCORED_BYTES):
        words = split_words(data, at, ALPHANUMERIC, FOLDED_CODES)
        example, number = distinct(words)
        word, gram = _grams(words, example)
        ratio, known = _looked_up(model.grams, model.gram_ratio, gram)
        rest = np.flatnonzero(~known)
        backed, seen = _looked_up(model.contexts, model.context_ratio, gram[rest] >> 8)
        ratio[rest] = np.where(seen, backed, 0)
        by_word = np.maximum(np.bincount(word, ratio, len(example)) - CHANCE, 0)
        out[rows] = per_text(words, by_word[number]) / np.maximum(np.diff(words.first), 1)
    return out


def calibrate(ratio: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Intercept and slope of a logistic regression, by Newton's method with a little shrinkage.

    Without any text nothing is known to be toxic, so every score is near 0.
    """
    if not len(ratio):
        return np.array([-30.0, 0.0])
    x = np.stack([np.ones(len(ratio)), ratio], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 1e-6])
        step = np.linalg.solve(curve, x.T @ (toxic - p) - 1e-6 * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most_texts: int = MOST_TEXTS) -> Model:
    """Learn from the labelled documents that ``usable`` (a condition on ``doc_id``) admits.

    Two thirds of them teach the language models, one third the calibration; if
    that third lacks toxic or ordinary texts, all of them do. An id with several
    labels counts as toxic if one of them says so. Without labels the model
    takes every text for ordinary.
    """
    labels = labels.where(usable).na.drop(subset=["doc_id", "toxic"])
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labels = labels.where(place < 1_000_000 * min(1.0, most_texts / max(1, labels.count())))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    sample = docs.select("doc_id", "text").join(labels, "doc_id").select("text", "toxic", part.alias("part"))
    counts = _counted(sample.where("part > 0")).toArrow()  # bounded by the sample
    model = fit_ratios(*(counts[c].to_numpy() for c in ("gram", "toxic", "ordinary")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(evidence(model, batch.column(0))), batch.column(1)], ["ratio", "toxic"]
            )

    texts = sample.select("text", F.col("toxic").cast("double").alias("toxic"), "part")
    for part in (texts.where("part = 0"), texts):
        judged = part.select("text", "toxic").mapInArrow(score, "ratio double, toxic double").toArrow()
        toxic = judged["toxic"].to_numpy()
        if len(np.unique(toxic)) == 2:
            break
    return model._replace(weights=calibrate(judged["ratio"].to_numpy(), toxic))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """All columns of ``docs`` and ``_toxicity``, from 0 to 1, of the whole text.

    A text without words, null included, gets the lowest score. Only texts go to
    the Python workers and only scores come back.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        value = model.weights[0] + model.weights[1] * evidence(model, texts)
        return pa.array(1 / (1 + np.exp(-np.clip(value, -30, 30))))

    return docs.withColumn("_toxicity", score("text"))
