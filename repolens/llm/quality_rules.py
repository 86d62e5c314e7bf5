"""Learn readable quality rules from labelled documents and apply them as Spark expressions.

Every document gets a row of counts. Sequential covering then learns a decision
list from the labelled ones: a rule starts empty, gains the threshold condition
that singles out poor documents best until it covers hardly any good ones, and
loses the conditions that do not help on documents it has not seen. What a rule
covers is set aside before the next one is learnt. The list becomes one
``CASE WHEN`` expression that decides the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.words import blocks, distinct, per_text, span_keys, split_words, windows

REPEAT_WORDS = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE_COUNTS = ("n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks")

#: Measures that rules may test, as expressions over the counts.
MEASURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
    "upper_share": "n_upper / word_chars",
    "digit_share": "n_digits / word_chars",
    "mark_share": "n_marks / word_chars",
    "words_per_line": "n_words / n_lines",
}

#: The rules are learnt from about this many labelled documents at most, chosen by a hash of their id.
MOST_TEXTS = 20_000

#: A rule must be right this often on documents that it was not grown on, and cover this many of them.
LEAST_PRECISION, LEAST_COVER = 0.9, 3

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80
_LINE = np.arange(256) != 10


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.measure] > self.threshold if self.above else values[self.measure] <= self.threshold

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


def _doubled(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """True where the key occurs more than once in its text."""
    order = np.lexsort((key, text))
    same = (text[order][1:] == text[order][:-1]) & (key[order][1:] == key[order][:-1])
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice


def _count(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    words = split_words(data, at)
    owner = words.owner()
    lengths = np.concatenate([[0], np.cumsum(_FIRST_BYTE[data])])
    start, key = windows(words, REPEAT_WORDS)
    twice = start[_doubled(owner[start], key)]
    cover = np.zeros(len(owner) + REPEAT_WORDS + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WORDS, -1)
    lines = split_words(data, at, _LINE)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line = lines.owner()[filled]
    pairs = np.unique(np.stack([line.astype(np.uint64), lines.key[filled]], 1), axis=0)[:, 0].astype(np.int64)
    _, number = distinct(words)
    kinds = np.unique(owner * (len(owner) + 1) + number) // (len(owner) + 1)
    texts = len(at) - 1
    n_lines = np.bincount(line, minlength=texts)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        return total[at[1:]] - total[at[:-1]]

    return [
        np.diff(words.first),
        per_text(words, lengths[words.end] - lengths[words.start]),
        bytes_of(_SYMBOL),
        n_lines - np.bincount(pairs, minlength=texts),
        per_text(words, (np.cumsum(cover)[: len(owner)] > 0).astype(np.int64)),
        n_lines,
        np.bincount(kinds, minlength=texts),
        bytes_of(_UPPER),
        bytes_of(_DIGIT),
        bytes_of(_MARK),
    ]


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text; null and empty texts have zeros.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    are lines with a word that equal an earlier line of the text, and
    ``n_repeat_words`` words inside five-word windows that occur at least twice.
    """
    names = [*COUNTS, *MORE_COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_count(data, at) for _, data, at in blocks(batch.column(1))]
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*parts, strict=True)] or [[]] * len(names)
            arrays = [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *names])

    schema = ", ".join(f"{n} long" for n in ["doc_id", *names])
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def _gain(covered: np.ndarray, poor: np.ndarray, values: dict[str, np.ndarray]) -> tuple[float, Condition | None]:
    """The condition that adds most information about the covered poor documents."""
    best: tuple[float, Condition | None] = (0.0, None)
    target = poor[covered]
    before = np.log2(max(target.mean(), 1e-9))
    for measure, all_values in values.items():
        value = all_values[covered]
        order = np.argsort(value, kind="stable")
        value, hits = value[order], np.cumsum(target[order])
        ends = np.flatnonzero(np.diff(value) > 0)  # thresholds lie between different values
        if not len(ends):
            continue
        for above in (False, True):
            n = len(value) - 1 - ends if above else ends + 1
            good = hits[-1] - hits[ends] if above else hits[ends]
            score = good * (np.log2(np.maximum(good, 1e-9) / n) - before)
            place = int(np.argmax(score))
            if score[place] > best[0] + 1e-9:
                middle = float((value[ends[place]] + value[ends[place] + 1]) / 2)
                best = (float(score[place]), Condition(measure, above, middle))
    return best


def _covers(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(size, bool))


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, seed: int = 5) -> list[list[Condition]]:
    """An ordered list of rules (conjunctions), each of which picks out poor documents."""
    grow = np.random.default_rng(seed).random(len(poor)) < 2 / 3
    left = np.ones(len(poor), bool)
    rules: list[list[Condition]] = []
    while (poor & left & grow).any():
        rule: list[Condition] = []
        covered = grow & left
        while not poor[covered].all() and len(rule) < 4:
            _, condition = _gain(covered, poor, values)
            if condition is None:
                break
            rule.append(condition)
            covered = covered & condition.holds(values)
        held = left & ~grow

        def worth(part: list[Condition], held: np.ndarray = held) -> float:
            hit = poor[held & _covers(part, values, len(poor))]
            return (2 * hit.sum() - len(hit)) / max(1, len(hit))

        if not rule:
            break
        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
        hit = _covers(rule, values, len(poor)) & left
        unseen = poor[hit & held]
        if len(unseen) < LEAST_COVER or unseen.mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, most_texts: int = MOST_TEXTS) -> list[list[Condition]]:
    """Learn from documents whose label ``quality`` is 0 (poor) or 1; an id with several labels takes the lowest."""
    labels = labels.na.drop(subset=["doc_id", "quality"]).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labels = labels.where(place < 1_000_000 * min(1.0, most_texts / max(1, labels.count())))
    sample = text_counts(docs.join(labels.select("doc_id"), "doc_id", "left_semi")).where("n_words > 0")
    measures = [F.expr(e).cast("double").alias(m) for m, e in MEASURES.items()]
    rows = sample.join(labels, "doc_id").select(*measures, "quality", "doc_id").toArrow()  # bounded by the sample
    rows = rows.sort_by([("doc_id", "ascending"), ("words", "ascending")])
    return learn_rules({m: rows[m].to_numpy() for m in MEASURES}, rows["quality"].to_numpy() == 0)


def keeps(rules: list[list[Condition]]) -> Column:
    """The decision list as one expression over the counts; what no rule picks out is kept."""
    decision = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        decision = decision.when(reduce(Column.__and__, (c.column() for c in rule)), F.lit(False))
    return decision.otherwise(F.lit(True))


def judged(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 10 words, null and empty ones
    among them, and those with more than a fifth of their words in repeated
    windows. They are never kept; the rules decide about the others.
    """
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    kept = F.when(failed, F.lit(False)).otherwise(keeps(rules))
    return text_counts(docs).select("doc_id", *COUNTS, failed.alias("base_failed"), kept.alias("kept"))
