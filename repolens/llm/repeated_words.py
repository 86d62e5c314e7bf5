"""Remove word passages that occur earlier in the corpus.

Candidates are found level by level. A passage of twenty words can only be
repeated if a run of five words inside it is, so the first level counts one run
of five words per passage, the one with the lowest hash. Passages whose run is
repeated are extended to runs of ten words, and what survives that to the full
twenty, where equal passages are matched and all but the earliest go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repolens.llm.keyset import KeySet
from repolens.llm.repeats import Task, Units, anchors, covered, repeated_keys, repeated_ranges, with_ranges
from repolens.llm.words import blocks, split_words
from repolens.session import checkpoint_root

WINDOW_WORDS = 20
FIRST_LEVEL = 5


def _words(data: np.ndarray, at: np.ndarray) -> Units:
    words = split_words(data, at)
    return Units(words.key, words.first)


def _survivors(levels: list[tuple[int, KeySet]]):
    def likely(units: Units, windows: np.ndarray) -> np.ndarray:
        for length, repeated in levels:
            keys, place = anchors(units, WINDOW_WORDS, length)
            left = np.flatnonzero(windows)
            windows[left] = repeated.has(keys[place[left]])
        return windows

    return likely


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text): each text without the words of passages that occur earlier.

    A passage is 20 words in a row; it occurs earlier if it also starts in a
    document with a smaller id or further up in the same one. Texts are judged
    as they are in the input. The words that stay are joined by one space. Null
    texts have no words; a null id comes before all others; repeated rows are
    one document and keep the same words.
    """
    checkpoint_root(docs.sparkSession)
    levels: list[tuple[int, KeySet]] = []
    length = FIRST_LEVEL
    while length < WINDOW_WORDS:
        levels.append((length, repeated_keys(docs, Task(_words, _survivors(levels), WINDOW_WORDS, length))))
        length *= 2
    ranges = repeated_ranges(docs, Task(_words, _survivors(levels), WINDOW_WORDS, FIRST_LEVEL), (2 * FIRST_LEVEL,), earlier_only=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in blocks(batch.column(2)):
                words = split_words(data, at)
                gone = covered(batch.column(3)[rows], words.first)
                texts = []
                for low, high in zip(words.first[:-1], words.first[1:], strict=True):
                    kept = low + np.flatnonzero(~gone[low:high])
                    texts.append(b" ".join(map(words.text, kept)).decode())
                removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (np.diff(words.first) > 0)
                columns = [np.diff(words.first), removed.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], *map(pa.array, columns), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    return with_ranges(docs, ranges).mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
