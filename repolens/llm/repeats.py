"""Find every stretch of text that occurs elsewhere, exactly and without comparing windows one by one.

A text is a row of units (words or bytes), and a window is a fixed number of
them. Each window has an anchor: the run of units inside it with the lowest
hash. Equal windows have equal anchors at the same place, and neighbouring
windows mostly share theirs, so one row can stand for a whole run of windows:

* Runs that agree in all their units settle all their windows at once.
* Where runs share an anchor but differ somewhere, one example of each kind is
  looked at again with longer anchors, which makes its runs shorter. The last
  anchor is the window itself.

Rows that travel are keys and places, never text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.keyset import KeySet
from repolens.llm.words import blocks, mix
from repolens.session import scratch_path

_BASE = 0xD1342543DE82EF95

#: Bytes of text looked at together; every byte takes a few 64-bit numbers meanwhile.
_BLOCK_BYTES = 1 << 20
_PLACE_BITS = 28
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)


class Units(NamedTuple):
    """Codes of the units of some texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    codes: np.ndarray
    first: np.ndarray


def run_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """A key for every ``size`` units in a row, built by doubling."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    out, done = None, 0
    block, length, factor = codes, 1, _BASE
    while True:
        if size & length:
            n = len(codes) - done - length + 1
            out = block[:n] if out is None else out[:n] * np.uint64(factor) + block[done : done + n]
            done += length
        if done == size:
            return mix(out)
        block = block[:-length] * np.uint64(factor) + block[length:]
        length, factor = 2 * length, factor * factor % 2**64


def anchors(units: Units, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """(key of every ``gram`` units, place of the lowest key inside each window of ``size`` units)."""
    keys = run_keys(units.codes, gram)
    low = (keys & ~_PLACE) | np.arange(len(keys), dtype=np.uint64)
    width, length = size - gram + 1, 1
    while 2 * length <= width:
        low = np.minimum(low[:-length], low[length:])
        length *= 2
    if length < width:
        low = np.minimum(low[: len(low) - (width - length)], low[width - length :])
    return keys, (low & _PLACE).astype(np.int64)


def inside(units: Units, size: int) -> np.ndarray:
    """True for each window that lies in one text."""
    n = max(0, len(units.codes) - size + 1)
    whole = np.ones(n, bool)
    for border in units.first[1:-1]:
        whole[max(0, border - size + 1) : border] = False
    return whole


class Task(NamedTuple):
    """What a scan looks at: units of texts, the windows worth a look, window and anchor size."""

    split: Callable[[np.ndarray, np.ndarray], Units]
    likely: Callable[[Units, np.ndarray], np.ndarray]
    size: int
    gram: int


def _saved(rows: DataFrame) -> DataFrame:
    """The rows as Parquet in the shared checkpoint folder: places sorted by text take little room there."""
    path = scratch_path(rows.sparkSession, "repeats")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def repeated_keys(docs: DataFrame, task: Task) -> KeySet:
    """Keys of the anchors that likely windows have in at least two places."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, at in blocks(batch.column(0), _BLOCK_BYTES):
                units = task.split(data, at)
                if len(units.codes) < task.size:
                    continue
                keys, place = anchors(units, task.size, task.gram)
                chosen = np.zeros(len(keys), bool)
                chosen[place[task.likely(units, inside(units, task.size))]] = True
                yield pa.RecordBatch.from_arrays([pa.array(keys[chosen].view(np.int64))], ["key"])

    found = docs.select("text").mapInArrow(scan, "key long")
    return KeySet(found.groupBy("key").count().where("count > 1"), "key")


def _listed(units: Units, size: int, lists: pa.Array) -> np.ndarray:
    """True for the windows that the (start, more) runs listed for each text hold."""
    marks = np.zeros(max(0, len(units.codes) - size + 1) + 1, np.int64)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    flat = lists.flatten()
    start = flat.field("start").to_numpy() + units.first[owner]
    np.add.at(marks, start, 1)
    np.add.at(marks, start + flat.field("more").to_numpy() + 1, -1)
    return np.cumsum(marks)[:-1] > 0


def _runs(texts: DataFrame, task: Task) -> DataFrame:
    """Each run of windows with one anchor: its place, the key of its anchor and one of all it has.

    ``texts`` may list the runs of an earlier look, whose windows alone count then.
    """
    names = ["doc_id", "text_key", "anchor", "kind", "start", "more"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in blocks(batch.column(2), _BLOCK_BYTES):
                units = task.split(data, at)
                if len(units.codes) < task.size:
                    continue
                if batch.num_columns > 3:
                    windows = np.flatnonzero(_listed(units, task.size, batch.column(3)[rows]))
                else:
                    windows = np.flatnonzero(task.likely(units, inside(units, task.size)))
                if not len(windows):
                    continue
                # Only the stretches that these windows cover are hashed, each as a text of its own.
                breaks = np.flatnonzero(np.diff(windows) > 1)
                low, high = windows[np.append(0, breaks + 1)], windows[np.append(breaks, -1)] + task.size
                first = np.append(0, np.cumsum(high - low))
                unit = np.arange(first[-1]) + np.repeat(low - first[:-1], high - low)
                parts = Units(units.codes[unit], first)
                windows = np.flatnonzero(inside(parts, task.size))
                keys, place = anchors(parts, task.size, task.gram)
                whole = run_keys(parts.codes, task.size)
                place, text = place[windows], np.searchsorted(units.first, unit[windows], "right") - 1
                new = np.flatnonzero((np.diff(windows, prepend=-2) > 1) | (np.diff(place, prepend=-1) != 0)
                                     | (np.diff(text, prepend=-1) != 0))
                start, last, text = windows[new], windows[np.append(new[1:], len(windows)) - 1], text[new]
                more = last - start
                kind = mix(mix(whole[start] + more.astype(np.uint64)) + whole[last])
                found = [keys[place[new]].view(np.int64), kind.view(np.int64)]
                columns = [*found, unit[start] - units.first[text], more]
                ids = [batch.column(c)[rows].take(pa.array(text)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], names)

    return texts.mapInArrow(scan, ", ".join(f"{n} long" for n in names))


def _texts_with(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Join a list per text to the texts; those that surely have none take no part in the shuffle."""
    known = KeySet(lists, "text_key")

    @F.pandas_udf("boolean")
    def may_have(key: pd.Series) -> pd.Series:
        return pd.Series(known.has(key.to_numpy()))

    keyed, column = _keyed(docs).withColumn("hit", may_have("text_key")), lists.columns[-1]
    same = F.expr("d.text_key = l.text_key and d.doc_id <=> l.doc_id")
    hit = keyed.where("hit").alias("d").join(lists.alias("l"), same, how)
    hit = hit.select("d.doc_id", "d.text_key", "text", column)
    if how == "inner":
        return hit
    none = F.lit(None).cast(lists.schema[column].dataType).alias(column)
    return hit.union(keyed.where("not hit").select("doc_id", "text_key", "text", none))


def repeated_ranges(docs: DataFrame, task: Task, longer: tuple[int, ...], earlier_only: bool) -> DataFrame:
    """(doc_id, text_key, ranges): the unit ranges of each text that repeated windows cover.

    ``longer`` has the anchor sizes of the further looks. With ``earlier_only``
    the first occurrence, by ``doc_id`` and place, does not count as repeated.
    """
    place, kind = "struct(doc_id, text_key, start)", ["anchor", "kind"]
    texts, found = _keyed(docs), []
    for gram in (task.gram, *longer, task.size):
        runs = _saved(_runs(texts, task._replace(gram=gram)))
        kinds = runs.groupBy(*kind).agg(F.expr(f"min({place})").alias("first"), F.first("more").alias("length"), F.count("*").alias("runs"))
        kinds = _saved(kinds)
        settled = runs.join(kinds.where("runs > 1"), kind)
        if earlier_only:
            settled = settled.where(~F.expr(f"{place} <=> first"))
        end = (F.col("start") + F.col("more") + task.size).alias("end")
        found.append(settled.select("doc_id", "text_key", "start", end))
        if gram < task.size:
            unlike = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("runs").alias("least"))
            unlike = unlike.where("kinds > 1" if earlier_only else "kinds > 1 and least = 1")
            examples = kinds.join(unlike, "anchor", "left_semi").groupBy("first.doc_id", "first.text_key")
            lists = _saved(examples.agg(F.collect_set(F.struct("first.start", F.col("length").alias("more"))).alias("runs")))
            texts = _texts_with(docs, lists, "inner")
    ranges = reduce(DataFrame.union, found).groupBy("doc_id", "text_key")
    return ranges.agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def covered(ranges: pa.Array, first: np.ndarray) -> np.ndarray:
    """True for each unit that a range of its text covers; ``ranges`` has a list or null per text."""
    marks = np.zeros(int(first[-1]) + 1, np.int64)
    owner = np.repeat(np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = ranges.flatten()
    np.add.at(marks, flat.field("start").to_numpy() + first[owner], 1)
    np.add.at(marks, flat.field("end").to_numpy() + first[owner], -1)
    return np.cumsum(marks)[:-1] > 0


def with_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """(doc_id, text_key, text, ranges) for every row of ``docs``, with null where a text has no range."""
    return _texts_with(docs, _saved(ranges), "left")
