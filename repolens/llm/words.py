"""Words and word windows of many texts at once, as arrays.

Tasks receive texts as Arrow columns. The helpers here work on the column's
own UTF-8 buffer: they find word borders, give every word a 64-bit key and
combine neighbouring keys into window keys, without making a Python object per
word. Texts are handled in blocks of a few megabytes, so memory depends on the
block and the longest single text, not on the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, and bytes hashed with one run of powers.
BLOCK_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}

#: Everything but space, tab, newline, vertical tab, form feed and carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False

#: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])

#: Hash codes that treat A-Z and a-z alike.
FOLDED_CODES = _CODES.copy()
FOLDED_CODES[65:91] = _CODES[97:123]


class Words(NamedTuple):
    """Words of one block of texts; ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    key: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def text(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them; null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("", column.type))
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets) for runs of whole texts of about ``size`` bytes."""
    data, at = text_buffers(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield slice(row, stop), data[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def mix(key: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a one-to-one mapping)."""
    key = key ^ (key >> np.uint64(33))
    key *= np.uint64(0xFF51AFD7ED558CCD)
    key ^= key >> np.uint64(33)
    key *= np.uint64(0xC4CEB9FE1A85EC53)
    return key ^ (key >> np.uint64(33))


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        n = max(size, SEGMENT_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", np.uint64(pow(int(_BASE), -1, 2**64)))):
            run = np.full(n, base, np.uint64)
            run[0] = 1
            _powers[name] = np.cumprod(run, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit key for each byte span; ``start`` and ``end`` must both ascend."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(start, start[i] + SEGMENT_BYTES)))
        low, high = int(start[i]), int(end[j - 1])
        up, down = _power(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up[: high - low], out=total[1:])
        a, b = start[i:j] - low, end[i:j] - low
        out[i:j] = (total[b] - total[a]) * down[a]
        i = j
    return mix(out)


def split_words(
    data: np.ndarray, at: np.ndarray, word_bytes: np.ndarray = NOT_SPACE, codes: np.ndarray = _CODES
) -> Words:
    """Runs of ``word_bytes`` in each text, with their keys."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    borders = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    joined = borders[inside[borders] & inside[borders + 1]]  # a word ends where its text ends
    begins[joined] = ends[joined] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, at), span_keys(data, start, end, codes))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, key) of every run of ``size`` words that lies in one text."""
    n = len(words.key) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = words.key[:n].copy()
    for k in range(1, size):
        key *= _BASE
        key += words.key[k : n + k]
    last = words.first[1:][words.owner()[:n]]
    at = np.flatnonzero(np.arange(size, n + size) <= last)
    return at, mix(key[at])


def distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(an example word of each distinct key, the distinct key's number for each word)."""
    _, example, number = np.unique(words.key, return_index=True, return_inverse=True)
    return example, number


def per_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum a value per word over each text."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[words.first[1:]] - total[words.first[:-1]]


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random-looking 64-bit number for each byte."""
    return _CODES[data]
