"""Which 64-bit keys occur in a table, as a bitmap of bounded size.

A task that looks for a few keys among billions of windows should drop the
rest before any shuffle. The bitmap never misses a key it was built from and
lets a few others pass, so an exact join always follows it. Its size has a
fixed upper limit whatever the table holds, which is why it may travel to
every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The largest bitmap: 2 ** 27 bits are 16 MB.
MOST_BITS = 27


class KeySet:
    """Bitmap of the keys in one column; ``keys in`` is asked for whole arrays."""

    def __init__(self, keys: DataFrame, key: str | Column):
        keys = keys.select(F.expr(key).alias("key") if isinstance(key, str) else key.alias("key")).na.drop()
        place = keys.select(F.shiftrightunsigned("key", 64 - MOST_BITS).alias("place"))
        one = F.expr("shiftleft(1L, cast(place & 63 as int))")
        rows = place.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(one).alias("mask")).toArrow()
        # At most 2 ** 21 rows. A small set gets a small bitmap, which is faster to look into.
        word, mask = rows["word"].to_numpy(), np.ascontiguousarray(rows["mask"].to_numpy())
        row, bit = np.nonzero(np.unpackbits(mask.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        self.bits = min(MOST_BITS, max(16, (32 * len(row)).bit_length()))
        place = (word[row] * 64 + bit) >> (MOST_BITS - self.bits)
        self.words = np.zeros(1 << (self.bits - 6), np.int64)
        np.bitwise_or.at(self.words, place >> 6, np.int64(1) << (place & 63))

    def has(self, keys: np.ndarray) -> np.ndarray:
        """True where a key may be in the set, always True where it is."""
        place = (keys.view(np.uint64) >> np.uint64(64 - self.bits)).view(np.int64)
        return (self.words[place >> 6] >> (place & 63)) & 1 == 1
