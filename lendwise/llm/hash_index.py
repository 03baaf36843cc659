"""Sets of 64-bit hashes that whole numpy arrays are looked up in at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class HashIndex:
    """Finds the place of each value in an array of distinct 64-bit values."""

    def __init__(self, values: np.ndarray, places: np.ndarray | None = None, spread: np.uint64 = _SPREAD):
        places = np.arange(len(values), dtype=np.int32) if places is None else places
        bits = max(2, int(len(values) * 2).bit_length())
        self._shift, self._spread = np.uint64(64 - bits), spread
        self._keys, self._places = np.zeros(1 << bits, values.dtype), np.full(1 << bits, -1, np.int32)
        slot = self._slot(values)
        self._keys[slot], self._places[slot] = values, places
        # Of values that share a slot one stays; the others go to a smaller index.
        rest = self._places[slot] != places
        self._rest = HashIndex(values[rest], places[rest], spread ^ (spread << np.uint64(13)) | np.uint64(1)) if rest.any() else None

    def _slot(self, values: np.ndarray) -> np.ndarray:
        return (values.astype(np.uint64) * self._spread >> self._shift).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, -1 where it isn't there."""
        slot = self._slot(values)
        found = np.where(self._keys[slot] == values, self._places[slot], np.int32(-1))
        if self._rest:
            missed = np.flatnonzero(found < 0)
            found[missed] = self._rest.find(values[missed])
        return found


class HashFilter:
    """A bitmap of fixed size that knows every hash of a column, and a small share of others."""

    BITS = 27

    def __init__(self, words: np.ndarray):
        self._words = words

    @classmethod
    def of(cls, hashes: DataFrame, column: str) -> HashFilter:
        """Set one bit per hash; Spark combines them, and at most 2**21 words of 64 bits reach the driver."""
        bit = F.shiftrightunsigned(column, 64 - cls.BITS)
        set_bits = hashes.groupBy(F.shiftright(bit, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - cls.BITS}) & 63 as int))")).alias("bits")).toPandas()
        words = np.zeros(1 << (cls.BITS - 6), np.uint64)
        words[set_bits["word"].to_numpy(np.int64)] = set_bits["bits"].to_numpy(np.int64).view(np.uint64)
        return cls(words)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that the column doesn't hold."""
        bit = hashes >> np.uint64(64 - self.BITS)
        return (self._words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
