"""Words and word windows of text batches as flat numpy arrays.

A batch's UTF-8 bytes are split and hashed for all its texts at once, so a
task spends a few nanoseconds per byte and holds one chunk of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
# Words between blanks: any bytes but \x20 and \x09-\x0D.
NOT_BLANK = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
AS_IT_IS = _BYTES.astype(np.uint8)
LOWER_ASCII = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_VALUES = np.random.default_rng(2025).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    if base not in _cache or len(_cache[base]) < n:
        powers = _powers(base, max(n, CHUNK_BYTES + 1))
        if n > 8 * CHUNK_BYTES:
            return powers
        _cache[base] = powers
    return _cache[base][:n]


@dataclass
class TextChunk:
    """Some consecutive texts of a batch: their bytes, and where each begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class RangeHashes:
    """64-bit hashes of byte ranges, each at the cost of two look-ups in running sums."""

    def __init__(self, data: np.ndarray, fold: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[fold][data] * _cached_powers(_BASE, len(data)), out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _cached_powers(_BASE_INVERSE, len(self._sums))
        return mix((self._sums[end] - self._sums[start]) * shift[start])


@dataclass
class Words:
    """The words of a chunk: byte ranges, 64-bit hashes, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    ranges: RangeHashes

    def of_text(self, i: int) -> slice:
        return slice(self.bounds[i], self.bounds[i + 1])


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Cut a string column into chunks of whole texts; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        stop = min(stop, len(column))
        yield TextChunk(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def split_words(chunk: TextChunk, in_word: np.ndarray = NOT_BLANK, fold: np.ndarray = LOWER_ASCII) -> Words:
    """Split every text of a chunk where ``in_word`` is false for a byte, and hash each word.

    ``fold`` maps each byte before it is hashed. Equal words have equal hashes
    in every task and run.
    """
    data, offsets = chunk.data, chunk.offsets
    inside = in_word[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    ranges = RangeHashes(data, fold)
    return Words(starts, ends, ranges.of(starts, ends), np.searchsorted(starts, offsets), ranges)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive word hashes; empty when there are fewer."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n] * _PLACE_VALUES[0]
    for j in range(1, size):
        total += hashes[j:j + n] * _PLACE_VALUES[j]
    return mix(total)
