"""Distinct word shingles of texts, hashed, for a whole chunk of texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendwise.llm.words import TextChunk, split_words, text_chunks, window_hashes

# A shingle's hash keeps 52 bits; the 12 bits above hold the text's place in its chunk.
HASH_BITS = 52
_MAX_TEXTS = 1 << (64 - HASH_BITS)
_HASH_MASK = np.uint64((1 << HASH_BITS) - 1)


@dataclass
class ShingleSets:
    """Sorted distinct shingle hashes of consecutive texts; ``bounds`` says where each text's begin."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of_text(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


def shingle_sets(column: pa.Array, words: int = 5) -> Iterator[ShingleSets]:
    """The distinct ``words``-word shingles of every text of a string column.

    Words lie between blanks, with A-Z lower-cased. A text of fewer words is
    one shingle as a whole; a text without words, or a null, has none.
    """
    for start in range(0, len(column), _MAX_TEXTS):
        for chunk in text_chunks(column.slice(start, _MAX_TEXTS)):
            yield _sets_of_chunk(chunk, start, words)


def _sets_of_chunk(chunk: TextChunk, start: int, size: int) -> ShingleSets:
    words = split_words(chunk)
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(len(chunk), dtype=np.uint64), counts)
    hashes = window_hashes(words.hashes, size)
    within = text[:len(hashes)] == text[size - 1:]
    keys = [text[:len(hashes)][within] << np.uint64(HASH_BITS) | hashes[within] & _HASH_MASK]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            at = words.bounds[short]
            whole = window_hashes(words.hashes[at[:, None] + np.arange(n)].ravel(), n)[::n]
            keys.append(short.astype(np.uint64) << np.uint64(HASH_BITS) | whole & _HASH_MASK)
    key = np.sort(np.concatenate(keys))
    key = key[np.concatenate([np.ones(min(1, len(key)), bool), key[1:] != key[:-1]])]
    bounds = np.searchsorted(key, np.arange(len(chunk), dtype=np.uint64) << np.uint64(HASH_BITS))
    return ShingleSets(start + chunk.first_row, key & _HASH_MASK, np.append(bounds, len(key)))
