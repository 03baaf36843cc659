"""Token ids of whole texts as flat arrays, for jobs that cut and pack them.

All distinct words of a chunk of texts are merged at once: in each step every
word joins its own neighbouring tokens of the lowest merge rank, as byte-pair
encoding prescribes, until no word has a pair left to join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from lendwise.llm.bpe_automaton import byte_symbols, cut_plain_words
from lendwise.llm.hash_index import HashIndex
from lendwise.llm.words import AS_IT_IS, LOWER_ASCII, RangeHashes, text_chunks

_NO_MERGE = np.int32(2**31 - 1)


class MergeTable:
    """Rank and result of token pairs, looked up for whole arrays at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        """Merges by falling priority: ``left`` and ``right`` make ``merged``."""
        self._pairs, self.merged = HashIndex(left.astype(np.int64) << 32 | right), merged

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``_NO_MERGE`` where the two don't merge."""
        found = self._pairs.find(left.astype(np.int64) << 32 | right)
        return np.where(found < 0, _NO_MERGE, found)


class IdEncoder:
    """Encodes string columns to token ids as a tokenizer file of word-level byte-pair encoding says."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._merges = MergeTable(*(np.array([vocabulary[t] for t in side], np.int32) for side in (
            [a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])))
        symbols = byte_symbols()
        self._first, self._last = (np.array([vocabulary[s + e] for s in symbols], np.int32) for e in ("", end))
        self._library = Tokenizer.from_str(definition)

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's begin."""
        size = end - start
        word = np.repeat(np.arange(len(start), dtype=np.int32), size)
        at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(len(word))
        letters = LOWER_ASCII[data[at]]
        # In two-byte letters, À to Þ lower to à to þ.
        letters[1:] += ((letters[:-1] == 0xC3) & (letters[1:] < 0x9F) & (letters[1:] >= 0x80)).astype(np.uint8) * np.uint8(32)
        token = self._first[letters]
        ends = np.cumsum(size) - 1
        token[ends] = self._last[letters[ends]]
        done_word, done_token = [], []
        rank, stale = np.full(len(token), _NO_MERGE), np.arange(len(token))
        while len(token):
            stale = stale[stale < len(token) - 1]
            inner = word[stale + 1] == word[stale]
            rank[stale[~inner]] = _NO_MERGE
            stale = stale[inner]
            rank[stale] = self._merges.ranks(token[stale], token[stale + 1])
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            busy = least < _NO_MERGE
            done_word.append(word[~busy])
            done_token.append(token[~busy])
            joins = busy & (rank == least)
            run = np.flatnonzero(joins)
            new = np.append(True, run[1:] != run[:-1] + 1)[:len(run)]
            if not new.all():  # of overlapping pairs the leftmost merges, then every other one
                place = np.arange(len(run))
                joins[run[(place - np.maximum.accumulate(np.where(new, place, 0))) % 2 == 1]] = False
                run = np.flatnonzero(joins)
            token[run] = self._merges.merged[rank[run]]
            busy[run + 1] = False
            word, token, rank, joins = word[busy], token[busy], rank[busy], joins[busy]
            run = np.flatnonzero(joins)
            rank[len(rank) - 1:] = _NO_MERGE
            stale = np.concatenate([run, run[run > 0] - 1])
        word, token = np.concatenate(done_word or [word]), np.concatenate(done_token or [token])
        order = np.argsort(word, kind="stable")
        return token[order], np.searchsorted(word[order], np.arange(len(start) + 1))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids of some consecutive texts, where each text's ids begin)."""
        for chunk in text_chunks(column):
            odd, start, end, bounds = cut_plain_words(chunk)
            text = np.repeat(np.arange(len(chunk)), np.diff(bounds))
            plain = ~odd[text]
            start, end, text = start[plain], end[plain], text[plain]
            _, first, place = np.unique(RangeHashes(chunk.data, AS_IT_IS).of(start, end), return_index=True, return_inverse=True)
            ids, begin = self._encode_words(chunk.data, start[first], end[first])
            size = np.diff(begin)[place]
            counts = np.bincount(text, size, len(chunk)).astype(np.int64)
            ids = ids[np.repeat(begin[place] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            if odd.any():
                parts = np.split(ids, np.cumsum(counts)[:-1])
                for i in np.flatnonzero(odd):
                    own = chunk.data[chunk.offsets[i]:chunk.offsets[i + 1]].tobytes().decode()
                    parts[i] = np.array(self._library.encode(own, add_special_tokens=False).ids, np.int32)
                    counts[i] = len(parts[i])
                ids = np.concatenate(parts)
            yield chunk.first_row, ids, np.append(0, np.cumsum(counts))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> IdEncoder:
    """The encoder of a definition, kept for a worker's next task."""
    return IdEncoder(definition)
