"""Counts that quality rules use, for every text of a string column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lendwise.llm.words import AS_IT_IS, NOT_BLANK, TextChunk, split_words, text_chunks, window_hashes

REPEAT_WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_bytes", "n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words", "n_short_words", "n_long_words")

_BYTES = np.arange(256)
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGITS = (_BYTES >= 48) & (_BYTES <= 57)
_LETTERS = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_MARKS = NOT_BLANK & ~_LETTERS & ~_DIGITS & (_BYTES > 32)
_LEADS = (_BYTES & 0xC0) != 0x80


def count_texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first row, matrix with one row per text and one column per name in ``COUNTS``)."""
    for chunk in text_chunks(column):
        yield chunk.first_row, _count_chunk(chunk)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of the values that occur again in their text, and of all but one of each set of equal values."""
    again, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    bits = int(text[-1]).bit_length() if len(text) else 0
    key = hashes >> np.uint64(bits)
    if bits:
        key |= text.astype(np.uint64) << np.uint64(64 - bits)
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    again[order[1:][same]] = again[order[:-1][same]] = True
    later[order[1:][same]] = True
    return again, later


def _count_chunk(chunk: TextChunk) -> np.ndarray:
    data, offsets, n = chunk.data, chunk.offsets, len(chunk)
    words = split_words(chunk, fold=AS_IT_IS)
    text = np.repeat(np.arange(n), np.diff(words.bounds))
    leads = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_LEADS[data], out=leads[1:])
    length = leads[words.end] - leads[words.start]

    windows = window_hashes(words.hashes, REPEAT_WINDOW)
    whole = np.flatnonzero(text[:len(windows)] == text[REPEAT_WINDOW - 1:])
    again, _ = _repeats(text[whole], windows[whole])
    cover = np.zeros(len(text) + 1, np.int64)
    cover[whole[again]] += 1
    cover[whole[again] + REPEAT_WINDOW] -= 1
    repeated = np.cumsum(cover[:-1]) > 0

    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:] = data == 10
    breaks[offsets] = True
    line_start = np.flatnonzero(breaks[:-1])
    line_end = np.append(line_start[1:], len(data))[:len(line_start)]
    line_text = np.searchsorted(offsets, line_start, "right") - 1
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10)) if len(data) else line_end
    _, copied = _repeats(line_text[filled], words.ranges.of(line_start[filled], line_end[filled]))

    _, seen = _repeats(text, words.hashes)
    count = lambda flags: np.bincount(text[flags], minlength=n)
    return np.stack([
        np.diff(words.bounds), np.bincount(text, length, n), _per_text(_SYMBOLS[data], offsets),
        np.bincount(line_text[filled][copied], minlength=n), count(repeated),
        np.diff(offsets), np.bincount(line_text[filled], minlength=n), _per_text(_UPPER[data], offsets),
        _per_text(_DIGITS[data], offsets), _per_text(_MARKS[data], offsets),
        count(~seen), count(length <= 3), count(length >= 12),
    ], axis=1).astype(np.int64)


def shares(counts: np.ndarray) -> np.ndarray:
    """Size-free measures of each text, scaled so that ordinary texts lie close together."""
    at = {name: counts[:, i].astype(np.float64) for i, name in enumerate(COUNTS)}
    words, size = np.maximum(at["n_words"], 1), np.maximum(at["n_bytes"], 1)
    return np.stack([
        np.log1p(at["n_words"]), np.log1p(at["word_chars"] / words),
        np.sqrt(at["n_symbols"] / size), np.sqrt(at["n_dup_lines"] / np.maximum(at["n_lines"], 1)),
        np.sqrt(at["n_repeat_words"] / words), np.sqrt(at["n_upper"] / size), np.sqrt(at["n_digits"] / size),
        np.sqrt(at["n_marks"] / size), at["n_distinct_words"] / words,
        np.sqrt(at["n_short_words"] / words), np.sqrt(at["n_long_words"] / words),
    ], axis=1)
