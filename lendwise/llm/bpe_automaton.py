"""Byte-pair encoding by a search over tokens that may stand side by side.

A word has exactly one spelling in which every two neighbouring tokens survive
all merges: its encoding. Whether two tokens do (an arc from one to the other) is
worked out when a word first needs it, by undoing the merges that made them, and
kept in a table. The spelling is searched with the longest tokens first; a dead
end is left by the next shorter one.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from lendwise.llm.words import LOWER_ASCII, RangeHashes, TextChunk, text_chunks

# The most words and arcs a task remembers; both tables start anew beyond, and with each task.
WORD_LIMIT = 250_000
ARC_LIMIT = 150_000

_NEVER = float("inf")
# Stands for the word end while a word is read.
_END = "\uE000"
# Put before words that are in byte symbols already; no word can begin with a blank.
_IN_SYMBOLS = " "


class TokenAutomaton:
    """Encodes words of a merge table; ``end`` marks the last character of a word."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.vocabulary, self.end = vocabulary, end
        # Reading table: tokens and their openings, with the word end as one character; 0 marks a mere opening.
        self._read: dict[str, int] = {}
        for token, i in vocabulary.items():
            token = token.removesuffix(end) + _END if end and token.endswith(end) and token != end else token
            for stop in range(1, len(token)):
                self._read.setdefault(token[:stop], 0)
            self._read[token] = i + 1
        self.labels = {i: token for token, i in vocabulary.items()}
        self._merge_of: dict[tuple[int, int], int] = {}
        self._made_from: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self._merge_of.setdefault(pair, rank)
            self._made_from.setdefault(vocabulary[left + right], (rank, *pair))
        self._arcs: dict[tuple[int, int], float] = {}

    def _parted(self, a: int, b: int) -> float:
        """The merge that ends the arc from token a to b: -1 if there never is one, infinity if it stays."""
        found = self._arcs.get((a, b))
        if found is not None:
            return found
        made_a, made_b = self._made_from.get(a), self._made_from.get(b)
        rank_a, rank_b = made_a[0] if made_a else -1, made_b[0] if made_b else -1
        if rank_a > rank_b:
            stands = self._parted(made_a[2], b) >= rank_a
        elif rank_b > rank_a:  # strictly: the leftmost of overlapping pairs merges first
            stands = self._parted(a, made_b[1]) > rank_b
        else:
            stands = rank_a < 0 or self._parted(made_a[2], made_b[1]) >= rank_a
        found = self._merge_of.get((a, b), _NEVER) if stands else -1
        if len(self._arcs) >= ARC_LIMIT:
            self._arcs.clear()
        self._arcs[a, b] = found
        return found

    def forget(self) -> None:
        """Clear the arcs worked out so far."""
        self._arcs.clear()

    def follows(self, a: int, b: int) -> bool:
        """True if token b may stand right after token a."""
        return self._parted(a, b) == _NEVER

    def encode(self, word: str) -> list[int]:
        """Token ids along the one path that spells ``word``.

        The longest token is tried first; a dead end is remembered and left by the next shorter one.
        """
        word += _END if self.end else ""
        table, arcs, n = self._read, self._arcs, len(word)
        path, dead, at, longest = [], set(), 0, n
        while at < n:
            choices, stop = [], at + 1
            while stop <= longest and (token := table.get(word[at:stop])) is not None:
                if token:
                    choices.append((token - 1, stop))
                stop += 1
            before = path[-1][0] if path else None
            while choices:
                token, stop = choices.pop()
                if stop not in dead and (before is None or
                                         (arcs.get((before, token)) or self._parted(before, token)) == _NEVER):
                    path.append((token, at))
                    at, longest = stop, n
                    break
            else:
                if not path:
                    return []
                dead.add(at)
                longest, at = at - 1, path.pop()[1]
        return [token for token, _ in path]

    def decode(self, ids: list[int]) -> str:
        """The labels of the tokens, with a blank between them."""
        return " ".join(self.labels[i] for i in ids)


class WordTokenizer:
    """Normalises and splits texts as a tokenizer file says, and encodes the words.

    Handles files with byte symbols, a word-end suffix, lower-casing and NFC.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocabulary = {token: i for token, i in model["vocab"].items() if token not in self.specials}
        self.automaton = TokenAutomaton(vocabulary, merges, model["end_of_word_suffix"] or "")
        self.automaton.labels.update({i: token for token, i in self.specials.items()})
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self._words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._definition = definition
        self._symbols = byte_symbols()
        self._known: dict[str, tuple[int, str, str]] = {}

    @cached_property
    def _splitter(self) -> Tokenizer:
        """The library's tokenizer; it is large, and few texts need it."""
        return Tokenizer.from_str(self._definition)

    def forget(self) -> None:
        """Clear what was remembered of earlier texts."""
        self._known.clear()
        self.automaton.forget()

    def _split(self, text: str) -> list[str]:
        """Normalised words, in byte symbols where the text isn't Latin.

        Which rare characters are letters depends on the Unicode version; for
        those the tokenizers library's own splitter decides.
        """
        if text.isascii():
            return self._words.findall(text.lower())
        if len(text.encode("latin-1", "ignore")) == len(text):
            return self._words.findall(unicodedata.normalize("NFC", text).lower())
        text = self._splitter.normalizer.normalize_str(text)
        return [_IN_SYMBOLS + word for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_word(self, word: str) -> tuple[int, str, str]:
        """Number of tokens of a word, their ids and their labels, each joined by blanks."""
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= WORD_LIMIT:
                self._known.clear()
            symbols = word[1:] if word[0] == _IN_SYMBOLS else "".join([self._symbols[b] for b in word.encode()])
            ids = self.automaton.encode(symbols)
            found = self._known[word] = len(ids), " ".join(map(str, ids)), self.automaton.decode(ids)
        return found

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens of a text, their ids and the decoded text."""
        parts = []
        for piece in self._special.split(text) if self._special else [text]:
            if piece in self.specials:
                parts.append((1, str(self.specials[piece]), piece))
            else:
                parts += map(self._encode_word, self._split(piece))
        if not parts:
            return 0, "", ""
        counts, ids, labels = zip(*parts)
        return sum(counts), " ".join(ids), " ".join(labels)

    def encode_column(self, column: pa.Array) -> Iterator[tuple[int, int, list[tuple[int, str, str]]]]:
        """Yield (first row, rows, result of ``encode`` per text), a chunk of texts at a time.

        Plain Latin texts are cut into words by their bytes, all at once, and each
        distinct word is looked up once; other texts take ``encode``.
        """
        for chunk in text_chunks(column):
            n, (odd, start, end, bounds) = len(chunk), cut_plain_words(chunk)
            plain = ~np.repeat(odd, np.diff(bounds))
            hashes = np.where(plain, RangeHashes(chunk.data, LOWER_ASCII).of(start, end), 0)
            _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            data = chunk.data.tobytes()
            found = [self._encode_word(data[start[i]:end[i]].decode().lower()) if plain[i] else (0, "", "") for i in first]
            counts = np.array([f[0] for f in found], np.int64)
            ids, labels = (np.array([f[i] for f in found], object) for i in (1, 2))
            rows = []
            for i in range(n):
                if odd[i]:
                    rows.append(self.encode(data[chunk.offsets[i]:chunk.offsets[i + 1]].decode()))
                else:
                    own = place[bounds[i]:bounds[i + 1]]
                    rows.append((int(counts[own].sum()), " ".join(ids[own].tolist()), " ".join(labels[own].tolist())))
            yield chunk.first_row, n, rows


# Kinds of bytes for cutting plain text: letters, single digits, runs of other marks. Texts with an
# apostrophe (contractions) or letters beyond À to ÿ are odd.
_BLANK, _LETTER, _DIGIT, _MARK, _ODD = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _ODD)
    for b in range(128):
        c = chr(b)
        kinds[b] = _LETTER if c.isalpha() else _DIGIT if c.isdigit() else _BLANK if b in (*range(9, 14), 32) else _MARK
    kinds[[0xC3, *range(0x80, 0xC0)]] = _LETTER
    kinds[[0x97, 0xB7, ord("'"), *range(9), *range(14, 32), 127]] = _ODD  # × and ÷ among them
    return kinds.astype(np.uint8)


_KINDS = _byte_kinds()


def cut_plain_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into words by their bytes alone: (odd, start, end, bounds).

    ``odd`` marks the texts that need the full rules; their words mean nothing.
    ``bounds`` says where each text's words begin.
    """
    kind = _KINDS[chunk.data]
    strange = np.append(kind == _ODD, False)
    strange[:-2] |= (chunk.data[:-1] == ord("<")) & (chunk.data[1:] == ord("|"))  # may open a special token
    odd = np.add.reduceat(strange, chunk.offsets[:-1]) > 0
    odd &= np.diff(chunk.offsets) > 0
    edge = np.ones(len(kind) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    edge[chunk.offsets] = True
    edges = np.flatnonzero(edge)
    word = kind[edges[:-1]] != _BLANK
    start, end = edges[:-1][word], edges[1:][word]
    return odd, start, end, np.searchsorted(start, chunk.offsets)


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, kept for a worker's next task."""
    return WordTokenizer(definition)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable Latin-1, else the next from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer file's text: from a local path as the driver sees it, else from any store Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text: ``(doc_id, n_tokens, ids, decoded)``, one row per input row.

    ``ids`` holds decimal token ids and ``decoded`` their labels, joined by
    blanks; both are empty for a null or wordless text.
    """
    return _encode(spark, documents, tokenizer_path, digests=False)


def encode_to_digests(spark: SparkSession, documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of the long texts: ``ids_sha256``, ``decoded_sha256``."""
    return _encode(spark, documents, tokenizer_path, digests=True)


def _encode(spark: SparkSession, documents: DataFrame, tokenizer_path: str, digests: bool) -> DataFrame:
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_path))
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]
    form = (lambda s: hashlib.sha256(s.encode()).hexdigest()) if digests else str

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition.value)
        try:
            for batch in batches:
                for start, n, rows in tokenizer.encode_column(batch.column("text")):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(start, n), pa.array([r[0] for r in rows], pa.int64()),
                         *(pa.array([form(r[i]) for r in rows], pa.string()) for i in (1, 2))], ["doc_id", "n_tokens", *names])
        finally:
            tokenizer.forget()

    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id long, n_tokens long, {names[0]} string, {names[1]} string")
