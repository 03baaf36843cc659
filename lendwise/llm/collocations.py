"""Collocations: phrases of two to four words that occur together more often than their parts would suggest.

A phrase can only be frequent if all its parts are. So words are counted first,
then pairs of frequent words, then longer runs of frequent pairs; what remains are
the frequent phrases. They are kept with their counts in double-array tries, which are
filled up to a fixed number of phrases each. To be compared with its parts, each phrase
walks the tries from each of its words: the states it reaches are the shorter phrases
inside it. So the texts aren't read again, and this work grows with the number of phrases only.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.hash_index import HashFilter, HashIndex
from lendwise.llm.words import LOWER_ASCII, TextChunk, Words, mix, split_words, text_chunks, window_hashes
from lendwise.session import materialize, shuffles_freed_early

LONGEST = 4
MIN_COUNT = 30
# A phrase goes if a longer one accounts for this share of its occurrences.
COVERED_PERCENT = 80
NO_LANGUAGE = "und"
# Phrases in one trie, at most.
TRIE_PHRASES = 1_000_000

_BYTES = np.arange(256)
_PIECE_END = np.isin(_BYTES, [*b".,;:!?", *range(0x0A, 0x0E)])
_IN_WORD = ~(_PIECE_END | np.isin(_BYTES, [0x20, 0x09]))
_HASHES = [f"w{i}" for i in range(1, LONGEST + 1)]


def find_collocations(spark: SparkSession, documents: DataFrame, top: int, min_count: int = MIN_COUNT,
                      trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut at .,;:!? and line ends, words lie between blanks, and A-Z is
    lower-cased. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all
    words of the language; score is 2,000,000 a / (l + r), rounded down. Phrases of fewer than ``min_count``
    occurrences are left out, and those found mostly inside one longer phrase. A null language is "und";
    a null text has no words. Ties go by count, then by the phrase's bytes.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = texts.mapInArrow(_each_chunk(_count_words), "lang string, phrase string, hash long, n long")
    words = words.groupBy("lang", "phrase").agg(F.first("hash").alias("hash"), F.sum("n").alias("n"))
    with shuffles_freed_early(spark):
        words = materialize(spark, words.where((F.col("n") >= min_count) | F.col("phrase").isNull()), "frequent-words")
        phrases = materialize(spark, _count_phrases(spark, texts, words.where("phrase is not null"), min_count), "frequent-phrases")
        parts = materialize(spark, _find_parts(spark, phrases, trie_phrases), "phrase-parts")
    scored = _weakest_cut(phrases, parts).join(_most_inside_longer(parts), ["lang", "phrase"], "left")
    kept = scored.where(100 * F.coalesce("longer", F.lit(0)) < COVERED_PERCENT * F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.where("phrase is null").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _weakest_cut(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "first_n", "last_n", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    left = parts.where("at = 0").select("lang", "phrase", F.col("part_size").alias("k"), F.col("part_n").alias("left_n"))
    right = parts.where("at + part_size = size").select("lang", "phrase", F.col("at").alias("k"), F.col("part_n").alias("right_n"))
    # Only parts of a single word aren't phrases themselves.
    cuts = cuts.join(left, ["lang", "phrase", "k"], "left").join(right, ["lang", "phrase", "k"], "left").select(
        "lang", "phrase", "a", "k", F.coalesce("left_n", "first_n").alias("l"), F.coalesce("right_n", "last_n").alias("r"))
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    cuts = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return cuts.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _most_inside_longer(parts: DataFrame) -> DataFrame:
    """For phrases inside longer ones, the count of the most frequent of these."""
    part = F.array_join(F.slice(F.split("phrase", " "), F.col("at") + 1, F.col("part_size")), " ")
    return parts.groupBy("lang", part.alias("phrase")).agg(F.max("n").alias("longer"))


def _each_chunk(work: Callable[[np.ndarray, TextChunk, Words, np.ndarray], pa.RecordBatch]):
    """Call ``work(languages, chunk, words, joined)`` for every chunk of texts.

    Word hashes differ between languages. ``joined`` tells which words are followed by another in their piece.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column("lang").to_pylist(), object)
            for chunk in text_chunks(batch.column("text")):
                yield work(*_read(languages[chunk.first_row:chunk.first_row + len(chunk)], chunk))
    return run


def _read(languages: np.ndarray, chunk: TextChunk) -> tuple[np.ndarray, TextChunk, Words, np.ndarray]:
    words = split_words(chunk, _IN_WORD, LOWER_ASCII)
    salts = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in set(languages)}
    text = np.repeat(np.arange(len(chunk)), np.diff(words.bounds))
    words.hashes ^= np.array([salts[x] for x in languages], np.uint64)[text]
    piece = np.cumsum(_PIECE_END[chunk.data], dtype=np.int32)[words.start]
    return languages, chunk, words, (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])


def _count_words(languages: np.ndarray, chunk: TextChunk, words: Words, joined: np.ndarray) -> pa.RecordBatch:
    """Distinct words with their counts, and per language a row without a word that counts all."""
    hashes, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
    text = np.searchsorted(words.bounds, first, "right") - 1
    data = LOWER_ASCII[chunk.data].tobytes()
    names, own = np.unique(languages, return_inverse=True)
    totals = np.bincount(own, np.diff(words.bounds), len(names)).astype(np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([*languages[text], *names], pa.string()),
        pa.array([*(data[a:b].decode() for a, b in zip(words.start[first].tolist(), words.end[first].tolist())), *[None] * len(names)],
                 pa.string()),
        pa.array(np.append(hashes.view(np.int64), np.zeros(len(names), np.int64))), pa.array(np.append(n, totals))],
        ["lang", "phrase", "hash", "n"])


def _count_phrases(spark: SparkSession, texts: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """All phrases of two words or more that occur often enough: lang, phrase, n, size, word hashes, counts of the first and last word."""
    runs = _frequent_runs(spark, texts, frequent, min_count)
    places = F.posexplode(F.filter(F.array(*_HASHES), lambda word: word != 0)).alias("at", "hash")
    words = runs.select("*", places).join(frequent.select("lang", "hash", "phrase", F.col("n").alias("word_n")), "hash")
    phrases = words.groupBy(*_HASHES, "n").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "phrase", "word_n"))).alias("words"))
    return phrases.select(
        "lang", F.array_join("words.phrase", " ").alias("phrase"), "n", F.size("words").alias("size"), *_HASHES,
        F.element_at("words", 1)["word_n"].alias("first_n"), F.element_at("words", -1)["word_n"].alias("last_n"))


def _find_parts(spark: SparkSession, phrases: DataFrame, trie_phrases: int) -> DataFrame:
    """The shorter phrases inside each phrase: before how many of its words they begin, their size and count."""
    n_tries = max(1, -(-phrases.count() // trie_phrases))
    # A phrase and all its openings begin with the same word, so they share a trie.
    dealt = phrases.select(*_HASHES, "n", F.pmod(F.xxhash64("w1"), F.lit(n_tries)).alias("trie"))
    tries = materialize(spark, dealt.groupBy("trie").applyInArrow(_build_trie, "trie long, content binary"), "phrase-tries")
    schema = "lang string, phrase string, n long, size int, at int, part_size int, part_n long"
    found = spark.createDataFrame([], schema)
    for i in range(n_tries):
        trie = tries.where(F.col("trie") == i).first()
        if trie:
            found = found.union(phrases.mapInArrow(_parts_in_trie(spark.sparkContext.broadcast(bytes(trie["content"]))), schema))
    return found


def _frequent_runs(spark: SparkSession, texts: DataFrame, frequent: DataFrame, min_count: int) -> DataFrame:
    """Word hashes and count of each phrase that occurs often enough; 0 stands after the last word."""
    known = spark.sparkContext.broadcast(HashFilter.of(frequent, "hash"))

    def pairs(languages, chunk, words, joined):
        often = known.value.has(words.hashes)
        keys, n = np.unique(window_hashes(words.hashes, 2)[joined & often[1:] & often[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["pair", "n"])

    often = texts.mapInArrow(_each_chunk(pairs), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    known_pairs = spark.sparkContext.broadcast(HashFilter.of(often.where(F.col("n") >= min_count), "pair"))

    def runs(languages, chunk, words, joined):
        linked = joined.copy()
        linked[joined] = known_pairs.value.has(window_hashes(words.hashes, 2)[joined])
        start, columns = np.flatnonzero(linked), []
        for size in range(2, LONGEST + 1):
            sequence = np.zeros((len(start), LONGEST), np.uint64)
            sequence[:, :size] = words.hashes[start[:, None] + np.arange(size)]
            key = mix(sequence * np.array([1, 3, 5, 7], np.uint64) + np.arange(LONGEST, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            columns.append((sequence[first].view(np.int64), n))
            start = start[start + size < len(words.hashes)]
            start = start[linked[start + size - 1]]
        sequence, n = (np.concatenate(c) for c in zip(*columns))
        return pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(c)) for c in sequence.T), pa.array(n)], [*_HASHES, "n"])

    found = texts.mapInArrow(_each_chunk(runs), ", ".join(f"{c} long" for c in [*_HASHES, "n"]))
    return found.groupBy(*_HASHES).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _build_trie(phrases: pa.Table) -> pa.Table:
    """The trie of some phrases and their counts, as bytes for the tasks that look parts up."""
    trie = PhraseTrie(_word_hashes(phrases), phrases.column("n").to_numpy())
    return pa.table({"trie": phrases.column("trie")[:1], "content": pa.array([pickle.dumps(trie)], pa.binary())})


def _word_hashes(phrases: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack([phrases.column(c).to_numpy().view(np.uint64) for c in _HASHES], axis=1)


class PhraseTrie:
    """A double-array trie of phrases: from state s, digit d leads to base[s] + d if that place was filled from s.

    Each word's number is read as two digits, so a state's followers lie close
    together and a free place for all of them is found quickly.
    """

    def __init__(self, phrases: np.ndarray, counts: np.ndarray | int = 0):
        """``phrases`` holds a row of word hashes for each phrase, zeros after the last; openings must be there too.

        ``counts`` are the phrases' own; the trie keeps them by state.
        """
        words = np.unique(phrases)
        words = words[words != 0]
        self._words, self._digits = HashIndex(words), int(len(words) ** 0.5) + 1
        size = 2 * (phrases != 0).sum(axis=1)
        digits = np.stack(self._digits_of(self._words.find(phrases.ravel())), axis=1).reshape(len(phrases), 2 * LONGEST)
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        places, state = _FreePlaces(self._digits), np.zeros(len(phrases), np.int64)
        for depth in range(2 * LONGEST):
            longer = size > depth
            self._add_level(places, np.unique(state[longer] * self._digits + digits[longer, depth]))
            state[longer] = self.base[state[longer]] + digits[longer, depth]
        self.counts = np.zeros(len(self.check), np.int64)
        self.counts[state] = counts

    def _digits_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return words // self._digits, words % self._digits

    def _add_level(self, places: _FreePlaces, steps: np.ndarray) -> None:
        """Give all followers of each state their places; ``steps`` holds sorted (state, digit) pairs."""
        parent, digit = np.divmod(steps, self._digits)
        start = np.flatnonzero(np.append(True, parent[1:] != parent[:-1])[:len(parent)])
        base = [places.take(own.tolist()) for own in np.split(digit, start[1:])] if len(parent) else []
        # Unfilled places at the end stand for all that lie beyond it or, as negative ones, before the start.
        more = places.end + 2 * self._digits - len(self.check)
        if more > 0:
            self.base, self.check = np.append(self.base, np.zeros(more, np.int32)), np.append(self.check, np.full(more, -1, np.int32))
        self.base[parent[start]] = base
        self.check[self.base[parent] + digit] = parent

    def _step(self, state: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """The next states, -1 where there is none."""
        place = self.base[state] + digit
        return np.where(self.check[place] == state, place, -1)

    def walk(self, hashes: np.ndarray, joined: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Advance all words at once; yield (words read, where the phrases start, their states) from two words on."""
        word = self._words.find(hashes)
        known, (high, low) = word >= 0, self._digits_of(word)
        start = np.flatnonzero(known)
        state = np.zeros(len(start), np.int64)
        for size in range(1, LONGEST + 1):
            for digit in (high, low):
                state = self._step(state, digit[start + size - 1])
                start, state = start[state >= 0], state[state >= 0]
            if size > 1:
                yield size, start, state
            on = start + size < len(word)
            on[on] = joined[start[on] + size - 1] & known[start[on] + size]
            start, state = start[on], state[on]


class _FreePlaces:
    """Finds places for families of states, first fit in a sliding range that is held as the bits of one number."""

    _RANGE = 1 << 14

    def __init__(self, spread: int):
        self._range = max(self._RANGE, 4 * spread)
        self._low, self._free, self.end = 1, (1 << self._range) - 1, 1

    def take(self, digits: list[int]) -> int:
        """A base from which the places of all ``digits``, in rising order, are free; they are taken."""
        first = digits[0]
        while True:
            fits = self._free
            for digit in digits[1:]:
                fits &= self._free >> digit - first
            if fits:
                break
            quarter = self._range // 4
            self._low += quarter
            self._free = self._free >> quarter | ((1 << quarter) - 1) << self._range - quarter
        place = (fits & -fits).bit_length() - 1
        for digit in digits:
            self._free ^= 1 << place + digit - first
        self.end = max(self.end, self._low + place + digits[-1] - first + 1)
        return self._low + place - first


def _parts_in_trie(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = pickle.loads(shared.value)
        for batch in batches:
            hashes, sizes = _word_hashes(batch).ravel(), batch.column("size").to_numpy()
            joined = hashes[1:] != 0
            joined[LONGEST - 1::LONGEST] = False
            for size, start, state in trie.walk(hashes, joined):
                phrase, at = np.divmod(start, LONGEST)
                inside = sizes[phrase] > size
                whole = batch.select(["lang", "phrase", "n", "size"]).take(pa.array(phrase[inside]))
                yield pa.RecordBatch.from_arrays(
                    [*whole.columns, pa.array(at[inside], pa.int32()), pa.array(np.full(len(whole), size, np.int32)),
                     pa.array(trie.counts[state[inside]])], ["lang", "phrase", "n", "size", "at", "part_size", "part_n"])
    return run
