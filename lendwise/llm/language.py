"""Language identification by cross-parsing.

A suffix automaton of some text in each language recognises every piece of that
text. A document is cut greedily into the longest pieces the automaton knows;
the language that needs the fewest pieces, each weighed by what it costs to
point at one, wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.quality_scores import held_out
from lendwise.llm.words import LOWER_ASCII, text_chunks

# Training text per language: this many documents, this many pieces of each, this many characters a piece.
TRAINING_DOCUMENTS = 60
TRAINING_PIECES = 6
PIECE_CHARACTERS = 50
# Texts are parsed in blocks of this many bytes, all blocks of a chunk in step. The counts don't depend on it.
BLOCK_BYTES = 256

_LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


@dataclass
class CrossParser:
    """Transition tables of all languages' automata, one after the other.

    An entry holds the row of the next state, doubled, plus one if a new piece
    had to begin there.
    """

    languages: list[str]
    symbols: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    costs: np.ndarray

    @classmethod
    def train(cls, texts: dict[str, bytes]) -> CrossParser:
        folded = {k: np.where(_LETTERS, LOWER_ASCII, 32)[np.frombuffer(v, np.uint8)] for k, v in sorted(texts.items())}
        used = np.unique(np.concatenate([*folded.values(), [32]]))
        symbols = np.zeros(256, np.int64)
        symbols[used] = np.arange(len(used)) + 1
        symbols = symbols[np.where(_LETTERS, LOWER_ASCII, 32)]
        tables, roots, at, width = [], [], 0, len(used) + 1
        for text in folded.values():
            states = suffix_automaton((np.searchsorted(used, text) + 1).tolist())
            table = np.zeros((len(states), width), np.int64)
            for state, arcs in enumerate(states):
                table[state, list(arcs)] = list(arcs.values())
            new_piece = table == 0
            table = 2 * width * (np.where(new_piece, table[0], table) + at) + new_piece
            tables.append(table)
            roots.append(width * at)
            at += len(states)
        costs = np.array([np.log2(len(text) + 2) for text in folded.values()])
        return cls(list(folded), symbols, np.concatenate(tables).ravel().astype(np.int64), np.array(roots), costs)

    def costs_of(self, column: pa.Array):
        """Yield (first row, matrix of costs with one row per text and one column per language)."""
        for chunk in text_chunks(column):
            pieces = self.count_pieces(self.symbols[chunk.data], chunk.offsets)
            yield chunk.first_row, (pieces * self.costs[:, None]).T

    def count_pieces(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pieces that each text is cut into, one row per language; an empty text is one piece.

        All blocks are parsed at once as if each began a text. Those whose
        predecessor ended elsewhere are parsed again from there. Few ends change
        by that, as two parses soon begin a piece at the same place.
        """
        blocks = -(-np.diff(offsets) // BLOCK_BYTES)
        text = np.repeat(np.arange(len(blocks)), blocks)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = offsets[text] + nth * BLOCK_BYTES
        length = np.minimum(offsets[text + 1] - start, BLOCK_BYTES)
        begin = np.repeat(self.roots[:, None], len(text), axis=1)
        begun, end = self._parse(symbols, start, length, begin)
        later = np.flatnonzero(nth)
        while len(later):
            begin[:, later] = end[:, later - 1]
            begun[:, later], end[:, later] = self._parse(symbols, start[later], length[later], begin[:, later])
            stale = np.zeros(len(text) + 1, bool)
            stale[1:-1] = (begin[:, 1:] != end[:, :-1]).any(axis=0) & (nth[1:] > 0)
            # A block waits while the one before it may still change.
            later = np.flatnonzero(stale[1:-1] & ~stale[:-2]) + 1
        return np.stack([1 + np.bincount(text, row, len(blocks)) for row in begun])

    def _parse(self, symbols: np.ndarray, start: np.ndarray, length: np.ndarray, state: np.ndarray):
        """Read blocks in step from the given states: pieces begun in each block, and the states at its end."""
        order = np.argsort(-length, kind="stable")
        start, length, state = start[order], length[order], state[:, order]
        begun = np.zeros(state.shape, np.int64)
        active = np.searchsorted(-length, -np.arange(BLOCK_BYTES))
        for step, n in enumerate(active[active > 0]):
            found = self.table[state[:, :n] + symbols[start[:n] + step]]
            begun[:, :n] += found & 1
            state[:, :n] = found >> 1
        back = np.argsort(order)
        return begun[:, back], state[:, back]


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Arcs of the smallest automaton that reads every substring of ``symbols`` from state 0."""
    arcs, length, link, last = [{}], [0], [-1], 0
    for symbol in symbols:
        new = len(arcs)
        arcs.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and symbol not in arcs[p]:
            arcs[p][symbol] = new
            p = link[p]
        if p >= 0:
            q = arcs[p][symbol]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(arcs)
                arcs.append(dict(arcs[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and arcs[p].get(symbol) == q:
                    arcs[p][symbol] = twin
                    p = link[p]
        last = new
    return arcs


def _training_text() -> Column:
    """Pieces from all over a text, one at a hashed place in each equal part; a short text is taken whole.

    Openings won't do: documents of one source may begin with the same header.
    Long runs without letters teach nothing and are closed up first.
    """
    text = F.regexp_replace("text", "[^\\p{L}\\p{M}]{4,}", " ")
    part = F.floor(F.length(text) / TRAINING_PIECES).cast("int")
    pieces = [F.substring(text, part * i + F.pmod(F.xxhash64("doc_id", F.lit(i)), part - PIECE_CHARACTERS + 1).cast("int") + 1,
                          F.lit(PIECE_CHARACTERS)) for i in range(TRAINING_PIECES)]
    return F.when(part < PIECE_CHARACTERS, text).otherwise(F.concat_ws("\n", *pieces))


def train_parser(documents: DataFrame) -> CrossParser | None:
    """Train on a bounded sample of documents with a language that aren't held out; None without any."""
    rows = documents.where("lang is not null and text rlike '\\\\p{L}'").where(~held_out(F.col("doc_id")))
    rows = rows.select("doc_id", "lang", _training_text().alias("text"))
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = rows.withColumn("nth", F.row_number().over(by_chance)).where(F.col("nth") <= TRAINING_DOCUMENTS)
    texts = rows.orderBy("lang", "nth").select("lang", "text").toPandas()
    texts = {k: "\n".join(part["text"]).encode() for k, part in texts.groupby("lang")}
    return CrossParser.train(texts) if texts else None


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language: ``(doc_id, held_out, lang_pred, score)``, one row per input row.

    ``lang_pred`` is ``und`` with score 0 for a null text, one without letters,
    or when no document has a known language. ``score`` is 0.5 when two
    languages fit alike and rises towards 1 as the second one costs more.
    """
    parser = train_parser(documents)

    def predict(batches):
        for batch in batches:
            lettered = batch.column("lettered")
            for row, costs in parser.costs_of(batch.column("text")) if parser else [(0, np.zeros((batch.num_rows, 0)))]:
                n = len(costs)
                language, score = pa.nulls(n, pa.string()), np.zeros(n)
                if parser:
                    best = costs.argmin(axis=1)
                    language = pa.array(parser.languages).take(pa.array(best))
                    two = np.sort(costs, axis=1)[:, :2]
                    score = two[:, -1] / np.maximum(two.sum(axis=1), 1e-9) if costs.shape[1] > 1 else np.ones(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), lettered.slice(row, n), language, pa.array(score)],
                    ["doc_id", "lettered", "lang", "score"])

    texts = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False)).alias("lettered"))
    found = texts.mapInArrow(predict, "doc_id long, lettered boolean, lang string, score double")
    known = F.col("lettered") & F.col("lang").isNotNull()
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        F.when(known, F.col("lang")).otherwise("und").alias("lang_pred"),
                        F.when(known, F.col("score")).otherwise(0.0).alias("score"))
