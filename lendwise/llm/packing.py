"""Packing of documents into training sequences by minimum bin slack.

Each task fills its sequences from a pool of whole documents. The longest one left
opens a sequence; a bitset of all sums that the other lengths can make then tells
which of them come closest to filling the rest, and how many of each length. Only
where no selection fits exactly is one more document cut to close the gap. The few
documents that remain at the end of a task fill shorter sequences, each a power of
two long. So nothing is padded, nothing is shuffled, and a task holds one pool only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lendwise.llm.bpe_automaton import read_definition
from lendwise.llm.token_ids import load_encoder

SEQUENCE_TOKENS = 4096
# Stands after each document.
END_OF_TEXT = 2
# Documents are packed once a task holds this many sequences of them; some stay to be combined with the next ones.
_POOL_SEQUENCES = 256
_KEPT_SEQUENCES = 16

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# A part of a document: its place in the pool, first token and number of tokens.
Piece = tuple[int, int, int]


def best_fill(lengths: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without passing it.

    ``lengths`` maps a length to the number available. Bit s of ``sums`` says
    that s can be made; the steps that set it lead back to the counts.
    """
    sums, steps, all_bits, full = 1, [], (1 << (room + 1)) - 1, 1 << room
    for length in sorted((n for n in lengths if n <= room), reverse=True):
        left, take = min(lengths[length], room // length), 1
        while left and not sums & full:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= sums << (length * take) & all_bits
            left, take = left - take, take * 2
        if sums & full:
            break
    total, counts = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            counts[length] = counts.get(length, 0) + take
    return counts


class Packer:
    """Deals pieces of documents to sequences of ``size`` tokens."""

    def __init__(self, size: int = SEQUENCE_TOKENS):
        self.size, self.total = size, 0
        self._stock: dict[int, list[Piece]] = {}

    def add(self, document: int, tokens: int) -> Iterator[list[Piece]]:
        """Take a document in; yield the sequences that it fills by itself."""
        whole = tokens // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(document, start, self.size)]
        if tokens > whole:
            self._put((document, whole, tokens - whole))

    def _put(self, piece: Piece) -> None:
        self._stock.setdefault(piece[2], []).append(piece)
        self.total += piece[2]

    def _take(self, length: int) -> Piece:
        pieces = self._stock[length]
        piece = pieces.pop()
        if not pieces:
            del self._stock[length]
        self.total -= length
        return piece

    def fill(self, keep: int) -> Iterator[list[Piece]]:
        """Yield full sequences while more than ``keep`` tokens, and enough for one, are held."""
        while self.total >= max(self.size, keep):
            sequence = [self._take(max(self._stock))]
            room = self.size - sequence[0][2]
            for length, n in best_fill({n: len(p) for n, p in self._stock.items()}, room).items():
                sequence += [self._take(length) for _ in range(n)]
                room -= n * length
            if room:  # every piece left is longer than the gap
                sequence.append(self._cut(max(self._stock), room))
            yield sequence

    def _cut(self, length: int, tokens: int) -> Piece:
        document, start, _ = self._take(length)
        if length > tokens:
            self._put((document, start + tokens, length - tokens))
        return document, start, min(length, tokens)

    def finish(self) -> Iterator[list[Piece]]:
        """Yield all that is left, in sequences of falling powers of two."""
        yield from self.fill(0)
        while self.total:
            room, sequence = 1 << self.total.bit_length() - 1, []
            while room:
                sequence.append(self._cut(max(self._stock), room))
                room -= sequence[-1][2]
            yield sequence

    def held(self) -> list[Piece]:
        """Empty the stock and return its pieces."""
        pieces = [p for same in self._stock.values() for p in same]
        self._stock, self.total = {}, 0
        return pieces


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str,
                   size: int = SEQUENCE_TOKENS, end_id: int = END_OF_TEXT) -> DataFrame:
    """Cut documents into pieces and deal these to sequences of at most ``size`` tokens, a power of two.

    One row per piece: doc_id, start (tokens of its document before it), length,
    ids (little-endian 32-bit token ids), doc_tokens, sequence_id, and offset in
    the sequence. Each document is its text's tokens and then ``end_id``, so a null or
    empty text is that one token. Every sequence is ``size`` long, but for at most
    one of each smaller power of two per task. Repeated rows are packed one by one.
    """
    if size & size - 1:
        raise ValueError(f"the length of a sequence must be a power of two, not {size}")
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = load_encoder(definition.value), _Pool(size)
        for batch in batches:
            for row, ids, bounds in encoder.encode(batch.column("text")):
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield from pool.add(batch.column("doc_id").slice(row, len(bounds) - 1), ids, bounds)
        yield from pool.finish()

    return documents.select("doc_id", "text").mapInArrow(pack, PIECES)


class _Pool:
    """The documents that a task packs, with their token ids."""

    def __init__(self, size: int):
        self._packer, self._size = Packer(size), size
        self._next = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        self._doc_ids: list[int | None] = []
        self._tokens: list[np.ndarray] = []
        self._base: list[tuple[int, int]] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        sequences: list[list[Piece]] = []
        for i, doc_id in enumerate(doc_ids.to_pylist()):
            tokens = ids[bounds[i]:bounds[i + 1]]
            sequences += self._packer.add(len(self._doc_ids), len(tokens))
            self._doc_ids.append(doc_id)
            self._tokens.append(tokens)
            self._base.append((0, len(tokens)))
            if self._packer.total >= _POOL_SEQUENCES * self._size:
                sequences += self._packer.fill(_KEPT_SEQUENCES * self._size)
                yield from self._write(sequences)
                sequences = []
                self._drop_packed()
        yield from self._write(sequences)

    def finish(self) -> Iterator[pa.RecordBatch]:
        yield from self._write(list(self._packer.finish()))

    def _drop_packed(self) -> None:
        """Keep the tokens of unpacked pieces only."""
        doc_ids, tokens, base = self._doc_ids, self._tokens, self._base
        self._doc_ids, self._tokens, self._base = [], [], []
        for document, start, length in self._packer.held():
            before, whole = base[document]
            list(self._packer.add(len(self._doc_ids), length))
            self._doc_ids.append(doc_ids[document])
            self._tokens.append(tokens[document][start:start + length].copy())
            self._base.append((before + start, whole))

    def _write(self, sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(sequences), _POOL_SEQUENCES):
            yield self._rows(sequences[first:first + _POOL_SEQUENCES])

    def _rows(self, sequences: list[list[Piece]]) -> pa.RecordBatch:
        document, start, length, sequence = np.array(
            [(*piece, i) for i, pieces in enumerate(sequences) for piece in pieces], np.int64).T
        ends = np.cumsum(length)
        first = np.append(True, sequence[1:] != sequence[:-1])
        offset = ends - length
        offset -= np.maximum.accumulate(np.where(first, offset, 0))
        ids = np.concatenate([self._tokens[d][s:s + n] for d, s, n in zip(document, start, length)]).astype("<u4")
        places = np.append(0, ends * 4).astype(np.int32)
        base = np.array([self._base[d] for d in document], np.int64)
        sequence += self._next
        self._next += len(sequences)
        return pa.RecordBatch.from_arrays([
            pa.array([self._doc_ids[d] for d in document], pa.int64()), pa.array(base[:, 0] + start), pa.array(length),
            pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(places), pa.py_buffer(ids)]),
            pa.array(base[:, 1]), pa.array(sequence), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
