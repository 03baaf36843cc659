"""Groups of near-copies: texts whose sets of word shingles have a large Jaccard similarity.

Two sets linked at 75 % differ in few shingles against their size. The universe
of shingles is cut into more segments than they can differ in, so linked sets
agree on some whole segments; each set is indexed under just enough of its
segments that two linked sets must meet. Which segments those are is a matter
of cost: large subsets with a shingle that few texts have come first, subsets
made of widespread shingles last. Tiny sets are indexed whole and with each one
shingle deleted. All sets that meet are compared exactly, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.components import connected_components
from lendwise.llm.shingles import HASH_BITS, ShingleSets, shingle_sets
from lendwise.llm.words import mix
from lendwise.operators.broadcast import broadcast_if_small
from lendwise.session import materialize, shuffles_freed_early

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

# A shingle counts as widespread when more than one text in this many has it.
_WIDESPREAD_SHARE = 1000
# Tiny sets: linked ones differ in one shingle at most.
_TINY = 5
# Each set carries two count sketches: a fine one of bytes, and a coarse one of half bytes for blockwise use.
_CELLS = 512
_COARSE_CELLS = 256
# Members of one index entry are compared in blocks of about this many.
_BLOCK = 2048
# A set's entries are dealt into this many parts; it remembers the smallest entry of each.
_PARTS = 8
_NO_ENTRY = (1 << 63) - 1
# The low bits of an entry are zeros, which take no room in the large shuffle of entries. Sets
# that meet by chance (of ten billion entries, about one in a hundred) are told apart when compared.
_ENTRY_ZEROS = 24
_PAIRS_AT_ONCE = 1 << 15
# A task counts widespread shingles over about this many at a time.
_SHINGLES_AT_ONCE = 2 << 20


def near_copy_groups(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Group documents by links between their texts: ``(doc_id, n_shingles, component_id)``.

    Texts link when their sets of distinct five-word shingles have a Jaccard
    similarity of 75 % or more. ``component_id`` is the smallest ``doc_id`` that
    links lead to. One row comes back per input row, repeated rows included. A
    null text or one without words has no shingles and stays alone.
    """
    texts = documents.select("doc_id", "text")
    with shuffles_freed_early(spark):
        sets = materialize(spark, texts.mapInArrow(_describe, "doc_id long, n_shingles long, node long, cells binary, coarse binary"),
                           "shingle-sets")
        nodes = sets.where("node is not null").groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("cells").alias("cells"),
            F.first("coarse").alias("coarse"))
        nodes = materialize(spark, nodes, "distinct-sets")
        met = materialize(spark, _meetings(spark, texts, sets.count()), "meetings")
        first = _links(spark, texts, nodes, _plausible(met.select("a", "b").distinct(), nodes))
        found = connected_components(spark, first)
        second = _links(spark, texts, nodes, _unsettled(spark, met, nodes, found))
        found = connected_components(spark, first.union(second))
        labelled = sets.join(found, "node", "left").select(
            "doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
        labelled = materialize(spark, labelled, "labelled-sets")
    # Only groups of several rows need their smallest id looked up.
    smallest = labelled.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Drop near-copies: of each group the document with the smallest id stays, with all its columns.

    Of several rows with that same id all stay; a row without an id stays too.
    """
    groups = near_copy_groups(spark, documents)
    with shuffles_freed_early(spark):
        extra = materialize(spark, groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return documents.join(broadcast_if_small(extra), "doc_id", "left_anti").select(documents.columns)


def allowed_difference(size: np.ndarray, percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """The most shingles in which a set of ``size`` and a linked, larger one can differ."""
    return (100 - percent) * (size + size * 100 // percent) // (100 + percent)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and count sketch of each text's shingle set."""
    for batch in batches:
        for sets in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            n = len(sets.sizes)
            nodes, cells, coarse = _fingerprints(sets), _count_cells(sets, _CELLS, 255), _count_cells(sets, _COARSE_CELLS, 15)
            coarse = coarse[:, ::2] | coarse[:, 1::2] << 4
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").slice(sets.first_row, n),
                pa.array(sets.sizes, pa.int64()),
                pa.array(nodes.view(np.int64), mask=sets.sizes == 0),
                *(pa.array([row.tobytes() for row in part], pa.binary()) for part in (cells, coarse)),
            ], ["doc_id", "n_shingles", "node", "cells", "coarse"])


def _fingerprints(sets: ShingleSets) -> np.ndarray:
    """One 64-bit value per set; equal sets, and in practice only those, have equal values."""
    sums = np.zeros(len(sets.hashes) + 1, np.uint64)
    np.cumsum(mix(sets.hashes + np.uint64(1)), out=sums[1:])
    return mix(sums[sets.bounds[1:]] - sums[sets.bounds[:-1]] + sets.sizes.astype(np.uint64))


def _count_cells(sets: ShingleSets, cells: int, most: int) -> np.ndarray:
    """Shingles per cell of a hash table, up to ``most``: sets differ in at least as many shingles as their cells do."""
    n = len(sets.sizes)
    text = np.repeat(np.arange(n), sets.sizes)
    cell = (sets.hashes & np.uint64(cells - 1)).astype(np.int64)
    return np.minimum(np.bincount(text * cells + cell, minlength=n * cells), most).astype(np.uint8).reshape(n, cells)


def _widespread(texts: DataFrame, n_texts: int) -> np.ndarray:
    """Hashes of shingles that over one text in ``_WIDESPREAD_SHARE`` has, sorted.

    All texts are counted. There are at most ``_WIDESPREAD_SHARE`` times as many
    such shingles as a mean text has, whatever the size of the corpus.
    """
    def tally(sets, n_texts):
        hashes, texts_with = np.unique(np.concatenate(sets), return_counts=True)
        often = texts_with >= max(2, n_texts // (4 * _WIDESPREAD_SHARE))
        return pa.RecordBatch.from_arrays(
            [pa.array(hashes[often].view(np.int64)), pa.array(texts_with[often])], ["shingle", "n"])

    def count(batches):
        for batch in batches:
            held, size, texts_held = [], 0, 0
            for sets in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                held.append(sets.hashes)
                size, texts_held = size + len(sets.hashes), texts_held + len(sets.sizes)
                if size >= _SHINGLES_AT_ONCE:
                    yield tally(held, texts_held)
                    held, size, texts_held = [], 0, 0
            if held:
                yield tally(held, texts_held)

    found = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") > max(20, n_texts // _WIDESPREAD_SHARE)).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def _meetings(spark: SparkSession, texts: DataFrame, n_texts: int) -> DataFrame:
    """Sets that share an index entry: ``(entry, a, b)``, where a is the smallest set under the entry."""
    widespread = spark.sparkContext.broadcast(_widespread(texts, n_texts))

    def index(batches):
        for batch in batches:
            for sets in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                entries, text = index_entries(sets, widespread.value)
                entries = entries >> np.uint64(_ENTRY_ZEROS) << np.uint64(_ENTRY_ZEROS)
                nodes = _fingerprints(sets)[text]
                order = np.lexsort((nodes, entries))
                entries, nodes = entries[order], nodes[order]
                new = np.ones(len(entries), bool)
                new[1:] = (entries[1:] != entries[:-1]) | (nodes[1:] != nodes[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(entries[new].view(np.int64)),
                                                  pa.array(nodes[new].view(np.int64))], ["entry", "node"])

    entries = texts.select("text").mapInArrow(index, "entry long, node long")
    return entries.repartition("entry").sortWithinPartitions("entry", "node").mapInArrow(_meet, "entry long, a long, b long")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each set with the first one under its entry; rows arrive sorted, so memory stays constant."""
    entry = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        entries, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.ones(len(entries), bool)
        new[1:] = entries[1:] != entries[:-1]
        new[0] = entry is None or entries[0] != entry
        starts = np.flatnonzero(new)
        leads = np.concatenate([[first if first is not None else 0], nodes[starts]])[np.cumsum(new)]
        entry, first = entries[-1], leads[-1]
        met = np.flatnonzero(leads != nodes)
        met = met[np.concatenate([np.ones(min(1, len(met)), bool),
                                  (nodes[met][1:] != nodes[met][:-1]) | (entries[met][1:] != entries[met][:-1])])]
        yield pa.RecordBatch.from_arrays([pa.array(entries[met]), pa.array(leads[met]), pa.array(nodes[met])],
                                         ["entry", "a", "b"])


def index_entries(sets: ShingleSets, widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of each set, and the place of the set each belongs to.

    Sets whose sizes lie in one band share a segmentation. A set that can link
    with one of the next band is indexed under that band's segments as well.
    """
    sizes = sets.sizes
    band, reach = _band(sizes), _band(sizes * 100 // SIMILAR_PERCENT)
    parts = [_deletion_entries(sets, np.flatnonzero((sizes > 0) & (band == 0)))]
    parts.append(_segment_entries(sets, np.flatnonzero(band > 0), band, widespread))
    parts.append(_segment_entries(sets, np.flatnonzero(reach > band), reach, widespread))
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def _band(sizes: np.ndarray) -> np.ndarray:
    """0 for tiny sets, then 1 for 6 to 11 shingles, 2 for 12 to 23 and so on."""
    return np.where(sizes > _TINY, np.log2(np.maximum(sizes, 1) / (_TINY + 1) + 1e-12).astype(np.int64) + 1, 0)


def _segments_of_band(band: np.ndarray) -> np.ndarray:
    """Segments per band: small sets get many, so that enough of them are filled; large ones few, selective ones."""
    top = (_TINY + 1) << band
    return np.where(top <= 48, 4 * top, np.where(top <= 192, top, top // 2))


def _deletion_entries(sets: ShingleSets, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tiny sets: the whole set and the set with each one shingle deleted."""
    entries, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in range(1, _TINY + 1):
        same = texts[sets.sizes[texts] == size]
        shingles = mix(sets.hashes[sets.bounds[same][:, None] + np.arange(size)] + np.uint64(1))
        whole = shingles.sum(axis=1, dtype=np.uint64)
        entries.append(whole)
        owner.append(same)
        if allowed_difference(size):
            entries.append((whole[:, None] - shingles).ravel())
            owner.append(np.repeat(same, size))
    return mix(np.concatenate(entries)), np.concatenate(owner)


def _segment_entries(sets: ShingleSets, texts: np.ndarray, band: np.ndarray,
                     widespread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest segments of each set, one more than linked sets can differ in."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes, band = sets.sizes[texts], band[texts]
    segments = _segments_of_band(band)
    ends = np.cumsum(sizes)
    place = np.repeat(sets.bounds[texts] - (ends - sizes), sizes) + np.arange(ends[-1])
    hashes, owner = sets.hashes[place], np.repeat(np.arange(len(texts)), sizes)
    # Segments are ranges of the hash, and hashes are sorted: a segment's subset lies together.
    segment = ((hashes >> np.uint64(HASH_BITS - 32)) * np.repeat(segments, sizes).astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(hashes), bool)
    new[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(new)
    subset = np.add.reduceat(mix(hashes + np.uint64(1)), start)
    length = np.diff(np.append(start, len(hashes)))
    rare = length
    if len(widespread):
        known = widespread[np.minimum(np.searchsorted(widespread, hashes), len(widespread) - 1)] == hashes
        rare = length - np.add.reduceat(known.astype(np.int64), start)
    owner, segment = owner[start], segment[start]
    worth = 16 * np.minimum(rare, 15) + np.minimum(length, 15)
    order = np.lexsort((segment, -worth, owner))
    rank = np.arange(len(order)) - np.searchsorted(owner, np.arange(len(texts)))[owner[order]]
    wanted = allowed_difference(sizes) + 1
    chosen = order[rank < wanted[owner[order]]]
    label = mix(segment + (band[owner].astype(np.uint64) << np.uint64(40)))
    entries, owners = [mix(subset[chosen] + label[chosen])], [texts[owner[chosen]]]
    filled = np.bincount(owner, minlength=len(texts))
    for i in np.flatnonzero(filled < wanted):  # rare: empty segments must fill up the index
        empty = np.setdiff1d(np.arange(segments[i], dtype=np.uint64), segment[owner == i])[:wanted[i] - filled[i]]
        entries.append(mix(mix(empty + (np.uint64(band[i]) << np.uint64(40)))))
        owners.append(np.full(len(empty), texts[i]))
    return np.concatenate(entries), np.concatenate(owners)


def _may_link(size_a: np.ndarray, size_b: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """False where sizes, or the least difference that the sketches prove, rule a link out."""
    small, large = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    return (100 * small >= SIMILAR_PERCENT * large) & (
        (100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * (size_a + size_b))


def _plausible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) that sizes and sketches don't rule out."""
    def check(batches):
        for batch in batches:
            cells = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, _CELLS).astype(np.int16)
                     for c in ("cells_a", "cells_b")]
            ok = _may_link(batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy(),
                           np.abs(cells[0] - cells[1]).sum(axis=1, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(ok)) for c in ("a", "b")], ["a", "b"])

    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("cells").alias(f"cells_{side}")), side)
    return pairs.mapInArrow(check, "a long, b long")


def _links(spark: SparkSession, texts: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by exact comparison."""
    def read(batches):
        for batch in batches:
            for sets in shingle_sets(batch.column("text"), SHINGLE_WORDS):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(sets.first_row, len(sets.sizes)),
                     pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()), pa.array(sets.hashes.view(np.int64)))],
                    ["node", "shingles"])

    pairs = materialize(spark, pairs, "pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = materialize(spark, nodes.join(wanted, "node", "left_semi").select("node", "doc_id", "size"), "wanted-sets")
    full = texts.join(broadcast_if_small(wanted.select("node", "doc_id")), "doc_id").select("node", "text")
    full = full.mapInArrow(read, "node long, shingles array<long>")
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("node").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return materialize(spark, pairs.where(100 * common >= SIMILAR_PERCENT * union).select("a", "b").distinct(), "links")


def _unsettled(spark: SparkSession, met: DataFrame, nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs under one entry that the first comparison left open and that could join two components.

    Similar sets meet under many entries. Each set carries the smallest of its
    entries in a few parts; where two sets agree on one, larger entries leave the
    pair to it. The smallest entry that they share always names it.
    """
    members = met.select("entry", F.col("b").alias("node")).union(met.select("entry", "a").distinct())
    members = members.join(found, "node", "left").select("entry", "node", F.coalesce("component", "node").alias("component"))
    members = materialize(spark, members, "members")
    mixed = members.groupBy("entry").agg(
        F.count("*").alias("n"), F.min("node").alias("lead"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("n > 2 and low != high")
    mixed = materialize(spark, mixed, "mixed-entries")
    part = F.pmod(F.shiftright("entry", _ENTRY_ZEROS), F.lit(_PARTS))
    smallest = members.join(mixed.select("entry", "lead"), "entry").where("node != lead").groupBy("node").agg(
        F.array(*[F.coalesce(F.min(F.when(part == i, F.col("entry"))), F.lit(_NO_ENTRY)) for i in range(_PARTS)]).alias("smallest"))
    sketches = nodes.select("node", "size", "coarse").join(smallest, "node")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("long")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (members.join(mixed.select("entry", "lead", blocks.alias("blocks")), "entry").where("node != lead")
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("entry", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     F.col("own"), "node", "component")
             .join(sketches, "node"))
    pairs = (cells.repartition("entry", "i", "j").sortWithinPartitions("entry", "i", "j")
             .select("entry", "i", "j", "own", "node", "component", "size", "coarse", "smallest")
             .mapInArrow(_compare_blocks, "a long, b long"))
    return _plausible(pairs.distinct(), nodes)


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sketches of each block's members; a block is held whole, and its size is bounded."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if not table.num_rows:
            continue
        key = np.stack([table.column(c).to_numpy() for c in ("entry", "i", "j")])
        starts = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
        for start, stop in zip(starts[:-1], starts[1:]):
            yield from _compare_block(table.slice(start, stop - start))
        rest = table.slice(starts[-1]).combine_chunks()
    if rest is not None:
        yield from _compare_block(rest)


def _compare_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
    node, component, size, own = (block.column(c).to_numpy() for c in ("node", "component", "size", "own"))
    if len(node) < 2 or (component == component[0]).all():
        return
    entry = block.column("entry")[0].as_py()
    crossed = block.column("i")[0].as_py() != block.column("j")[0].as_py()
    smallest = np.stack(block.column("smallest").to_numpy())
    packed = np.frombuffer(b"".join(block.column("coarse").to_pylist()), np.uint8).reshape(len(node), -1)
    cells = np.hstack([packed & 15, packed >> 4]).astype(np.int8)
    step = max(1, (4 << 20) // len(node))
    for low in range(0, len(node), step):
        rows = slice(low, low + step)
        open_ = (component[rows, None] != component) & (node[rows, None] < node)
        if crossed:
            open_ &= own[rows, None] != own
        for part in smallest.T:
            open_ &= (part[rows, None] != part) | (part >= entry)
        a, b = np.nonzero(open_)
        for start in range(0, len(a), _PAIRS_AT_ONCE):
            one, two = a[start:start + _PAIRS_AT_ONCE] + low, b[start:start + _PAIRS_AT_ONCE]
            apart = np.abs(cells[one] - cells[two]).sum(axis=1, dtype=np.int32)
            near = _may_link(size[one], size[two], apart)
            if near.any():
                yield pa.RecordBatch.from_arrays([pa.array(node[one[near]]), pa.array(node[two[near]])], ["a", "b"])
