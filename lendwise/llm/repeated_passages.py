"""Long passages that repeat across documents, found with a sparse suffix array.

Of every 41 neighbouring ten-word windows the one with the smallest hash is
chosen, so each passage of 50 words holds a chosen place, the same one in every
copy. Suffixes that start at places with a shared window are sorted by the words
that follow; neighbours in that order are compared, and the match is extended
left and right. Where a window starts more than two suffixes, two with a long match
need not be neighbours: there, all passages of 50 words around the window are
hashed too, and each is looked up among those of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.words import mix, split_words, text_chunks, window_hashes
from lendwise.session import materialize, shuffles_freed_early

PASSAGE_WORDS = 50
WINDOW_WORDS = 10
_REACH = PASSAGE_WORDS - WINDOW_WORDS + 1

_SUFFIX = "anchor long, doc_id long, place long, before binary, after binary"
_CROWDED_SUFFIX = f"{_SUFFIX}, crowded boolean"
_MATCH = "doc_id long, first_word long, last_word long, twin_id long, edge boolean"
_ORDER = ("anchor", "after", "doc_id", "place")


def find_repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that other documents hold too.

    Returns doc_id, first_word and last_word (places of blank-parted words, from
    0), n_words and twin_id (another document with some of it: the smallest doc_id,
    if that is below the row's own), one row per place; matches that overlap are one passage. A-Z are lower-cased. Texts that
    are null or shorter have none, and neither do rows without an id. Rows that
    repeat a ``doc_id`` are one document, so they are no copies of each other.
    """
    matches = _all_matches(spark, documents)
    return _merge_overlaps(matches).withColumn("n_words", F.col("last_word") - F.col("first_word") + 1).select(
        "doc_id", "first_word", "last_word", "n_words", "twin_id")


def cut_repeated_passages(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Cut repeated passages from all documents but the one with the smallest id that holds them.

    All rows and columns come back, with a shorter ``text`` where it was cut.
    """
    matches = _all_matches(spark, documents).where("twin_id < doc_id")
    cuts = _merge_overlaps(matches).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "last_word"))).alias("_cuts"))
    with shuffles_freed_early(spark):
        cuts = materialize(spark, cuts, "passage-cuts")
    marked = documents.join(cuts, "doc_id", "left").select(*documents.columns, "_cuts")
    return marked.mapInArrow(_cut_words, documents.schema)


def chosen_places(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of windows with the smallest hash of any run of ``_REACH``; ``bounds`` part the texts' words."""
    windows = window_hashes(hashes, WINDOW_WORDS) | np.uint64(1)
    n = len(windows) - _REACH + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least = _sliding(np.minimum, windows, _REACH)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    least[text[:n] != text[PASSAGE_WORDS - 1:]] = 0  # runs that leave their text
    padded = np.concatenate([np.zeros(_REACH - 1, np.uint64), least, np.zeros(_REACH - 1, np.uint64)])
    return np.flatnonzero(_sliding(np.maximum, padded, _REACH) == windows)


def _sliding(function: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """Minimum or maximum of every run of ``size`` values, by doubling the length."""
    out, length = values, 1
    while length < size:
        step = min(length, size - length)
        out = function(out[:-step], out[step:])
        length += step
    return out


def _suffixes(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Suffixes at chosen places whose window other documents have too, with the words around each place."""
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    anchors = materialize(spark, texts.mapInArrow(_anchors, "anchor long, doc_id long, place int"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                           (F.count("*") > 2).alias("crowded"))
    wanted = anchors.join(shared.where("low != high").select("anchor", "crowded"), "anchor")
    wanted = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("place", "crowded")).alias("places"))
    # Documents without a shared window drop out here, before their texts are read again.
    found = texts.join(materialize(spark, wanted, "shared-places"), "doc_id").mapInArrow(_contexts, _CROWDED_SUFFIX)
    return materialize(spark, found, "suffixes")


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for chunk in text_chunks(batch.column("text")):
            words = split_words(chunk)
            at = chosen_places(words.hashes, words.bounds)
            text = np.searchsorted(words.bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(words.hashes, WINDOW_WORDS)[at].view(np.int64)),
                 pa.array(ids[chunk.first_row + text]), pa.array((at - words.bounds[text]).astype(np.int32))],
                ["anchor", "doc_id", "place"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before a place, nearest first, and from it on; 0 where the text ends."""
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            words = split_words(chunk)
            places = batch.column("places").slice(chunk.first_row, len(chunk))
            text = np.repeat(np.arange(len(chunk)), places.value_lengths().to_numpy())
            places = places.flatten()
            place = places.field("place").to_numpy().astype(np.int64)
            ids = batch.column("doc_id").to_numpy()[chunk.first_row + text]
            low, high = words.bounds[text][:, None], words.bounds[text + 1][:, None]
            short = np.append((words.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
            at = words.bounds[text][:, None] + place[:, None]
            before, after = at - np.arange(1, _REACH), at + np.arange(PASSAGE_WORDS)
            before, after = short[np.where(before >= low, before, -1)], short[np.where(after < high, after, -1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(window_hashes(words.hashes, WINDOW_WORDS)[at[:, 0]].view(np.int64) if len(at) else [], pa.int64()),
                 pa.array(ids, pa.int64()), pa.array(place),
                 pa.array([r.tobytes() for r in before], pa.binary()), pa.array([r.tobytes() for r in after], pa.binary()),
                 places.field("crowded")],
                ["anchor", "doc_id", "place", "before", "after", "crowded"])


def _all_matches(spark: SparkSession, documents: DataFrame) -> DataFrame:
    with shuffles_freed_early(spark):
        suffixes = _suffixes(spark, documents)
        return _matches(spark, suffixes).union(_held_passages(suffixes))


def _held_passages(suffixes: DataFrame) -> DataFrame:
    """Every 50 words around a crowded window that another document has too, whatever their place in the order.

    The twin is the smallest doc_id that has them; that document itself names the largest.
    """
    passages = suffixes.where("crowded").select("doc_id", "place", "before", "after").mapInArrow(
        _passages, "passage long, doc_id long, first_word long")
    holders = passages.groupBy("passage").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    return passages.join(holders.where("low != high"), "passage").select(
        "doc_id", "first_word", (F.col("first_word") + PASSAGE_WORDS - 1).alias("last_word"),
        F.when(F.col("low") < F.col("doc_id"), F.col("low")).otherwise(F.col("high")).alias("twin_id"))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all passages of 50 words that contain the window at a place, each once per batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        words = np.concatenate([_matrix(batch.column("before"))[:, ::-1], _matrix(batch.column("after"))], axis=1)
        width = words.shape[1]
        starts = np.arange(len(words))[:, None] * width + np.arange(_REACH)
        hashes = window_hashes(mix(words.ravel().astype(np.uint64)), PASSAGE_WORDS)[starts]
        missing = np.concatenate([[0], np.cumsum(words.ravel() == 0)])
        row, start = np.nonzero(missing[starts + PASSAGE_WORDS] == missing[starts])
        first = batch.column("place").to_numpy()[row] - (_REACH - 1) + start
        table = pa.table({"passage": hashes[row, start].view(np.int64), "doc_id": batch.column("doc_id").to_numpy()[row],
                          "first_word": first})
        yield from table.group_by(table.column_names).aggregate([]).to_batches()


def _matches(spark: SparkSession, suffixes: DataFrame) -> DataFrame:
    """Compare each suffix with its neighbours from other documents in sorted order.

    Ranges of the order go to partitions, so a window that very many documents
    share is split. The first and last suffix of each partition meet in a second, short pass.
    """
    ordered = suffixes.drop("crowded").repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    found = materialize(spark, ordered.mapInArrow(_compare_neighbours, f"{_MATCH}, {_SUFFIX.replace('doc_id long, ', '')}"),
                        "passage-matches")
    edges = found.where("edge").select(*(c.split()[0] for c in _SUFFIX.split(", ")))
    edges = edges.repartition(1).sortWithinPartitions(*_ORDER)  # two rows per partition
    edges = edges.mapInArrow(_compare_neighbours, f"{_MATCH}, {_SUFFIX.replace('doc_id long, ', '')}")
    columns = ["doc_id", "first_word", "last_word", "twin_id"]
    return found.where("not edge").select(columns).union(edges.where("not edge").select(columns))


def _words_in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of a and b."""
    differ = np.concatenate([(a != b) | (a == 0), np.ones((len(a), 1), bool)], axis=1)
    return differ.argmax(axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def _spans(ids, places, twins, left, right) -> list[np.ndarray]:
    long = left + right >= PASSAGE_WORDS
    return [x[long] for x in (ids, places - left, places + right - 1, twins)]


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted suffixes with the nearest ones of other documents, and pass on the partition's first and last."""
    rest, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield _edge(batch.slice(0, 1))
        last = batch.slice(batch.num_rows - 1)
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        ids, anchors = table.column("doc_id").to_numpy(), table.column("anchor").to_numpy()
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (anchors[1:] != anchors[:-1])
        runs = np.flatnonzero(new)
        yield from _compare_runs(table, ids, anchors, runs)
        # The last run meets its next neighbour in the coming batch.
        rest = table.slice(runs[-1]).combine_chunks()
    if last is not None:
        yield _edge(last)


def _compare_runs(table: pa.Table, ids: np.ndarray, anchors: np.ndarray, runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Match the rows on both sides of every change of document within an anchor."""
    places = table.column("place").to_numpy()
    before, after = _matrix(table.column("before")), _matrix(table.column("after"))
    run = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(ids))))
    rows = np.arange(len(ids))
    found = []
    for step in (-1, 1):
        beside = runs[run] - 1 if step < 0 else np.append(runs, len(ids))[run + 1]
        ok = (beside >= 0) & (beside < len(ids))
        ok[ok] = anchors[beside[ok]] == anchors[rows[ok]]
        a, b = rows[ok], beside[ok]
        found.append(_spans(ids[a], places[a], ids[b], _words_in_common(before[a], before[b]), _words_in_common(after[a], after[b])))
    columns = [pa.array(np.concatenate(parts)) for parts in zip(*found)]
    n = len(columns[0])
    yield pa.RecordBatch.from_arrays(
        [*columns, pa.array(np.zeros(n, bool)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
         pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())],
        ["doc_id", "first_word", "last_word", "twin_id", "edge", "anchor", "place", "before", "after"])


def _edge(row: pa.RecordBatch) -> pa.RecordBatch:
    none = pa.nulls(1, pa.int64())
    return pa.RecordBatch.from_arrays(
        [row.column("doc_id"), none, none, none, pa.array([True]), *(row.column(c) for c in ("anchor", "place", "before", "after"))],
        ["doc_id", "first_word", "last_word", "twin_id", "edge", "anchor", "place", "before", "after"])


def _merge_overlaps(matches: DataFrame) -> DataFrame:
    """One row per stretch of overlapping matches of a document."""
    matches = matches.groupBy("doc_id", "first_word", "last_word").agg(F.min("twin_id").alias("twin_id"))
    own = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(own.rowsBetween(Window.unboundedPreceding, -1))
    matches = matches.withColumn("new", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
    matches = matches.withColumn("passage", F.sum("new").over(own))
    return matches.groupBy("doc_id", "passage").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.min("twin_id").alias("twin_id"))


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of ``_cuts`` out of each text, up to where the next word begins."""
    for batch in batches:
        cuts, texts = batch.column("_cuts"), batch.column("text").to_pylist()
        cut = np.flatnonzero(cuts.is_valid().to_numpy(zero_copy_only=False))
        for i in cut:
            text = pa.array([texts[i]])
            for chunk in text_chunks(text):
                words, data, kept, at = split_words(chunk), chunk.data.tobytes(), [], 0
                starts = np.append(words.start, len(data))
                for span in cuts[i].as_py():
                    kept.append(data[at:starts[min(span["first_word"], len(words.start))]])
                    at = starts[min(span["last_word"] + 1, len(words.start))]
                texts[i] = b"".join([*kept, data[at:]]).decode()
        names = [n for n in batch.schema.names if n != "_cuts"]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)
