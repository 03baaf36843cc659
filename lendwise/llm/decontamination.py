"""Find and remove documents that contain passages of a benchmark.

The benchmark's word windows, a hash set of checked size, are broadcast. One
scan looks up every window of every document and compares the words of each hit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.word_windows import each_place, words_of
from lendwise.operators.broadcast import broadcast_if_small
from lendwise.session import materialize

WINDOW_WORDS = 10
# Windows broadcast at once; a larger benchmark is searched for in several scans.
BLOCK_WINDOWS = 1_000_000


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct ``(item_id, gram, length)``: every ten-word window, or all words of a shorter item."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    items = items.select("item_id", "words", length.alias("length"),
                         F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
    return items.select("item_id", F.concat_ws(" ", F.slice("words", F.col("start"), F.col("length"))).alias("gram"),
                        "length").distinct()


def _probes(length: int) -> list[int]:
    """Offsets of the words that stand for a window in the look-up; all its words are compared afterwards."""
    return sorted({0, length // 3, 2 * length // 3, length - 1})


def _hits(documents: DataFrame, grams: DataFrame, lengths: list[int]) -> DataFrame:
    """Places where windows occur, ``(doc_id, n_words, place, length, gram)``, and a row with nulls per document."""
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    offsets = sorted({i for n in lengths for i in _probes(n)})
    places = words.select("doc_id", "words", each_place(F.col("words"), *offsets))
    keys = [F.when(F.col(f"at.w{n - 1}").isNotNull(), F.xxhash64(F.lit(n), *(f"at.w{i}" for i in _probes(n))))
            for n in lengths]
    places = places.select("doc_id", "words", "place", keys[0].alias("key") if len(keys) == 1 else F.explode(
        F.array(*keys)).alias("key"))
    found = places.join(F.broadcast(grams), "key", "left")
    same = F.coalesce(F.concat_ws(" ", F.slice("words", F.col("place") + 1, F.col("length"))) == F.col("gram"), F.lit(False))
    found = found.where(same | F.coalesce(F.col("place") == 0, F.lit(True)))
    return found.select("doc_id", F.size("words").cast("long").alias("n_words"),
                        *(F.when(same, F.col(c)).alias(c) for c in ("place", "length", "gram")))


def find_contamination(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Report benchmark windows in every document, one row per ``doc_id``.

    Returns doc_id, n_words, n_hit (words inside any occurrence), n_items (items
    with a window that occurs), items (their ids as strings, sorted) and
    contaminated. A null text has no words. Rows that repeat a ``doc_id`` are
    taken as one document with the hits of all. Benchmark rows without an
    item_id mark words but name no item.
    """
    windows = materialize(spark, benchmark_windows(benchmark), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # ten at most
    key = F.lit(None).cast("long")
    for n in lengths:
        words = F.split("gram", " ")
        key = F.when(F.col("length") == n, F.xxhash64(F.lit(n), *(F.get(words, F.lit(i)) for i in _probes(n)))).otherwise(key)
    grams = windows.select("gram", "length").distinct().withColumn("key", key)
    blocks = -(-grams.count() // BLOCK_WINDOWS) or 1
    parts = [grams.where(F.pmod("key", F.lit(blocks)) == b) for b in range(blocks)] if blocks > 1 else [grams]
    hits = materialize(spark, reduce(DataFrame.union, (_hits(documents, g, lengths or [WINDOW_WORDS]) for g in parts)),
                       "benchmark-hits")

    spans = F.sort_array(F.collect_set(F.when(F.col("place").isNotNull(), F.struct(
        F.col("place").cast("long").alias("start"), (F.col("place") + F.col("length")).cast("long").alias("end")))))
    covered = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])
    documents = hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), covered.alias("n_hit"))
    items = (hits.where("gram is not null").select("doc_id", "gram").distinct()
             .join(broadcast_if_small(windows.select("gram", "item_id")), "gram")
             .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    items = documents.join(items.withColumnRenamed("doc_id", "hit_id"), F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    items = items.withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
    return items.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                        (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns; rows without an id stay."""
    found = find_contamination(spark, documents, benchmark).where("contaminated and doc_id is not null").select("doc_id")
    found = materialize(spark, found, "contaminated")
    return documents.join(broadcast_if_small(found), "doc_id", "left_anti").select(documents.columns)
