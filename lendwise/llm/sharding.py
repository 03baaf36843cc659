"""A reproducible shuffle of documents into shards of equal row counts.

A Feistel network permutes the row numbers. Any row's shard and slot follow
from its number, the number of rows and the seed alone, and so does the way back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.words import mix
from lendwise.operators.broadcast import broadcast_if_small
from lendwise.session import materialize

ROUNDS = 4
SEED = 20_240_607


def permute(numbers: np.ndarray, n_rows: int, seed: int = SEED, back: bool = False) -> np.ndarray:
    """Permute row numbers 0 to n_rows - 1, or undo it with ``back``.

    The network works on the next even number of bits; a result outside the
    range walks on along its cycle until it falls inside.
    """
    half = max(1, -(-max(n_rows - 1, 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS + 1))
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix(left + key) & mask), left
            else:
                left, right = right, left ^ (mix(right + key) & mask)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= n_rows]
    return out.astype(np.int64)


def number_rows(spark: SparkSession, rows: DataFrame, *order: str) -> DataFrame:
    """Add ``row_number``, gapless from 0 in the order of the given columns, without gathering the rows.

    Ranges of the order go to partitions, which are written once; each
    partition's first number is the count of the rows before it.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    placed = materialize(spark, placed, "numbered-rows")
    counts = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first")).toPandas().sort_values("part")
    counts["shift"] = counts["n"].cumsum() - counts["n"] - counts["first"]
    shifts = spark.createDataFrame([(int(p), int(s)) for p, s in zip(counts["part"], counts["shift"])], "part int, shift long")
    return (placed.join(broadcast_if_small(shifts), "part")
            .withColumn("row_number", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def assign_shards(spark: SparkSession, documents: DataFrame, shards: int = 8, seed: int = SEED) -> DataFrame:
    """Deal documents to shards whose row counts differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, shard
    and slot (gapless from 0 in each shard), one row per input row. Rows are
    numbered by doc_id, then by text checksum and size; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = number_rows(spark, rows, "doc_id", "text_crc32", "size")
    n_rows = rows.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n_rows, seed))

    rows = rows.withColumn("place", place("row_number"))
    return rows.select("doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
                       F.floor(F.col("place") / shards).cast("long").alias("slot"))
