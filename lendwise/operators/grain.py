"""Collapse a table to one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_row_per_key(frame: DataFrame, keys: list[str] | str) -> DataFrame:
    """Keep one row per key value.

    Used where rows sharing a key are exact copies (overlapping export pages),
    so any surviving row is the row. The deduplication is a hash aggregate on
    the key: copies are dropped map-side before the shuffle, and the output
    stays hash-partitioned on the key, so a following join on the same key
    needs no second exchange.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return frame.dropDuplicates(keys)
