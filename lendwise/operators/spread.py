"""Deal rows over as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def spread(frame: DataFrame, rows: int, *keys: str, rows_per_task: int | None = None) -> DataFrame:
    """Deal a frame of about ``rows`` rows by ``keys``, or evenly without any.

    Ids pack so well in a shuffle that its size says little about the memory its rows take.
    Adaptive execution, which goes by that size, leaves this number of partitions alone.
    """
    return frame.repartition(max(1, -(-rows // (rows_per_task or ROWS_PER_TASK))), *keys)
