"""Top-k selection and first-against-last comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(frame: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a take-ordered, no full sort)."""
    return frame.orderBy(*order).limit(k)


def rank_within(order: list[Column], partition_by: list[str] | None = None) -> Column:
    """Row number in ``order``; ``order`` must end in a unique key to be repeatable."""
    return F.row_number().over(Window.partitionBy(*(partition_by or [])).orderBy(*order))
