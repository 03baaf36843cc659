"""Broadcast only what has a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for an explicit broadcast. Code lists hold about a
# thousand rows and derived dimensions at most their product; anything larger
# takes the shuffle join that AQE may still turn into a broadcast at run time.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``frame`` has at most ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on a big input.
    """
    return frame.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when the size check passes; otherwise leave the join to the planner."""
    return F.broadcast(frame) if fits_broadcast(frame, max_rows) else frame
