"""Share a lending budget across segments within a default ceiling, state quotas and segment limits.

The plan maximises the expected margin of all amounts. Without the ceiling,
greedy filling is optimal: the best segments first, each up to its own limit,
its state's and the budget. The ceiling ties all segments together, so it gets a
price: a segment counts for its margin less that price times how far its default
share lies over the ceiling. At a low price the greedy plan is too risky, at a
high one it is safe; the best plan mixes the two at the price between.

The price is searched for in a few Spark jobs, each trying many prices at once.
The segments are combinations of three codes, so their number doesn't grow with
the loans.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.plans.portfolio import ALLOCATION_COLUMNS, build_allocation_inputs
from lendwise.plans.wide_frame import build_wide_frame
from lendwise.session import materialize
from lendwise.sources.tables import SourceTables

log = logging.getLogger(__name__)

SEGMENT = ("grade_code", "purpose", "state_code")
# Prices tried at once, and how often the gap between two of them is searched again.
PRICES, SEARCHES = 32, 6


@dataclass(frozen=True)
class Limits:
    """Growth over past volume that a state and a segment may have, and the highest mean default share."""

    state_growth: float = 1.2
    segment_growth: float = 2.0
    default_ceiling: float = 0.06


def _fill(segments: DataFrame, prices: list[float], limits: Limits) -> DataFrame:
    """The greedy plan at each price: ``price`` and ``amount`` for every segment.

    A price runs from 0, where only margin counts, to 1, where only risk does.
    """
    over = F.col("default_share") - limits.default_ceiling
    tried = segments.withColumn("price", F.explode(F.array(*map(F.lit, prices))))
    tried = tried.withColumn("worth", (1 - F.col("price")) * F.col("margin") - F.col("price") * over)
    tried = tried.withColumn("room", F.when(F.col("worth") > 0, limits.segment_growth * F.col("size")).otherwise(0.0))

    def within(limit: Column, room: str, *group: str) -> Column:
        best_first = Window.partitionBy("price", *group).orderBy(F.desc("worth"), *SEGMENT)
        before = F.coalesce(F.sum(room).over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        return F.greatest(F.lit(0.0), F.least(F.col(room), limit - before))

    tried = tried.withColumn("in_state", within(limits.state_growth * F.col("state_size"), "room", "state_code"))
    return tried.withColumn("amount", within(F.col("budget"), "in_state"))


def allocate_within_limits(spark: SparkSession, inputs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Amount per segment of ``inputs`` (rows of ``build_allocation_inputs``) for the highest expected margin.

    The budget is the past volume of all segments. A segment without a margin gets nothing, and a negative
    volume counts as none. Capital stays unused where no segment earns more than it costs.
    """
    size = F.greatest(F.coalesce(F.col("funded_total"), F.lit(0)), F.lit(0)).cast("double")
    segments = inputs.select(*SEGMENT, "funded_total", "margin", "default_share", size.alias("size"))
    segments = segments.withColumn("state_size", F.sum("size").over(Window.partitionBy("state_code")))
    segments = materialize(spark, segments.withColumn("budget", F.sum("size").over(Window.partitionBy())), "limited-allocation")

    excess = F.sum(F.col("amount") * (F.col("default_share") - limits.default_ceiling))
    totals = [F.coalesce(total, F.lit(0.0)) for total in (
        excess, F.sum(F.col("amount") * F.col("margin")), F.sum("amount"), F.sum(F.col("amount") * F.col("default_share")))]
    low, high = 0.0, 1.0
    for _ in range(SEARCHES):
        prices = [low + (high - low) * i / (PRICES - 1) for i in range(PRICES)]
        rows = _fill(segments, prices, limits).groupBy("price").agg(
            *[total.alias(name) for total, name in zip(totals, ("excess", "margin", "amount", "defaults"))]).orderBy("price").collect()
        safe = next((i for i, row in enumerate(rows) if row.excess <= 0), None)
        if not safe:  # no segments, or the ceiling doesn't bind
            risky_plan = safe_plan = rows[0] if rows else None
            break
        risky_plan, safe_plan = rows[safe - 1], rows[safe]
        low, high = risky_plan.price, safe_plan.price
    if safe_plan is None:
        return segments.select(*SEGMENT, "funded_total", "margin", F.lit(0.0).alias("amount"))

    # The share of the risky plan at which the mix just meets the ceiling.
    gap = risky_plan.excess - safe_plan.excess
    share = -safe_plan.excess / gap if gap > 0 else 0.0
    mixed = lambda name: share * risky_plan[name] + (1 - share) * safe_plan[name]
    log.info("expected margin %.2f on %.2f lent, projected default share %.4f",
             mixed("margin"), mixed("amount"), mixed("defaults") / mixed("amount") if mixed("amount") else 0.0)
    weight = F.when(F.col("price") == safe_plan.price, 1 - share).otherwise(share) if gap > 0 else F.lit(1.0)
    plans = _fill(segments, sorted({risky_plan.price, safe_plan.price}), limits)
    return plans.groupBy(*SEGMENT).agg(F.first("funded_total").alias("funded_total"), F.first("margin").alias("margin"),
                                       F.sum(F.col("amount") * weight).alias("amount"))


def risk_limited_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """The best plan for the book's own past volume, and its expected margin and default share in the log."""
    inputs = build_allocation_inputs(build_wide_frame(SourceTables(spark, folder), *ALLOCATION_COLUMNS))
    return allocate_within_limits(spark, inputs)
