"""Share a lending budget across segments of grade, purpose and state.

The allocation is the linear program

    maximise  sum(margin_s * x_s)
    subject to sum(x_s) <= budget,  0 <= x_s <= cap_s

whose optimum is greedy: fill segments in order of expected margin per dollar
until the budget runs out. A segment's cap is its historical funded volume
grown by ``headroom`` and limited to ``max_share`` of the budget, so no single
segment takes the book. Every segment is listed; one without a positive margin
gets nothing. The segment table has at most one row per
(grade, purpose, state) code combination, so the running total is a small
ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.plans.portfolio import ALLOCATION_COLUMNS, ALLOCATION_SEGMENTS_CTE, build_allocation_inputs
from lendwise.plans.wide_frame import build_wide_frame
from lendwise.sources.tables import SourceTables


def allocate_budget(inputs: DataFrame, budget: F.Column | None = None, headroom: float = 0.5,
                    max_share: float = 0.05) -> DataFrame:
    """Greedy optimal allocation of ``budget`` (default: the historical funded total) over segments."""
    if budget is None:
        budget = inputs.agg(F.sum("funded_total").cast("double")).scalar()
    cap = F.least(F.col("funded_total") * (1.0 + headroom), budget * max_share).cast("double")
    capped = inputs.withColumn("cap", F.when((F.col("margin") > 0) & cap.isNotNull(), cap).otherwise(0.0))
    order = Window.orderBy(F.col("margin").desc_nulls_last(), "grade_code", "purpose", "state_code")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    allocated = capped.withColumn("allocation", F.greatest(F.lit(0.0), F.least(F.col("cap"), budget - before)))
    return allocated.select(
        "grade_code", "purpose", "state_code", "loans", "margin", "cap", "allocation",
        (F.col("allocation") * F.col("margin")).alias("expected_margin"),
        (F.col("allocation") / budget).alias("budget_share"),
    )


def capital_allocation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Budget shares per grade, purpose and state that maximise expected margin."""
    inputs = build_allocation_inputs(build_wide_frame(SourceTables(spark, folder), *ALLOCATION_COLUMNS))
    return allocate_budget(inputs)


# DuckDB statement of the plan with the default parameters.
CAPITAL_ALLOCATION_PLAN_SQL = ALLOCATION_SEGMENTS_CTE + """
, inputs AS (SELECT *, avg_rate / 100.0 - default_share * (1.0 - recovery_rate) AS margin FROM g),
budget AS (SELECT sum(funded_total)::DOUBLE AS b FROM inputs),
capped AS (
  SELECT i.*, CASE WHEN i.margin > 0 THEN coalesce(least(i.funded_total * 1.5, budget.b * 0.05)::DOUBLE, 0)
                   ELSE 0 END AS cap, budget.b
  FROM inputs i, budget
),
ordered AS (
  SELECT *, COALESCE(sum(cap) OVER (ORDER BY margin DESC NULLS LAST, grade_code, purpose, state_code
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS before
  FROM capped
)
SELECT grade_code, purpose, state_code, loans, margin, cap,
       greatest(0.0, least(cap, b - before)) AS allocation,
       greatest(0.0, least(cap, b - before)) * margin AS expected_margin,
       greatest(0.0, least(cap, b - before)) / b AS budget_share
FROM ordered
"""
