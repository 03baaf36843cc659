"""Early warning of loans about to fall seriously behind.

A loan is looked at as it stood at the end of a month: its payment record up to then,
and what was known when it was granted. The model learns from months that lie far enough
back for their outcome to be known at the time of scoring.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.plans.default_model import CATEGORICAL_FEATURES, NUMERIC_FEATURES, default_pipeline, fit_in_parts, origination_features
from lendwise.plans.loan_history import monthly_states
from lendwise.session import materialize
from lendwise.sources.tables import SourceTables

RUNNING = ("Current", "In Grace Period", "Late (16-30 days)")
SERIOUS = ("Late (31-120 days)", "Default", "Charged Off")
HORIZON_MONTHS = 3
# The model learns from this many earlier months, a horizon apart.
TRAINING_MONTHS = 8

RECORD_FEATURES = ["days_past_due", "late_months_3", "late_months_12", "worst_days_12", "serious_months", "months_on_book",
                   "months_since_late"]


def payment_records(states: DataFrame) -> DataFrame:
    """Each running loan at the end of each month: its record so far, and whether it falls seriously behind soon after.

    ``states`` has a row per loan and month: ``(loan_id, month, status, days_past_due)``.
    """
    along = Window.partitionBy("loan_id").orderBy("month")
    last = lambda months: along.rangeBetween(1 - months, 0)
    so_far = along.rangeBetween(Window.unboundedPreceding, 0)
    late = (~F.col("status").isin("Current", "Fully Paid", "Unspecified")).cast("double")
    serious = F.col("status").isin(*SERIOUS)
    days = F.coalesce(F.col("days_past_due"), F.lit(0)).cast("double")
    ahead = F.max(serious.cast("int")).over(along.rangeBetween(1, HORIZON_MONTHS))
    return states.select(
        "loan_id", "month", "status", F.coalesce(ahead, F.lit(0)).alias("label"), days.alias("days_past_due"),
        F.sum(late).over(last(3)).alias("late_months_3"), F.sum(late).over(last(12)).alias("late_months_12"),
        F.max(days).over(last(12)).alias("worst_days_12"), F.sum(serious.cast("double")).over(so_far).alias("serious_months"),
        (F.col("month") - F.min("month").over(so_far)).cast("double").alias("months_on_book"),
        F.coalesce(F.col("month") - F.max(F.when(late > 0, F.col("month"))).over(so_far), F.lit(60)).cast("double").alias("months_since_late"),
    ).where(F.col("status").isin(*RUNNING))


def warn_early(spark: SparkSession, t: SourceTables, year: int, month: int) -> DataFrame:
    """Score the loans that run in a month: ``(loan_id, label, probability)``.

    No later payment history reaches the model; it only gives the labels that are
    reported. Without any earlier month to learn from every probability is 0.
    """
    now = year * 12 + month - 1
    wanted = [now - HORIZON_MONTHS * i for i in range(TRAINING_MONTHS + 1)]
    # The status that a loan ended with is left out: it isn't known yet.
    granted = origination_features(t).drop("label")
    records = payment_records(monthly_states(t)).where(F.col("month").isin(wanted))
    rows = materialize(spark, records.join(granted, "loan_id", "left").fillna("missing", CATEGORICAL_FEATURES), "payment-records")
    train, score = rows.where(F.col("month") < now), rows.where(F.col("month") == now)
    if train.isEmpty():
        return score.select("loan_id", "label", F.lit(0.0).alias("probability"))
    # A column without any value in the training months can't be imputed.
    filled = train.agg(*(F.count(c).alias(c) for c in NUMERIC_FEATURES)).first().asDict()
    model = fit_in_parts(default_pipeline([*(c for c in NUMERIC_FEATURES if filled[c]), *RECORD_FEATURES],
                                          [*CATEGORICAL_FEATURES, "status"]), train)
    return model.transform(score).select("loan_id", "label", vector_to_array("probability")[1].alias("probability"))


def delinquency_early_warning(spark: SparkSession, folder: str, year: int = 2020, month: int = 6) -> DataFrame:
    """Chance of each running loan to be over 30 days late, or worse, within three months."""
    return warn_early(spark, SourceTables(spark, folder), year, month)


# The scored loans and their labels.
WARNED_LOANS_SQL = """
WITH h AS (SELECT loan_id, year(snapshot_date) * 12 + month(snapshot_date) - 12 * 2020 AS m, max(snapshot_date) AS d
           FROM payment_history WHERE snapshot_date > DATE '0001-01-01' GROUP BY 1, 2),
s AS (SELECT DISTINCT h.loan_id, h.m, coalesce(c.code, 'Unspecified') AS status FROM h
      JOIN payment_history p ON p.loan_id = h.loan_id AND p.snapshot_date = h.d
      LEFT JOIN code_catalog c ON c.catalog = 'loan_status' AND c.code_id = p.loan_status_id)
SELECT loan_id, (loan_id IN (SELECT loan_id FROM s WHERE m BETWEEN 7 AND 9
                             AND status IN ('Late (31-120 days)', 'Default', 'Charged Off')))::INTEGER AS label
FROM s WHERE m = 6 AND status IN ('Current', 'In Grace Period', 'Late (16-30 days)')
"""
