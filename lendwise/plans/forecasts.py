"""What the running loans will pay by contract, and what share of them is likely to be lost."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.decode import decode
from lendwise.operators.grain import one_row_per_key
from lendwise.plans.loan_history import monthly_states
from lendwise.sources.tables import SourceTables

# The first month after the extract, and the longest term of a loan.
FIRST_MONTH, MONTHS = date(2021, 1, 1), 60
CHARGED_OFF, FINAL = "Charged Off", ("Charged Off", "Fully Paid")


def repayment_forecast(spark: SparkSession, folder: str, first_month: date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Principal and interest due in each coming month, and the balance left after it.

    A loan's balance after k months follows from the annuity formula, so each
    month is worked out by itself. An installment that doesn't cover the
    interest leaves the balance as it is.
    """
    t = SourceTables(spark, folder)
    status = one_row_per_key(t.payment_status.filter("out_prncp > 0").select("loan_id", "out_prncp"), "loan_id")
    terms = one_row_per_key(t.loan_terms.filter("installment > 0 and int_rate >= 0").select("loan_id", "installment", "int_rate"), "loan_id")
    loans = t.loan.select("loan_id").distinct().join(status, "loan_id").join(terms, "loan_id").select(
        F.col("out_prncp").cast("double").alias("owed"), F.col("installment").cast("double").alias("installment"),
        (F.col("int_rate").cast("double") / 1200).alias("rate"))

    def balance_after(k: F.Column) -> F.Column:
        growth = F.pow(1 + F.col("rate"), k)
        paid = F.when(F.col("rate") == 0, k).otherwise((growth - 1) / F.col("rate")) * F.col("installment")
        return F.greatest(F.lit(0.0), F.least(F.col("owed"), F.col("owed") * growth - paid))

    nth = F.col("nth")
    due = loans.withColumn("nth", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).select(
        "nth", "installment", "rate", balance_after(nth).alias("before"), balance_after(nth + 1).alias("after"))
    sums = due.groupBy("nth").agg(
        F.count_if(F.col("before") >= 0.01).alias("loans"), F.sum(F.col("before") - F.col("after")).alias("principal"),
        F.sum(F.least(F.col("before") * F.col("rate"), F.col("installment"))).alias("interest"), F.sum("after").alias("balance"))
    calendar = spark.range(months).select(F.col("id").cast("int").alias("nth"),
                                          F.add_months(F.lit(first_month), F.col("id").cast("int")).alias("month"))
    rounded = [F.round(F.coalesce(c, F.lit(0.0)), 2).alias(c) for c in ("principal", "interest", "balance")]
    return calendar.join(sums, "nth", "left").select("month", F.coalesce("loans", F.lit(0)).alias("loans"), *rounded)


def _expected_losses(start_year: int):
    """Pass one grade's amounts on from status to status for twelve months."""

    def forecast(moves: pd.DataFrame) -> pd.DataFrame:
        # A grade has one row per pair of statuses at most.
        statuses = sorted({*moves["status"], *moves["next_status"].dropna(), CHARGED_OFF})
        place = {status: i for i, status in enumerate(statuses)}
        rates, amounts = np.zeros((len(statuses), len(statuses))), np.zeros(len(statuses))
        for row in moves.itertuples():
            if row.next_status is None or pd.isna(row.next_status):
                amounts[place[row.status]] += row.amount
            elif row.status not in FINAL:
                rates[place[row.status], place[row.next_status]] += row.moves
        still = rates.sum(axis=1) == 0
        rates[still, still] = 1
        rates /= rates.sum(axis=1, keepdims=True)
        start, losses = amounts.sum(), []
        for _ in range(12 if start > 0 else 0):
            amounts = amounts @ rates
            losses.append(amounts[place[CHARGED_OFF]])
        return pd.DataFrame({
            "grade": moves["grade"].iloc[0], "month": [date(start_year, m + 1, 1) for m in range(len(losses))],
            "start_amount": start, "expected_loss": losses, "loss_share": [loss / start for loss in losses]})

    return forecast


def portfolio_loss_forecast(spark: SparkSession, folder: str, year: int = FIRST_MONTH.year) -> DataFrame:
    """Per grade: how much of the principal outstanding at the start of ``year`` will be charged off by each month's end.

    Each month the amounts move between statuses at the rates of the year before.
    """
    t = SourceTables(spark, folder)
    grades = decode(one_row_per_key(t.loan.select("loan_id", "grade_id"), "loan_id"), t, "grade", "grade_id", "grade", keep_id=False)
    owed = one_row_per_key(t.payment_status.select("loan_id", "out_prncp"), "loan_id")
    last = year * 12 - 1
    states = monthly_states(t).filter(F.col("month").between(last - 11, last))
    states = states.join(grades, "loan_id", "left").join(owed, "loan_id", "left")
    starts = (F.col("month") == last) & ~F.col("status").isin(*FINAL) & (F.col("out_prncp") > 0)
    counted = states.select(
        F.coalesce("grade", F.lit("NA")).alias("grade"), "status",
        F.when(F.col("month") < last, F.col("next_status")).alias("next_status"),
        F.when(starts, F.col("out_prncp")).alias("amount"))
    counted = counted.filter("next_status is not null or amount is not null").groupBy("grade", "status", "next_status").agg(
        F.count(F.lit(1)).alias("moves"), F.sum("amount").cast("double").alias("amount"))
    return counted.groupBy("grade").applyInPandas(
        _expected_losses(year), "grade string, month date, start_amount double, expected_loss double, loss_share double")


# -- DuckDB statements of the same reports -------------------------------------

REPAYMENT_FORECAST_SQL = """
WITH RECURSIVE l AS (
  SELECT DISTINCT loan.loan_id, out_prncp::DOUBLE AS owed, installment::DOUBLE AS due, int_rate::DOUBLE / 1200 AS rate
  FROM loan JOIN payment_status USING (loan_id) JOIN loan_terms USING (loan_id)
  WHERE out_prncp > 0 AND installment > 0 AND int_rate >= 0
),
p AS (
  SELECT loan_id, 0 AS n, due, rate, owed AS before, 0.0::DOUBLE AS interest, owed AS after FROM l
  UNION ALL
  SELECT loan_id, n + 1, due, rate, after, least(after * rate, due),
         after - greatest(0, least(due, after * (1 + rate)) - after * rate)
  FROM p WHERE n < 60
)
SELECT (DATE '2020-12-01' + to_months(n))::DATE AS month, count(*) FILTER (WHERE before >= 0.01) AS loans,
       round(sum(before - after), 2) AS principal, round(sum(interest), 2) AS interest, round(sum(after), 2) AS balance
FROM p WHERE n > 0 GROUP BY n
"""
