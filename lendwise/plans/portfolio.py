"""Portfolio summaries over the wide loan frame.

Every summary is a grouped aggregate with map-side partial aggregation, so a
hot group (such as the purpose holding most loans) is pre-reduced in each task
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions import labels as L
from lendwise.functions.numbers import mean, safe_ratio, share
from lendwise.plans.sqltext import in_list
from lendwise.plans.wide_frame import WIDE_FRAME_SQL, build_wide_frame, wide_loan_frame as published_wide
from lendwise.sources.tables import SourceTables


ALLOCATION_COLUMNS = ("grade_code", "purpose", "state_code", "funded_amount", "int_rate", "loan_status",
                      "recoveries", "total_rec_prncp")


def _risky() -> F.Column:
    return L.in_class(F.col("loan_status"), L.RISKY_STATUSES)


def _default() -> F.Column:
    return L.in_class(F.col("loan_status"), L.DEFAULT_STATUSES)


def _wide(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return build_wide_frame(SourceTables(spark, folder), *columns)


def wide_loan_frame(spark: SparkSession, folder: str) -> DataFrame:
    """One wide analytic row per loan: decoded labels, income bracket and payment ratios."""
    return published_wide(SourceTables(spark, folder))


def income_bracket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, mean funded amount, risky share and mean payment index per income bracket."""
    wide = _wide(spark, folder, "income_bracket", "funded_amount", "loan_status", "performance_score")
    return wide.groupBy("income_bracket").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("funded_amount").alias("avg_funded"),
        share(_risky()).alias("risky_share"),
        F.avg("performance_score").alias("avg_performance"),
    )


def risk_by_employment_length(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, mean funded amount and risky share by employment length."""
    wide = _wide(spark, folder, "emp_length", "funded_amount", "loan_status")
    return wide.filter(F.col("emp_length").isNotNull()).groupBy("emp_length").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("funded_amount").alias("avg_funded"),
        share(_risky()).alias("risky_share"),
    )


def risk_by_home_ownership(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, mean funded amount, mean income and risky share by home ownership."""
    wide = _wide(spark, folder, "home_ownership", "funded_amount", "annual_inc", "loan_status")
    return wide.filter(F.col("home_ownership").isNotNull()).groupBy("home_ownership").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("funded_amount").alias("avg_funded"),
        mean("annual_inc").alias("avg_income"),
        share(_risky()).alias("risky_share"),
    )


def status_mix_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per application year and status, with the status's share of the year."""
    wide = _wide(spark, folder, "year", "loan_status")
    counts = wide.filter(F.col("year").isNotNull()).groupBy("year", "loan_status").agg(
        F.count(F.lit(1)).alias("loans"))
    per_year = Window.partitionBy("year")
    return counts.select(
        F.col("year").cast("int").alias("year"), "loan_status", "loans",
        (F.col("loans") / F.sum("loans").over(per_year)).alias("share"),
    )


def vintage_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loans, mean rate, default share and risky share per application year and grade."""
    wide = _wide(spark, folder, "year", "grade_code", "int_rate", "loan_status")
    return wide.filter(F.col("year").isNotNull()).groupBy("year", "grade_code").agg(
        F.count(F.lit(1)).alias("loans"),
        mean("int_rate").alias("avg_rate"),
        share(_default()).alias("default_share"),
        share(_risky()).alias("risky_share"),
    ).withColumn("year", F.col("year").cast("int"))


def recovery_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Recoveries, principal received and recovery rate of charged-off loans per grade."""
    wide = _wide(spark, folder, "grade_code", "loan_status", "recoveries", "total_rec_prncp")
    agg = wide.filter(F.col("loan_status") == "Charged Off").groupBy("grade_code").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("recoveries"), F.lit(0)).alias("recoveries"),
        F.coalesce(F.sum("total_rec_prncp"), F.lit(0)).alias("principal_received"),
    )
    return agg.select(
        "grade_code", "loans",
        F.col("recoveries").cast("double").alias("recoveries"),
        F.col("principal_received").cast("double").alias("principal_received"),
        F.coalesce(safe_ratio(F.col("recoveries"), F.col("principal_received")), F.lit(0.0)).alias("recovery_rate"),
    )


def performance_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Loans and mean residual balance per loan status and payment-index band of 0.1."""
    wide = _wide(spark, folder, "loan_status", "performance_score", "residual_balance_ratio")
    rows = wide.filter(F.col("performance_score").isNotNull())
    band = (F.floor(F.col("performance_score") * 10) / 10).cast("double")
    return rows.groupBy("loan_status", band.alias("band_low")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("residual_balance_ratio").alias("avg_residual"),
    )


def build_allocation_inputs(wide: DataFrame) -> DataFrame:
    """Per (grade, purpose, state): volume, rate, default share, recovery rate and margin.

    margin = mean rate / 100 - default share * (1 - recovery rate): interest
    income per unit funded less the expected loss after recoveries.
    """
    agg = wide.filter(F.col("purpose").isNotNull() & F.col("state_code").isNotNull()).groupBy(
        "grade_code", "purpose", "state_code").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("funded_amount"), F.lit(0)).cast("long").alias("funded_total"),
        mean("int_rate").alias("avg_rate"),
        share(_default()).alias("default_share"),
        F.sum("recoveries").alias("__rec"),
        F.sum("total_rec_prncp").alias("__prn"),
    )
    recovery = F.coalesce(safe_ratio(F.col("__rec"), F.col("__prn")), F.lit(0.0))
    return agg.withColumn("recovery_rate", recovery).withColumn(
        "margin", F.col("avg_rate") / 100.0 - F.col("default_share") * (1.0 - F.col("recovery_rate"))
    ).drop("__rec", "__prn")


def allocation_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Inputs of a capital-allocation model per grade, purpose and state."""
    return build_allocation_inputs(_wide(spark, folder, *ALLOCATION_COLUMNS))


def approx_income_quantiles_by_grade(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of annual income per grade.

    ``percentile_approx`` keeps a bounded quantile sketch per group and task,
    so a big grade never needs its incomes in one place; rank error is about
    ``n / accuracy``.
    """
    rows = _wide(spark, folder, "grade_code", "annual_inc").filter(F.col("annual_inc").isNotNull())
    qs = F.percentile_approx(F.col("annual_inc").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("grade_code").agg(F.count(F.lit(1)).alias("loans"), qs.alias("q")).select(
        "grade_code", "loans", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


_RISKY_SQL = in_list(L.RISKY_STATUSES)
_DEFAULT_SQL = in_list(L.DEFAULT_STATUSES)
_RISKY_SHARE = f"avg(CASE WHEN loan_status IN {_RISKY_SQL} THEN 1.0 ELSE 0.0 END)"
_DEFAULT_SHARE = f"avg(CASE WHEN loan_status IN {_DEFAULT_SQL} THEN 1.0 ELSE 0.0 END)"

INCOME_BRACKET_SUMMARY_SQL = WIDE_FRAME_SQL + f"""
SELECT income_bracket, count(*) AS loans, avg(funded_amount) AS avg_funded,
       {_RISKY_SHARE} AS risky_share, avg(performance_score) AS avg_performance
FROM wide GROUP BY income_bracket
"""

RISK_BY_EMPLOYMENT_LENGTH_SQL = WIDE_FRAME_SQL + f"""
SELECT emp_length, count(*) AS loans, avg(funded_amount) AS avg_funded, {_RISKY_SHARE} AS risky_share
FROM wide WHERE emp_length IS NOT NULL GROUP BY emp_length
"""

RISK_BY_HOME_OWNERSHIP_SQL = WIDE_FRAME_SQL + f"""
SELECT home_ownership, count(*) AS loans, avg(funded_amount) AS avg_funded,
       avg(annual_inc)::DOUBLE AS avg_income, {_RISKY_SHARE} AS risky_share
FROM wide WHERE home_ownership IS NOT NULL GROUP BY home_ownership
"""

STATUS_MIX_BY_VINTAGE_SQL = WIDE_FRAME_SQL + """
, c AS (SELECT year, loan_status, count(*) AS loans FROM wide WHERE year IS NOT NULL GROUP BY ALL)
SELECT year::INTEGER AS year, loan_status, loans, loans / sum(loans) OVER (PARTITION BY year) AS share FROM c
"""

VINTAGE_GRADE_SUMMARY_SQL = WIDE_FRAME_SQL + f"""
SELECT year::INTEGER AS year, grade_code, count(*) AS loans, avg(int_rate)::DOUBLE AS avg_rate,
       {_DEFAULT_SHARE} AS default_share, {_RISKY_SHARE} AS risky_share
FROM wide WHERE year IS NOT NULL GROUP BY ALL
"""

RECOVERY_BY_GRADE_SQL = WIDE_FRAME_SQL + """
SELECT grade_code, count(*) AS loans, COALESCE(sum(recoveries), 0)::DOUBLE AS recoveries,
       COALESCE(sum(total_rec_prncp), 0)::DOUBLE AS principal_received,
       COALESCE(CASE WHEN COALESCE(sum(total_rec_prncp), 0) <> 0
                     THEN sum(recoveries)::DOUBLE / sum(total_rec_prncp)::DOUBLE END, 0.0) AS recovery_rate
FROM wide WHERE loan_status = 'Charged Off' GROUP BY grade_code
"""

PERFORMANCE_SCORE_DISTRIBUTION_SQL = WIDE_FRAME_SQL + """
SELECT loan_status, floor(performance_score * 10) / 10 AS band_low, count(*) AS loans,
       avg(residual_balance_ratio) AS avg_residual
FROM wide WHERE performance_score IS NOT NULL GROUP BY ALL
"""

ALLOCATION_SEGMENTS_CTE = WIDE_FRAME_SQL + f"""
, g AS (
  SELECT grade_code, purpose, state_code, count(*) AS loans,
         COALESCE(sum(funded_amount), 0)::BIGINT AS funded_total, avg(int_rate)::DOUBLE AS avg_rate,
         {_DEFAULT_SHARE} AS default_share,
         COALESCE(CASE WHEN sum(total_rec_prncp) <> 0
                       THEN sum(recoveries)::DOUBLE / sum(total_rec_prncp)::DOUBLE END, 0.0) AS recovery_rate
  FROM wide WHERE purpose IS NOT NULL AND state_code IS NOT NULL GROUP BY ALL
)
"""

ALLOCATION_INPUTS_SQL = ALLOCATION_SEGMENTS_CTE + """
SELECT *, avg_rate / 100.0 - default_share * (1.0 - recovery_rate) AS margin FROM g
"""
