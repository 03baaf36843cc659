"""The five portfolio risk reports over the wide loan frame.

Each report is one partial-and-final aggregate followed by a small sort or
top-k on at most a few hundred grouped rows. Sums stay exact (integers and
decimals) until the final rounding, which is half away from zero on the exact
ratio; rankings use the unrounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions import labels as L
from lendwise.functions.numbers import round_half_away, round_ratio
from lendwise.operators.ranking import rank_within, top_k
from lendwise.plans.sqltext import exact_round, in_list
from lendwise.plans.wide_frame import WIDE_FRAME_SQL, build_wide_frame
from lendwise.sources.tables import SourceTables

# Report parameters: year window of the trend, minimum group sizes and cut-offs.
TREND_YEARS = (2010, 2020)
TREND_COLUMNS = ("year", "funded_amount", "int_rate", "grade_code")
GOOD_SCORE = 0.85
SEGMENT_MIN_LOANS = 15
SEGMENT_TOP = 8
PURPOSE_MIN_LOANS = 30
PURPOSE_TOP = 10
STATE_MIN_LOANS = 30
STATE_TOP_VOLUME = 10
STATE_TOP_RISK = 5


def _is(col: str, members) -> F.Column:
    return L.in_class(F.col(col), members)


def yearly_trend(wide: DataFrame) -> DataFrame:
    """Mean funded amount, mean rate and high-risk share per application year."""
    lo, hi = TREND_YEARS
    rows = wide.filter(
        F.col("year").isNotNull() & F.col("funded_amount").isNotNull() & F.col("int_rate").isNotNull()
        & F.col("year").between(lo, hi))
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("funded_amount").alias("funded"),
        F.sum("int_rate").alias("rate"),
        F.count_if(_is("grade_code", L.HIGH_RISK_GRADES)).alias("high_risk"),
    )
    return agg.select(
        F.col("year").cast("int").alias("year"),
        round_ratio(F.col("funded"), F.col("n"), 2).alias("avg_funded"),
        round_ratio(F.col("rate"), F.col("n"), 2, scale=2).alias("avg_rate"),
        round_ratio(F.col("high_risk"), F.col("n"), 4).alias("high_risk_share"),
    ).orderBy("year")


def best_segments(wide: DataFrame) -> DataFrame:
    """Top segments by mean funded amount among well-performing loans."""
    keys = ["income_bracket", "emp_length", "state_code", "grade_code", "home_ownership"]
    rows = wide.filter(
        _is("loan_status", L.GOOD_STATUSES)
        & (F.col("performance_score") >= GOOD_SCORE)
        & (F.col("funded_amount") > 0)
        & F.col("annual_inc").isNotNull() & F.col("state_code").isNotNull()
        & F.col("emp_length").isNotNull() & F.col("home_ownership").isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").alias("funded"),
        F.sum("annual_inc").alias("income"),
        F.avg("performance_score").alias("perf"),
    ).filter(F.col("loans") >= SEGMENT_MIN_LOANS)
    ranked = top_k(agg, SEGMENT_TOP,
                   [(F.col("funded") / F.col("loans")).desc(), *[F.col(k).asc() for k in keys]])
    return ranked.select(
        *keys,
        round_ratio(F.col("funded"), F.col("loans"), 2).alias("avg_funded"),
        round_ratio(F.col("income"), F.col("loans"), 2, scale=2).alias("avg_income"),
        round_half_away(F.col("perf"), 4).alias("perf_index"),
        F.col("loans").cast("long").alias("loans"),
    ).orderBy(F.col("avg_funded").desc(), *keys)


def risk_by_purpose(wide: DataFrame) -> DataFrame:
    """Delinquency and charge-off rates of the purposes with the most loans."""
    agg = wide.filter(F.col("purpose").isNotNull()).groupBy("purpose").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(_is("loan_status", L.DELINQUENT_STATUSES)).alias("delinquent"),
        F.count_if(_is("loan_status", L.DEFAULT_STATUSES)).alias("charged_off"),
    ).filter(F.col("loans") >= PURPOSE_MIN_LOANS)
    ranked = top_k(agg, PURPOSE_TOP, [F.col("loans").desc(), F.col("purpose").asc()])
    return ranked.select(
        "purpose",
        round_ratio(F.col("delinquent"), F.col("loans"), 4).alias("delinquency_rate"),
        round_ratio(F.col("charged_off"), F.col("loans"), 4).alias("chargeoff_rate"),
        "loans",
    ).orderBy(F.col("loans").desc(), "purpose")


def risk_by_dti(wide: DataFrame) -> DataFrame:
    """Open accounts, revolving balance and delinquency per debt-to-income band."""
    rows = (
        wide.filter(F.col("dti").isNotNull() & F.col("open_acc").isNotNull() & F.col("revol_bal").isNotNull())
        .withColumn("bucket_low", L.dti_band_low(F.col("dti")))
        .filter(F.col("bucket_low").isNotNull())
    )
    agg = rows.groupBy("bucket_low").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("open_acc").alias("open_acc"),
        F.sum("revol_bal").alias("revol_bal"),
        F.count_if(_is("loan_status", L.RISKY_STATUSES)).alias("risky"),
    )
    return agg.select(
        L.dti_band_label(F.col("bucket_low")).alias("bucket"),
        F.col("bucket_low").cast("int").alias("bucket_low"),
        round_ratio(F.col("open_acc"), F.col("n"), 2).alias("avg_open_acc"),
        round_ratio(F.col("revol_bal"), F.col("n") * 1000, 2).alias("avg_revol_bal"),
        round_ratio(F.col("risky"), F.col("n"), 4).alias("delinquency_rate"),
    ).orderBy("bucket_low")


def risk_by_state(wide: DataFrame) -> DataFrame:
    """States with the largest funded volume and the highest default rates.

    The grouped frame has one row per state (bounded by the state code list),
    so the two global rankings run on a few dozen rows.
    """
    agg = wide.filter(F.col("state_code").isNotNull()).groupBy("state_code").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("funded_amount"), F.lit(0)).alias("funded"),
        F.count_if(_is("loan_status", L.RISKY_STATUSES)).alias("risky"),
        F.sum("recoveries").alias("recovered"),
        F.sum("total_rec_prncp").alias("principal"),
    ).filter(F.col("loans") >= STATE_MIN_LOANS)
    ranked = agg.select(
        "*",
        rank_within([F.col("funded").desc(), F.col("state_code").asc()]).alias("volume_rank"),
        rank_within([(F.col("risky") / F.col("loans")).desc(), F.col("state_code").asc()]).alias("risk_rank"),
    ).filter((F.col("volume_rank") <= STATE_TOP_VOLUME) | (F.col("risk_rank") <= STATE_TOP_RISK))
    recovery = F.coalesce(round_ratio(F.col("recovered"), F.col("principal"), 4, scale=2), F.lit(0.0))
    return ranked.select(
        "state_code",
        round_ratio(F.col("funded"), F.lit(1_000_000), 2).alias("funded_millions"),
        recovery.alias("recovery_rate"),
        round_ratio(F.col("risky"), F.col("loans"), 4).alias("default_rate"),
        F.when(F.col("risk_rank") <= STATE_TOP_RISK, F.lit("alto_riesgo"))
        .otherwise(F.lit("alto_volumen")).alias("segment"),
    ).orderBy("state_code")


# -- jobs over a source folder ------------------------------------------------

def yearly_trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly trend of mean funded amount, mean rate and high-risk share, 2010-2020."""
    return yearly_trend(build_wide_frame(SourceTables(spark, folder), *TREND_COLUMNS))


def best_segments_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top eight borrower segments by mean funded amount among well-performing loans."""
    return best_segments(build_wide_frame(
        SourceTables(spark, folder), "loan_status", "performance_score", "funded_amount", "annual_inc",
        "income_bracket", "emp_length", "state_code", "grade_code", "home_ownership"))


def risk_by_purpose_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delinquency and charge-off rates for the ten purposes with the most loans."""
    return risk_by_purpose(build_wide_frame(SourceTables(spark, folder), "purpose", "loan_status"))


def risk_by_dti_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credit usage and delinquency by debt-to-income band."""
    return risk_by_dti(build_wide_frame(
        SourceTables(spark, folder), "dti", "open_acc", "revol_bal", "loan_status"))


def risk_by_state_report(spark: SparkSession, folder: str) -> DataFrame:
    """States with the largest funded volume and highest default rates."""
    return risk_by_state(build_wide_frame(
        SourceTables(spark, folder), "state_code", "funded_amount", "loan_status", "recoveries", "total_rec_prncp"))


# -- DuckDB statements of the same reports -------------------------------------

_RISKY = in_list(L.RISKY_STATUSES)

YEARLY_TREND_SQL = WIDE_FRAME_SQL + f"""
SELECT year::INTEGER AS year,
       {exact_round('sum(funded_amount)', 'count(*)', 2)} AS avg_funded,
       {exact_round('sum(int_rate)', 'count(*)', 2, 2)} AS avg_rate,
       {exact_round("count(*) FILTER (WHERE grade_code IN ('D','E','F','G'))", 'count(*)', 4)} AS high_risk_share
FROM wide
WHERE year IS NOT NULL AND funded_amount IS NOT NULL AND int_rate IS NOT NULL AND year BETWEEN 2010 AND 2020
GROUP BY year ORDER BY year
"""

BEST_SEGMENTS_SQL = WIDE_FRAME_SQL + f"""
, seg AS (
  SELECT income_bracket, emp_length, state_code, grade_code, home_ownership,
         count(*) AS loans, sum(funded_amount) AS funded, sum(annual_inc) AS income,
         avg(performance_score) AS perf
  FROM wide
  WHERE loan_status IN ('Fully Paid', 'Current') AND performance_score >= 0.85 AND funded_amount > 0
    AND annual_inc IS NOT NULL AND state_code IS NOT NULL AND emp_length IS NOT NULL
    AND home_ownership IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 15
)
SELECT income_bracket, emp_length, state_code, grade_code, home_ownership,
       {exact_round('funded', 'loans', 2)} AS avg_funded,
       {exact_round('income', 'loans', 2, 2)} AS avg_income,
       round(perf, 4) AS perf_index, loans
FROM seg ORDER BY funded::DOUBLE / loans DESC LIMIT 8
"""

RISK_BY_PURPOSE_SQL = WIDE_FRAME_SQL + f"""
, p AS (
  SELECT purpose, count(*) AS loans,
         count(*) FILTER (WHERE loan_status IN {in_list(L.DELINQUENT_STATUSES)}) AS delinquent,
         count(*) FILTER (WHERE loan_status IN {in_list(L.DEFAULT_STATUSES)}) AS charged_off
  FROM wide WHERE purpose IS NOT NULL GROUP BY purpose HAVING count(*) >= 30
)
SELECT purpose, {exact_round('delinquent', 'loans', 4)} AS delinquency_rate,
       {exact_round('charged_off', 'loans', 4)} AS chargeoff_rate, loans
FROM p ORDER BY loans DESC, purpose LIMIT 10
"""

RISK_BY_DTI_SQL = WIDE_FRAME_SQL + f"""
, b AS (
  SELECT *, CASE WHEN dti >= 45 AND dti < 100 THEN 45
                 WHEN dti >= 0 AND dti < 45 THEN (floor(dti / 5) * 5)::INTEGER END AS bucket_low
  FROM wide WHERE dti IS NOT NULL AND open_acc IS NOT NULL AND revol_bal IS NOT NULL
)
SELECT bucket_low::VARCHAR || '-' || (CASE WHEN bucket_low = 45 THEN 100 ELSE bucket_low + 5 END)::VARCHAR AS bucket,
       bucket_low,
       {exact_round('sum(open_acc)', 'count(*)', 2)} AS avg_open_acc,
       {exact_round('sum(revol_bal)', 'count(*) * 1000', 2)} AS avg_revol_bal,
       {exact_round(f"count(*) FILTER (WHERE loan_status IN {_RISKY})", 'count(*)', 4)} AS delinquency_rate
FROM b WHERE bucket_low IS NOT NULL GROUP BY bucket_low ORDER BY bucket_low
"""

RISK_BY_STATE_SQL = WIDE_FRAME_SQL + f"""
, s AS (
  SELECT state_code, count(*) AS loans, COALESCE(sum(funded_amount), 0) AS funded,
         count(*) FILTER (WHERE loan_status IN {_RISKY}) AS risky,
         sum(recoveries) AS recovered, sum(total_rec_prncp) AS principal
  FROM wide WHERE state_code IS NOT NULL GROUP BY state_code HAVING count(*) >= 30
), r AS (
  SELECT *, row_number() OVER (ORDER BY funded DESC, state_code) AS vr,
            row_number() OVER (ORDER BY risky::DOUBLE / loans DESC, state_code) AS rr
  FROM s
)
SELECT state_code, {exact_round('funded', '1000000', 2)} AS funded_millions,
       COALESCE({exact_round('recovered', 'principal', 4, 2)}, 0.0) AS recovery_rate,
       {exact_round('risky', 'loans', 4)} AS default_rate,
       CASE WHEN rr <= 5 THEN 'alto_riesgo' ELSE 'alto_volumen' END AS segment
FROM r WHERE vr <= 10 OR rr <= 5 ORDER BY state_code
"""
