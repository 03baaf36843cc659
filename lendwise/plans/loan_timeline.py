"""What each loan was at any past time: versions of its source row, and its status in every month."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.operators.decode import decode_many
from lendwise.operators.grain import one_row_per_key
from lendwise.plans.loan_history import MONTHLY_SQL, month_start, monthly_states
from lendwise.session import run_dir
from lendwise.sources import storage
from lendwise.sources.tables import SourceTables

# When the extract of the loan table was taken.
EXTRACTED_AT = datetime(2021, 1, 1)


def loan_version_history(spark: SparkSession, folder: str, extracted_at: datetime = EXTRACTED_AT) -> DataFrame:
    """Every version of a loan's source row, with the period in which it held.

    Versions come from the change log and the extract. A loan that the extract
    lacks didn't exist then. Changes that alter no column start no new version.
    """
    t = SourceTables(spark, folder)
    at = F.lit(extracted_at).cast("timestamp_ntz")
    row = F.struct(*t.loan.columns)
    changes = t.loan_changes.filter(F.col("loan_id").isNotNull() & (F.col("modified_at") != at)).select(
        "loan_id", "modified_at", F.when(~F.col("deleted"), row).alias("row"))
    extract = one_row_per_key(t.loan.filter(F.col("loan_id").isNotNull()), "loan_id").select(
        "loan_id", at.alias("modified_at"), row.alias("row"))
    logged = t.loan_changes.filter(F.col("loan_id").isNotNull()).select(
        "loan_id", at.alias("modified_at"), F.lit(None).cast(extract.schema["row"].dataType).alias("row"))
    # Of a loan's states at one time, copies or a missing and a present one, the present one holds.
    states = changes.unionByName(extract).unionByName(logged).groupBy("loan_id", "modified_at").agg(F.max("row").alias("row"))

    by_time = Window.partitionBy("loan_id").orderBy("modified_at")
    borders = states.withColumn("before", F.lag("row").over(by_time)).filter(~F.col("row").eqNullSafe(F.col("before")))
    versions = borders.withColumn("valid_to", F.lead("modified_at").over(by_time)).filter(F.col("row").isNotNull())
    versions = versions.withColumn("version", F.row_number().over(by_time)).select(
        "loan_id", "version", F.col("modified_at").alias("valid_from"), "valid_to",
        "row.loan_status_id", "row.grade_id", "row.decision_date")
    return decode_many(versions, t, [("loan_status", "loan_status_id", "loan_status"), ("grade", "grade_id", "grade")]).select(
        "loan_id", "version", "valid_from", "valid_to", "loan_status", "grade", "decision_date")


def build_monthly_status(t: SourceTables) -> DataFrame:
    """One row per loan and month from its first to its last known status; a month without one carries the latest on."""
    states = monthly_states(t).select("loan_id", F.col("month").alias("known"), "status")
    funded = one_row_per_key(t.loan_terms.select("loan_id", "funded_amount"), "loan_id")
    next_known = F.lead("known").over(Window.partitionBy("loan_id").orderBy("known"))
    states = states.withColumn("until", F.coalesce(next_known - 1, F.col("known"))).join(funded, "loan_id", "left")
    months = states.withColumn("number", F.explode(F.sequence("known", "until")))
    return months.select("loan_id", month_start("number").alias("month"), F.col("status").alias("loan_status"),
                         (F.col("number") > F.col("known")).alias("carried"),
                         F.coalesce("funded_amount", F.lit(0)).alias("funded_amount"))


def load_monthly_status_fact(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the monthly status fact as a new version and report its totals per month and status."""
    root = root or run_dir(spark, "monthly-status")
    path = storage.write_table(build_monthly_status(SourceTables(spark, folder)), root, "fact_monthly_status")
    return spark.read.parquet(path).groupBy("month", "loan_status").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("carried").alias("carried"),
        F.sum("funded_amount").cast("long").alias("funded_total"))


# -- DuckDB statements of the same reports -------------------------------------

LOAN_VERSION_HISTORY_SQL = """
WITH s AS (
  SELECT DISTINCT * REPLACE (modified_at::TIMESTAMP AS modified_at) FROM loan_changes
  WHERE modified_at <> TIMESTAMP '2021-01-01' AND loan_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT *, TIMESTAMP '2021-01-01', false FROM loan WHERE loan_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT loan_id, NULL::BIGINT, NULL::BIGINT, NULL::DATE, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER,
         TIMESTAMP '2021-01-01', true
  FROM loan_changes WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loan WHERE loan_id IS NOT NULL)
),
x AS (
  SELECT *, CASE WHEN deleted THEN 'gone' ELSE concat_ws('|', COALESCE(application_id::VARCHAR, '-'),
              COALESCE(decision_id::VARCHAR, '-'), COALESCE(decision_date::VARCHAR, '-'), COALESCE(loan_status_id::VARCHAR, '-'),
              COALESCE(sub_grade_id::VARCHAR, '-'), COALESCE(grade_id::VARCHAR, '-'), COALESCE(term_id::VARCHAR, '-')) END AS content
  FROM s
),
b AS (SELECT * FROM x QUALIFY content IS DISTINCT FROM lag(content, 1, 'gone') OVER (PARTITION BY loan_id ORDER BY modified_at)),
v AS (SELECT *, lead(modified_at) OVER (PARTITION BY loan_id ORDER BY modified_at) AS valid_to FROM b),
c AS (SELECT DISTINCT catalog, code_id, code FROM code_catalog)
SELECT v.loan_id, (row_number() OVER (PARTITION BY v.loan_id ORDER BY v.modified_at))::INTEGER AS version,
       v.modified_at AS valid_from, v.valid_to, ls.code AS loan_status, g.code AS grade, v.decision_date
FROM v LEFT JOIN c ls ON ls.catalog = 'loan_status' AND ls.code_id = v.loan_status_id
LEFT JOIN c g ON g.catalog = 'grade' AND g.code_id = v.grade_id
WHERE NOT v.deleted
"""

MONTHLY_STATUS_FACT_SQL = MONTHLY_SQL + """
, span AS (SELECT loan_id, unnest(range(min(m), max(m) + 1)) AS m FROM s GROUP BY loan_id),
f AS (
  SELECT span.loan_id, span.m, s.m AS known, s.status
  FROM span ASOF JOIN s ON s.loan_id = span.loan_id AND s.m <= span.m
),
lt AS (SELECT DISTINCT loan_id, funded_amount FROM loan_terms)
SELECT make_date(f.m // 12, f.m % 12 + 1, 1) AS month, f.status AS loan_status, count(*) AS loans,
       count(*) FILTER (WHERE f.m > f.known) AS carried, COALESCE(sum(lt.funded_amount), 0)::BIGINT AS funded_total
FROM f LEFT JOIN lt ON lt.loan_id = f.loan_id GROUP BY ALL
"""
