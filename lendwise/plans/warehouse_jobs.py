"""Warehouse jobs over a source folder, and analyses over the two facts.

Load jobs write into a warehouse folder: the one given, or a fresh folder
under the session's shared folder. Analyses of the facts take the fact and
dimension frames, so they run the same over a stored warehouse or over the
lazily built one of :func:`lendwise.plans.warehouse.ephemeral_warehouse`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.numbers import mean
from lendwise.operators.broadcast import broadcast_if_small
from lendwise.plans import warehouse as W
from lendwise.session import run_dir
from lendwise.sources.tables import SourceTables


def _stored(spark: SparkSession, root: str | None, job: str) -> W.Warehouse:
    return W.Warehouse(spark, root or run_dir(spark, job))


# -- dimension loads ---------------------------------------------------------------

def calendar_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar span the warehouse needs: valid source dates padded by a year each side."""
    return W.calendar_range(SourceTables(spark, folder))


def load_date_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Extend the stored calendar with the missing days of the needed range."""
    wh = _stored(spark, root, "warehouse")
    with wh.lock():
        return W.extend_date_dimension(wh, SourceTables(spark, folder))


def load_code_dimensions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Insert unseen codes into the thirteen single-code dimensions."""
    wh = _stored(spark, root, "warehouse")
    with wh.lock():
        return W.extend_code_dimensions(wh, SourceTables(spark, folder))


def load_employment_length_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Insert unseen employment-length texts."""
    wh = _stored(spark, root, "warehouse")
    with wh.lock():
        return W.extend_employment_length(wh, SourceTables(spark, folder))


def load_sub_grade_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the grade dimension if needed, then insert unseen sub-grades linked to it."""
    wh = _stored(spark, root, "warehouse")
    t = SourceTables(spark, folder)
    with wh.lock():
        W.extend_code_dimensions(wh, t)
        return W.extend_sub_grade(wh, t)


def load_location_dimension(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Insert unseen (state code, zip3) pairs used by addresses."""
    wh = _stored(spark, root, "warehouse")
    with wh.lock():
        return W.extend_location(wh, SourceTables(spark, folder))


# -- fact loads ----------------------------------------------------------------------

def load_fact_originations(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Extend the dimensions, then replace the originations fact; returns the stored fact."""
    wh = _stored(spark, root, "warehouse")
    t = SourceTables(spark, folder)
    with wh.lock():
        W.extend_dimensions(wh, t)
        wh.write("fact_originations", W.build_fact_originations(wh, t))
    return wh.read("fact_originations")


def load_fact_performance(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Extend the dimensions, then replace the performance snapshot fact; returns the stored fact."""
    wh = _stored(spark, root, "warehouse")
    t = SourceTables(spark, folder)
    with wh.lock():
        W.extend_dimensions(wh, t)
        wh.write("fact_performance_snapshot", W.build_fact_performance(wh, t))
    return wh.read("fact_performance_snapshot")


def full_warehouse_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the full load and report the row count of every warehouse table."""
    return W.full_load(_stored(spark, root, "warehouse"), SourceTables(spark, folder))


def incremental_warehouse_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the incremental load (upsert of both facts) and report table row counts."""
    return W.incremental_load(_stored(spark, root, "warehouse"), SourceTables(spark, folder))


# -- analyses of the facts -------------------------------------------------------------

def monthly_volume(originations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Loans, funded total and mean rate per decision month."""
    # The calendar's length follows the span of source dates, so it is broadcast only after a size check.
    days = broadcast_if_small(calendar.select(F.col("date_id").alias("decision_date_id"), "year", "month",
                                              "month_name"))
    rows = originations.join(days, "decision_date_id")
    return rows.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                        "month_name").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum("funded_amount"), F.lit(0)).cast("long").alias("funded_total"),
        mean("int_rate").alias("avg_rate"),
    ).orderBy("year", "month")


def yearly_averages(originations: DataFrame) -> DataFrame:
    """Mean funded amount and rate per decision year, with no year limit."""
    rows = originations.filter(F.col("decision_date_id").isNotNull())
    return rows.groupBy((F.col("decision_date_id") / 10000).cast("int").alias("year")).agg(
        F.avg("funded_amount").alias("avg_funded"), mean("int_rate").alias("avg_rate")).orderBy("year")


def delinquency_by_purpose(originations: DataFrame, performance: DataFrame, wh: W.Warehouse) -> DataFrame:
    """Delinquent share per purpose: Charged Off, Default or a Late status; In Grace Period is not."""
    purposes = F.broadcast(wh.code_dimension("purpose"))
    statuses = F.broadcast(wh.code_dimension("loan_status"))
    perf = performance.select("loan_id", "loan_status_key").join(statuses, "loan_status_key", "left")
    rows = (originations.filter(F.col("purpose_key").isNotNull()).select("loan_id", "purpose_key")
            .join(purposes, "purpose_key").join(perf, "loan_id", "left"))
    status = F.col("loan_status_code")
    delinquent = status.isin("Charged Off", "Default") | status.ilike("Late%")
    return rows.groupBy(F.col("purpose_code")).agg(
        F.avg(F.when(delinquent, 1.0).otherwise(0.0)).alias("delinquency_rate")
    ).orderBy(F.col("delinquency_rate").desc(), "purpose_code")


def outstanding_by_status(performance: DataFrame, wh: W.Warehouse) -> DataFrame:
    """Loans, outstanding principal and payments received per loan status."""
    statuses = F.broadcast(wh.code_dimension("loan_status"))
    rows = performance.join(statuses, "loan_status_key", "left")
    return rows.groupBy(F.col("loan_status_code").alias("loan_status")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("out_prncp").cast("decimal(26,2)").alias("out_prncp"),
        F.sum("total_pymnt").cast("decimal(26,2)").alias("total_pymnt"))


def _facts(spark: SparkSession, folder: str):
    t = SourceTables(spark, folder)
    wh = W.ephemeral_warehouse(spark, t)
    return wh, t


def monthly_origination_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly origination volume by decision month, from the originations fact and the calendar."""
    wh, t = _facts(spark, folder)
    return monthly_volume(
        W.build_fact_originations(wh, t, "decision_date_id", "funded_amount", "int_rate"), wh.read("dim_date"))


def warehouse_yearly_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean funded amount and rate by decision year, from the originations fact."""
    wh, t = _facts(spark, folder)
    return yearly_averages(W.build_fact_originations(wh, t, "decision_date_id", "funded_amount", "int_rate"))


def warehouse_delinquency_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Delinquency share by purpose under the warehouse rule, from both facts."""
    wh, t = _facts(spark, folder)
    return delinquency_by_purpose(W.build_fact_originations(wh, t, "loan_id", "purpose_key"),
                                  W.build_fact_performance(wh, t, "loan_id", "loan_status_key"), wh)


def outstanding_principal_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding principal and payments received per loan status, from the performance fact."""
    wh, t = _facts(spark, folder)
    return outstanding_by_status(
        W.build_fact_performance(wh, t, "loan_status_key", "out_prncp", "total_pymnt"), wh)


# -- DuckDB statements (keys stated as codes, since their numbering is open) ------------------

_CODES = "codes AS (SELECT DISTINCT catalog, code_id, code FROM code_catalog)"
_ORIGINATIONS = f"""
{_CODES},
l AS (SELECT DISTINCT * FROM loan WHERE decision_date IS NULL OR decision_date > DATE '0001-01-01'),
lt AS (SELECT DISTINCT * FROM loan_terms),
o AS (
  SELECT l.loan_id, l.application_id,
         (year(a.application_date) * 10000 + month(a.application_date) * 100 + day(a.application_date))::INTEGER
           AS application_date_id,
         (year(l.decision_date) * 10000 + month(l.decision_date) * 100 + day(l.decision_date))::INTEGER
           AS decision_date_id,
         cp.code AS purpose_code, cs.code AS loan_status_code,
         lt.funded_amount, lt.int_rate
  FROM l JOIN application a ON a.application_id = l.application_id AND a.application_date > DATE '0001-01-01'
  LEFT JOIN lt ON lt.loan_id = l.loan_id
  LEFT JOIN codes cp ON cp.catalog = 'purpose' AND cp.code_id = a.purpose_id
  LEFT JOIN codes cs ON cs.catalog = 'loan_status' AND cs.code_id = l.loan_status_id
)"""

WAREHOUSE_YEARLY_AVERAGES_SQL = f"""
WITH {_ORIGINATIONS}
SELECT (decision_date_id // 10000)::INTEGER AS year, avg(funded_amount) AS avg_funded,
       avg(int_rate)::DOUBLE AS avg_rate
FROM o WHERE decision_date_id IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MONTHLY_ORIGINATION_VOLUME_SQL = f"""
WITH {_ORIGINATIONS}
SELECT (decision_date_id // 10000)::INTEGER AS year, (decision_date_id // 100 % 100)::INTEGER AS month,
       strftime(make_date((decision_date_id // 10000)::INTEGER, (decision_date_id // 100 % 100)::INTEGER, 1), '%B')
         AS month_name,
       count(*) AS loans, COALESCE(sum(funded_amount), 0)::BIGINT AS funded_total,
       avg(int_rate)::DOUBLE AS avg_rate
FROM o WHERE decision_date_id IS NOT NULL GROUP BY ALL ORDER BY 1, 2
"""

WAREHOUSE_DELINQUENCY_BY_PURPOSE_SQL = f"""
WITH {_ORIGINATIONS}
SELECT purpose_code,
       avg(CASE WHEN loan_status_code IN ('Charged Off', 'Default') OR loan_status_code ILIKE 'Late%'
                THEN 1.0 ELSE 0.0 END) AS delinquency_rate
FROM o WHERE purpose_code IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""

OUTSTANDING_PRINCIPAL_BY_STATUS_SQL = f"""
WITH {_CODES},
l AS (SELECT DISTINCT * FROM loan WHERE decision_date IS NULL OR decision_date > DATE '0001-01-01'),
ps AS (SELECT DISTINCT * FROM payment_status
       WHERE (last_pymnt_d IS NULL OR last_pymnt_d > DATE '0001-01-01')
         AND (next_pymnt_d IS NULL OR next_pymnt_d > DATE '0001-01-01'))
SELECT cs.code AS loan_status, count(*) AS loans, sum(ps.out_prncp)::DECIMAL(26,2) AS out_prncp,
       sum(ps.total_pymnt)::DECIMAL(26,2) AS total_pymnt
FROM l LEFT JOIN ps ON ps.loan_id = l.loan_id
LEFT JOIN codes cs ON cs.catalog = 'loan_status' AND cs.code_id = l.loan_status_id
GROUP BY 1
"""

CALENDAR_DATE_RANGE_SQL = """
WITH d AS (
  SELECT application_date AS d FROM application UNION ALL SELECT decision_date FROM loan
  UNION ALL SELECT last_pymnt_d FROM payment_status UNION ALL SELECT next_pymnt_d FROM payment_status
  UNION ALL SELECT settlement_date FROM settlement_case UNION ALL SELECT hardship_start_date FROM hardship_case
  UNION ALL SELECT hardship_end_date FROM hardship_case UNION ALL SELECT payment_plan_start_date FROM hardship_case
), v AS (SELECT min(d) AS lo, max(d) AS hi FROM d WHERE d > DATE '0001-01-01')
SELECT COALESCE((lo - INTERVAL 365 DAY)::DATE, DATE '2007-01-01') AS start_date,
       COALESCE((hi + INTERVAL 365 DAY)::DATE, DATE '2030-12-31') AS end_date
FROM v
"""


# -- warehouse integrity ------------------------------------------------------------------

# Fact columns that reference a dimension: (fact, column, dimension table, key column, code dimension or None).
FACT_REFERENCES = [
    ("fact_originations", "application_date_id", "dim_date", "date_id", None),
    ("fact_originations", "decision_date_id", "dim_date", "date_id", None),
    *[("fact_originations", f"{d}_key", "dim_code", "member_key", d) for d in (
        "purpose", "application_type", "verification_status", "policy_code", "disbursement_method",
        "grade", "term", "home_ownership")],
    ("fact_originations", "sub_grade_key", "dim_sub_grade", "sub_grade_key", None),
    ("fact_originations", "employment_length_key", "dim_employment_length", "employment_length_key", None),
    ("fact_originations", "location_key", "dim_location", "location_key", None),
    ("fact_performance_snapshot", "loan_status_key", "dim_code", "member_key", "loan_status"),
    *[("fact_performance_snapshot", c, "dim_date", "date_id", None) for c in (
        "last_payment_date_id", "next_payment_date_id", "settlement_date_id", "hardship_start_date_id",
        "hardship_end_date_id", "payment_plan_start_date_id")],
    *[("fact_performance_snapshot", f"{d}_key", "dim_code", "member_key", d) for d in (
        "settlement_status", "hardship_type", "hardship_status", "hardship_loan_status")],
    ("dim_sub_grade", "grade_key", "dim_code", "member_key", "grade"),
]

# Keys that must be unique in the warehouse tables.
WAREHOUSE_KEYS = [
    ("dim_date", ("date_id",)), ("dim_code", ("dimension", "member_key")), ("dim_code", ("dimension", "code")),
    ("dim_employment_length", ("employment_length_key",)), ("dim_employment_length", ("original_text",)),
    ("dim_sub_grade", ("sub_grade_key",)), ("dim_sub_grade", ("sub_grade_code",)),
    ("dim_location", ("location_key",)), ("dim_location", ("state_code", "zip3")),
    ("fact_originations", ("loan_id",)), ("fact_performance_snapshot", ("loan_id",)),
]


def audit_warehouse_references(wh: W.Warehouse) -> DataFrame:
    """Orphan rows and values of every fact-to-dimension reference; NULL keys are allowed.

    Each table is read once for all its references, and counted per value
    before the join, so that no more rows than dimension members are shuffled.
    """
    named = [(table, f"{table}.{column}", column, parent if dimension is None else f"dim_{dimension}")
             for table, column, parent, _, dimension in FACT_REFERENCES]
    used = []
    for table in dict.fromkeys(edge[0] for edge in named):
        edges = [edge for edge in named if edge[0] == table]
        stacked = ", ".join(f"'{child}', '{parent}', CAST(`{column}` AS BIGINT)" for _, child, column, parent in edges)
        used.append(wh.read(table).selectExpr(f"stack({len(edges)}, {stacked}) AS (child, parent, value)"))
    union = lambda frames: reduce(lambda a, b: a.unionByName(b), frames)
    used = union(used).filter(F.col("value").isNotNull()).groupBy("child", "parent", "value").agg(F.count(F.lit(1)).alias("n"))
    members = [wh.read("dim_code").select(F.concat(F.lit("dim_"), "dimension").alias("parent"), F.col("member_key").cast("long").alias("value"))]
    members += [wh.read(parent).select(F.lit(parent).alias("parent"), F.col(key).cast("long").alias("value"))
                for parent, key in dict.fromkeys((ref[2], ref[3]) for ref in FACT_REFERENCES if ref[4] is None)]
    orphans = used.join(union(members), ["parent", "value"], "left_anti").groupBy("child").agg(
        F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
    every = wh.spark.createDataFrame([(child, parent) for _, child, _, parent in named], "child string, parent string")
    return every.join(orphans, "child", "left").select(
        "child", "parent", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orphan_rows", "orphan_values")])


def audit_warehouse_keys(wh: W.Warehouse) -> DataFrame:
    """Key values held by more than one row of a warehouse table (NULL equals NULL)."""
    frames = []
    for table, key in WAREHOUSE_KEYS:
        value = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in key])
        dup = wh.read(table).groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
        frames.append(dup.select(F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_name"),
                                 value.alias("key_value"), "copies"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def warehouse_reference_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the warehouse from the source, then count orphans on every fact-to-dimension edge."""
    wh = _stored(spark, root, "warehouse")
    W.full_load(wh, SourceTables(spark, folder))
    return audit_warehouse_references(wh)


def warehouse_key_audit(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the warehouse from the source, then list key values held by more than one row."""
    wh = _stored(spark, root, "warehouse")
    W.full_load(wh, SourceTables(spark, folder))
    return audit_warehouse_keys(wh)
