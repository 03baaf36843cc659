"""Reports on how loans behave over time, and on how concentrated the book is.

The payment history is dealt once by loan; its monthly states, the comparison
of neighbouring months and the runs of late months all use that one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.dates import is_valid_date
from lendwise.operators.decode import decode, decode_many
from lendwise.operators.grain import one_row_per_key
from lendwise.sources.tables import SourceTables

DEFAULTED = ("Charged Off", "Default")
LATE = ("In Grace Period", "Late (16-30 days)", "Late (31-120 days)", "Default")
LARGEST_MEMBERS = 10


def _month_number(date: str) -> F.Column:
    """Months since year 0, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month: str) -> F.Column:
    """First day of a month given by its number."""
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def _valid_history(t: SourceTables) -> DataFrame:
    history = t.spark.read.parquet(t.path("payment_history"))
    return history.filter(is_valid_date(F.col("snapshot_date"))).withColumn("month", _month_number("snapshot_date"))


def monthly_states(t: SourceTables) -> DataFrame:
    """Status and days past due of each loan in each month, from its latest snapshot, with the next month's status.

    ``next_status`` is NULL if the loan has no snapshot in the month that follows.
    """
    latest = _valid_history(t).repartition("loan_id").groupBy("loan_id", "month").agg(
        F.max(F.struct("snapshot_date", "loan_status_id", "days_past_due")).alias("last"))
    states = decode(latest.select("loan_id", "month", "last.loan_status_id", "last.days_past_due"),
                    t, "loan_status", "loan_status_id", "status", keep_id=False)
    states = states.withColumn("status", F.coalesce("status", F.lit("Unspecified")))
    by_month = Window.partitionBy("loan_id").orderBy("month")
    follows = F.lead("month").over(by_month) == F.col("month") + 1
    return states.withColumn("next_status", F.when(follows, F.lead("status").over(by_month)))


def roll_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and status: the share of loans that have each status one month later."""
    moves = monthly_states(SourceTables(spark, folder)).filter(F.col("next_status").isNotNull()).groupBy(
        F.floor(F.col("month") / 12).cast("int").alias("year"), F.col("status").alias("from_status"),
        F.col("next_status").alias("to_status")).agg(F.count(F.lit(1)).alias("moves"))
    all_moves = F.sum("moves").over(Window.partitionBy("year", "from_status"))
    return moves.withColumn("rate", F.col("moves") / all_moves)


def delinquency_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of late months of a loan: its length, worst delay and what came after."""
    late = monthly_states(SourceTables(spark, folder)).filter(F.col("status").isin(*LATE))
    # Within a run the month and the row number rise together, so their difference names the run.
    run = F.col("month") - F.row_number().over(Window.partitionBy("loan_id").orderBy("month"))
    runs = late.withColumn("run", run).groupBy("loan_id", "run").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.max("days_past_due").alias("worst_days"),
        F.max(F.struct("month", "next_status")).getField("next_status").alias("after"))

    return runs.select(
        "loan_id", month_start("first").alias("start_month"), month_start("last").alias("end_month"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("months"), F.col("worst_days").cast("int").alias("worst_days"),
        F.when(F.col("after") == "Charged Off", "charged_off")
        .when(F.col("after").isin("Current", "Fully Paid"), "cured").otherwise("open").alias("outcome"))


def vintage_default_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per application year: the share of loans in default by each month since the credit decision."""
    t = SourceTables(spark, folder)
    history = decode(_valid_history(t), t, "loan_status", "loan_status_id", "status").groupBy("loan_id").agg(
        F.max("month").alias("last"), F.min(F.when(F.col("status").isin(*DEFAULTED), F.col("month"))).alias("default"))
    loans = one_row_per_key(t.loan.select("loan_id", "application_id", "decision_date"), "loan_id").filter(
        is_valid_date(F.col("decision_date")))
    apps = t.application.filter(is_valid_date(F.col("application_date"))).select(
        "application_id", F.year("application_date").alias("cohort"))
    decided = _month_number("decision_date")
    aged = history.join(loans, "loan_id").join(apps, "application_id").select(
        "cohort", F.greatest(F.col("last") - decided, F.lit(0)).alias("last"),
        F.when(F.col("default").isNotNull(), F.greatest(F.col("default") - decided, F.lit(0))).alias("month"))
    # One row per cohort and month of default (NULL: none) is all that the curve needs.
    counts = aged.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n"), F.max("last").alias("last"))
    months = counts.groupBy("cohort").agg(F.sum("n").alias("loans"), F.max("last").alias("last")).select(
        "cohort", "loans", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    curve = months.join(counts.select("cohort", "month", "n"), ["cohort", "month"], "left").withColumn(
        "defaults", F.sum(F.coalesce("n", F.lit(0))).over(so_far))
    return curve.select("cohort", "month", "loans", "defaults", (F.col("defaults") / F.col("loans")).alias("default_share"))


def segment_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The ten borrowers, states and purposes with the most funded money, and their share of the book.

    Each task sums its own rows and keeps its own ten largest members first, so
    neither a hot borrower nor the number of borrowers weighs on one task.
    """
    t = SourceTables(spark, folder)
    loans = one_row_per_key(t.loan.select("loan_id", "application_id"), "loan_id")
    terms = one_row_per_key(t.loan_terms.select("loan_id", "funded_amount"), "loan_id")
    rows = (loans.join(terms, "loan_id", "left")
            .join(t.application.select("application_id", "borrower_id", "purpose_id"), "application_id", "left")
            .join(t.application_address.select("application_id", "state_id"), "application_id", "left"))
    rows = decode_many(rows, t, [("state", "state_id", "state"), ("purpose", "purpose_id", "purpose")])
    members = {"book": F.lit("all"), "borrower": F.col("borrower_id").cast("string"),
               "state": F.col("state"), "purpose": F.col("purpose")}
    rows = rows.select("funded_amount", F.explode(F.array(*[
        F.struct(F.lit(name).alias("dimension"), member.alias("member")) for name, member in members.items()])).alias("m"))
    totals = rows.select("funded_amount", "m.*").filter(F.col("member").isNotNull()).groupBy("dimension", "member").agg(
        F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("funded_amount"), F.lit(0)).cast("long").alias("funded_total"))
    by_size = Window.partitionBy("dimension").orderBy(F.col("funded_total").desc(), "member")
    largest = totals.withColumn("rank", F.row_number().over(by_size)).filter(F.col("rank") <= LARGEST_MEMBERS)
    # At most 31 rows are left: the windows below are small.
    book = F.max(F.when(F.col("dimension") == "book", F.col("funded_total"))).over(Window.partitionBy())
    shares = largest.withColumn("share", F.try_divide(F.col("funded_total").cast("double"), book.cast("double")))
    so_far = Window.partitionBy("dimension").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return shares.filter(F.col("dimension") != "book").select(
        "dimension", "rank", "member", "loans", "funded_total", "share", F.sum("share").over(so_far).alias("cumulative_share"))


# -- DuckDB statements of the same reports -------------------------------------

MONTHLY_SQL = """
WITH codes AS (SELECT DISTINCT code_id, code FROM code_catalog WHERE catalog = 'loan_status'),
h AS (
  SELECT DISTINCT p.loan_id, p.snapshot_date, p.days_past_due, COALESCE(c.code, 'Unspecified') AS status,
         year(p.snapshot_date) * 12 + month(p.snapshot_date) - 1 AS m
  FROM payment_history p LEFT JOIN codes c ON c.code_id = p.loan_status_id
  WHERE p.snapshot_date > DATE '0001-01-01'
),
s AS (SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY loan_id, m ORDER BY snapshot_date DESC) = 1)
"""

ROLL_RATE_MATRIX_SQL = MONTHLY_SQL + """
, moves AS (
  SELECT (a.m // 12)::INTEGER AS year, a.status AS from_status, b.status AS to_status, count(*) AS moves
  FROM s a JOIN s b ON a.loan_id = b.loan_id AND b.m = a.m + 1 GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY year, from_status) AS rate FROM moves
"""

DELINQUENCY_EPISODES_SQL = MONTHLY_SQL + """
, late AS (
  SELECT *, m - row_number() OVER (PARTITION BY loan_id ORDER BY m) AS run FROM s
  WHERE status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)', 'Default')
),
e AS (SELECT loan_id, run, min(m) AS a, max(m) AS z, max(days_past_due) AS worst FROM late GROUP BY loan_id, run)
SELECT e.loan_id, make_date(a // 12, a % 12 + 1, 1) AS start_month, make_date(z // 12, z % 12 + 1, 1) AS end_month,
       (z - a + 1)::INTEGER AS months, worst::INTEGER AS worst_days,
       CASE WHEN n.status = 'Charged Off' THEN 'charged_off'
            WHEN n.status IN ('Current', 'Fully Paid') THEN 'cured' ELSE 'open' END AS outcome
FROM e LEFT JOIN s n ON n.loan_id = e.loan_id AND n.m = e.z + 1
"""

VINTAGE_DEFAULT_CURVE_SQL = MONTHLY_SQL + """
, l AS (SELECT DISTINCT loan_id, application_id, decision_date FROM loan WHERE decision_date > DATE '0001-01-01'),
x AS (
  SELECT h.loan_id, year(a.application_date)::INTEGER AS cohort, h.status,
         greatest(0, h.m - (year(l.decision_date) * 12 + month(l.decision_date) - 1)) AS age
  FROM h JOIN l ON l.loan_id = h.loan_id
  JOIN application a ON a.application_id = l.application_id AND a.application_date > DATE '0001-01-01'
),
c AS (SELECT cohort, count(DISTINCT loan_id) AS loans, max(age) AS top FROM x GROUP BY cohort),
d AS (SELECT cohort, loan_id, min(age) AS age FROM x WHERE status IN ('Charged Off', 'Default') GROUP BY ALL),
g AS (SELECT cohort, loans, unnest(range(0, top + 1))::INTEGER AS month FROM c)
SELECT g.cohort, g.month, g.loans, count(d.loan_id) AS defaults, count(d.loan_id) / g.loans AS default_share
FROM g LEFT JOIN d ON d.cohort = g.cohort AND d.age <= g.month GROUP BY g.cohort, g.month, g.loans
"""

SEGMENT_CONCENTRATION_SQL = """
WITH l AS (SELECT DISTINCT loan_id, application_id FROM loan),
lt AS (SELECT DISTINCT loan_id, funded_amount FROM loan_terms),
r AS (
  SELECT COALESCE(lt.funded_amount, 0) AS funded, a.borrower_id::VARCHAR AS borrower, s.code AS state, p.code AS purpose
  FROM l LEFT JOIN lt ON lt.loan_id = l.loan_id
  LEFT JOIN application a ON a.application_id = l.application_id
  LEFT JOIN application_address ad ON ad.application_id = l.application_id
  LEFT JOIN code_catalog s ON s.catalog = 'state' AND s.code_id = ad.state_id
  LEFT JOIN code_catalog p ON p.catalog = 'purpose' AND p.code_id = a.purpose_id
),
m AS (
  SELECT 'borrower' AS dimension, borrower AS member, funded FROM r
  UNION ALL SELECT 'state', state, funded FROM r
  UNION ALL SELECT 'purpose', purpose, funded FROM r
),
g AS (
  SELECT dimension, member, count(*) AS loans, sum(funded)::BIGINT AS funded_total
  FROM m WHERE member IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY funded_total DESC, member)::INTEGER AS rank,
         member, loans, funded_total, funded_total / nullif((SELECT sum(funded) FROM r), 0)::DOUBLE AS share
  FROM g
)
SELECT *, sum(share) OVER (PARTITION BY dimension ORDER BY rank) AS cumulative_share FROM k WHERE rank <= 10
"""
