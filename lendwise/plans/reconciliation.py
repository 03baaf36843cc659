"""Account for every source amount after a load: what reached the facts, what was left out, and why."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.dates import is_valid_or_null
from lendwise.operators.grain import one_row_per_key
from lendwise.plans import warehouse as W
from lendwise.session import materialize, run_dir
from lendwise.sources.tables import SourceTables

# Measures by source table, with the fact that holds them.
MEASURES = {
    "loan_terms": ("fact_originations", ("funded_amount",)),
    "payment_status": ("fact_performance_snapshot", ("total_pymnt", "total_rec_prncp", "recoveries", "out_prncp")),
}
_AMOUNT = "decimal(26,2)"


def account_for_amounts(wh: W.Warehouse, t: SourceTables) -> DataFrame:
    """Rows and amount per measure and outcome: ``(measure, outcome, source_rows, amount)``.

    Each source row has the first outcome that applies: no_loan (the source has no such
    loan), loan_rejected (the fact lacks the loan), row_rejected (a zero date keeps the row
    out) or loaded. So the amounts of a measure add up to its sum over the source.
    """
    known = t.loan.select("loan_id").distinct().withColumn("in_source", F.lit(True))
    parts = []
    for table, (fact, measures) in MEASURES.items():
        usable = F.lit(True)
        if table == "payment_status":
            usable = is_valid_or_null(F.col("last_pymnt_d")) & is_valid_or_null(F.col("next_pymnt_d"))
        rows = one_row_per_key(t.table(table), "loan_id").select("loan_id", *measures, usable.alias("usable"))
        held = wh.read(fact).select("loan_id", F.lit(True).alias("in_fact"))
        outcome = (F.when(F.col("in_source").isNull(), "no_loan").when(F.col("in_fact").isNull(), "loan_rejected")
                   .when(~F.col("usable"), "row_rejected").otherwise("loaded"))
        sums = rows.join(known, "loan_id", "left").join(held, "loan_id", "left").groupBy(outcome.alias("outcome")).agg(
            F.count("*").alias("source_rows"), *(F.coalesce(F.sum(m), F.lit(0)).cast(_AMOUNT).alias(m) for m in measures))
        parts.append(sums.unpivot(["outcome", "source_rows"], list(measures), "measure", "amount"))
    return parts[0].unionByName(parts[1]).select("measure", "outcome", "source_rows", "amount")


def differences(wh: W.Warehouse, accounted: DataFrame) -> DataFrame:
    """Measures whose loaded amount isn't what the stored fact holds: ``(measure, loaded, stored)``."""
    sums = [wh.read(fact).agg(*(F.coalesce(F.sum(m), F.lit(0)).cast(_AMOUNT).alias(m) for m in measures)).unpivot(
        [], list(measures), "measure", "stored") for fact, measures in MEASURES.values()]
    loaded = accounted.where("outcome = 'loaded'").select("measure", F.col("amount").alias("loaded"))
    return sums[0].union(sums[1]).join(loaded, "measure", "left").select(
        "measure", F.coalesce("loaded", F.lit(0).cast(_AMOUNT)).alias("loaded"), "stored").where("loaded != stored")


def source_warehouse_reconciliation(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the warehouse, account for the source's amounts, and log any difference from the stored facts."""
    wh, t = W.Warehouse(spark, root or run_dir(spark, "warehouse")), SourceTables(spark, folder)
    W.full_load(wh, t)
    accounted = materialize(spark, account_for_amounts(wh, t), "reconciliation")
    for row in differences(wh, accounted).collect():
        logging.getLogger(__name__).error("%s: loaded %s, but the fact holds %s", *row)
    return accounted


RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT loan_id, application_id, decision_date FROM loan),
good AS (SELECT * FROM l WHERE decision_date IS NULL OR decision_date > DATE '0001-01-01'),
orig AS (SELECT loan_id FROM good JOIN application USING (application_id) WHERE application_date > DATE '0001-01-01'),
t AS (SELECT DISTINCT * FROM loan_terms), p AS (SELECT DISTINCT * FROM payment_status),
rows AS (
  SELECT 'funded_amount' AS measure, funded_amount::DECIMAL(16,2) AS x, loan_id, loan_id IN (SELECT loan_id FROM orig) AS held,
         true AS usable FROM t
  UNION ALL
  SELECT m.measure, m.x, loan_id, loan_id IN (SELECT loan_id FROM good),
         (last_pymnt_d IS NULL OR last_pymnt_d > DATE '0001-01-01') AND (next_pymnt_d IS NULL OR next_pymnt_d > DATE '0001-01-01')
  FROM p, LATERAL (VALUES ('total_pymnt', total_pymnt), ('total_rec_prncp', total_rec_prncp),
                          ('recoveries', recoveries::DECIMAL(16,2)), ('out_prncp', out_prncp)) AS m(measure, x))
SELECT measure, CASE WHEN loan_id NOT IN (SELECT loan_id FROM l) THEN 'no_loan' WHEN NOT held THEN 'loan_rejected'
                     WHEN NOT usable THEN 'row_rejected' ELSE 'loaded' END AS outcome,
       count(*) AS source_rows, coalesce(sum(x), 0)::DECIMAL(26,2) AS amount
FROM rows GROUP BY 1, 2
"""
