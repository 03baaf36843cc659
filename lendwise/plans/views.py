"""Flat views of the normalized source: the loan view and borrower capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.labels import DEFAULT_STATUSES, in_class
from lendwise.functions.numbers import mean, share
from lendwise.operators.decode import decode_many
from lendwise.operators.grain import one_row_per_key
from lendwise.sources.tables import SourceTables


def build_loan_fact_view(t: SourceTables) -> DataFrame:
    """Each loan that has an application, with terms, payment state, codes and location.

    No date filter: zero dates stay as the sentinel.
    """
    loan = one_row_per_key(t.loan, "loan_id")
    terms = one_row_per_key(t.loan_terms.select("loan_id", "requested_amount", "funded_amount", "int_rate"),
                            "loan_id")
    pay = one_row_per_key(t.payment_status.select("loan_id", "last_pymnt_d", "next_pymnt_d", "out_prncp",
                                                  "total_pymnt"), "loan_id")
    app = t.application.select("application_id", "application_date")
    addr = t.application_address.select("application_id", "state_id", "zip3_id")
    joined = (
        loan.join(terms, "loan_id", "left").join(pay, "loan_id", "left")
        .join(app, "application_id", "inner")
        .join(addr, "application_id", "left")
    )
    decoded = decode_many(joined, t, [
        ("loan_status", "loan_status_id", "loan_status_code"),
        ("grade", "grade_id", "grade_code"),
        ("sub_grade", "sub_grade_id", "sub_grade_code"),
        ("term", "term_id", "term_code"),
        ("state", "state_id", "state_code"),
        ("zip3", "zip3_id", "zip3"),
    ])
    return decoded.select(
        "loan_id", "application_id", "application_date", "loan_status_code", "grade_code",
        "sub_grade_code", F.col("term_code").try_cast("tinyint").alias("term_months"),
        "requested_amount", "funded_amount", "int_rate", "last_pymnt_d", "next_pymnt_d",
        "out_prncp", "total_pymnt", "state_code", "zip3",
    )


def loan_fact_view(spark: SparkSession, folder: str) -> DataFrame:
    """Flat loan view of the normalized source."""
    return build_loan_fact_view(SourceTables(spark, folder))


def build_borrower_capacity(t: SourceTables) -> DataFrame:
    """Monthly income left after the installment, per application and each of its loans.

    An application without a loan gives one row with NULL loan and installment.
    """
    loans = one_row_per_key(t.loan.select("loan_id", "application_id"), "loan_id")
    terms = one_row_per_key(t.loan_terms.select("loan_id", "installment"), "loan_id")
    loan_inst = loans.join(terms, "loan_id", "left")
    app = t.application.select("application_id")
    fin = t.applicant_financials.select("application_id", "annual_inc", "dti")
    rows = app.join(fin, "application_id", "left").join(loan_inst, "application_id", "left")
    disposable = F.when(
        F.col("annual_inc").isNotNull() & F.col("installment").isNotNull(),
        F.col("annual_inc").cast("double") / 12.0 - F.col("installment").cast("double"))
    return rows.select("application_id", "loan_id", "annual_inc", "dti", "installment",
                       disposable.alias("est_disposable_monthly"))


def borrower_capacity_view(spark: SparkSession, folder: str) -> DataFrame:
    """Borrower repayment capacity per application and loan."""
    return build_borrower_capacity(SourceTables(spark, folder))


def risk_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """Loan count, mean rate and default share by term in months, over the loan view."""
    view = build_loan_fact_view(SourceTables(spark, folder))
    return view.groupBy(F.col("term_months").cast("int").alias("term_months")).agg(
        F.count(F.lit(1)).alias("loans"),
        mean("int_rate").alias("avg_rate"),
        share(in_class(F.col("loan_status_code"), DEFAULT_STATUSES)).alias("default_share"),
    )


_CODES = "(SELECT DISTINCT catalog, code_id, code FROM code_catalog)"

LOAN_FACT_VIEW_SQL = f"""
WITH codes AS {_CODES},
l AS (SELECT DISTINCT * FROM loan),
lt AS (SELECT DISTINCT loan_id, requested_amount, funded_amount, int_rate FROM loan_terms),
ps AS (SELECT DISTINCT loan_id, last_pymnt_d, next_pymnt_d, out_prncp, total_pymnt FROM payment_status)
SELECT l.loan_id, l.application_id, a.application_date,
       cs.code AS loan_status_code, cg.code AS grade_code, csg.code AS sub_grade_code,
       TRY_CAST(ct.code AS TINYINT) AS term_months,
       lt.requested_amount, lt.funded_amount, lt.int_rate,
       ps.last_pymnt_d, ps.next_pymnt_d, ps.out_prncp, ps.total_pymnt,
       cst.code AS state_code, cz.code AS zip3
FROM l
JOIN application a ON a.application_id = l.application_id
LEFT JOIN lt ON lt.loan_id = l.loan_id
LEFT JOIN ps ON ps.loan_id = l.loan_id
LEFT JOIN application_address ad ON ad.application_id = l.application_id
LEFT JOIN codes cs ON cs.catalog = 'loan_status' AND cs.code_id = l.loan_status_id
LEFT JOIN codes cg ON cg.catalog = 'grade' AND cg.code_id = l.grade_id
LEFT JOIN codes csg ON csg.catalog = 'sub_grade' AND csg.code_id = l.sub_grade_id
LEFT JOIN codes ct ON ct.catalog = 'term' AND ct.code_id = l.term_id
LEFT JOIN codes cst ON cst.catalog = 'state' AND cst.code_id = ad.state_id
LEFT JOIN codes cz ON cz.catalog = 'zip3' AND cz.code_id = ad.zip3_id
"""

BORROWER_CAPACITY_SQL = """
WITH l AS (SELECT DISTINCT loan_id, application_id FROM loan),
lt AS (SELECT DISTINCT loan_id, installment FROM loan_terms)
SELECT a.application_id, l.loan_id, f.annual_inc, f.dti, lt.installment,
       CASE WHEN f.annual_inc IS NOT NULL AND lt.installment IS NOT NULL
            THEN f.annual_inc::DOUBLE / 12 - lt.installment::DOUBLE END AS est_disposable_monthly
FROM application a
LEFT JOIN applicant_financials f ON f.application_id = a.application_id
LEFT JOIN l ON l.application_id = a.application_id
LEFT JOIN lt ON lt.loan_id = l.loan_id
"""

RISK_BY_TERM_SQL = f"""
WITH v AS ({LOAN_FACT_VIEW_SQL})
SELECT term_months::INTEGER AS term_months, count(*) AS loans, avg(int_rate)::DOUBLE AS avg_rate,
       avg(CASE WHEN loan_status_code IN ('Charged Off', 'Default') THEN 1.0 ELSE 0.0 END) AS default_share
FROM v GROUP BY term_months
"""
