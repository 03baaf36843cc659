"""The wide loan frame: one analytic row per loan, the shared input of the risk reports.

Joins are grouped by key so that each exchange is reused: the loan-keyed
tables (loan, terms, payment state) meet on ``loan_id``; the result is dealt
anew once, on ``application_id``, to meet the application and its one-to-one
satellites. Code lists are broadcast, so decoding adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import labels as L
from lendwise.functions.dates import is_valid_date
from lendwise.functions.numbers import safe_ratio
from lendwise.operators.decode import decode_many
from lendwise.operators.grain import one_row_per_key
from lendwise.sources.tables import SourceTables


# Tables joined to the loan, in order: join key, and the columns each wide column takes from them.
# A marker column of a table records whether its row exists, because a missing row leaves some
# labels NULL instead of taking their default.
_JOINED = {
    "loan_terms": ("loan_id", {
        "funded_amount": ["funded_amount"], "int_rate": ["int_rate"],
        "performance_score": ["funded_amount"], "residual_balance_ratio": ["funded_amount"]}),
    "payment_status": ("loan_id", {
        "total_pymnt": ["total_pymnt"], "total_rec_prncp": ["total_rec_prncp"], "recoveries": ["recoveries"],
        "out_prncp": ["out_prncp"], "performance_score": ["total_pymnt"], "residual_balance_ratio": ["out_prncp"]}),
    "application": ("application_id", {"purpose": ["purpose_id"], "year": ["application_date"]}),
    "applicant_financials": ("application_id", {
        "annual_inc": ["annual_inc"], "dti": ["dti"], "income_bracket": ["annual_inc"]}),
    "employment": ("application_id", {"emp_length": ["emp_length_id"], "home_ownership": ["home_ownership_id"]}),
    "application_address": ("application_id", {"state_code": ["state_id"]}),
    "credit_history": ("application_id", {"open_acc": ["open_acc"], "revol_bal": ["revol_bal"]}),
}

# Wide columns decoded from a code list: the list and the id column.
_DECODED = {
    "loan_status": ("loan_status", "loan_status_id"), "grade_code": ("grade", "grade_id"),
    "purpose": ("purpose", "purpose_id"), "emp_length": ("emp_length", "emp_length_id"),
    "home_ownership": ("home_ownership", "home_ownership_id"), "state_code": ("state", "state_id"),
}


def _expressions() -> dict[str, F.Column]:
    """Every wide column over the joined and decoded rows."""
    def label(name: str, default: str, table: str | None = None) -> F.Column:
        known = F.coalesce(f"__{name}", F.lit(default))
        return F.when(F.col(f"__has_{table}"), known) if table else known

    state = F.nullif(F.col("__state_code"), F.lit("Unspecified"))
    return {
        "loan_id": F.col("loan_id"),
        "loan_status": label("loan_status", L.UNKNOWN_STATUS),
        "grade_code": label("grade_code", L.UNKNOWN_GRADE),
        "purpose": label("purpose", L.UNKNOWN_PURPOSE, "application"),
        "emp_length": label("emp_length", L.UNKNOWN_EMP_LENGTH, "employment"),
        "home_ownership": label("home_ownership", L.UNKNOWN_HOME, "employment"),
        "state_code": F.when(F.col("__has_application_address"), F.coalesce(state, F.lit(L.UNKNOWN_STATE))),
        "year": F.year(F.when(is_valid_date(F.col("application_date")), F.col("application_date"))),
        "funded_amount": F.col("funded_amount"), "int_rate": F.col("int_rate"),
        "annual_inc": F.col("annual_inc"), "dti": F.col("dti"),
        "open_acc": F.col("open_acc").cast("int"), "revol_bal": F.col("revol_bal"),
        "total_pymnt": F.col("total_pymnt"), "total_rec_prncp": F.col("total_rec_prncp"),
        "recoveries": F.col("recoveries"), "out_prncp": F.col("out_prncp"),
        "income_bracket": L.income_bracket(F.col("annual_inc")),
        "performance_score": safe_ratio(F.col("total_pymnt"), F.col("funded_amount")),
        "residual_balance_ratio": safe_ratio(F.col("out_prncp"), F.col("funded_amount")),
    }


def build_wide_frame(t: SourceTables, *columns: str) -> DataFrame:
    """One row per distinct loan, with exact (decimal) measures; all columns, or those named.

    Only tables and code lists that a named column needs are joined.

    Columns: loan_id, loan_status, grade_code, purpose, emp_length,
    home_ownership, state_code, year, funded_amount, int_rate, annual_inc, dti,
    open_acc, revol_bal, total_pymnt, total_rec_prncp, recoveries, out_prncp,
    income_bracket, performance_score, residual_balance_ratio.

    Missing codes take defaults (status 'Unspecified', grade 'NA', purpose
    'other', employment 'Sin dato', home 'UNSPECIFIED', state 'NA'); purpose,
    employment, home and state stay NULL when their source row is missing.
    """
    expressions = _expressions()
    columns = columns or tuple(expressions)
    rows = one_row_per_key(t.loan.select("loan_id", "application_id", "loan_status_id", "grade_id"), "loan_id")
    for table, (key, uses) in _JOINED.items():
        needed = sorted({source for c in columns for source in uses.get(c, [])})
        if needed:
            side = t.table(table).select(key, *needed, F.lit(True).alias(f"__has_{table}"))
            rows = rows.join(one_row_per_key(side, key) if key == "loan_id" else side, key, "left")
    rows = decode_many(rows, t, [(*_DECODED[c], f"__{c}") for c in columns if c in _DECODED])
    return rows.select(*[expressions[c].alias(c) for c in columns])


def wide_loan_frame(t: SourceTables) -> DataFrame:
    """The wide frame with its published column types (measures as doubles)."""
    w = build_wide_frame(t)
    return w.select(
        "loan_id", "loan_status", "grade_code", "purpose", "emp_length", "home_ownership",
        "state_code", "year", "funded_amount",
        *[F.col(c).cast("double").alias(c) for c in ("int_rate", "annual_inc", "dti")],
        "open_acc", "revol_bal",
        *[F.col(c).cast("double").alias(c) for c in ("total_pymnt", "total_rec_prncp", "recoveries")],
        "income_bracket", "performance_score", "residual_balance_ratio",
    )


# DuckDB statement of the wide frame over the source tables; reports reuse it
# as a common table expression.
WIDE_FRAME_SQL = """
WITH codes AS (SELECT DISTINCT catalog, code_id, code FROM code_catalog),
l AS (SELECT DISTINCT loan_id, application_id, loan_status_id, grade_id FROM loan),
lt AS (SELECT DISTINCT loan_id, funded_amount, int_rate FROM loan_terms),
ps AS (SELECT DISTINCT loan_id, total_pymnt, total_rec_prncp, recoveries, out_prncp FROM payment_status),
base AS (
  SELECT l.loan_id,
         COALESCE(cs.code, 'Unspecified') AS loan_status,
         COALESCE(cg.code, 'NA') AS grade_code,
         CASE WHEN a.application_id IS NOT NULL THEN COALESCE(cp.code, 'other') END AS purpose,
         CASE WHEN e.application_id IS NOT NULL THEN COALESCE(ce.code, 'Sin dato') END AS emp_length,
         CASE WHEN e.application_id IS NOT NULL THEN COALESCE(ch.code, 'UNSPECIFIED') END AS home_ownership,
         CASE WHEN ad.application_id IS NOT NULL THEN
              CASE WHEN cst.code IS NULL OR cst.code = 'Unspecified' THEN 'NA' ELSE cst.code END END AS state_code,
         CASE WHEN a.application_date > DATE '0001-01-01' THEN year(a.application_date) END AS year,
         lt.funded_amount, lt.int_rate, f.annual_inc, f.dti,
         c.open_acc, c.revol_bal, ps.total_pymnt, ps.total_rec_prncp, ps.recoveries, ps.out_prncp
  FROM l
  LEFT JOIN lt ON lt.loan_id = l.loan_id
  LEFT JOIN ps ON ps.loan_id = l.loan_id
  LEFT JOIN application a ON a.application_id = l.application_id
  LEFT JOIN applicant_financials f ON f.application_id = l.application_id
  LEFT JOIN employment e ON e.application_id = l.application_id
  LEFT JOIN application_address ad ON ad.application_id = l.application_id
  LEFT JOIN credit_history c ON c.application_id = l.application_id
  LEFT JOIN codes cs ON cs.catalog = 'loan_status' AND cs.code_id = l.loan_status_id
  LEFT JOIN codes cg ON cg.catalog = 'grade' AND cg.code_id = l.grade_id
  LEFT JOIN codes cp ON cp.catalog = 'purpose' AND cp.code_id = a.purpose_id
  LEFT JOIN codes ce ON ce.catalog = 'emp_length' AND ce.code_id = e.emp_length_id
  LEFT JOIN codes ch ON ch.catalog = 'home_ownership' AND ch.code_id = e.home_ownership_id
  LEFT JOIN codes cst ON cst.catalog = 'state' AND cst.code_id = ad.state_id
),
wide AS (
  SELECT *,
         CASE WHEN annual_inc IS NULL THEN 'Sin dato'
              WHEN annual_inc < 40000 THEN '<40k'
              WHEN annual_inc < 60000 THEN '40-60k'
              WHEN annual_inc < 80000 THEN '60-80k'
              WHEN annual_inc < 120000 THEN '80-120k'
              WHEN annual_inc < 150000 THEN '120-150k'
              ELSE '>150k' END AS income_bracket,
         CASE WHEN funded_amount <> 0 THEN total_pymnt::DOUBLE / funded_amount END AS performance_score,
         CASE WHEN funded_amount <> 0 THEN out_prncp::DOUBLE / funded_amount END AS residual_balance_ratio
  FROM base
)
"""

WIDE_LOAN_FRAME_SQL = WIDE_FRAME_SQL + """
SELECT loan_id, loan_status, grade_code, purpose, emp_length, home_ownership, state_code,
       year::INTEGER AS year, funded_amount, int_rate::DOUBLE AS int_rate, annual_inc::DOUBLE AS annual_inc,
       dti::DOUBLE AS dti, open_acc::INTEGER AS open_acc, revol_bal,
       total_pymnt::DOUBLE AS total_pymnt, total_rec_prncp::DOUBLE AS total_rec_prncp,
       recoveries::DOUBLE AS recoveries, income_bracket, performance_score, residual_balance_ratio
FROM wide
"""
