"""Declared shapes of the source extracts and the warehouse tables.

One registry drives the readers (declared types), the audits (keys, foreign
keys, NOT NULL, widths, ranges) and the warehouse writers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

# --------------------------------------------------------------------------
# Source extracts, in declared column order (dump rows are positional).
# --------------------------------------------------------------------------

SOURCE_DDL: dict[str, str] = {
    "code_catalog": "catalog string, code_id int, code string, parent_id int, years tinyint",
    "application": (
        "application_id bigint, borrower_id bigint, source_system_code string, "
        "external_application_key string, application_date date, verification_status_id int, "
        "purpose_id int, application_type_id int, policy_code_id int, disbursement_method_id int, "
        "listing_id bigint"
    ),
    "loan": (
        "loan_id bigint, application_id bigint, decision_id bigint, decision_date date, "
        "loan_status_id int, sub_grade_id int, grade_id int, term_id int"
    ),
    "loan_terms": (
        "loan_id bigint, requested_amount int, funded_amount int, funded_amount_inv int, "
        "installment decimal(14,2), int_rate decimal(6,2)"
    ),
    "applicant_financials": (
        "application_id bigint, annual_inc decimal(14,2), annual_inc_joint decimal(14,2), "
        "dti decimal(6,2), dti_joint decimal(6,2)"
    ),
    "application_address": "application_id bigint, state_id int, zip3_id int",
    "credit_history": (
        "application_id bigint, earliest_cr_line date, last_credit_pull_d date, "
        "inq_last_6mths smallint, delinq_2yrs smallint, mths_since_last_delinq smallint, "
        "mths_since_last_record smallint, mths_since_recent_inq smallint, pub_rec smallint, "
        "total_acc smallint, open_acc smallint, revol_bal int, revol_util decimal(6,1)"
    ),
    "employment": "application_id bigint, emp_title_id int, emp_length_id int, home_ownership_id int",
    "payment_status": (
        "loan_id bigint, last_pymnt_d date, next_pymnt_d date, last_pymnt_amnt decimal(14,2), "
        "total_pymnt decimal(16,2), total_pymnt_inv decimal(16,2), total_rec_prncp decimal(16,2), "
        "total_rec_int decimal(16,2), total_rec_late_fee decimal(14,2), recoveries decimal(14,2), "
        "collection_recovery_fee decimal(14,2), out_prncp decimal(16,2), out_prncp_inv decimal(16,2), "
        "pymnt_plan tinyint"
    ),
    "hardship_case": (
        "loan_id bigint, hardship_type_id int, hardship_status_id int, hardship_loan_status_id int, "
        "hardship_amount decimal(14,2), hardship_start_date date, hardship_end_date date, "
        "payment_plan_start_date date, deferral_term smallint, hardship_length smallint, "
        "hardship_dpd smallint"
    ),
    "settlement_case": (
        "loan_id bigint, settlement_status_id int, debt_settlement_flag tinyint, "
        "debt_settlement_flag_date date, settlement_amount decimal(14,2), settlement_date date, "
        "settlement_percentage decimal(6,2), settlement_term string"
    ),
    "dump_lines": "file_name string, line_no int, line string",
    "book_dump_lines": "file_name string, line_no int, line string",
    # Tables that exist only as dump text.
    "listing": "listing_id bigint, initial_list_status_id int, url string",
    "borrower": "borrower_id bigint, external_borrower_key string",
}

# Changed source rows: the row as it was at modified_at, or as it last was if it was deleted then.
SOURCE_DDL |= {f"{name}_changes": f"{SOURCE_DDL[name]}, modified_at timestamp_ntz, deleted boolean"
               for name in ("loan", "payment_status")}

# Names of the code lists held in code_catalog, in a fixed order; a list's
# position tags its ids in the combined lookup of all lists.
CATALOGS = (
    "loan_status", "purpose", "grade", "sub_grade", "term", "home_ownership", "emp_length", "state",
    "zip3", "verification_status", "application_type", "disbursement_method", "policy_code",
    "settlement_status", "hardship_type", "hardship_status", "hardship_loan_status",
    "initial_list_status", "emp_title",
)


def schema_of(table: str) -> T.StructType:
    return T._parse_datatype_string(SOURCE_DDL[table])


# Tables keyed by loan_id whose repeated rows are exact copies of one another.
LOAN_KEYED = ("loan", "loan_terms", "payment_status", "hardship_case", "settlement_case")
# One-to-one satellites of an application.
APPLICATION_SATELLITES = ("applicant_financials", "application_address", "credit_history", "employment")
LOAN_SATELLITES = ("loan_terms", "payment_status", "hardship_case", "settlement_case")

# Primary and unique keys declared by the source schema.
PRIMARY_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("application", ("application_id",)),
    ("application", ("external_application_key",)),
    ("applicant_financials", ("application_id",)),
    ("application_address", ("application_id",)),
    ("credit_history", ("application_id",)),
    ("employment", ("application_id",)),
    ("loan", ("loan_id",)),
    ("loan_terms", ("loan_id",)),
    ("payment_status", ("loan_id",)),
    ("hardship_case", ("loan_id",)),
    ("settlement_case", ("loan_id",)),
    ("code_catalog", ("catalog", "code_id")),
    ("code_catalog", ("catalog", "code")),
]

# Date columns of the source tables, for the zero-date audit.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "application": ("application_date",),
    "loan": ("decision_date",),
    "credit_history": ("earliest_cr_line", "last_credit_pull_d"),
    "payment_status": ("last_pymnt_d", "next_pymnt_d"),
    "hardship_case": ("hardship_start_date", "hardship_end_date", "payment_plan_start_date"),
    "settlement_case": ("debt_settlement_flag_date", "settlement_date"),
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from a child column to a parent table or a code list."""

    child_table: str
    child_column: str
    parent: str                 # table name, or catalog name when parent_column is None
    parent_column: str | None = None

    @property
    def child(self) -> str:
        return f"{self.child_table}.{self.child_column}"


def _catalog_edges(table: str, columns: tuple[str, ...]) -> list[ForeignKey]:
    return [ForeignKey(table, c, c[: -len("_id")]) for c in columns]


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("loan", "application_id", "application", "application_id"),
    *[ForeignKey(t, "application_id", "application", "application_id") for t in APPLICATION_SATELLITES],
    *[ForeignKey(t, "loan_id", "loan", "loan_id") for t in LOAN_SATELLITES],
    *_catalog_edges("application", ("verification_status_id", "purpose_id", "application_type_id",
                                    "policy_code_id", "disbursement_method_id")),
    *_catalog_edges("loan", ("loan_status_id", "sub_grade_id", "grade_id", "term_id")),
    *_catalog_edges("application_address", ("state_id", "zip3_id")),
    *_catalog_edges("employment", ("emp_title_id", "emp_length_id", "home_ownership_id")),
    *_catalog_edges("hardship_case", ("hardship_type_id", "hardship_status_id", "hardship_loan_status_id")),
    *_catalog_edges("settlement_case", ("settlement_status_id",)),
]


@dataclass(frozen=True)
class ColumnRule:
    """One declared rule on a column: NOT NULL, a text width or a numeric range."""

    table: str
    column: str
    rule: str                   # 'not_null', 'max_length' or 'range'
    limit: str = ""             # human-readable bound
    low: float | None = None
    high: float | None = None
    length: int | None = None
    catalog: str | None = None  # for code_catalog rules: the code list they apply to


def _not_null(table: str, *columns: str) -> list[ColumnRule]:
    return [ColumnRule(table, c, "not_null") for c in columns]


_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}


def _number_ranges() -> list[ColumnRule]:
    """The range of every declared number column of a table with a key, read from the declarations above."""
    rules = []
    for table in dict.fromkeys(name for name, _ in PRIMARY_KEYS):
        for name, kind, p, sc in re.findall(r"(\w+) (decimal|int|smallint|tinyint)\b(?:\((\d+),(\d+)\))?", SOURCE_DDL[table]):
            if kind == "decimal":
                bound = 10 ** (int(p) - int(sc)) - 10 ** (-int(sc))
                rules.append(ColumnRule(table, name, "range", f"decimal({p},{sc})", -bound, bound))
            else:
                bound = 1 << (_INTEGER_BITS[kind] - 1)
                rules.append(ColumnRule(table, name, "range", kind, -bound, bound - 1))
    return rules


def _width(table: str, column: str, kind: str, length: int, catalog: str | None = None) -> ColumnRule:
    limit = f"{kind}({length})" if catalog is None else f"{catalog}: {kind}({length})"
    return ColumnRule(table, column, "max_length", limit, length=length, catalog=catalog)


# Declared width of the code column of each code list.
CODE_WIDTHS = {
    "verification_status": ("varchar", 32), "purpose": ("varchar", 64), "application_type": ("varchar", 16),
    "policy_code": ("varchar", 16), "disbursement_method": ("varchar", 16),
    "initial_list_status": ("varchar", 8), "state": ("varchar", 16), "zip3": ("char", 3),
    "emp_length": ("varchar", 32), "emp_title": ("varchar", 512), "grade": ("char", 1),
    "hardship_loan_status": ("varchar", 64), "hardship_status": ("varchar", 64),
    "hardship_type": ("varchar", 64), "home_ownership": ("varchar", 16), "loan_status": ("varchar", 64),
    "settlement_status": ("varchar", 64), "sub_grade": ("char", 2),
}

# Rules from the source DDL: NOT NULL columns, CHAR/VARCHAR widths (in
# characters) and the ranges of the declared numeric types.
COLUMN_RULES: list[ColumnRule] = [
    *_not_null("application", "application_id", "borrower_id", "source_system_code",
               "external_application_key", "application_date"),
    _width("application", "source_system_code", "char", 1),
    _width("application", "external_application_key", "char", 32),
    *_not_null("loan", "loan_id", "application_id"),
    *_not_null("loan_terms", "loan_id"),
    *_not_null("applicant_financials", "application_id"),
    *_not_null("application_address", "application_id"),
    *_not_null("credit_history", "application_id"),
    *_not_null("employment", "application_id"),
    *_not_null("payment_status", "loan_id"),
    *_not_null("hardship_case", "loan_id"),
    *_not_null("settlement_case", "loan_id"),
    _width("settlement_case", "settlement_term", "varchar", 64),
    *_not_null("code_catalog", "catalog", "code_id", "code"),
    *[_width("code_catalog", "code", kind, n, catalog) for catalog, (kind, n) in CODE_WIDTHS.items()],
    ColumnRule("code_catalog", "code", "range", "term: tinyint", -128, 127, catalog="term"),
    *_number_ranges(),
]


# --------------------------------------------------------------------------
# Delete rules of the source schema.
# --------------------------------------------------------------------------

# Deleting a parent row removes these child rows (ON DELETE CASCADE).
CASCADE_CHILDREN: dict[str, tuple[str, ...]] = {
    "loan": LOAN_SATELLITES,
    "application": APPLICATION_SATELLITES,
}
# An application that still has a loan cannot be deleted (ON DELETE RESTRICT).
RESTRICTING_CHILDREN: dict[str, tuple[str, ...]] = {"application": ("loan",)}


@dataclass
class Dimension:
    """A single-code warehouse dimension filled from one source code list."""

    name: str                   # warehouse table is dim_<name>
    catalog: str
    key_column: str = field(default="")
    code_column: str = field(default="")

    def __post_init__(self):
        self.key_column = self.key_column or f"{self.name}_key"
        self.code_column = self.code_column or f"{self.name}_code"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"


# The thirteen single-code dimensions, each filled from the code list of the
# same name.
CODE_DIMENSIONS: list[Dimension] = [
    Dimension(n, n) for n in (
        "purpose", "application_type", "verification_status", "policy_code",
        "disbursement_method", "grade", "term", "home_ownership", "loan_status",
        "settlement_status", "hardship_type", "hardship_status", "hardship_loan_status",
    )
]
