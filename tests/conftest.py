"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from lendwise.session import build_session

SOURCE_TABLES = (
    "code_catalog", "application", "loan", "loan_terms", "applicant_financials",
    "application_address", "credit_history", "employment", "payment_status",
    "hardship_case", "settlement_case", "dump_lines", "loan_changes", "payment_status_changes", "book_dump_lines",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lendwise-tests-")
    session = build_session(
        master="local[8]", app_name="lendwise-tests", shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g", "spark.checkpoint.dir": f"{scratch}/checkpoints",
                    "spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each source table registered as a view."""
    con = duckdb.connect()
    for name in [*SOURCE_TABLES, "payment_history"]:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    return value


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False, tol: float = 1e-9):
    """Compare a Spark result with DuckDB's answer to ``sql``, column by column."""
    columns, expected = duck_rows(folder, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == columns, (spark_df.columns, columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert all(_close(g, w, tol) for g, w in zip(got, want)), (got, want)
