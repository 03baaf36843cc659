"""Reports over the payment history and the book's concentration, against DuckDB statements."""

from __future__ import annotations

import pytest

from lendwise.plans import loan_history as H
from tests.conftest import assert_same_rows

CASES = [
    (H.roll_rate_matrix, H.ROLL_RATE_MATRIX_SQL),
    (H.delinquency_episodes, H.DELINQUENCY_EPISODES_SQL),
    (H.vintage_default_curve, H.VINTAGE_DEFAULT_CURVE_SQL),
    (H.segment_concentration, H.SEGMENT_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("report, sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_its_statement(spark, medium_dir, report, sql):
    assert_same_rows(report(spark, medium_dir), medium_dir, sql)


def test_default_share_never_falls(spark, medium_dir):
    rows = H.vintage_default_curve(spark, medium_dir).orderBy("cohort", "month").collect()
    assert rows
    for a, b in zip(rows, rows[1:]):
        if a.cohort == b.cohort:
            assert b.month == a.month + 1 and b.default_share >= a.default_share
        else:
            assert b.month == 0
