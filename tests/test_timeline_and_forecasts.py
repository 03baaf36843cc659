"""Versions, monthly statuses and forecasts against DuckDB statements and small cases worked out by hand."""

from __future__ import annotations

import pandas as pd
import pytest

from lendwise.plans import forecasts, loan_timeline
from tests.conftest import assert_same_rows

CASES = [
    (loan_timeline.loan_version_history, loan_timeline.LOAN_VERSION_HISTORY_SQL),
    (loan_timeline.load_monthly_status_fact, loan_timeline.MONTHLY_STATUS_FACT_SQL),
    (forecasts.repayment_forecast, forecasts.REPAYMENT_FORECAST_SQL),
]


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
@pytest.mark.parametrize("report, sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_its_statement(spark, medium_dir, odd_dir, extract, report, sql):
    folder = odd_dir if extract == "odd" else medium_dir
    assert_same_rows(report(spark, folder), folder, sql, tol=1e-7)


def test_periods_of_a_loan_never_overlap(spark, medium_dir):
    rows = loan_timeline.loan_version_history(spark, medium_dir).orderBy("loan_id", "version").collect()
    assert any(r.version > 1 for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert a.loan_id != b.loan_id or (b.version == a.version + 1 and a.valid_to is not None and a.valid_to <= b.valid_from)


def test_losses_of_one_grade():
    # Made up: half of the late loans are charged off each month, a tenth of the current ones turn late.
    moves = pd.DataFrame([
        ("A", "Current", "Current", 9, None), ("A", "Current", "Late", 1, None), ("A", "Late", "Charged Off", 5, None),
        ("A", "Late", "Late", 5, None), ("A", "Charged Off", "Current", 3, None), ("A", "Current", None, 1, 1000.0), ("A", "Odd", None, 1, 50.0),
    ], columns=["grade", "status", "next_status", "moves", "amount"])
    got = forecasts._expected_losses(2021)(moves)
    current, late, lost, want = 1000.0, 0.0, 0.0, []
    for _ in range(12):
        current, late, lost = current * 0.9, current * 0.1 + late * 0.5, lost + late * 0.5
        want.append(lost)
    assert got["expected_loss"].tolist() == pytest.approx(want) and set(got["start_amount"]) == {1050.0}


def test_losses_never_fall(spark, medium_dir):
    rows = forecasts.portfolio_loss_forecast(spark, medium_dir).orderBy("grade", "month").collect()
    assert len(rows) > 12 and len(rows) % 12 == 0
    for a, b in zip(rows, rows[1:]):
        assert a.grade != b.grade or a.expected_loss <= b.expected_loss <= b.start_amount
