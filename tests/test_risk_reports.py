"""The five risk reports against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from lendwise.plans import risk_reports as R
from tests.conftest import assert_same_rows

CASES = [
    (R.yearly_trend_report, R.YEARLY_TREND_SQL, True),
    (R.best_segments_report, R.BEST_SEGMENTS_SQL, False),
    (R.risk_by_purpose_report, R.RISK_BY_PURPOSE_SQL, False),
    (R.risk_by_dti_report, R.RISK_BY_DTI_SQL, True),
    (R.risk_by_state_report, R.RISK_BY_STATE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_duckdb(spark, medium_dir, job, sql, ordered):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_trend_has_rows_at_smallest_size(spark, small_dir):
    rows = R.yearly_trend_report(spark, small_dir).collect()
    assert len(rows) >= 2
    assert [r.year for r in rows] == sorted(r.year for r in rows)
