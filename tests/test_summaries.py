"""Views and summaries against DuckDB statements of the same rules."""

from __future__ import annotations

import math

import pytest

from lendwise.plans import allocation as A
from lendwise.plans import portfolio as P
from lendwise.plans import wide_frame as W
from tests.conftest import duck_rows


def test_status_shares_sum_to_one(spark, medium_dir):
    rows = P.status_mix_by_vintage(spark, medium_dir).groupBy("year").sum("share").collect()
    assert rows and all(math.isclose(r[1], 1.0) for r in rows)


def test_settlement_term_rules(spark):
    # Made-up free-text terms covering the readable and unreadable forms.
    frame = spark.createDataFrame(
        [(1, " 12 "), (2, "N/A"), (3, ""), (4, None), (5, "121"), (6, "120"), (7, "-3"), (8, "3.5"),
         (9, "0006"), (10, "dieciocho"), (11, "99999999999999999999")],
        "loan_id bigint, settlement_term string")
    from pyspark.sql import functions as F
    from lendwise.functions.text import whole_months
    got = {r.loan_id: r.m for r in frame.select("loan_id", whole_months(F.col("settlement_term")).alias("m")).collect()}
    assert got == {1: 12, 2: None, 3: None, 4: None, 5: None, 6: 120, 7: None, 8: None, 9: 6, 10: None, 11: None}


def test_approx_quantiles_within_rank_tolerance(spark, medium_dir):
    _, wide = duck_rows(medium_dir, W.WIDE_FRAME_SQL + " SELECT grade_code, annual_inc::DOUBLE FROM wide "
                                                      "WHERE annual_inc IS NOT NULL")
    groups: dict[str, list[float]] = {}
    for grade, inc in wide:
        groups.setdefault(grade, []).append(inc)
    rows = P.approx_income_quantiles_by_grade(spark, medium_dir).collect()
    assert {r.grade_code for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r.grade_code])
        n = len(values)
        assert r.loans == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
