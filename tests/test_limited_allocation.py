"""Allocation within limits against trying every vertex of small linear programs."""

import itertools
import random

import numpy as np
import pytest

from lendwise.plans.limited_allocation import Limits, allocate_within_limits, risk_limited_allocation

INPUTS = "grade_code string, purpose string, state_code string, funded_total long, margin double, default_share double"


def limits_of(rows, limits):
    """All limits as ``matrix @ amounts <= bounds``."""
    size = np.array([max(row[3], 0) for row in rows], float)
    states = sorted({row[2] for row in rows})
    in_state = np.array([[row[2] == state for row in rows] for state in states], float)
    over = np.array([row[5] for row in rows]) - limits.default_ceiling
    most = np.where([row[4] is None for row in rows], 0, limits.segment_growth * size)
    matrix = np.vstack([np.ones(len(rows)), in_state, over, np.eye(len(rows)), -np.eye(len(rows))])
    return matrix, np.concatenate([[size.sum()], limits.state_growth * in_state @ size, [0], most, np.zeros(len(rows))])


def best_by_vertices(rows, limits):
    matrix, bounds = limits_of(rows, limits)
    margin = np.array([row[4] or 0 for row in rows])
    best = 0.0
    for chosen in itertools.combinations(range(len(bounds)), len(rows)):
        corner = matrix[list(chosen)]
        if abs(np.linalg.det(corner)) > 1e-9:
            amounts = np.linalg.solve(corner, bounds[list(chosen)])
            if (matrix @ amounts <= bounds + 1e-6).all():
                best = max(best, float(margin @ amounts))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_equals_the_best_vertex(spark, seed):
    r = random.Random(seed)
    rows = [(grade, "car", state, r.choice([0, -5, 100, 300, 1000]), r.choice([None, r.uniform(-0.05, 0.2)]) if grade == "C"
             else r.uniform(0, 0.2), r.uniform(0, 0.2)) for grade in "ABC" for state in ("NY", "TX")]
    if seed == 0:  # nothing is risky, so the ceiling doesn't bind
        rows = [(*row[:5], 0.01) for row in rows]
    plan = {tuple(row)[:3]: row.amount for row in allocate_within_limits(spark, spark.createDataFrame(rows, INPUTS)).collect()}
    assert len(plan) == len(rows)
    amounts = np.array([plan[row[:3]] for row in rows])
    matrix, bounds = limits_of(rows, Limits())
    assert (matrix @ amounts <= bounds + 1e-6).all()
    assert float(np.dot([row[4] or 0 for row in rows], amounts)) == pytest.approx(best_by_vertices(rows, Limits()), rel=1e-5, abs=1e-6)


def test_no_segments(spark):
    assert allocate_within_limits(spark, spark.createDataFrame([], INPUTS)).count() == 0


def test_plan_of_a_book(spark, small_dir):
    plan = risk_limited_allocation(spark, small_dir)
    assert plan.columns == ["grade_code", "purpose", "state_code", "funded_total", "margin", "amount"]
    assert 0 < plan.agg({"amount": "sum"}).first()[0] <= plan.agg({"funded_total": "sum"}).first()[0] * (1 + 1e-9)
