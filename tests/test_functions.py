"""Column expressions against plain-Python statements of the same rules, and plan properties."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendwise.functions import dates, labels, numbers
from lendwise.plans import risk_reports as R
from lendwise.plans import warehouse as W
from lendwise.plans.wide_frame import build_wide_frame
from lendwise.sources.tables import SourceTables


def half_away(value: Fraction, places: int) -> float:
    """``value`` rounded to ``places`` decimals, ties away from zero, computed on exact fractions."""
    scaled = abs(value) * 10 ** places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if value < 0 else 1
    return float(Decimal(sign * whole) / Decimal(10 ** places))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(-10 ** 6, 10 ** 6).filter(bool),
                          st.integers(0, 4), st.integers(0, 2)), min_size=50, max_size=200))
def test_round_ratio_is_exact_half_away_from_zero(spark, cases):
    rows = [(n, d, p, s) for n, d, p, s in cases]
    frame = spark.createDataFrame(rows, "n long, d long, p int, s int")
    out = []
    for places in range(5):
        for scale in range(3):
            part = frame.filter((F.col("p") == places) & (F.col("s") == scale))
            num = (F.col("n") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
            den = (F.col("d") / F.lit(10 ** scale)).cast(f"decimal(38,{scale})")
            out += [(r.n, r.d, places, scale, r.v) for r in part.select(
                "n", "d", numbers.round_ratio(num, den, places, scale=scale).alias("v")).collect()]
    assert len(out) == len(rows)
    for n, d, places, scale, got in out:
        assert got == half_away(Fraction(n, d), places), (n, d, places, scale, got)


def test_round_ratio_rounds_ties_up_where_doubles_fall_short(spark):
    row = spark.range(1).select(
        numbers.round_ratio(F.lit(Decimal("2.01")).cast("decimal(16,2)"), F.lit(2), 2, scale=2).alias("a"),
        numbers.round_ratio(F.lit(-5), F.lit(2), 0).alias("b"),
        numbers.round_ratio(F.lit(1), F.lit(0), 2).alias("c")).first()
    assert (row.a, row.b, row.c) == (1.01, -3.0, None)


def test_income_brackets_and_dti_bands_at_their_edges(spark):
    values = [None, -1, 0, 39999.99, 40000, 59999.99, 60000, 80000, 119999.99, 120000, 149999.99, 150000, 10 ** 7]
    frame = spark.createDataFrame([(None if v is None else Decimal(str(v)),) for v in values], "x decimal(14,2)")
    got = [r.b for r in frame.select(labels.income_bracket(F.col("x")).alias("b")).collect()]
    assert got == ["Sin dato", "<40k", "<40k", "<40k", "40-60k", "40-60k", "60-80k", "80-120k", "80-120k",
                   "120-150k", "120-150k", ">150k", ">150k"]
    dti = [None, -1, -0.01, 0, 4.99, 5, 44.99, 45, 99.99, 100, 999]
    frame = spark.createDataFrame([(None if v is None else Decimal(str(v)),) for v in dti], "x decimal(6,2)")
    low = frame.select(labels.dti_band_low(F.col("x")).alias("lo"))
    got = [(r.lo, r.lab) for r in low.select("lo", labels.dti_band_label(F.col("lo")).alias("lab")).collect()]
    assert got == [(None, None), (None, None), (None, None), (0, "0-5"), (0, "0-5"), (5, "5-10"),
                   (40, "40-45"), (45, "45-100"), (45, "45-100"), (None, None), (None, None)]


def test_zero_date_rules(spark):
    frame = spark.createDataFrame([(datetime.date(1, 1, 1),), (None,), (datetime.date(2015, 3, 1),)], "d date")
    got = frame.select(dates.is_valid_date(F.col("d")).alias("v"), dates.is_valid_or_null(F.col("d")).alias("n"),
                       dates.date_key(F.col("d")).alias("k")).collect()
    assert [(r.v, r.n, r.k) for r in got] == [(False, False, 10101), (None, True, None), (True, True, 20150301)]


def test_reports_do_not_depend_on_partitioning(spark, medium_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            t = SourceTables(spark, medium_dir)
            t.override("loan", t.loan.repartition(int(parts)))
            wide = build_wide_frame(t)
            results.append([sorted(tuple(r) for r in f(wide).collect()) for f in
                            (R.yearly_trend, R.risk_by_purpose, R.risk_by_state)])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_upsert_into_empty_warehouse_equals_full_load(spark, small_dir, tmp_path):
    full = W.Warehouse(spark, str(tmp_path / "full"))
    W.full_load(full, SourceTables(spark, small_dir))
    inc = W.Warehouse(spark, str(tmp_path / "inc"))
    W.incremental_load(inc, SourceTables(spark, small_dir))
    for name in ("fact_originations", "fact_performance_snapshot", "dim_code", "dim_location"):
        assert sorted(map(tuple, full.read(name).collect()), key=repr) == \
            sorted(map(tuple, inc.read(name).collect()), key=repr)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_and_no_cartesian_product(spark, medium_dir):
    t = SourceTables(spark, medium_dir)
    wide = build_wide_frame(t)
    wh = W.ephemeral_warehouse(spark, t)
    for frame in (R.yearly_trend(wide), R.best_segments(wide), W.build_fact_originations(wh, t),
                  W.build_fact_performance(wh, t)):
        plan = _plan(frame)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in plan, banned


def test_decodes_share_one_broadcast(spark, medium_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(build_wide_frame(SourceTables(spark, medium_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("ReusedExchange") >= 5


def _tables_read(frame) -> set[str]:
    return {os.path.basename(path).removesuffix(".parquet") for path in frame.inputFiles()}


def test_reports_read_only_the_tables_they_need(spark, medium_dir):
    purposes = R.risk_by_purpose_report(spark, medium_dir)
    assert _tables_read(purposes) == {"loan", "application", "code_catalog"}
    t = SourceTables(spark, medium_dir)
    fact = W.build_fact_originations(W.ephemeral_warehouse(spark, t), t, "decision_date_id", "funded_amount", "int_rate")
    assert _tables_read(fact) == {"loan", "application", "loan_terms"}


def test_named_columns_equal_those_of_the_whole_frame(spark, small_dir):
    def rows(frame, *names):
        return sorted(map(tuple, frame.select("loan_id", *names).collect()), key=repr)

    t = SourceTables(spark, small_dir)
    wide = build_wide_frame(t)
    for names in (["state_code", "income_bracket"], ["year", "residual_balance_ratio"], ["emp_length", "open_acc"]):
        assert rows(build_wide_frame(t, "loan_id", *names), *names) == rows(wide, *names)
    wh = W.ephemeral_warehouse(spark, t)
    names = ["purpose_key", "int_rate"]
    assert rows(W.build_fact_originations(wh, t, "loan_id", *names), *names) == rows(W.build_fact_originations(wh, t), *names)
