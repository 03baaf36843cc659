"""Warehouse loads: exact keys against DuckDB, reruns, growth, upserts and the writer lock."""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from lendwise.operators.merge import insert_if_absent, upsert
from lendwise.plans import warehouse as W
from lendwise.plans import warehouse_jobs as J
from lendwise.sources.tables import SourceTables
from tests.conftest import assert_same_rows

LOAD_CASES = [
    (J.load_code_dimensions, W.LOAD_CODE_DIMENSIONS_SQL),
    (J.load_employment_length_dimension, W.LOAD_EMPLOYMENT_LENGTH_DIMENSION_SQL),
    (J.load_sub_grade_dimension, W.LOAD_SUB_GRADE_DIMENSION_SQL),
    (J.load_location_dimension, W.LOAD_LOCATION_DIMENSION_SQL),
    (J.load_date_dimension, W.LOAD_DATE_DIMENSION_SQL),
    (J.load_fact_originations, W.LOAD_FACT_ORIGINATIONS_SQL),
    (J.load_fact_performance, W.LOAD_FACT_PERFORMANCE_SQL),
    (J.full_warehouse_load, W.FULL_WAREHOUSE_LOAD_SQL),
]

ANALYSIS_CASES = [
    (J.calendar_date_range, J.CALENDAR_DATE_RANGE_SQL, False),
    (J.warehouse_yearly_averages, J.WAREHOUSE_YEARLY_AVERAGES_SQL, True),
    (J.monthly_origination_volume, J.MONTHLY_ORIGINATION_VOLUME_SQL, True),
    (J.warehouse_delinquency_by_purpose, J.WAREHOUSE_DELINQUENCY_BY_PURPOSE_SQL, True),
    (J.outstanding_principal_by_status, J.OUTSTANDING_PRINCIPAL_BY_STATUS_SQL, False),
]


@pytest.mark.parametrize("job,sql", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
@pytest.mark.parametrize("size", ["medium_dir", "odd_dir"])
def test_load_into_empty_warehouse_matches_duckdb(spark, request, tmp_path, size, job, sql):
    folder = request.getfixturevalue(size)
    assert_same_rows(job(spark, folder, str(tmp_path)), folder, sql)


@pytest.mark.parametrize("job,sql,ordered", ANALYSIS_CASES, ids=[c[0].__name__ for c in ANALYSIS_CASES])
@pytest.mark.parametrize("size", ["medium_dir", "odd_dir"])
def test_fact_analysis_matches_duckdb(spark, request, size, job, sql, ordered):
    folder = request.getfixturevalue(size)
    assert_same_rows(job(spark, folder), folder, sql, ordered=ordered)


def _snapshot(wh: W.Warehouse) -> dict[str, list]:
    out = {}
    for name in W.DDL:
        out[name] = sorted((tuple(r) for r in wh.read(name).collect()), key=repr)
    return out


def test_rerun_changes_no_table_and_no_key(spark, small_dir, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    t = SourceTables(spark, small_dir)
    W.full_load(wh, t)
    first = _snapshot(wh)
    W.full_load(wh, t)
    assert _snapshot(wh) == first


def test_new_codes_get_new_keys_and_old_keys_stay(spark, small_dir, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    t = SourceTables(spark, small_dir)
    W.extend_code_dimensions(wh, t)
    before = {(r.dimension, r.code): r.member_key for r in wh.read("dim_code").collect()}
    # A made-up new purpose code arrives with the next extract.
    extra = spark.createDataFrame([("purpose", 999, "solar_roof", None, None)], t.code_catalog.schema)
    t.override("code_catalog", t.code_catalog.unionByName(extra))
    W.extend_code_dimensions(wh, t)
    after = {(r.dimension, r.code): r.member_key for r in wh.read("dim_code").collect()}
    assert {k: v for k, v in after.items() if k in before} == before
    purpose_max = max(v for (d, _), v in before.items() if d == "purpose")
    assert after[("purpose", "solar_roof")] == purpose_max + 1


def test_location_pairs_with_null_parts_are_not_duplicated(spark, small_dir, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    t = SourceTables(spark, small_dir)
    W.extend_location(wh, t)
    W.extend_location(wh, t)
    rows = wh.read("dim_location").collect()
    pairs = [(r.state_code, r.zip3) for r in rows]
    assert len(pairs) == len(set(pairs))
    assert len({r.location_key for r in rows}) == len(rows)


def test_calendar_attributes(spark):
    frame = spark.createDataFrame([(datetime.date(2016, 1, 3), datetime.date(2016, 1, 4))],
                                  "start_date date, end_date date")
    rows = {r.date_id: r for r in W.calendar_days(frame).collect()}
    sunday = rows[20160103]
    assert (sunday.day_of_week, sunday.day_name, sunday.week_of_year) == (1, "Sunday", 53)
    assert (sunday.month_name, sunday.quarter_name) == ("January", "Q1")
    assert rows[20160104].week_of_year == 1


def test_calendar_default_without_dates(spark, small_dir):
    t = SourceTables(spark, small_dir)
    for name in W.CALENDAR_SOURCES:
        t.override(name, t.table(name).limit(0))
    row = W.calendar_range(t).first()
    assert (row.start_date, row.end_date) == (datetime.date(2007, 1, 1), datetime.date(2030, 12, 31))


def test_second_writer_is_refused(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    with wh.lock():
        with pytest.raises(W.WriterBusyError):
            with W.Warehouse(spark, str(tmp_path)).lock():
                pass
    with wh.lock():
        pass
    assert os.listdir(tmp_path / "_writers") == []


def test_marker_of_a_dead_writer_expires(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    os.makedirs(tmp_path / "_writers")
    # A made-up marker left a day ago by a writer that never finished.
    stale = f"{time.time_ns() - 86400 * 10 ** 9:020d}-deadbeef"
    (tmp_path / "_writers" / stale).touch()
    with wh.lock():
        pass
    assert os.listdir(tmp_path / "_writers") == [stale]


def test_upsert_overwrites_with_nulls_and_keeps_the_rest(spark):
    # Made-up stored and incoming rows.
    stored = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "k bigint, v int, s string")
    incoming = spark.createDataFrame([(2, None, "B"), (3, 30, "c")], "k bigint, v int, s string")
    got = sorted(tuple(r) for r in upsert(stored, incoming, ["k"]).collect())
    assert got == [(1, 10, "a"), (2, None, "B"), (3, 30, "c")]


def test_insert_if_absent_never_duplicates(spark):
    # Made-up dimension and incoming codes, each incoming code repeated.
    existing = spark.createDataFrame([(1, "b"), (2, "d")], "key int, code string")
    incoming = spark.createDataFrame([("a",), ("b",), ("a",), ("e",), (None,), (None,)], "code string")
    new = insert_if_absent(existing, incoming, "key", ["code"])
    merged = {r.code: r.key for r in existing.unionByName(new.select("key", "code")).collect()}
    assert merged == {None: 3, "a": 4, "b": 1, "d": 2, "e": 5}
    assert existing.unionByName(new.select("key", "code")).count() == 5


def test_incremental_load_merges_by_loan(spark, small_dir, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    first = SourceTables(spark, small_dir)
    first.override("loan", first.loan.filter(F.col("loan_id") % 3 != 0))
    W.full_load(wh, first)
    stored_before = {r.loan_id for r in wh.read("fact_performance_snapshot").collect()}
    second = SourceTables(spark, small_dir)
    second.override("loan", second.loan.filter(F.col("loan_id") % 2 != 0))
    W.incremental_load(wh, second)
    after = {r.loan_id for r in wh.read("fact_performance_snapshot").collect()}
    latest = {r.loan_id for r in W.build_fact_performance(wh, second).collect()}
    assert after == stored_before | latest
    assert wh.read("fact_performance_snapshot").groupBy("loan_id").count().filter("count > 1").count() == 0


def test_loaded_warehouse_has_no_orphans_and_no_duplicate_keys(spark, small_dir, tmp_path):
    orphans = J.warehouse_reference_audit(spark, small_dir, str(tmp_path)).collect()
    assert len(orphans) == len(J.FACT_REFERENCES)
    assert all(r.orphan_rows == 0 for r in orphans), [r for r in orphans if r.orphan_rows]
    wh = W.Warehouse(spark, str(tmp_path))
    assert J.audit_warehouse_keys(wh).count() == 0


def test_warehouse_audits_find_planted_violations(spark, small_dir, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    W.full_load(wh, SourceTables(spark, small_dir))
    fact = wh.read("fact_originations")
    # A made-up fact row pointing at a purpose key no dimension holds, repeating a stored loan id.
    bad = fact.limit(1).withColumn("purpose_key", F.lit(99999))
    wh.write("fact_originations", fact.unionByName(bad))
    orphans = {r.child: r.orphan_rows for r in J.audit_warehouse_references(wh).collect()}
    assert orphans["fact_originations.purpose_key"] == 1
    dups = J.audit_warehouse_keys(wh).collect()
    assert [(r.table_name, r.copies) for r in dups] == [("fact_originations", 2)]


def test_collated_codes_keep_their_keys_when_respelled(spark, small_dir, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path), code_collation="UNICODE_CI_AI")
    t = SourceTables(spark, small_dir)
    W.extend_code_dimensions(wh, t)
    before = {(r.dimension, r.code): r.member_key for r in wh.read("dim_code").collect()}
    # Made-up respellings of existing codes in the next extract, plus one genuinely new code.
    catalog = t.code_catalog
    respelled = catalog.filter(F.col("catalog") == "disbursement_method").withColumn(
        "code", F.lower("code")).withColumn("code_id", F.col("code_id") + 1000)
    extra = spark.createDataFrame([("disbursement_method", 2000, "Wire", None, None)], catalog.schema)
    t.override("code_catalog", catalog.unionByName(respelled).unionByName(extra))
    W.extend_code_dimensions(wh, t)
    after = {(r.dimension, r.code): r.member_key for r in wh.read("dim_code").collect()}
    assert {k: v for k, v in after.items() if k in before} == before
    assert [k for k in after if k not in before] == [("disbursement_method", "Wire")]
    keys = {r.list_key: r.member_key for r in W.dimension_key_lookup(wh, t).collect()}
    cash = before[("disbursement_method", "Cash")]
    ids = {r.code_id: r.code for r in t.code_catalog.filter(F.col("catalog") == "disbursement_method").collect()}
    from lendwise.sources.tables import code_list_key
    lookup = spark.createDataFrame([(i,) for i in ids], "code_id int").select(
        "code_id", code_list_key("disbursement_method", F.col("code_id")).alias("lk")).collect()
    mapped = {ids[r.code_id]: keys.get(r.lk) for r in lookup}
    assert mapped["cash"] == mapped["Cash"] == cash


def test_dimension_after_insert_keeps_stored_rows(spark):
    from lendwise.operators.merge import with_new_members
    # Made-up stored members keyed 1..3 and incoming codes, each twice.
    stored = spark.createDataFrame([(1, "a"), (2, "c"), (3, "e")], "member_key int, code string")
    incoming = spark.createDataFrame([(c,) for c in "abcdf" * 2], "code string")
    got = {r.code: r.member_key for r in with_new_members(stored, incoming, "member_key", ["code"]).collect()}
    assert got == {"a": 1, "c": 2, "e": 3, "b": 4, "d": 5, "f": 6}
