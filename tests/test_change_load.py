"""Facts change together, and changed source rows give what a full load of the changed source gives."""

import os

import pytest
from pyspark.sql import functions as F

from lendwise.plans import change_load as C
from lendwise.plans import warehouse as W
from lendwise.sources.tables import SourceTables
from tests.conftest import assert_same_rows

EXTRACTED = "2021-01-01 00:00:00"


def rows(wh):
    return {name: sorted(map(repr, wh.read(name).collect())) for name in W.FACTS}


@pytest.mark.parametrize("size", ["medium_dir", "odd_dir"])
def test_report_matches_duckdb(spark, request, tmp_path, size):
    folder = request.getfixturevalue(size)
    assert_same_rows(C.load_and_apply_changes(spark, folder, str(tmp_path)), folder, C.CHANGED_PERFORMANCE_SQL)


def test_facts_equal_a_full_load_and_untouched_parts_stay(spark, small_dir, tmp_path):
    wh, t = W.Warehouse(spark, str(tmp_path / "a"), fact_parts=64), SourceTables(spark, small_dir)
    few = {f"{n}_changes": t.table(f"{n}_changes").where("loan_id % 5 = 0") for n in C.CHANGED_TABLES}
    t = t.with_tables(few)
    W.full_load(wh, t, EXTRACTED)
    before = wh.commit()
    C.apply_changes(wh, t)
    after = wh.commit()
    for name in W.FACTS:
        old, new = (c["facts"][name]["versions"] for c in (before, after))
        assert 0 < sum(old.get(p) == v for p, v in new.items()) < len(new)
    assert after["changes_until"] > EXTRACTED
    # A rerun finds every change applied.
    C.apply_changes(wh, t)
    assert wh.commit() == after

    frames = {}
    for name in C.CHANGED_TABLES:
        latest = C.latest_changes(t.table(f"{name}_changes"), EXTRACTED)
        source = t.table(name)
        frames[name] = source.join(latest, "loan_id", "left_anti").select(source.columns).union(
            latest.where("not deleted").select(source.columns))
    whole = W.Warehouse(spark, str(tmp_path / "b"))
    W.full_load(whole, t.with_tables(frames))
    assert rows(wh) == rows(whole)


def test_changes_need_a_known_extract_time(spark, small_dir, tmp_path):
    with pytest.raises(ValueError):
        C.apply_changes(W.Warehouse(spark, str(tmp_path)), SourceTables(spark, small_dir))


def test_if_one_fact_fails_neither_changes(spark, small_dir, tmp_path):
    wh, t = W.Warehouse(spark, str(tmp_path)), SourceTables(spark, small_dir)
    W.full_load(wh, t)
    before = rows(wh)
    broken = t.payment_status.withColumn("out_prncp", F.raise_error(F.lit("unreadable file")).cast("decimal(16,2)"))
    later = t.with_tables({"payment_status": broken, "loan": t.loan.where("loan_id % 2 = 0")})
    for load in (W.full_load, W.incremental_load):
        with pytest.raises(Exception, match="unreadable file"):
            load(wh, later)
        assert rows(wh) == before
    assert os.listdir(tmp_path / "_writers") == []


def test_claim_is_renewed_and_a_lapsed_one_publishes_nothing(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path))
    with W._Lock(wh, ttl_seconds=1.5) as claim:
        first = os.listdir(tmp_path / "_writers")
        claim._done.wait(2.5)
        assert [m for m in os.listdir(tmp_path / "_writers") if m.endswith(claim.token)] != first
        with pytest.raises(W.WriterBusyError), W._Lock(W.Warehouse(spark, str(tmp_path)), ttl_seconds=1.5):
            pass
        claim.check()
        claim._done.set()
        claim._thread.join()
        claim._renewed -= 2 * 10**9
        with pytest.raises(W.WriterBusyError):
            wh.publish({})
