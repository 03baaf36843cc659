"""Early warnings: labels against DuckDB, no look into the future, and useful scores."""

import os

from pyspark.sql import functions as F

from lendwise.plans import early_warning as E
from lendwise.sources.tables import SourceTables
from tests.conftest import assert_same_rows, data_root


def ranked_right(rows):
    """Share of (bad, good) pairs in which the bad loan has the higher score."""
    scores = sorted((r.probability, r.label) for r in rows)
    good = right = bad = 0
    for _, label in scores:
        if label:
            bad, right = bad + 1, right + good
        else:
            good += 1
    return right / (good * bad), bad


def test_labels_and_scores(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scored = E.delinquency_early_warning(spark, folder).cache()
    assert_same_rows(scored.select("loan_id", "label"), folder, E.WARNED_LOANS_SQL)
    rows = scored.collect()
    assert all(0 <= r.probability <= 1 for r in rows)
    share, bad = ranked_right(rows)
    assert bad >= 100 and share >= 0.65, (share, bad)


def test_later_history_changes_no_score(spark, odd_dir, tmp_path):
    t = SourceTables(spark, odd_dir)
    history = spark.read.parquet(t.path("payment_history"))
    past = history.where(F.col("snapshot_date") < "2020-07-01")
    for name in ("code_catalog", "application", "loan", "loan_terms", "applicant_financials", "credit_history", "employment"):
        os.symlink(t.path(name), tmp_path / f"{name}.parquet")
    past.write.parquet(str(tmp_path / "payment_history.parquet"))
    with_future = {r.loan_id: r.probability for r in E.delinquency_early_warning(spark, odd_dir).collect()}
    without = E.delinquency_early_warning(spark, str(tmp_path)).collect()
    assert len(without) == len(with_future) > 0
    assert all(r.label == 0 and abs(r.probability - with_future[r.loan_id]) < 1e-6 for r in without)


def test_record_of_one_loan(spark):
    # A made-up loan that is late once, recovers, misses a month and then falls behind.
    states = spark.createDataFrame([(1, 0, "Current", 0), (1, 1, "In Grace Period", 10), (1, 2, "Current", None), (1, 4, "Current", 0),
                                    (1, 6, "Default", 130)], "loan_id long, month int, status string, days_past_due int")
    got = {r.month: r for r in E.payment_records(states).collect()}
    assert {m: r.label for m, r in got.items()} == {0: 0, 1: 0, 2: 0, 4: 1}
    assert (got[4].late_months_3, got[4].late_months_12, got[4].worst_days_12, got[4].months_since_late) == (0, 1, 10, 3)
