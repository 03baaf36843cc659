"""Streaming jobs: final results equal the batch answer, restarts and replays count nothing twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwise.functions.dates import is_valid_date
from lendwise.sources.tables import SourceTables
from lendwise.streaming import intake, payment_state


def _batch_intake(applications):
    rows = applications.filter(is_valid_date(F.col("application_date")))
    return sorted(tuple(r) for r in rows.groupBy(F.trunc("application_date", "month").alias("m")).agg(
        F.count(F.lit(1)), F.count_distinct("borrower_id")).collect())


def _result(frame):
    return sorted(tuple(r) for r in frame.select("month_start", "applications", "borrowers").collect())


def test_intake_resumes_from_checkpoint_without_double_counting(spark, medium_dir, tmp_path):
    apps = SourceTables(spark, medium_dir).application
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    parts = apps.withColumn("__part", F.pmod(F.col("application_id"), F.lit(4)))
    # The extract arrives as files: two now, two after the first run.
    for p in (0, 1):
        parts.filter(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(source)
    intake.run_intake(spark, source, out, files_per_batch=1)
    for p in (2, 3):
        parts.filter(F.col("__part") == p).drop("__part").coalesce(1).write.mode("append").parquet(source)
    got = intake.run_intake(spark, source, out, files_per_batch=1)
    assert _result(got) == _batch_intake(apps)
    again = intake.run_intake(spark, source, out, files_per_batch=1)
    assert _result(again) == _batch_intake(apps)


def test_replayed_intake_batch_rebuilds_the_same_version(spark, tmp_path):
    out = str(tmp_path)
    # Made-up micro-batch rows (month, applications delta, first-seen borrowers delta).
    batch = spark.createDataFrame([("2020-01-01", 1, 1), ("2020-01-01", 1, 0)],
                                  "month_start string, applications int, borrowers int").withColumn(
        "month_start", F.col("month_start").cast("date"))
    merge = intake._merge_batch(out)
    merge(batch, 0)
    merge(batch, 1)
    merge(batch, 1)
    row = intake.read_intake(spark, out).first()
    assert (row.applications, row.borrowers) == (4, 2)


def test_payment_state_keeps_one_row_per_loan(spark, medium_dir, tmp_path):
    pay = SourceTables(spark, medium_dir).payment_status
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    # Copies of the same rows arrive in different files.
    pay.coalesce(1).write.mode("append").parquet(source)
    pay.filter(F.col("loan_id") % 3 == 0).coalesce(1).write.mode("append").parquet(source)
    state = payment_state.run_payment_state(spark, source, out, files_per_batch=1)
    assert state.count() == pay.select("loan_id").distinct().count()
    assert state.groupBy("loan_id").count().filter("count > 1").count() == 0
    again = payment_state.run_payment_state(spark, source, out, files_per_batch=1)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, state.collect()), key=repr)


def test_stream_results_match_duckdb(spark, medium_dir, tmp_path):
    from tests.conftest import assert_same_rows
    assert_same_rows(intake.stream_application_intake(spark, medium_dir, str(tmp_path / "a")), medium_dir,
                     intake.STREAM_APPLICATION_INTAKE_SQL)
    assert_same_rows(payment_state.stream_payment_latest_state(spark, medium_dir, str(tmp_path / "p")),
                     medium_dir, payment_state.STREAM_PAYMENT_LATEST_STATE_SQL)
