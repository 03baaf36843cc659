"""Work that grows with the book is dealt over more tasks, with the same results."""

import os
import re

import pytest
from lendwise.plans import default_model as D
from lendwise.plans import warehouse as W
from lendwise.streaming import intake


def plan_of(frame):
    return frame._jdf.queryExecution().toString()


def test_a_large_part_of_a_fact_is_written_by_several_tasks(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path), fact_parts=2)
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        ids = spark.range(0, 40_000, 1, 8).selectExpr("id AS loan_id", "hash(id) AS requested_amount")
        empty = spark.createDataFrame([], W.schema("fact_originations"))
        wh.write("fact_originations", empty.unionByName(ids, allowMissingColumns=True))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    for part, version in wh.commit()["facts"]["fact_originations"]["versions"].items():
        folder = tmp_path / "fact_originations" / version / f"part={part}"
        assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) > 1
    assert wh.read("fact_originations").select("loan_id").distinct().count() == 40_000


def test_the_regression_gets_its_rows_in_parts(spark, small_dir, monkeypatch):
    seen, fit = [], D.LogisticRegression.fit
    monkeypatch.setattr(D.LogisticRegression, "fit", lambda self, rows, *a: seen.append(rows.rdd.getNumPartitions()) or fit(self, rows, *a))
    monkeypatch.setattr(D, "TRAINING_ROWS_PER_TASK", 50)
    assert D.default_probability_model(spark, small_dir).count() > 0
    assert seen[0] > 3


def test_months_are_summed_before_they_meet_in_one_task(spark):
    # Made-up counts of two months.
    rows = spark.createDataFrame([("2020-01-01", 2, 1), ("2020-01-01", 3, 1), ("2020-02-01", 1, 1)], "m string, applications long, borrowers long")
    rows = rows.selectExpr("CAST(m AS DATE) AS month_start", "applications", "borrowers")
    summed = intake.add_months(rows.limit(0), rows)
    assert "Coalesce" not in plan_of(summed) and summed.rdd.getNumPartitions() == 1
    assert sorted((str(r.month_start), r.applications, r.borrowers) for r in summed.collect()) == [("2020-01-01", 5, 2), ("2020-02-01", 1, 1)]
