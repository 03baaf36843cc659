"""Every source amount has one outcome, and the loaded ones are those that the facts hold."""

import pytest
from pyspark.sql import functions as F

from lendwise.plans import reconciliation as R
from lendwise.plans import warehouse as W
from lendwise.sources.tables import SourceTables
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("size", ["medium_dir", "odd_dir"])
def test_matches_duckdb_and_the_stored_facts(spark, request, tmp_path, size):
    folder = request.getfixturevalue(size)
    accounted = R.source_warehouse_reconciliation(spark, folder, str(tmp_path))
    assert_same_rows(accounted, folder, R.RECONCILIATION_SQL)
    assert R.differences(W.Warehouse(spark, str(tmp_path)), accounted).count() == 0


def test_a_fact_that_lost_money_is_reported(spark, small_dir, tmp_path):
    wh, t = W.Warehouse(spark, str(tmp_path)), SourceTables(spark, small_dir)
    W.full_load(wh, t)
    accounted = R.account_for_amounts(wh, t)
    # One amount is changed for the test.
    fact = wh.read("fact_originations")
    lost = fact.where("funded_amount > 0").agg(F.min("loan_id")).first()[0]
    accounted = spark.createDataFrame(accounted.collect(), accounted.schema)
    wh.write("fact_originations", fact.withColumn("funded_amount", F.when(F.col("loan_id") != lost, F.col("funded_amount"))))
    assert [r.measure for r in R.differences(wh, accounted).collect()] == ["funded_amount"]
