"""Source readers: declared schemas, the JDBC query text and table versions."""

from __future__ import annotations

import os

from lendwise.operators.broadcast import MAX_BROADCAST_ROWS
from lendwise.operators.decode import decode
from lendwise.schemas import SOURCE_DDL, schema_of
from lendwise.sources import jdbc, storage
from lendwise.sources.tables import SourceTables


def test_every_extract_reads_with_its_declared_schema(spark, medium_dir):
    t = SourceTables(spark, medium_dir)
    for name in SOURCE_DDL:
        if os.path.exists(t.path(name)):
            frame = t.table(name)
            assert frame.schema == schema_of(name)
            assert frame.limit(1).count() == 1


def test_jdbc_query_maps_zero_dates_and_keeps_column_order():
    sql = jdbc.source_query("loan")
    assert sql.startswith("(SELECT `loan_id`, `application_id`, `decision_id`, CASE WHEN")
    assert "'0000-00-00' THEN '0001-01-01'" in sql
    assert sql.endswith("FROM loan) src")
    assert "CASE" not in jdbc.source_query("loan_terms")


def test_versions_become_current_only_when_complete(spark, tmp_path):
    root = str(tmp_path)
    assert storage.read_table(spark, root, "t") is None
    storage.write_table(spark.range(3), root, "t")
    # A made-up unfinished version folder: no completion marker, so readers skip it.
    os.makedirs(os.path.join(root, "t", "v99999999999999999999-unfinished"))
    assert storage.read_table(spark, root, "t").count() == 3
    storage.write_table(spark.range(5), root, "t")
    assert storage.read_table(spark, root, "t").count() == 5


def test_a_huge_list_of_employer_titles_leaves_other_lookups_broadcast(spark, small_dir):
    t = SourceTables(spark, small_dir)
    # Made-up employer titles, more than may be broadcast.
    titles = spark.range(MAX_BROADCAST_ROWS + 1).selectExpr(
        "'emp_title' AS catalog", "cast(id AS int) AS code_id", "concat('title ', id) AS code",
        "cast(NULL AS int) AS parent_id", "cast(NULL AS tinyint) AS years")
    t = t.with_tables({"code_catalog": t.code_catalog.union(titles)})
    assert t.catalog_is_small
    assert t.code_lookup().count() == SourceTables(spark, small_dir).code_lookup().count()
    people = spark.createDataFrame([(7,), (None,)], "emp_title_id int")
    assert {r.title for r in decode(people, t, "emp_title", "emp_title_id", "title").collect()} == {"title 7", None}
