"""Jobs over SQL dump text: parse a dumped table, restore all of them, check listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.schemas import schema_of
from lendwise.session import materialize, run_dir
from lendwise.sources import storage
from lendwise.sources.dumps import dump_tables, parse_table, statement_tuples
from lendwise.sources.tables import SourceTables

# Tables that exist in the source only as dump text.
DUMP_MANIFEST = ("listing", "borrower")


def parse_listing_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Typed listing rows from the listing dump text."""
    return parse_table(SourceTables(spark, folder).dump_lines, "listing")


def parse_borrower_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Typed borrower rows from the borrower dump text."""
    return parse_table(SourceTables(spark, folder).dump_lines, "borrower")


class MissingDumpError(RuntimeError):
    """A table named by the manifest has no dump file."""


def restore_tables(spark: SparkSession, lines: DataFrame, output_root: str,
                   manifest: tuple[str, ...] = DUMP_MANIFEST) -> DataFrame:
    """Rebuild each manifest table from its dump text and write it as a typed table.

    The manifest is checked against the files first, so a missing dump fails
    the job before anything is written. Tables are then written one by one,
    each replacing its previous version only once complete; a failure stops
    the job and leaves the tables already written intact. Returns one row per
    table with the number of tuples written.
    """
    present = {r.table for r in dump_tables(lines).select("table").distinct().collect()}
    missing = [t for t in manifest if t not in present]
    if missing:
        raise MissingDumpError(f"no dump file for: {', '.join(missing)}")
    # Written once, so that no table's restore reads the text again.
    tuples = materialize(spark, statement_tuples(lines), "dump-tuples")
    frames = []
    for table in manifest:
        path = storage.write_table(parse_table(lines, table, schema_of(table), tuples), output_root, table)
        frames.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def restore_source_tables(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Restore the dumped source tables into typed tables and report their row counts."""
    lines = SourceTables(spark, folder).dump_lines
    return restore_tables(spark, lines, output_root or run_dir(spark, "restore"))


def listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with no listing, a listing found in the dumps, or one missing from them."""
    t = SourceTables(spark, folder)
    listings = parse_table(t.dump_lines, "listing").groupBy("listing_id").agg(
        F.max(F.coalesce(F.col("url"), F.lit("")) == "").alias("url_missing"))
    # Counted per listing first: many applications have none, and their NULLs would meet in one task.
    rows = t.application.groupBy("listing_id").agg(F.count("*").alias("n")).join(listings, "listing_id", "left")
    found = F.col("url_missing").isNotNull()
    outcome = (F.when(F.col("listing_id").isNull(), F.lit("no_listing"))
               .when(found, F.lit("listing_found")).otherwise(F.lit("listing_missing")))
    return rows.groupBy(outcome.alias("outcome")).agg(
        F.sum("n").alias("applications"),
        F.sum(F.when(F.coalesce(F.col("url_missing"), F.lit(False)), F.col("n")).otherwise(0)).alias("url_missing"))
