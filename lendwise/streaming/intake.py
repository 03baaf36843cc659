"""Application intake as a stream: applications and distinct borrowers per month.

The application extract is read as a file stream. One branch counts every
application; a second branch keeps only the first sighting of each
(month, borrower) pair, deduplicated in Spark's fault-tolerant state store
(no watermark, so late rows with old dates still count). Each micro-batch adds
its deltas to the previous result and writes the new result as a version of
its own batch id: a replayed batch rebuilds the same version from the same
base, so a restart from the checkpoint never counts a row twice. The result
table has one row per month, so rewriting it per batch is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.dates import is_valid_date, month_start
from lendwise.schemas import schema_of
from lendwise.session import run_dir
from lendwise.sources import storage

RESULT = "application_intake"
RESULT_DDL = "month_start date, applications bigint, borrowers bigint"


def intake_stream(spark: SparkSession, source_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The streaming union of per-row application counts and first-seen borrower pairs."""
    rows = storage.stream_reader_for(spark, source_path, schema_of("application"), files_per_batch).filter(is_valid_date(F.col("application_date"))).select(
        month_start(F.col("application_date")).alias("month_start"), "borrower_id")
    apps = rows.select("month_start", F.lit(1).alias("applications"), F.lit(0).alias("borrowers"))
    pairs = rows.dropDuplicates(["month_start", "borrower_id"]).select(
        "month_start", F.lit(0).alias("applications"), F.lit(1).alias("borrowers"))
    return apps.unionByName(pairs)


def add_months(base: DataFrame, deltas: DataFrame) -> DataFrame:
    """Sums per month in one partition; many tasks add, and only their sums meet in one."""
    return base.unionByName(deltas).groupBy("month_start").agg(
        F.sum("applications").alias("applications"), F.sum("borrowers").alias("borrowers")).repartition(1)


def _merge_batch(output_root: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = batch.groupBy("month_start").agg(
            F.sum("applications").cast("long").alias("applications"),
            F.sum("borrowers").cast("long").alias("borrowers"))
        base_path = storage.latest_batch_version(spark, output_root, RESULT, before=batch_id)
        base = (spark.read.schema(RESULT_DDL).parquet(base_path) if base_path
                else spark.createDataFrame([], RESULT_DDL))
        storage.write_batch_version(add_months(base, deltas), output_root, RESULT, batch_id)
    return merge


def run_intake(spark: SparkSession, source_path: str, output_root: str,
               files_per_batch: int | None = None) -> DataFrame:
    """Process everything available, then return the current result table."""
    query = (intake_stream(spark, source_path, files_per_batch).writeStream
             .foreachBatch(_merge_batch(output_root))
             .option("checkpointLocation", f"{output_root}/_checkpoints/{RESULT}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_intake(spark, output_root)


def read_intake(spark: SparkSession, output_root: str) -> DataFrame:
    path = storage.latest_batch_version(spark, output_root, RESULT)
    return spark.read.schema(RESULT_DDL).parquet(path) if path else spark.createDataFrame([], RESULT_DDL)


def stream_application_intake(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Monthly applications and distinct borrowers, counted from the application extract as a stream."""
    return run_intake(spark, f"{folder.rstrip('/')}/application.parquet",
                      output_root or run_dir(spark, "streams"))


# The final result of the stream once the whole extract has arrived, as a batch statement.
STREAM_APPLICATION_INTAKE_SQL = """
SELECT date_trunc('month', application_date)::DATE AS month_start, count(*) AS applications,
       count(DISTINCT borrower_id) AS borrowers
FROM application WHERE application_date > DATE '0001-01-01' GROUP BY 1
"""
