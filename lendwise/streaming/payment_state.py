"""Latest payment state per loan, maintained from the payment extract read as a stream.

Each micro-batch is collapsed to one row per loan and upserted into the state
table by ``loan_id``: an arriving loan replaces its stored row wholly, other
loans stay. The merged table is written as a version of the batch id, built
from the newest version of an earlier batch, so a replayed batch after a
restart rebuilds the same state and never adds a second row for a loan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators.grain import one_row_per_key
from lendwise.operators.merge import upsert
from lendwise.schemas import schema_of
from lendwise.session import run_dir
from lendwise.sources import storage

STATE = "payment_state"


def _upsert_batch(output_root: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = one_row_per_key(batch, "loan_id")
        base_path = storage.latest_batch_version(spark, output_root, STATE, before=batch_id)
        stored = (spark.read.schema(schema_of("payment_status")).parquet(base_path) if base_path
                  else spark.createDataFrame([], schema_of("payment_status")))
        storage.write_batch_version(upsert(stored, incoming, ["loan_id"]), output_root, STATE, batch_id)
    return merge


def run_payment_state(spark: SparkSession, source_path: str, output_root: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Process everything available, then return the current state table."""
    stream = storage.stream_reader_for(spark, source_path, schema_of("payment_status"), files_per_batch)
    query = (stream.writeStream.foreachBatch(_upsert_batch(output_root))
             .option("checkpointLocation", f"{output_root}/_checkpoints/{STATE}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_state(spark, output_root)


def read_state(spark: SparkSession, output_root: str) -> DataFrame:
    path = storage.latest_batch_version(spark, output_root, STATE)
    schema = schema_of("payment_status")
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def stream_payment_latest_state(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Latest payment state per loan from the payment extract read as a stream."""
    state = run_payment_state(spark, f"{folder.rstrip('/')}/payment_status.parquet",
                              output_root or run_dir(spark, "streams"))
    return state.select("loan_id", "last_pymnt_d", "total_pymnt", "out_prncp")


# The final state table once the whole extract has arrived, as a batch statement.
STREAM_PAYMENT_LATEST_STATE_SQL = """
SELECT DISTINCT loan_id, last_pymnt_d, total_pymnt, out_prncp FROM payment_status
"""
