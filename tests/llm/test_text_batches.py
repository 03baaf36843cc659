"""Stages that read texts in Python get them in small batches."""

import pyarrow as pa
import pytest

import corpus_pipeline
from lendwise.session import TEXT_BATCH_BYTES


def batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])


@pytest.mark.parametrize("stage", [corpus_pipeline.cut_repeats, corpus_pipeline.encode])
def test_a_stage_bounds_the_batches_of_texts(spark, stage):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    try:
        # Made-up texts of 10,000 characters, 20 MB in all.
        texts = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "repeat('0123456789', 1000) AS text")
        stage(spark, texts.where("doc_id < 2"), "unused")
        sizes = [r.bytes for r in texts.mapInArrow(batch_sizes, "bytes long").collect()]
    finally:
        spark.conf.unset(key)
    assert sum(sizes) > 20_000_000
    assert max(sizes) < 1.1 * TEXT_BATCH_BYTES
