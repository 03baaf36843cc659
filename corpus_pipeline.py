"""From raw documents to token ids: five stages, each written as Parquet and read by the next.

Low-quality documents go, one of each group of near-copies stays, passages that
repeat stay in one document only, documents with benchmark passages go, and what
remains is encoded. Stages that read texts in Python set the session to small batches,
which bounds the memory of their tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import anomalies, bpe_automaton, decontamination, jobs, near_copies, repeated_passages
from lendwise.session import materialize, use_small_text_batches


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules."""
    use_small_text_batches(spark)
    return anomalies.keep_good_documents(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    use_small_text_batches(spark)
    return near_copies.keep_one_of_each_group(spark, docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that another document holds as well, and count the characters anew."""
    use_small_text_batches(spark)
    return repeated_passages.cut_repeated_passages(spark, docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.drop_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    use_small_text_batches(spark)
    return bpe_automaton.encode_documents(spark, docs, jobs.tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
