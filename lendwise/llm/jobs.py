"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import (anomalies, bpe_automaton, collocations, decontamination, language, licenses, near_copies,
                          packing, quality_scores, repeated_passages, sharding)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the corpus."""
    return repeated_passages.find_repeated_passages(spark, _table(spark, folder, "documents"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices per document."""
    return licenses.find_licenses(spark, _table(spark, folder, "documents"))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts per document, and whether it is kept."""
    return anomalies.judge_documents(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copies among the documents."""
    return near_copies.near_copy_groups(spark, _table(spark, folder, "documents"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document."""
    return language.identify_languages(_table(spark, folder, "documents"))


def quality_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score per document."""
    return quality_scores.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for eight shards of equal row counts."""
    plan = sharding.assign_shards(spark, _table(spark, folder, "documents"), shards=8)
    return plan.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages per document, the item ids as a digest."""
    found = decontamination.find_contamination(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded text."""
    return bpe_automaton.encode_to_digests(spark, _table(spark, folder, "documents"), tokenizer_path())


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 4096 tokens, the token ids as a checksum."""
    pieces = packing.pack_documents(spark, _table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.find_collocations(spark, _table(spark, folder, "documents"), top=2000)
