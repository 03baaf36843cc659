"""Operators of many steps don't keep the shuffles of steps that are done."""

import time

import pytest

from lendwise.llm import collocations, near_copies, repeated_passages


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


@pytest.mark.parametrize("operator", [
    near_copies.near_copy_groups, repeated_passages.find_repeated_passages,
    lambda spark, documents: collocations.find_collocations(spark, documents, 10)])
def test_shuffles_go_when_their_step_ends(spark, operator):
    # Made-up texts; some repeat.
    texts = [(i, " ".join(f"w{(i % 20 * 7 + j) % 90}" for j in range(80)), "en") for i in range(60)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string").repartition(3)
    before, setting = shuffle_files(spark), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    kept = spark.conf.get(setting)
    operator(spark, documents)
    deadline = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(setting) == kept
