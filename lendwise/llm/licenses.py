"""Find licence notices in documents by diagonal voting.

Every few neighbouring words vote for the template positions where they stand.
Votes for one template at one offset lie on a diagonal; a full diagonal is an
exact copy. Diagonals that words put in or left out have parted are counted
together, if they lie close enough for one notice. A notice is found where
enough of its template stands within that distance of its place in a copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.word_windows import count_words, each_place, words_of

# Phrases that count only as exact copies, with their labels.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# Sentences of licence notices, found in varied wording too.
NOTICES = (
    ("agpl", "gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("gpl-notice", "this work is licensed under the gnu general public license version 3"),
    ("gpl-notice", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)

# Words per vote. Whole licence texts hold common word pairs many times over, so they need longer votes.
SHORT_VOTE, LONG_VOTE = 2, 5
# Templates of this many words or more take long votes.
LONG_TEMPLATE = 40
# Diagonals of one notice lie at most this many words apart, or this share of a longer template's words.
NEAR_DIAGONALS, NEAR_SHARE = 3, 0.05
# Share of a notice's votes that must stand in one place.
ENOUGH = 0.75


def _vote(size: int) -> list[Column]:
    return [F.col(f"at.w{i}") for i in range(size)]


def template_votes(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """All votes of the phrases and notices: ``(key, size, gram, offset, template)``.

    ``template`` is a struct of its number, label, whether only exact copies
    count, its number of votes, and how far apart its diagonals may lie.
    """
    rows = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate([*PHRASES, *notices])]
    templates = spark.createDataFrame(rows, "number int, label string, exact boolean, text string")
    templates = templates.withColumn("words", words_of(F.col("text")))
    n_words = F.size("words")
    size = F.when(n_words < LONG_TEMPLATE, SHORT_VOTE).otherwise(LONG_VOTE)
    template = F.struct("number", "label", "exact", (n_words - size + 1).alias("n_votes"),
                        F.greatest(F.lit(NEAR_DIAGONALS), F.floor(n_words * NEAR_SHARE)).alias("near"))
    templates = templates.select("words", size.alias("size"), template.alias("template"))
    votes = templates.select("size", "template", each_place(F.col("words"), *range(LONG_VOTE)))
    votes = votes.where(F.col("place") < F.col("template.n_votes"))
    by_size = lambda of: F.when(F.col("size") == SHORT_VOTE, of(_vote(SHORT_VOTE))).otherwise(of(_vote(LONG_VOTE)))
    return votes.select(by_size(lambda words: F.xxhash64(*words)).alias("key"), "size",
                        by_size(lambda words: F.concat_ws(" ", *words)).alias("gram"),
                        F.col("place").alias("offset"), "template")


def find_licenses(spark: SparkSession, documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Report licence phrases and notices, one row per ``doc_id``.

    ``notices`` are pairs of label and text, from a sentence to a whole licence;
    a text of one word or none is never found. The list comes from the caller's
    memory and is sent to every task.

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (their smallest and largest start, else null), base_labels, labels
    (of notices too; sorted, comma-joined) and score (the largest share of a
    template that stands in one place, 0 to 1). A null text has no words. Rows
    that repeat a ``doc_id`` are taken as one document, and so are all rows
    without one.
    """
    long = any(count_words(text) >= LONG_TEMPLATE for _, text in notices)
    sizes = [SHORT_VOTE, LONG_VOTE] if long else [SHORT_VOTE]
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    places = words.select("doc_id", F.size("words").cast("long").alias("n_words"), each_place(F.col("words"), *range(sizes[-1])))
    keys = [F.xxhash64(*_vote(size)) for size in sizes]
    places = places.withColumn("key", keys[0] if len(keys) == 1 else F.explode(F.array(*keys)))
    votes = places.join(F.broadcast(template_votes(spark, notices)), "key", "left")
    same = reduce(or_, [(F.col("size") == size) & (F.concat_ws(" ", *_vote(size)) == F.col("gram")) for size in sizes])
    match = F.coalesce(same, F.lit(False))
    # The first place stays without a match too, so that no document is lost.
    votes = votes.where(match | F.coalesce(F.col("place") == 0, F.lit(True)))
    votes = votes.select("doc_id", "n_words", F.when(match, F.col("template")).alias("template"),
                         (F.col("place") - F.col("offset")).alias("diagonal"), "offset")

    diagonals = votes.repartition("doc_id").groupBy("doc_id", "template", "diagonal").agg(
        F.max("n_words").alias("n_words"), F.collect_set("offset").alias("offsets"))
    # Half a word more keeps the border of the frame between two diagonals.
    scaled = F.col("diagonal") / (F.col("template.near") + 0.5)
    close = Window.partitionBy("doc_id", "template").orderBy(scaled).rangeBetween(0, 1)
    exact, n_votes, label = F.col("template.exact"), F.col("template.n_votes"), F.col("template.label")
    together = F.size(F.array_distinct(F.flatten(F.collect_list("offsets").over(close))))
    found = diagonals.withColumn("share", F.when(exact, F.size("offsets")).otherwise(together) / n_votes)
    phrase = exact & (F.col("share") == 1)
    notice = ~exact & (F.col("share") >= ENOUGH)
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("diagonal"))).cast("long").alias("last_word"),
        joined(F.when(phrase, label)).alias("base_labels"), joined(F.when(phrase | notice, label)).alias("labels"),
        F.coalesce(F.max(F.when(phrase | ~exact, F.col("share"))), F.lit(0.0)).alias("score"))
