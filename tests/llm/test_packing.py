"""Packing into sequences: every token kept once and in order, little cutting, nothing padded."""

import itertools
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendwise.llm import packing

DOCUMENT = "doc_id long, text string, ids string, length long"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words of every length, other scripts, contractions, special tokens, one very long, odd rows."""
    r = random.Random(3)
    word = lambda: "".join(r.choices("abcdefghijklmnoprstuvwyzéÀß", k=r.randint(1, 12)))
    out = [None, "", " \n", "#####" * 9, "aaaa" * 30, "It's 1,234 don't!", "<|endoftext|> in text", "Ω İ 漢字", "×÷ À"]
    return out + [" ".join(word() for _ in range(r.choice([3, 40, 40, 300]))) for _ in range(300)] + [
        " ".join(word() for _ in range(30_000))]


def test_pieces_hold_every_token_once(spark, texts, tokenizer_path):
    rows = spark.createDataFrame([(i, t, "clashing", 0) for i, t in enumerate(texts)], DOCUMENT).repartition(3)
    pieces = packing.pack_documents(spark, rows, tokenizer_path, size=256).toPandas()
    library = Tokenizer.from_file(tokenizer_path)
    for doc_id, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == ids
        assert (own["start"] == own["length"].cumsum() - own["length"]).all() and (own["doc_tokens"] == len(ids)).all()
    assert pieces["doc_id"].nunique() == len(texts)
    sizes = []
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        sizes.append(int(own["length"].sum()))
    assert all(n <= 256 and n & n - 1 == 0 for n in sizes)
    assert sum(n < 256 for n in sizes) <= 3 * 8


def test_best_fill_equals_trying_all_selections():
    r = random.Random(1)
    for _ in range(200):
        lengths = {r.randint(1, 40): r.randint(1, 3) for _ in range(r.randint(0, 5))}
        room = r.randint(1, 90)
        chosen = packing.best_fill(lengths, room)
        assert all(n <= lengths[length] for length, n in chosen.items())
        possible = [sum(n * k for n, k in zip(lengths, counts))
                    for counts in itertools.product(*(range(n + 1) for n in lengths.values()))]
        assert sum(n * k for n, k in chosen.items()) == max(s for s in possible if s <= room)


def test_equal_lengths_that_never_fit_are_cut():
    packer, sequences = packing.Packer(64), []
    for i in range(100):
        sequences += packer.add(i, 45)
    sequences += packer.finish()
    assert sum(n for s in sequences for _, _, n in s) == 4500
    assert sorted(sum(n for _, _, n in s) for s in sequences) == [4, 16, *[64] * 70]


def test_empty_table_and_wrong_size(spark, tokenizer_path):
    assert packing.pack_documents(spark, spark.createDataFrame([], DOCUMENT), tokenizer_path).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(spark, spark.createDataFrame([], DOCUMENT), tokenizer_path, size=100)
