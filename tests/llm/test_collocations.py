"""Collocations against counts taken phrase by phrase."""

import collections
import random
import re

import numpy as np
import pytest

from lendwise.llm import collocations

DOCUMENT = "doc_id long, text string, lang string, n long, phrase string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(texts, top, least):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", *words[i:i + n]) for i in range(len(words) - n + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, longer in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and 100 * longer >= 80 * counts[p[0], *p[i:j]]}
    found = collections.defaultdict(list)
    for p, a in often.items():
        if p not in covered:
            cuts = [(2_000_000 * a // (l + r), k, l, r) for k in range(1, len(p) - 1)
                    for l, r in [(counts[p[:k + 1]], counts[p[0], *p[k + 1:]])]]
            score, _, l, r = min(cuts)
            found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return [(lang, i, p.decode(), -a, l, r, totals[lang], -score) for lang in sorted(found)
            for i, (score, a, p, l, r) in enumerate(sorted(found[lang])[:top], 1)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, so that phrases repeat, with set phrases and odd rows."""
    r = random.Random(4)
    words = "the of And a to É x in, that. it; is\tas new york city \x0b on: -- 'tis".split(" ")
    idioms = ["new york city hall", "by and large", "a b a b a b"]
    line = lambda: " ".join(r.choice(idioms) if r.random() < 0.1 else r.choice(words) for _ in range(r.choice([5, 60, 400])))
    return [(None, "en"), ("", None), (" . ,", "xx"), ("one", "xx"), ("a b " * 500, "en")] + [
        (line(), r.choice(["en", "en", "fr", None, "und"])) for _ in range(120)]


@pytest.mark.parametrize("top, phrases_per_trie", [(2000, 2_000_000), (20, 40)])
def test_equals_counting_by_hand(spark, texts, top, phrases_per_trie):
    rows = spark.createDataFrame([(i, t, lang, 0, "clashing") for i, (t, lang) in enumerate(texts)], DOCUMENT).repartition(3)
    got = sorted(tuple(r) for r in collocations.find_collocations(spark, rows, top, trie_phrases=phrases_per_trie).collect())
    assert got == by_hand(texts, top, 30)
    assert len(got) > 30


def test_no_documents(spark):
    assert collocations.find_collocations(spark, spark.createDataFrame([], DOCUMENT), 10).count() == 0


def test_trie_finds_exactly_its_phrases():
    random_ = np.random.default_rng(1)
    text = random_.zipf(1.3, 30_000).astype(np.uint64) % np.uint64(900) + np.uint64(1)
    phrases = {tuple(text[i:i + n].tolist()) for i in range(0, 9000, 3) for n in range(1, 5)}
    phrases = {p for p in phrases if len(p) > 1}
    trie = collocations.PhraseTrie(np.array([[*p, *[0] * (4 - len(p))] for p in sorted(phrases)], np.uint64))
    found = {}
    for size, start, state in trie.walk(text, np.ones(len(text) - 1, bool)):
        for i, s in zip(start.tolist(), state.tolist()):
            assert found.setdefault(s, tuple(text[i:i + size].tolist())) == tuple(text[i:i + size].tolist())
        wanted = sum(tuple(text[i:i + size].tolist()) in phrases for i in range(len(text) - size + 1))
        assert len(start) == wanted
    assert set(found.values()) == phrases


def test_texts_are_read_as_often_for_many_tries(spark, texts):
    reads = []
    for phrases_per_trie in (2_000_000, 40):
        seen = spark.sparkContext.accumulator(0)

        def counted(row, seen=seen):
            seen.add(1)
            return row

        rows = spark.sparkContext.parallelize([(i, t, lang, 0, None) for i, (t, lang) in enumerate(texts)], 3).map(counted)
        collocations.find_collocations(spark, spark.createDataFrame(rows, DOCUMENT), 20, trie_phrases=phrases_per_trie).collect()
        reads.append(seen.value / len(texts))
    assert reads == [3, 3]
