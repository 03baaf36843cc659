"""Licence notices and language phrases against plain counting, at any length of template and text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lendwise.llm import language, licenses

# Made-up words, with those of the phrases and notices among them.
WORDS = "under the hill all rights reserved cc by general public license released mit gnu lesser licensed Straße 4 0".split()


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def phrase_places(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def best_share(words, template, near):
    """The largest share of a template's word pairs that stand at most ``near`` words off a common place."""
    pairs = list(zip(template, template[1:]))
    votes = {(i - offset, offset) for i, pair in enumerate(zip(words, words[1:]))
             for offset, wanted in enumerate(pairs) if pair == wanted}
    return max((len({offset for d, offset in votes if first <= d <= first + near}) for first, _ in votes), default=0) / len(pairs)


def find(spark, texts, *notices):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in licenses.find_licenses(spark, docs, *notices).collect()}


def test_equal_to_plain_counting(spark):
    r = random.Random(3)
    texts = [None, "", "..."] + [r.choice([" ", ", "]).join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(150)]
    texts += [" ".join(w for w in text.split() if r.random() > 0.1) for _, text in licenses.NOTICES for _ in range(3)]
    got = find(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words, row = words_of(text), got[i]
        places = {label: phrase_places(words, phrase) for label, phrase in licenses.PHRASES}
        all_places = sorted(sum(places.values(), []))
        base = {label for label, found in places.items() if found}
        shares = [(label, best_share(words, notice.split(), licenses.NEAR_DIAGONALS)) for label, notice in licenses.NOTICES]
        assert (row.n_words, row.n_base) == (len(words), len(all_places))
        assert (row.first_word, row.last_word) == ((all_places[0], all_places[-1]) if all_places else (None, None))
        assert row.base_labels == ",".join(sorted(base))
        assert row.labels == ",".join(sorted(base | {label for label, share in shares if share >= licenses.ENOUGH}))
        assert row.score == pytest.approx(1.0 if base else max(share for _, share in shares))


def test_scattered_words_are_no_notice(spark):
    text = "released under " + "under the hill " * 100 + "mit license"
    assert find(spark, [text])[0].labels == ""


def test_whole_licence_texts_as_templates(spark):
    r = random.Random(4)
    # A made-up licence of 3,000 words.
    licence = ["".join(r.choices("abcdefgh", k=r.randint(1, 3))) for _ in range(3000)]
    changed = list(licence)
    for place in r.sample(range(3000), 60):
        changed[place] = "changed"
    del changed[1000:1040]
    shuffled = r.sample(licence, len(licence))
    texts = [" ".join(t) for t in (["before"] * 50 + licence, changed, licence[:2000], shuffled)] + ["released under the MIT license"]
    got = find(spark, texts, [("house", " ".join(licence).upper()), ("short", "released under the mit license"), ("none", "word")])
    assert [got[i].labels for i in range(5)] == ["house", "house", "", "", "short"]
    assert got[0].score == 1 and 0.75 < got[1].score < 1


def greedy_pieces(text, known):
    pieces, piece = 1, b""
    for i in range(len(text)):
        piece += text[i:i + 1]
        if piece not in known:
            pieces, piece = pieces + 1, text[i:i + 1]
            if piece not in known:
                piece = b""
    return pieces


def test_pieces_equal_a_plain_greedy_parse():
    r = random.Random(5)
    # Made-up languages. Runs of one letter never fall in step after a block's border.
    learnt = {"aa": b"a" * 7 + b" bab abba", "bb": " ".join("".join(r.choices("abc", k=4)) for _ in range(60)).encode()}
    texts = ["", "a", "a" * 3001, "A" * 256, "b?" * 700, "zzz" * 200] + ["".join(r.choices("abc ", k=n)) for n in (255, 256, 257, 512, 5000)]
    parser = language.CrossParser.train(learnt)
    got = np.concatenate([costs for _, costs in parser.costs_of(pa.array(texts))]) / parser.costs
    for column, name in enumerate(parser.languages):
        known = {learnt[name][i:j] for i in range(len(learnt[name])) for j in range(i + 1, len(learnt[name]) + 1)}
        want = [greedy_pieces(t.lower().replace("?", " ").encode(), known) for t in texts]
        assert got[:, column].round(6).tolist() == want
