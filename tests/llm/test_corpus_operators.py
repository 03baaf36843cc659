"""Corpus operators against brute force, round trips and held-out labels, odd rows included."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from lendwise.llm import (bpe_automaton, decontamination, language, licenses, near_copies,
                          repeated_passages, sharding, web_archive)

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, place string, component string"
SYLLABLES = "ka to ri mu se lo na vi pe zu da fo".split()


def sentence(random_, n):
    """Made-up words, for the tests only."""
    return " ".join("".join(random_.choices(SYLLABLES, k=random_.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, a shared passage, benchmark words, a long text, and odd rows."""
    r = random.Random(5)
    base, passage = sentence(r, 150), sentence(r, 70)
    out = [None, "", " \n\t ", "one", "One", "...!", "É é straße", "a " * 3000, sentence(r, 20000)]
    out += [base] * 3 + [base.replace(base.split()[i], "changed", 1) for i in (20, 75, 140)]
    out += [sentence(r, r.randint(1, 9)) for _ in range(30)] + [sentence(r, r.randint(30, 300)) for _ in range(40)]
    out += [f"{sentence(r, 60)} {passage} {sentence(r, 40)}" for _ in range(4)]
    short = sentence(r, 12).split()
    return out + [" ".join(short[:n]) for n in range(1, 13) for _ in range(2)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "xx", "made up", 0, "clashing", "names") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def blank_parted(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]


def marks_parted(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_near_copy_groups_equal_all_pairs(spark, documents, texts):
    sets = []
    for text in texts:
        words = blank_parted(text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(spark, documents).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_repeated_passages_cover_shared_windows(spark, documents, texts):
    words = [blank_parted(t) for t in texts]
    holders = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            holders.setdefault(tuple(w[j:j + 50]), set()).add(i)
    expected = {i for ids in holders.values() if len(ids) > 1 for i in ids}
    assert {r.doc_id for r in repeated_passages.find_repeated_passages(spark, documents).collect()} == expected


def test_repeated_passages_that_end_in_a_frequent_sentence(spark):
    # Made-up texts: 600 documents hold one sentence, and 40 pairs of them share the 30 words before it too.
    r = random.Random(1)
    frequent, before = sentence(r, 25), [sentence(r, 30) for _ in range(40)]
    rows = [(i, f"left{i} {before[i // 2] if i < 80 else sentence(r, 30)} {frequent} right{i} {sentence(r, 20)}")
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages.find_repeated_passages(spark, docs).collect()
    assert sorted((r.doc_id, r.first_word, r.n_words, r.twin_id) for r in found) == [(i, 1, 55, i ^ 1) for i in range(80)]


def test_cut_passages_stay_in_one_document(spark, documents, texts):
    cut = {r.doc_id: r for r in repeated_passages.cut_repeated_passages(spark, documents).collect()}
    assert len(cut) == len(texts) and cut[0].text is None and cut[0].place == "clashing"
    passage = " ".join(texts[-25].split()[60:130])
    assert sum(passage in (r.text or "") for r in cut.values()) == 1
    shared = [i for i, t in enumerate(texts) if passage in (t or "")]
    for i in shared[1:]:
        assert blank_parted(cut[i].text) == [w for j, w in enumerate(texts[i].split()) if not 60 <= j < 130]


def test_passage_stays_once_when_the_first_document_has_less_of_it(spark):
    # Made-up texts: document 0 has 45 words of a passage that all others have whole.
    r = random.Random(3)
    passage = sentence(r, 60).split()
    rows = [(i, " ".join([sentence(r, 20), f"left{i}", *(passage if i else passage[:45]), f"right{i}", sentence(r, 20)]))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cut = {r.doc_id: r.text for r in repeated_passages.cut_repeated_passages(spark, docs).collect()}
    assert [i for i, text in cut.items() if " ".join(passage) in text] == [1]
    assert cut[0] == rows[0][1] and all(len(cut[i].split()) == 42 for i in range(2, 300))


def test_benchmark_windows_equal_brute_force(spark, documents, texts):
    # Made-up items: two long ones cut from texts, short ones, an empty one, a null and a repeated row.
    items = [("a", " ".join(texts[50].split()[3:20])), ("b", " ".join(texts[9].split()[5:16])), ("c", "One"),
             ("d", ""), ("e", None), (None, "straße"), ("b", " ".join(texts[9].split()[5:16]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_contamination(spark, documents, bench).collect()}
    for i, text in enumerate(texts):
        words, hit, found = marks_parted(text), set(), set()
        for item, passage in items:
            w = marks_parted(passage)
            size = min(10, len(w))
            for window in {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} if w else ():
                for j in range(len(words) - size + 1):
                    if tuple(words[j:j + size]) == window:
                        hit |= set(range(j, j + size))
                        found.add(item)
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found - {None})), text
    assert len(got) == len(texts)
    kept = decontamination.drop_contaminated(spark, documents, bench).collect()
    assert {r.doc_id for r in kept} == {i for i, r in got.items() if not r.contaminated}


def test_license_notices(spark):
    rows = [None, "", "All rights reserved. cc BY cc by", "GNU General Public License",
            "released under the very MIT license", "of the rights by license", "all rights, reserved all rights reserved"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.find_licenses(spark, docs).collect()}
    assert [(got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) for i in range(7)] == [
        (0, None, None, ""), (0, None, None, ""), (3, 0, 5, "cc-by,reserved"), (1, 1, 1, "gpl"),
        (0, None, None, ""), (0, None, None, ""), (2, 0, 3, "reserved")]
    assert (got[4].labels, got[4].score) == ("mit", 0.75) and got[5].labels == ""
    notice = "permission is hereby granted free of any charge to any person obtaining a copy of this software"
    one = licenses.find_licenses(spark, spark.createDataFrame([(1, notice)], "doc_id long, text string")).first()
    assert one.labels == "mit" and 0.75 <= one.score < 1


def test_tokens_equal_the_library(spark, documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["it's <|endoftext|> we'll", "aaaaaaa", "ΣΑΣ 漢字 🙂 é", "a\x1cb\x85c", "12 ½ × ÷"]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = bpe_automaton.encode_documents(spark, documents.select("doc_id", "text").union(extra), path).collect()
    by_id = dict(enumerate(texts)) | {1000 + i: t for i, t in enumerate(odd)}
    for row in rows:
        ids = library.encode(by_id[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_shards_are_even_and_can_be_traced_back(spark, documents, texts):
    rows = sharding.assign_shards(spark, documents, shards=8).collect()
    slots = {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    places = {r.doc_id: r.slot * 8 + r.shard for r in rows}
    back = sharding.permute(np.array([places[i] for i in range(len(texts))]), len(texts), back=True)
    assert back.tolist() == list(range(len(texts)))
    assert sorted(sharding.permute(np.arange(1000), 1000)) == list(range(1000))


def test_language_of_odd_rows(spark, documents):
    found = {r.doc_id: r for r in language.identify_languages(documents).collect()}
    assert found[0].lang_pred == found[1].lang_pred == found[5].lang_pred == "und" and found[3].lang_pred == "xx"


def test_language_is_learnt_from_whole_documents(spark):
    # Made-up languages. Two open with a long notice in each other's words, one with a long number.
    r = random.Random(4)
    syllables = {"aa": "ka to ri mu".split(), "bb": "se lo na vi".split(), "cc": "pe zu da fo".split()}
    words = {k: ["".join(r.choices(v, k=3)) for _ in range(40)] for k, v in syllables.items()}
    opening = {"aa": " ".join(words["bb"]) + " " + " ".join(words["bb"]), "cc": "7" * 400,
               "bb": " ".join(words["aa"]) + " " + " ".join(words["aa"])}
    rows = [(i, f"{opening[k]} {' '.join(r.choices(words[k], k=400))}", k) for i, k in enumerate(sorted(words) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs).collect()} == {i: k for i, _, k in rows}


def test_archive_records_refer_to_their_response(spark):
    # Made-up responses: a page, a null block, an image.
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<title>T</title><script>x<y</script><p>A &amp; b<a href='/u'>c"
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("r1", "u", "d", page, "sha1:KEPT", None), ("r2", None, None, None, None, None), ("r3", "u", "d", image, None, None)]
    made = web_archive.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, warc_date string, block binary, block_digest string, payload_digest string"))
    made = made.withColumn("bytes", web_archive.as_warc()).collect()
    assert sorted((r.refers_to, r.warc_type) for r in made) == [
        ("r1", "conversion"), ("r1", "metadata"), ("r2", "metadata"), ("r3", "metadata")]
    text = next(r for r in made if r.warc_type == "conversion")
    assert bytes(text.block).decode() == "T\nA & b c" and text.source_block_digest == "sha1:KEPT"
    meta = next(r for r in made if r.refers_to == "r1" and r.warc_type == "metadata")
    assert b"outlink: /u" in meta.block and f"Content-Length: {len(meta.block)}".encode() in meta.bytes
    assert text.source_payload_digest == web_archive.digest(page.partition(b"\r\n\r\n")[2])
