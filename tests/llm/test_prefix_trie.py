"""The trie of conversations against one built turn by turn."""

import collections
import hashlib
import random

import pytest

from lendwise.llm.prefix_trie import trie_report

TURN = "conv_id long, turn long, role string, text string, depth string, node long"


def by_hand(conversations):
    """Every opening with its members, counted by walking all conversations."""
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = collections.Counter(opening[:-1] for opening in members if opening)
    leaves, saved = collections.Counter(), collections.Counter()
    for opening, own in members.items():
        repeated = (len(own) - 1) * len(opening[-1][1].encode()) if opening else 0
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += children[opening] == 0
            saved[opening[:depth]] += repeated
    out = []
    for opening, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(opening))
        out.append((min(own), len(opening), min(members[opening[:-1]]) if opening else None, len(own), children[opening],
                    leaves[opening], saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def report(spark, conversations, extra=()):
    """Made-up turns in random order; ``extra`` rows replace nothing but come on top."""
    rows = [(c, i, role, text, "clashing", 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in trie_report(spark, spark.createDataFrame([*rows, *extra], TURN), ids).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_trie_built_by_hand(spark, seed):
    r = random.Random(seed)
    turns = [("user", "a"), ("user", "é"), ("assistant", "a"), ("", ""), ("usera", "")]
    conversations = {i * 40_000: tuple(r.choices(turns, weights=[9, 1, 1, 1, 1], k=r.choice([0, 1, 2, 3, 5, 8, 13]))) for i in range(80)}
    assert report(spark, conversations) == by_hand(conversations)


def test_one_long_conversation_and_copies(spark):
    long = tuple(("user", str(i % 7)) for i in range(300))
    conversations = {5: long, 3: long[:299], 9: long, 1: (("user", "other"),), 7: ()}
    assert report(spark, conversations) == by_hand(conversations)


def test_null_turns_come_first_and_null_text_is_empty(spark):
    got = report(spark, {2: (("user", "b"),)}, [(2, None, None, None, None, None), (2, None, None, None, None, None)])
    assert got == by_hand({2: (("", ""), ("", ""), ("user", "b"))})


def test_no_conversations(spark):
    assert report(spark, {}) == []
    assert report(spark, {4: (), 6: ()}) == by_hand({4: (), 6: ()})
