"""The trie against one built from every opening of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from tardyjet.llm import prefix_trie as module
from tardyjet.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _expected(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])

    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        own = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        saved[path] = own + sum(saved[c] for c in below)
    rows = set()
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == path)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(path), parent, len(convs), len(children[path]), leaves[path], saved[path], digest))
    return rows


def _made_up(rng):
    """Invented conversations with shared openings, copies, and some that go on for long."""
    conversations = {i: tuple((rng.choice("ua"), rng.choice(["", "a b", "c"])) for _ in range(rng.randint(0, 6))) for i in range(150)}
    common = tuple(("u" if i % 2 else "a", f"turn {i} of many") for i in range(40))
    for i in range(150, 260):
        conversations[i] = common[: rng.choice([3, 16, 17, 33, 40])] + conversations[rng.randrange(150)]
    for i in range(260, 400):
        conversations[i] = common[:20]
    return conversations


@pytest.mark.parametrize("shard_turns", [1 << 17, 300])
def test_matches_a_plain_trie(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(module, "SHARD_TURNS", shard_turns)
    conversations = _made_up(random.Random(11))
    rows = [(c, None, None, None) for c in conversations]
    rows += [(c, 10 * i, role, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, position int, role string, text string").selectExpr("*", "1 as shard", "2 as ids")
    got = [tuple(r) for r in prefix_trie(turns).select(COLUMNS).collect()]
    expected = _expected(conversations)
    assert len(got) == len(expected) and set(got) == expected


def test_few_and_odd_rows(spark):
    kind = "conv_id long, position int, role string, text string"
    empty = hashlib.sha256(b"4,5").hexdigest()
    only_names = spark.createDataFrame([(5, None, "u", "x"), (4, None, None, None), (None, 1, "u", "x")], kind)
    assert [tuple(r) for r in prefix_trie(only_names).select(COLUMNS).collect()] == [(4, 0, None, 2, 0, 1, 0, empty)]
    assert prefix_trie(only_names.limit(0)).count() == 0
