"""The trie of conversations against one built turn by turn in plain Python. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from postlake.llm import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, a string, stretch int"


def expected_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for key in sorted(conversations):
        turns = tuple(conversations[key])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    children = defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    rows = []
    for path, keys in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(k) for k in keys if len(conversations[k]) == len(path))
        parent = members[path[:-1]][0] if path else None
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        leaves = sum(children[p] == 0 for p in below)
        rows.append((keys[0], len(path), parent, len(keys), children[path], leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _random_conversations(seed):
    rng = random.Random(seed)
    found = {-3: [], 7: []}
    for key in range(100, 160):
        known = found[rng.choice(list(found))]
        found[key] = known[: rng.randint(0, len(known))] + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "höre 😀"])) for _ in range(rng.choice([0, 0, 1, 2, 9]))]
    return found


@pytest.mark.parametrize("stretch", [2, 1 << 12])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    conversations = _random_conversations(stretch)
    rows = [(key, 10 * i - 20, role or None, text or None, "x", None, 1) for key, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(key,) for key in conversations], "conv_id bigint")
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, found.collect()), key=repr) == expected_trie(conversations)


def test_odd_turns(spark):
    # Null turns come first; equal turns are ordered by role and text; rows without a conversation are left out.
    rows = [(1, 5, "b", "y"), (1, 5, "b", "y"), (1, 5, "a", "z"), (1, None, None, None), (2, None, None, ""), (None, 1, "a", "a")]
    rows = [(*row, None, None, None) for row in rows]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    same = {1: [("", ""), ("a", "z"), ("b", "y"), ("b", "y")], 2: [("", "")]}
    assert sorted(map(tuple, found.collect()), key=repr) == expected_trie(same)


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_chain_of_branches(spark):
    # Each conversation leaves the one before it one turn later.
    same = {i: [("u", "x")] * i + [("u", f"end {i}")] for i in range(12)}
    rows = [(key, i, role, text, None, None, None) for key, turns in same.items() for i, (role, text) in enumerate(turns)]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=repr) == expected_trie(same)
