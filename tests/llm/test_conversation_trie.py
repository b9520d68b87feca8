"""The trie of conversations against a count of all their beginnings. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from capsight.llm.conversation_trie import conversation_trie


def all_nodes(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for path in members:
        if path:
            below[path[:-1]].append(path)
    sums = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        sums[path] = sum(sums[p][0] for p in below[path]) or 1, own + sum(sums[p][1] for p in below[path])
    return by_values(
        (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(below[path]), *sums[path],
         hashlib.sha256(",".join(str(i) for i in sorted(ids) if conversations[i] == path).encode()).hexdigest())
        for path, ids in members.items())


def by_values(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is not None, v) for v in r])


def tables(spark, conversations):
    rows = [(c, i, role, text, "clash") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, head string"), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("container", [10_000, 20, 1])
def test_nodes_are_all_distinct_beginnings(spark, container):
    pick = random.Random(3)
    conversations = {c * 7 - 20: tuple((pick.choice("ua"), pick.choice(["", "x", "yé", "zzzz"])) for _ in range(pick.choice([0, 1, 2, 3, 9]))) for c in range(120)}
    # One conversation that occurs many times.
    conversations |= {c: (("u", "x"), ("a", "yé"), ("u", "hot")) for c in range(5000, 5060)}
    assert by_values(conversation_trie(*tables(spark, conversations), container).collect()) == all_nodes(conversations)


def test_missing_and_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 2, "a", None), (1, None, None, "hi"), (2, 0, "", "hi"), (2, 1, "a", ""), (3, 0, "u", "t"), (3, 0, "u", "t")], "conv_id long, turn long, role string, text string")
    conversations = {1: (("", "hi"), ("a", "")), 2: (("", "hi"), ("a", "")), 3: (("u", "t"), ("u", "t"))}
    assert by_values(conversation_trie(turns).collect()) == all_nodes(conversations)
    assert conversation_trie(turns.where("false")).collect() == []


def test_a_long_conversation(spark):
    conversations = {1: tuple(("u", str(i)) for i in range(3000)), 2: tuple(("u", str(i)) for i in range(2999))}
    assert by_values(conversation_trie(*tables(spark, conversations)).collect()) == all_nodes(conversations)
