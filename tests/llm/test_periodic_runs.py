"""Periodic runs against a search through all periods."""

import random

import pytest

from capsight.llm.periodic_runs import document_runs, find_runs
from tests.llm.corpus import documents, odd_texts


def all_runs(words, least, repeats):
    """Runs by comparing the words with themselves, one period after the other."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def phrases(pick):
    """Words in which phrases of a few letters repeat, stop short and run into each other."""
    words = []
    for _ in range(pick.randrange(7)):
        phrase = [pick.choice(b"abcd"[: pick.randrange(1, 5)]) for _ in range(pick.randrange(1, 12))]
        words += [b"%c" % letter for letter in (phrase * pick.randrange(1, 9))[: pick.randrange(1, 90)]]
        words += [b"%d" % pick.randrange(10**9) for _ in range(pick.choice([0, 0, 3]))]
    return words


@pytest.mark.parametrize("least, repeats", [(24, 3), (6, 3), (3, 3), (10, 4)])
def test_runs_are_those_of_a_search_through_all_periods(least, repeats):
    pick = random.Random(least)
    for _ in range(400):
        texts = [phrases(pick) for _ in range(pick.randrange(1, 6))]
        assert document_runs(texts, least, repeats) == [all_runs(words, least, repeats) for words in texts]


def test_long_texts():
    assert document_runs([[b"a"] * 300_000], 24, 3) == [[(0, 300_000, 1)]]
    assert document_runs([[b"%d" % (i % 9973) for i in range(100_000)]], 24, 3) == [[(0, 100_000, 9973)]]
    assert document_runs([[word for i in range(30_000) for word in (b"same", b"five", b"words", b"then", b"%d" % i)]], 24, 3) == [[]]


def test_runs_collapse_to_their_phrase(spark):
    texts = ["start\n" + "buy it  now " * 10 + "end", "no run here", *odd_texts()]
    docs = documents(spark, texts, runs="clash", collapsed="clash")
    rows = {r["doc_id"]: r for r in find_runs(docs).collect()}
    assert sorted(rows) == list(range(len(texts)))
    assert rows[0]["runs"] == [(1, 30, 3)] and rows[0]["collapsed"] == "start buy it now end"
    for i, text in enumerate(texts[1:], 1):
        assert rows[i]["runs"] == [] and rows[i]["collapsed"] == b" ".join((text or "").encode().split()).decode()
    assert find_runs(docs.unionByName(docs)).count() == 2 * len(texts)
    assert find_runs(docs.where("false")).collect() == []
