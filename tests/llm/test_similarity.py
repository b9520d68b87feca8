"""Similar documents and vectors against all pairs, on small odd inputs."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from capsight.llm.components import connected_components
from capsight.llm.shingle_join import Lists, drop_similar, similar_groups
from capsight.llm.vector_dedup import similar_vectors
from tests.llm.corpus import documents, odd_texts, sentence


def _least(size, linked):
    """Smallest reachable item of each, from all pairs."""
    found = list(range(size))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def _edited(text, seed, changes):
    words, pick = text.split(), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_documents(spark, words, percent):
    texts = odd_texts()
    for base in range(24):
        text = sentence(100 + base, (8, 25, 60, 150, 400, 1500)[base % 6], 5000)
        texts += [text, text.upper(), *(_edited(text, i, i) for i in range(1, 6))]
    sets = []
    for text in texts:
        found = (text or "").lower().replace("\n", " ").replace("\t", " ").split(" ")
        found = [w for w in found if w]
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    linked = [(a, b) for b in range(len(sets)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert len(linked) > 40
    rows = {r["doc_id"]: r for r in similar_groups(documents(spark, texts, component_id="clash"), words, percent).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == _least(len(texts), linked)
    assert [rows[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_a_pair_among_looser_versions_is_found(spark):
    # Made-up texts: two versions that differ in a few words, among a thousand that differ from both in many.
    for trial in (6, 7):
        text = sentence(900 + trial, 502, 5000)
        pair, loose = [text, _edited(text, trial, 8)], [_edited(text, 1000 * trial + i, 40) for i in range(1000)]
        rows = {r["doc_id"]: r["component_id"] for r in similar_groups(documents(spark, pair + loose), 3, 90).collect()}
        assert rows[0] == rows[1] == 0


@pytest.mark.parametrize("percent, size, more", [(80, 12, 3), (80, 15, 3), (80, 40, 10), (90, 27, 3)])
def test_short_sets_at_the_threshold_share_a_list(percent, size, more):
    lists, pick = Lists(percent), np.random.default_rng(size)
    for _ in range(3000):
        hashes = pick.integers(0, 1 << 64, size + more, np.uint64)
        assert len(np.intersect1d(lists.keys(np.sort(hashes[:size])), lists.keys(np.sort(hashes))))


def test_one_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", None, None, "x"])
    assert sorted(r["doc_id"] for r in drop_similar(docs).collect()) == [0, 2, 3, 4]
    assert drop_similar(docs.where("false")).collect() == []


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    rows = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({rows[i] for i in range(100, 161)}) == 1 and len({rows[i] for i in range(7, 40)}) == 1
    assert rows[100] != rows[7] and len(rows) == 61 + 33


def test_similar_vectors(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(60, 12))
    vectors = [(centres[i % 60] + pick.normal(size=12) * 0.12 * (i % 5)).tolist() for i in range(900)]
    vectors += [vectors[0]] * 40 + [[1e200] + [0.0] * 11, [1e-200] + [0.0] * 11]
    odd = [None, [], [0.0] * 12, [math.nan] + [1.0] * 11, [math.inf] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, kept int")
    got = {r["vec_id"]: r for r in similar_vectors(rows).collect()}
    assert len(got) == len(vectors) + len(odd)
    unit = np.array(vectors) / np.abs(vectors).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    links = near.sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    least = _least(len(vectors), list(zip(*np.nonzero(np.triu(near, 1)))))
    assert np.mean([got[i]["component_id"] == least[i] for i in range(len(vectors))]) > 0.95
    for i in range(len(vectors), len(got)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert similar_vectors(rows.where("false")).collect() == []


def test_partners_meet_among_many_cells(spark):
    pick = np.random.default_rng(8)
    first = pick.normal(size=(10_000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = pick.normal(size=first.shape)
    aside -= (aside * first).sum(1, keepdims=True) * first
    second = 0.901 * first + (1 - 0.901**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(20_000), "embedding": list(np.concatenate([first, second]))}))
    found = similar_vectors(rows).where("vec_id >= 10000 and component_id = vec_id - 10000 and n_links = 1").count()
    assert found >= 0.99 * 10_000
