"""Sharding, packing, exact copies and mixing against their definitions, on small odd corpora."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from capsight.llm import exact_dedup
from capsight.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from capsight.llm.mixing import key_range, mix_sources, mixed_rows
from capsight.llm.packing import pack_documents, windows_of
from capsight.llm.sharding import shard_by_bytes
from capsight.llm.storage import stored
from tests.llm.corpus import documents, odd_texts, sentence


def test_shards_hold_nearly_equal_bytes(spark):
    texts = [sentence(i, i % 40) for i in range(1500)] + ["copy of a text"] * 700
    docs = documents(spark, texts, size="clash", slot="clash")
    rows = shard_by_bytes(docs, shards=8).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        assert r["size"] == len(texts[r["doc_id"]].encode()) + 1
        shards[r["shard"]].append(r)
    equal = sum(r["size"] for r in rows) / 8
    assert len(shards) == 8
    for held in shards.values():
        assert sorted(r["slot"] for r in held) == list(range(len(held)))
        assert abs(sum(r["size"] for r in held) - equal) <= 0.01 * equal + 300


def test_shards_of_odd_rows(spark):
    docs = documents(spark, odd_texts())
    assert shard_by_bytes(docs.unionByName(docs), shards=4).count() == 2 * len(odd_texts())
    assert shard_by_bytes(docs.where("false"), shards=4).collect() == []


def test_windows_never_exceed_their_capacity():
    pick = np.random.default_rng(1)
    for sizes in ([], [10], [6, 6, 6], [5, 5, 5, 5], pick.integers(1, 11, 200).tolist()):
        windows = windows_of(sizes, 10)
        assert sorted(i for w in windows for i in w) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in w) <= 10 for w in windows)
        assert len(windows) <= 1.1 * sum(sizes) / 10 + 1.5


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    unusual = [" " * 1_000_000, "\n" * 1_000_000 + "end", "a<|endoftext|>b", "x" * 100_000]
    texts = odd_texts() + unusual + [sentence(i, 50 + i) for i in range(100)]
    rows = pack_documents(documents(spark, texts, start="clash", ids="clash"), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        found = sorted(pieces[i], key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in found]).tolist()
        assert ids == [*known.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["start"] for r in found] == np.cumsum([0] + [r["length"] for r in found])[:-1].tolist()
    for held in sequences.values():
        held.sort(key=lambda r: r["offset"])
        ends = np.cumsum([0] + [r["length"] for r in held])
        assert [r["offset"] for r in held] == ends[:-1].tolist() and ends[-1] <= 256
    assert pack_documents(documents(spark, texts).where("false")).collect() == []


@pytest.mark.parametrize("table_bytes", [48 << 20, 3000])
def test_exact_copies(spark, table_bytes):
    # A table of 3000 bytes spills most texts, several times over.
    texts = odd_texts() + [sentence(i % 20, 8) for i in range(90)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    rows = mark_exact_copies(documents(spark, texts, kept="clash", keep_id="clash"), table_bytes=table_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[texts[r["doc_id"]] or ""]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), r["doc_id"] == max(same))
        assert bytes(r["text_sha256"]) == hashlib.sha256((texts[r["doc_id"]] or "").encode()).digest()


@pytest.mark.parametrize("n", [200, 1600])
def test_more_texts_need_no_more_rounds(spark, monkeypatch, n):
    written = []
    monkeypatch.setattr(exact_dedup, "MAX_PARTITIONS", 7)
    monkeypatch.setattr(exact_dedup, "stored", lambda df, name: written.append(name) or stored(df, name))
    docs = documents(spark, [f"text {i % (n - 50)} " + "x" * 50 for i in range(n)])
    assert mark_exact_copies(docs, table_bytes=10_000).where("kept").count() == n - 50
    assert len(written) <= 2


def test_exact_copies_with_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, None)], "doc_id long, text string")
    assert sorted(drop_exact_copies(docs).collect(), key=str) == sorted([(1, "a"), (None, "b"), (2, None)], key=str)
    assert drop_exact_copies(docs.where("false")).collect() == []


def test_mix_meets_its_targets(spark):
    texts = [None, "", " "] + [sentence(i, 5 + i % 30) for i in range(1200)]
    docs = documents(spark, texts, size="clash", target="clash")
    rows = mix_sources(docs).collect()
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == words
    assert all(0 <= r["times"] <= 2 for r in rows)
    sources = defaultdict(list)
    for r in rows:
        sources[r["source"]].append(r)
    # Weights 5, 2, 1, 5 over s0, s1, s2 and null: both heavy sources stop at twice their size.
    size = {s: sum(r["size"] for r in held) for s, held in sources.items()}
    rest = 1.5 * sum(size.values()) - 2 * size["s0"] - 2 * size[None]
    wanted = {"s0": 2 * size["s0"], None: 2 * size[None], "s1": rest * 2 / 3, "s2": rest / 3}
    for source, held in sources.items():
        assert held[0]["target"] == pytest.approx(wanted[source]) and held[0]["source_size"] == size[source]
        assert abs(sum(r["size"] * r["times"] for r in held) - wanted[source]) <= 20
    assert {r["doc_id"]: r["times"] for r in mix_sources(docs).collect()} == {r["doc_id"]: r["times"] for r in rows}
    assert mixed_rows(docs).count() == sum(r["times"] for r in rows)
    assert mix_sources(docs.where("false")).collect() == []
    assert {r["times"] for r in mix_sources(docs.where(F.col("doc_id") < 3)).collect()} == {0}


def test_no_key_range_holds_many_documents_of_low_quality(spark):
    for weight in (1.0, 0.1, 0.001):
        keys = spark.range(100_000).select(key_range(-F.log((F.col("id") + 0.5) / 100_000) / weight).alias("range"))
        assert keys.groupBy("range").count().agg(F.max("count")).first()[0] <= 100
