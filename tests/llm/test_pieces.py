"""SentencePiece ids from distinct chunks against the library's ids of whole texts."""

import os
import random

import pytest

from capsight.llm import pieces
from tests.llm.corpus import documents, odd_texts

#: Fragments that meet in odd ways: markers, runs of spaces, control and special strings, bytes without a piece.
FRAGMENTS = [" ", "  ", "▁", "a", "the", "é", "漢", "\x00", "\n", "\t", "🙂", "<s>", "</s>", "<unk>", "<0x41>", " ", "　", "é", "﻿", "ﬁ"]


@pytest.fixture(scope="module")
def library():
    with open(pieces.default_model(), "rb") as file:
        return pieces.processor(file.read())


@pytest.mark.parametrize("table_bytes", [pieces.TABLE_BYTES, 3000])
def test_ids_and_texts_are_those_of_the_library(spark, library, table_bytes):
    pick = random.Random(1)
    texts = odd_texts() + ["".join(pick.choice(FRAGMENTS) for _ in range(pick.randrange(12))) for _ in range(1500)]
    rows = pieces.encode_pieces(documents(spark, texts, ids="clash", chunk="clash", decoded="clash"), table_bytes=table_bytes).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        ids = library.encode(texts[r["doc_id"]] or "")
        assert (r["ids"], r["decoded"]) == (ids, library.decode(ids) if ids else "")


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (2, None)], "doc_id long, text string")
    rows = sorted(((r["doc_id"] or 0, r["decoded"]) for r in pieces.encode_pieces(docs).collect()))
    assert rows == [(0, "one"), (1, "one two"), (1, "one two"), (2, "")]
    assert pieces.encode_pieces(docs.where("text is null")).collect() == [(2, [], "")]
    assert pieces.encode_pieces(docs.where("false")).collect() == []


def test_texts_of_a_single_chunk_and_of_white_space(spark, library):
    texts = ["x" * 200_000, " " * 200_000, "\n" * 200_000, "a "]
    rows = pieces.encode_pieces(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {i: library.encode(text) for i, text in enumerate(texts)}


def test_a_model_of_another_kind_is_refused():
    with pytest.raises((ValueError, RuntimeError)):
        pieces.check_chunks_are_independent(open(os.path.join(os.environ["TOKENIZER_DIR"], "README.md"), "rb").read())
