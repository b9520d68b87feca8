"""SentencePiece encoding and decoding from a table of distinct chunks.

A chunk is a run of white-space markers with the characters up to the next one.  No
piece of a suitable vocabulary holds a marker after another character, so every chunk
is segmented alike wherever it stands, and segmenting each distinct chunk once is enough.

Every task keeps a table of the distinct chunks it has met.  A chunk is segmented when it
enters the table; from then on its ids are joined back by position wherever it stands.
A table that has outgrown its limit is begun anew, so memory stays bounded however many
words a corpus has, and no text crosses the network.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

MARK = "▁"
CHUNK = re.compile(f"{MARK}+[^{MARK}]*")
#: About what a task's table may take, and the characters of text that are encoded together.
TABLE_BYTES = 96 << 20
BATCH_CHARS = 1 << 20

_RESULT = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("decoded", pa.string())])


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def chunks_of(text: str) -> list[str]:
    """The chunks of a text in order, each beginning with a marker; an empty text has none."""
    return CHUNK.findall(MARK + text.replace(" ", MARK)) if text else []


def processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def check_chunks_are_independent(model: bytes) -> None:
    """ValueError where a piece could reach over a marker or white space isn't kept as it is."""
    pieces = processor(model)
    if any(MARK in pieces.id_to_piece(i).lstrip(MARK) for i in range(pieces.vocab_size())):
        raise ValueError("pieces of this model cross white space")
    if pieces.decode(pieces.encode("  a  b ")) != "  a  b " or not pieces.id_to_piece(pieces.encode("a")[0]).startswith(MARK):
        raise ValueError("this model changes white space or doesn't mark the start of a text")


class ChunkTable:
    """Ids and decoded text of the chunks met so far."""

    def __init__(self, model: bytes, limit: int) -> None:
        self.pieces, self.limit, self.held = processor(model), limit, 0
        self.lone = [self.pieces.piece_to_id(MARK)]
        self.known: dict[str, tuple[list[int], str]] = {}

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[str]]:
        """Ids of some texts, and what they decode to."""
        if self.held > self.limit:
            self.known, self.held = {}, 0
        chunks = [chunks_of(text) for text in texts]
        new = [chunk for chunk in dict.fromkeys(chain.from_iterable(chunks)) if chunk not in self.known]
        self.held += sum(10 * len(chunk) + 300 for chunk in new)
        # The library puts a marker before whatever it encodes, except before nothing.
        ids = [found or self.lone for found in self.pieces.encode([chunk[1:] for chunk in new], num_threads=1)]
        self.known.update(zip(new, zip(ids, self.pieces.decode(ids, num_threads=1))))
        found = [[self.known[chunk] for chunk in own] for own in chunks]
        return [[i for ids, _ in own for i in ids] for own in found], [" ".join([decoded for _, decoded in own]) for own in found]


def _encoder(model: bytes, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(model, limit)
        keys: list[int | None] = []
        texts: list[str] = []

        def encoded() -> pa.RecordBatch:
            columns = keys, *table.encode(texts)
            return pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, _RESULT)], schema=_RESULT)

        held = 0
        for batch in batches:
            for key, text in zip(batch[0], batch[1]):
                keys.append(key.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                # Many texts at a time, as each call of the library has a cost of its own.
                if held >= BATCH_CHARS:
                    yield encoded()
                    keys, texts, held = [], [], 0
        if keys:
            yield encoded()

    return run


def encode_pieces(docs: DataFrame, model: str | None = None, text: str = "text", doc_id: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """(doc_id, ids, decoded) per row of ``docs``: its SentencePiece ids and the text they decode to.

    Ids are those that the library gives for the whole text, without begin or end ids.
    A null or empty text has no ids and decodes to an empty text.  Rows with equal or
    null ids each keep their row, an empty table gives an empty result, and other columns
    of ``docs`` are ignored.  ``model`` is a model file, read on the driver; ValueError if
    its pieces cross white space.
    """
    with open(model or default_model(), "rb") as file:
        content = file.read()
    check_chunks_are_independent(content)
    rows = docs.select(docs[doc_id].cast("long"), docs[text])
    return rows.mapInArrow(_encoder(content, table_bytes), "doc_id long, ids array<int>, decoded string")
