"""Packing documents into training sequences with Karmarkar-Karp multiway differencing.

Each task packs what it tokenizes, so no token crosses the network.  Windows
filled by one long document need no packing.  The remaining tails are packed in
groups: differencing merges partial partitions with opposing imbalances until
all windows are nearly equal, and one more window is opened whenever the
fullest exceeds its capacity.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Splits text into the stretches that are merged into tokens on their own; part of the vocabulary's definition.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space so long that splitting it by this pattern could overflow the stack.
LONG_SPACE, LONG = re.compile(r"\s{5000}"), 5000
END = 0
#: Tails are cut to at most this part of a window; smaller parts balance better.
PART = 2
GROUP = 512

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def default_vocabulary() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _merge_ranks(tokenizer: dict) -> dict[bytes, int]:
    """The id of each token's bytes, special tokens aside.

    Tokens are written with a character for each byte: printable Latin-1 characters stand for
    themselves, the other bytes for the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"] for token in tokenizer["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Text to token ids, from a tokenizer file's content.

    Texts with a special token's string or very long white space go through the tokenizer
    itself; for all others a faster library gives the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    parsed = json.loads(vocabulary)
    whole = Tokenizer.from_str(vocabulary)
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=_merge_ranks(parsed), special_tokens={})
    special = [token["content"] for token in parsed["added_tokens"]]

    def encode(text: str) -> np.ndarray:
        unusual = any(token in text for token in special) or (len(text) >= LONG and LONG_SPACE.search(text))
        return np.array(whole.encode(text, add_special_tokens=False).ids if unusual else fast.encode_ordinary(text), np.uint32)

    return encode


def differencing(sizes: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """Spread items over ``windows``: (load, item numbers) of each window that got any.

    A partition is a list of (load, items) from full to empty; windows not listed
    are empty.  The two partitions with the largest imbalance are merged, the
    fullest windows of one with the emptiest of the other, until one is left.
    """
    heap = [(-size, i, [(size, (i,))]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        shared = max(0, len(a) + len(b) - windows)
        alone_a, alone_b = len(a) - shared, len(b) - shared
        met = [(x + y, (p, q)) for (x, p), (y, q) in zip(a[alone_a:], reversed(b[alone_b:]))]
        merged = sorted(a[:alone_a] + b[:alone_b] + met, key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], serial, merged))
        serial += 1
    return [(load, _leaves(items)) for load, items in (heap[0][2] if heap else [])]


def _leaves(tree: tuple) -> list[int]:
    found, todo = [], [tree]
    while todo:
        for x in todo.pop():
            (found if isinstance(x, int) else todo).append(x)
    return sorted(found)


def windows_of(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers of each window; no window exceeds ``capacity``, which no item may exceed."""
    count = -(-sum(sizes) // capacity)
    while True:
        packed = differencing(sizes, count)
        if not packed or packed[0][0] <= capacity:
            return [items for _, items in packed]
        count += 1


def _packer(vocabulary: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        tails: list[tuple] = []

        def packed() -> None:
            nonlocal sequence
            for window in windows_of([piece[2] for piece in tails], capacity):
                offset = 0
                for i in window:
                    rows.append((*tails[i], sequence, offset))
                    offset += tails[i][2]
                sequence += 1
            tails.clear()

        def flushed() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), _FIELDS)], schema=_FIELDS)
            rows.clear()
            return batch

        for batch in batches:
            for key, text in zip(batch[0], batch[1]):
                ids = np.append(encode(text.as_py() or ""), END).astype("<u4")
                total, full = len(ids), len(ids) // capacity * capacity
                cuts = [*range(0, full, capacity), *range(full, total, capacity // PART)]
                for start, end in zip(cuts, [*cuts[1:], total]):
                    piece = (key.as_py(), start, end - start, ids[start:end].tobytes(), total)
                    if end <= full:
                        rows.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        tails.append(piece)
                if len(tails) >= GROUP:
                    packed()
                if len(rows) >= GROUP:
                    yield flushed()
        packed()
        if rows:
            yield flushed()

    return run


def pack_documents(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Pieces of all documents, each at its place in a sequence of at most ``capacity`` tokens.

    Returns doc_id, start (the document's tokens before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.  Every
    document ends with token 0; a null or empty text is that token alone.  An
    empty table gives an empty result, and other columns of ``docs`` are ignored.
    ``vocabulary`` is the JSON file of a byte-level BPE tokenizer, read on the driver.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        content = file.read()
    return docs.select(docs[doc_id].cast("long"), docs[text]).mapInArrow(_packer(content, capacity), _SCHEMA)
