"""Text quality with a byte-level convolutional network.

Learned filters slide over all bytes of a document.  Each filter's strongest
response is kept per chunk; chunks overlap by half and cover the whole text.
Every chunk gets a score, and their mean is the document's.  The network is
trained in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.excerpts import balanced_sample, with_excerpts
from capsight.llm.storage import schema_with

SPAN = 6
FILTERS = 24
HALF = 256
#: Half chunks that one pass holds at a time; bounds a worker's memory whatever the length of a text.
HALVES = 512


def half_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in rows of HALF bytes, each text followed by a zero byte or more, and each row's text number."""
    rows = np.array([(len(t) + SPAN) // HALF + 1 for t in texts], np.int64)
    padded = b"".join(t.ljust(int(n) * HALF, b"\0") for t, n in zip(texts, rows))
    return np.frombuffer(padded, np.uint8).reshape(-1, HALF), np.repeat(np.arange(len(texts)), rows)


@dataclass
class QualityModel:
    """Filter tables (place x byte x filter), filter offsets, and the weights that combine the filters."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Response of each filter at each byte (rows x HALF x filters); the last places look into the next row."""
        flat = np.append(rows.reshape(-1), np.zeros(SPAN - 1, np.uint8)).astype(np.intp)
        size = rows.size
        found = self.filters[0].take(flat[:size], 0)
        for place in range(1, SPAN):
            found += self.filters[place].take(flat[place : place + size], 0)
        return found.reshape(*rows.shape, -1)

    def chunk_scores(self, strongest: np.ndarray) -> np.ndarray:
        return np.maximum(strongest + self.offsets, 0) @ self.weights + self.bias

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality of each text; an empty text is read as blank space."""
        rows, owner = half_chunks(texts)
        # A row is read together with the start of the next one.
        strongest = np.concatenate([self.responses(rows[i : i + HALVES + 1])[:HALVES].max(1) for i in range(0, len(rows), HALVES)])
        last = np.append(owner[1:] != owner[:-1], True)
        first = np.append(True, last[:-1])
        chunks = np.maximum(strongest, np.where(last[:, None], strongest, np.roll(strongest, -1, 0)))
        counted = ~last | first  # the last half is part of the chunk before it, unless it is alone
        sums = np.bincount(owner[counted], self.chunk_scores(chunks[counted]), len(texts))
        return 1 / (1 + np.exp(-np.clip(sums / np.bincount(owner[counted], minlength=len(texts)), -30, 30)))


def train(samples: list[tuple[int, bytes]], steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 3) -> QualityModel:
    """Fit the network to (0 or 1, text of at most two half chunks) pairs with Adam."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.3, (SPAN, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    wanted = np.array([label for label, _ in samples], np.float32)
    flat = np.frombuffer(b"".join(text[: 2 * HALF].ljust(2 * HALF, b"\0") for _, text in samples), np.uint8).reshape(-1, 2 * HALF)
    for step in range(1, steps + 1 if len(samples) else 1):
        picked = rng.integers(0, len(samples), batch)
        model = QualityModel(*weights[:3], float(weights[3][0]))
        # Every other text is cut at random, so that short texts are known too.
        ends = np.where(np.arange(batch) % 2, rng.integers(16, 2 * HALF, batch), 2 * HALF)
        read = flat[picked] * (np.arange(2 * HALF) < ends[:, None])
        found = model.responses(read)[:, : 2 * HALF - SPAN + 1]
        best = found.argmax(1)
        strongest = np.take_along_axis(found, best[:, None], 1)[:, 0]
        active = np.maximum(strongest + weights[1], 0)
        error = (1 / (1 + np.exp(-(active @ weights[2] + weights[3]))) - wanted[picked]) / batch
        back = error[:, None] * weights[2] * (active > 0)
        by_byte = np.zeros_like(weights[0])
        for place in range(SPAN):
            np.add.at(by_byte[place], (np.take_along_axis(read, best + place, 1), np.arange(FILTERS)), back)
        for w, g, m, v in zip(weights, (by_byte, back.sum(0), error @ active, error.sum(keepdims=True)), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return QualityModel(*weights[:3], float(weights[3][0]))


def _scorer(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[bytes] = []
            scores: list[np.ndarray] = []
            for content in batch["_content"]:
                held.append(content.as_py())
                if sum(map(len, held)) > HALF * HALVES:
                    scores.append(model.documents(held))
                    held = []
            if held:
                scores.append(model.documents(held))
            found = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.record_batch([*batch.columns[:-1], pa.array(found, pa.float64())], names=[*batch.schema.names[:-1], "score"])

    return run


def fit_quality(docs: DataFrame, labels: DataFrame, quality: str = "quality", text: str = "text", doc_id: str = "doc_id", sample_rows: int = 6000) -> QualityModel:
    """A model of ``labels`` (0 or 1 by document id), from excerpts of at most ``sample_rows`` labelled texts."""
    excerpts = with_excerpts(docs.where(F.length(text) > 0).select(doc_id, text), 2 * HALF, text, doc_id)
    known = labels.where(F.col(quality).isin(0, 1)).select(doc_id, quality)
    return train(balanced_sample(excerpts.join(known, doc_id), quality, sample_rows))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with score, the probability that the text is good; only the text is read, and all of it.

    Null counts as empty, and empty texts get a score as well.  A column of
    ``docs`` already named score is replaced.
    """
    docs = docs.drop("score")
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    return docs.withColumn("_content", content).mapInArrow(_scorer(model), schema_with(docs, "score double"))
