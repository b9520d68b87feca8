"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of bytes in both directions and labels every
position; a document's probabilities are the mean over all its positions.  It
is trained in numpy by backpropagation through time on a bounded sample.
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

WINDOW = 128
HIDDEN = 8
#: Windows that one pass holds at a time; bounds a worker's memory whatever the length of a text.
LANES = 2048


def squash(values: np.ndarray) -> None:
    """In place, x / (1 + |x|): the sigmoid of all gates and states, several times cheaper than an exponential."""
    size = np.abs(values)
    size += 1
    values /= size


def slope(squashed: np.ndarray) -> np.ndarray:
    """Derivative of ``squash`` where it gave these values."""
    return (1 - np.abs(squashed)) ** 2


@dataclass
class Cell:
    """One direction: input tables by byte and recurrent weights, for update gate, reset gate and candidate.

    Arrays keep lanes last, so that every operation runs over long contiguous rows.
    """

    by_byte: np.ndarray  # 3H x 256
    back: np.ndarray  # 3H x H

    def read(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step of ``steps`` (time x lanes), as time x H x lanes."""
        width = self.back.shape[1]
        state = np.zeros((width, steps.shape[1]), np.float32)
        states = np.empty((len(steps), *state.shape), np.float32)
        for t, byte in enumerate(steps):
            from_input, from_state = self.by_byte.take(byte, 1), self.back @ state
            gates = from_input[: 2 * width]
            gates += from_state[: 2 * width]
            squash(gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:width], gates[width:]
            candidate = reset * from_state[2 * width :]
            candidate += from_input[2 * width :]
            squash(candidate)
            if keep is not None:
                keep.append((state, from_state[2 * width :], update, reset, candidate))
            state = np.subtract(state, candidate, out=states[t])
            state *= update
            state += candidate
        return states

    def gradients(self, steps: np.ndarray, kept: list, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weights, from those of the states (time x H x lanes)."""
        by_byte, back = np.zeros_like(self.by_byte), np.zeros_like(self.back)
        carried = np.zeros_like(outer[0])
        for t in range(len(steps) - 1, -1, -1):
            before, recurrent, update, reset, candidate = kept[t]
            total = outer[t] + carried
            d_candidate = total * (1 - update) * slope(candidate)
            d_update = total * (before - candidate) * slope(2 * update - 1) / 2
            d_reset = d_candidate * recurrent * slope(2 * reset - 1) / 2
            for row, grown in zip(by_byte, np.concatenate([d_update, d_reset, d_candidate])):
                row += np.bincount(steps[t], grown, 256)
            inner = np.concatenate([d_update, d_reset, d_candidate * reset])
            back += inner @ before.T
            carried = total * update + self.back.T @ inner
        return by_byte, back


def softmax(scores: np.ndarray) -> np.ndarray:
    """Over the last axis but one."""
    powers = np.exp(scores - scores.max(-2, keepdims=True))
    powers /= powers.sum(-2, keepdims=True)
    return powers


def byte_windows(texts: list[bytes], width: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts``, A-Z in lower case, cut into windows (time x lanes), with each lane's text number and length."""
    lengths = np.array([len(t) for t in texts], np.int64)
    lanes = -(-lengths // width)
    owner = np.repeat(np.arange(len(texts)), lanes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    filled = np.minimum(width, lengths[owner] - place * width)
    flat = np.zeros((len(owner), width), np.uint8)
    flat[np.arange(width) < filled[:, None]] = np.frombuffer(b"".join(texts).lower(), np.uint8)
    return flat.T, owner, filled


@dataclass
class LanguageModel:
    """Two cells and the output layer; ``labels`` name the outputs."""

    labels: list[str]
    forward: Cell
    backward: Cell
    out: np.ndarray  # labels x (2H + 1)

    def positions(self, steps: np.ndarray) -> np.ndarray:
        """Label probabilities of every position (time x labels x lanes)."""
        width = self.forward.back.shape[1]
        scores = self.out[:, :width] @ self.forward.read(steps)
        scores += self.out[:, width:-1] @ self.backward.read(steps[::-1])[::-1]
        return softmax(scores + self.out[:, -1:])

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean label probabilities over all positions of each text; zero for an empty text."""
        sums = np.zeros((len(texts), len(self.labels)))
        steps, owner, filled = byte_windows(texts)
        for i in range(0, len(owner), LANES):
            part = slice(i, i + LANES)
            labelled = self.positions(steps[:, part])
            labelled *= (np.arange(WINDOW)[:, None] < filled[part])[:, None]
            np.add.at(sums, owner[part], labelled.sum(0).T)
        return sums / np.maximum(1, [len(t) for t in texts])[:, None]


def train(samples: list[tuple[str, bytes]], steps: int = 80, lanes: int = 256, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fit the network to (language, text) pairs with Adam; the same samples give the same model."""
    labels = sorted({label for label, _ in samples}) or ["und"]
    rng = np.random.default_rng(seed)
    shapes = [(3 * HIDDEN, 256), (3 * HIDDEN, HIDDEN), (3 * HIDDEN, 256), (3 * HIDDEN, HIDDEN), (len(labels), 2 * HIDDEN + 1)]
    weights = [rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    model = LanguageModel(labels, Cell(*weights[:2]), Cell(*weights[2:4]), weights[4])
    windows, owner, filled = byte_windows([text for _, text in samples])
    if len(labels) < 2 or not len(owner):
        return model
    wanted = np.array([labels.index(label) for label, _ in samples])[owner]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(owner), lanes)
        read, used = windows[:, picked], np.arange(WINDOW)[:, None] < filled[picked]
        kept: tuple[list, list] = ([], [])
        both = np.concatenate([model.forward.read(read, kept[0]), model.backward.read(read[::-1], kept[1])[::-1]], 1)
        error = softmax(model.out[:, :-1] @ both + model.out[:, -1:])
        error[:, wanted[picked], np.arange(lanes)] -= 1
        error *= (used / used.sum())[:, None]
        outer = model.out[:, :-1].T @ error
        grown = [*model.forward.gradients(read, kept[0], outer[:, :HIDDEN]), *model.backward.gradients(read[::-1], kept[1], outer[::-1, HIDDEN:]),
                 np.hstack([np.einsum("tln,thn->lh", error, both), error.sum((0, 2))[:, None]])]
        for w, g, m, v in zip(weights, grown, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * min(1, 2 - 2 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _labeller(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch["_letters"].to_pylist()
            held: list[bytes] = []
            found: list[np.ndarray] = []
            for content, letters in zip(batch["_content"], known):
                held.append(content.as_py() if letters else b"")
                if sum(map(len, held)) > WINDOW * LANES:
                    found.append(model.documents(held))
                    held = []
            found.append(model.documents(held))
            shares = np.concatenate(found)
            names = [model.labels[k] if letters else "und" for k, letters in zip(shares.argmax(1), known)]
            scores = np.clip(shares.max(1), 0, 1)
            yield pa.record_batch([*batch.columns[:-2], pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=[*batch.schema.names[:-2], "lang_pred", "score"])

    return run


def fit_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id", sample_rows: int = 4000) -> LanguageModel:
    """A model of the languages in ``labelled``, from excerpts of at most ``sample_rows`` of its rows."""
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    return train(balanced_sample(with_excerpts(usable.select(doc_id, lang, text), 2 * WINDOW, text, doc_id), lang, sample_rows))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the mean probability of that language over all positions.

    Only the text is read.  A text that is null or has no letter is ``und`` with
    score 0.  Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    content = {"_content": F.coalesce(F.col(text), F.lit("")).cast("binary"), "_letters": F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))}
    return docs.withColumns(content).mapInArrow(_labeller(model), schema_with(docs, "lang_pred string, score double"))
