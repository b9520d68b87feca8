"""Runs of repeated phrases in whole documents, found on grammar-compressed text.

The word ids of a batch of documents are compressed by Re-Pair: pairs that occur more than
once in a document become nonterminals, until no pair repeats; what is left is paired up
two by two, so every document ends as one symbol.  A run lies across the boundary between
the two halves of some nonterminal.  So the runs across each nonterminal's boundary are
computed once, carried over to all places that it derives, and pieces of longer runs drop out.

Each round of Re-Pair replaces all pairs that are more frequent than the pairs they overlap,
which keeps the grammar shallow and the number of rounds small.  Phrases are compared
exactly, by names given to all stretches of 1, 2, 4, 8... words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.shingles import mixed

BATCH_BYTES = 1 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number from 0 for each distinct pair."""
    keys = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``counts`` items, one after the other: each item's group, and its place in the group."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


class Stretches:
    """Names of all stretches of 1, 2, 4, 8... words; equal names mean equal words."""

    def __init__(self, words: np.ndarray) -> None:
        self.levels = [words]

    def level(self, k: int) -> np.ndarray:
        while len(self.levels) <= k:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(_named(last[:-half], last[half:]))
        return self.levels[k]

    def common(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words from a and from b on are the same, going forward (step 1) or back from the word before (-1), at most ``room``."""
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(int(room.max(initial=0)).bit_length())):
            size = 1 << k
            fits = np.flatnonzero(found + size <= room)
            moved = found[fits] if step > 0 else -found[fits] - size
            names = self.level(k)
            found[fits[names[a[fits] + moved] == names[b[fits] + moved]]] += size
        return found


def grammar(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every occurrence of every nonterminal: its number, and where it starts, where its second half starts and where it ends.

    ``ends`` are the places of the marks that end documents and belong to no pair.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    is_end = np.zeros(len(words), bool)
    is_end[ends] = True
    used = int(words.max(initial=0)) + 1
    found = []
    while len(symbols) > len(ends) * 2:
        names = _named(symbols[:-1], symbols[1:])
        possible = ~(is_end[:-1] | is_end[1:])
        counts = np.bincount(names[possible], minlength=len(names))[names]
        if (repeated := possible & (counts > 1)).any():
            # Ties are broken at random but alike for equal pairs.
            rank = np.where(repeated, (counts << 32) + (mixed(names.astype(np.uint64)) >> np.uint64(32)).astype(np.int64), -1)
            first = np.flatnonzero(np.diff(rank, prepend=-2))
            heights = np.concatenate([[-1], rank[first], [-1]])
            peak = (heights[1:-1] > heights[:-2]) & (heights[1:-1] > heights[2:])
            stretch, place = _spread(np.diff(np.append(first, len(rank))))
            chosen = np.flatnonzero(peak[stretch] & (place % 2 == 0))
        else:
            _, place = _spread(np.diff(np.flatnonzero(is_end), prepend=-1))
            chosen = np.flatnonzero(possible & (place[: len(possible)] % 2 == 0))
        found.append((used + names[chosen], starts[chosen], starts[chosen + 1], starts[chosen + 2]))
        symbols[chosen] = used + names[chosen]
        used += len(names)
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        symbols, is_end, starts = symbols[kept], is_end[kept], starts[np.append(kept, True)]
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def seed_level(least: int, repeats: int) -> int:
    """k such that the longer side of a run's boundary always repeats 2**k words at the boundary."""
    sure = min(-(-max(least, repeats * period) // 2) - period for period in range(1, least + 1))
    return sure.bit_length() - 1


def _candidates(seeds: np.ndarray, width: int, start: np.ndarray, middle: np.ndarray, end: np.ndarray, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(nonterminal, place, period) where the words next to a boundary occur again, one period on or back."""
    total = len(seeds) + 1
    keys = np.sort(seeds.astype(np.int64) * total + np.arange(len(seeds)))
    longest = (end - start) // repeats
    found = []
    for at, low, high in ((middle, middle + 1, np.minimum(middle + longest, end - width)), (middle - width, np.maximum(middle - width - longest, start), middle - width - 1)):
        inside = np.flatnonzero((at >= start) & (at + width <= end) & (low <= high))
        name = seeds[at[inside]].astype(np.int64) * total
        lows = np.searchsorted(keys, name + low[inside])
        owner, place = _spread(np.searchsorted(keys, name + high[inside], "right") - lows)
        other = keys[lows[owner] + place] % total
        owner = inside[owner]
        period = np.abs(other - at[owner])
        found.append((owner, np.where(other > at[owner], middle[owner], middle[owner] - period), period))
    return tuple(np.concatenate(column) for column in zip(*found))


def _smallest_period(owner: np.ndarray, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows that have the smallest period of those with the same owner, start and length."""
    order = np.lexsort((period, length, start, owner))
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(column[order]) != 0 for column in (owner, start, length)], axis=0)
    return order[new]


def runs_of(words: np.ndarray, ends: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in a sequence of word ids that no two documents share."""
    stretches, level = Stretches(words), seed_level(least, repeats)
    number, start, middle, end = grammar(words, ends)
    long = end - start >= least
    number, start, middle, end = number[long], start[long], middle[long], end[long]
    _, first, number = np.unique(number, return_index=True, return_inverse=True)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3
    owner, place, period = _candidates(stretches.level(level), 1 << level, start[first], middle[first], end[first], repeats)
    top, bottom = end[first][owner], start[first][owner]
    after = stretches.common(place, place + period, top - place - period, 1)
    before = stretches.common(place, place + period, place - bottom, -1)
    length = before + period + after
    good = np.flatnonzero(length >= np.maximum(least, repeats * period))
    owner, offset, length, period = owner[good], (place - before - bottom)[good], length[good], period[good]
    kept = _smallest_period(owner, offset, length, period)
    owner, offset, length, period = owner[kept], offset[kept], length[kept], period[kept]

    # Carry each over to all places where its nonterminal stands.
    by_number = np.argsort(number, kind="stable")
    sizes = np.bincount(number, minlength=len(first))
    row, copy = _spread(sizes[owner])
    begin = start[by_number[(np.cumsum(sizes) - sizes)[owner[row]] + copy]] + offset[row]
    length, period = length[row], period[row]

    # Of one period, an interval that ends no later than an earlier one is part of it.
    order = np.lexsort((-length, begin, period))
    begin, length, period = begin[order], length[order], period[order]
    reach = period * (len(words) + 1) + begin + length
    whole = np.ones(len(reach), bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    begin, length, period = begin[whole], length[whole], period[whole]
    kept = _smallest_period(np.zeros_like(begin), begin, length, period)
    order = kept[np.lexsort((period[kept], begin[kept]))]
    return begin[order], length[order], period[order]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Word ids of all documents, each document with ids of its own and a mark at its end, and the places of the marks."""
    codes, used = [], 0
    for words in texts:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        codes.append(np.array([*map(numbers.__getitem__, words), len(numbers)], np.int64) + used)
        used += len(numbers) + 1
    return np.concatenate(codes), np.cumsum([len(c) for c in codes]) - 1


def document_runs(texts: list[list[bytes]], least: int, repeats: int) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of each document's runs, by start and period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not texts:
        return found
    # Documents without a repeated phrase of the least length at a boundary have no runs.
    words, ends = _numbered(texts)
    seeds = Stretches(words).level(seed_level(least, repeats)) if len(words) > least else words[:0]
    again = np.flatnonzero(np.bincount(seeds)[seeds] > 1) if len(seeds) else seeds
    some = np.unique(np.searchsorted(ends, again))
    if len(some):
        words, ends = _numbered([texts[i] for i in some])
        begins = np.append(0, ends[:-1] + 1)
        runs = runs_of(words, ends, least, repeats)
        owners = np.searchsorted(ends, runs[0])
        for i, start, length, period in zip(some[owners].tolist(), (runs[0] - begins[owners]).tolist(), runs[1].tolist(), runs[2].tolist()):
            found[i].append((start, length, period))
    return found


def _finder(least: int, repeats: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def result(keys: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        runs, collapsed = document_runs(texts, least, repeats), []
        for words, own in zip(texts, runs):
            if own:
                change = np.zeros(len(words) + 1, np.int64)
                for start, length, period in own:
                    change[start + period] += 1
                    change[start + length] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            collapsed.append(b" ".join(words).decode())
        structs = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in runs]
        return pa.record_batch([pa.array(keys, pa.int64()), pa.array(structs, _RUNS), pa.array(collapsed, pa.string())], names=["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts, held = [], [], 0
        for batch in batches:
            for key, text, size in zip(batch[0].to_pylist(), batch[1], pc.binary_length(batch[1]).to_pylist()):
                keys.append(key)
                texts.append((text.as_py() or b"").split())
                held += size or 0
                if held >= BATCH_BYTES:
                    yield result(keys, texts)
                    keys, texts, held = [], [], 0
        if keys:
            yield result(keys, texts)

    return run


def find_runs(docs: DataFrame, least: int = 24, repeats: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``docs``: its runs of repeated phrases, and the text with each run's phrase left once.

    Words are separated by ASCII white space and numbered from 0.  A run is a longest
    stretch of at least ``least`` words in which words ``period`` apart are identical, with
    the smallest such period and at least ``repeats`` (3 or more) periods long.  ``runs`` holds
    (start, length, period) by start and period.  ``collapsed`` joins the words that no run
    holds after its first period by single spaces.  Null and empty texts have no runs and
    collapse to an empty text; equal rows each give their row, an empty table an empty
    result, and further columns are ignored.
    """
    if repeats < 3:
        raise ValueError("a run must hold its phrase three times or more")
    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    return rows.mapInArrow(_finder(least, repeats), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
