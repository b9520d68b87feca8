"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Words and word pairs of the training texts are counted exactly.  Each count is
quantised to a power of two, and the filter holds the n-gram once per level up
to its own; asking for level after level until one is missing gives the count
back.  The filter grows with the corpus: each range of n-gram hashes has a
segment of its own.  Segments are broadcast in groups of bounded size.  The
n-grams of the texts are sorted by group once, so every one of them meets the
filter once, however many groups there are.

A baseline score uses exact word counts.  The most frequent words, up to a
bounded number, are looked up where the text is read; occurrences of the others
are joined with the table of counts, and none of those words is frequent enough
to make a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.shingles import mixed, word_hashes
from capsight.llm.storage import stored
from capsight.session import run_folder

END = np.uint64(0x5851F42D4C957F2D)
#: What the counting of unseen words and the quantised counts assume.
ADDED = 0.1
MIDDLE = 2**0.5
#: Occurrences of a word at which the pairs seen after it weigh as much as single words.
#: Held-out text is likeliest between 100 and 500.
PAIR_PRIOR = 100
PROBES = 4
BITS_PER_ENTRY = 10
#: Segments broadcast at a time.
GROUP_BYTES = 64 << 20
FREQUENT_WORDS = 1_000_000
CHUNK_WORDS = 2_000_000
#: Words of the texts whose n-grams are looked up together.
LOOKUP_WORDS = 1_000_000
BATCH_BYTES = 1 << 20
PART_BYTES = 16 << 20
POWERS = 64


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end after each text, and the number of items of each text."""
    words, begins = word_hashes(texts)
    return np.insert(words, begins[1:], END), np.diff(begins) + 1


def ngrams(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter keys of each item and of each item with the one before it; a text's first item follows an end."""
    before = np.append(END, items[:-1])
    return mixed(items ^ np.uint64(0x9E6C63D0876A9A35)), mixed(before * np.uint64(0xC2B2AE3D27D4EB4F) + items)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["content"]).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + BATCH_BYTES)))
            yield batch.slice(start, end - start)
            start = end


def packed_numbers(numbers: np.ndarray) -> bytes:
    """First bytes of all numbers, then their second ones and so on: sorted or small numbers compress far better so."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked_numbers(packed: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _counter(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of a task's words and n-grams, as one row of packed arrays per range of hashes (2 ** bits ranges)."""

    def packed(items: np.ndarray) -> pa.RecordBatch:
        words, word_counts = np.unique(items, return_counts=True)
        grams, gram_counts = np.unique(np.concatenate(ngrams(items)), return_counts=True)
        firsts = np.array([p << (64 - bits) for p in range(1, 1 << bits)], np.uint64)
        short = (grams >> np.uint64(32 - bits)).astype("<u4")  # the range tells the bits above
        rows = []
        word_edges, gram_edges = ([0, *np.searchsorted(x, firsts).tolist(), len(x)] for x in (words, grams))
        for p in range(1 << bits):
            w, g = slice(word_edges[p], word_edges[p + 1]), slice(gram_edges[p], gram_edges[p + 1])
            once = gram_counts[g] == 1
            found = words[w], word_counts[w].astype("<u4"), short[g][once], short[g][~once], gram_counts[g][~once].astype("<u4")
            rows.append((p, *map(packed_numbers, found)))
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 5)], names=["part", "words", "word_counts", "once", "more", "more_counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in _texts(batches):
            held.append(sequences(batch["content"].to_pylist())[0])
            size += len(held[-1])
            if size > CHUNK_WORDS:
                yield packed(np.concatenate(held))
                held, size = [], 0
        if held:
            yield packed(np.concatenate(held))

    return run


def _spots(grams: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Bits of a segment of ``size`` bits that stand for each n-gram (its 32 bits) at a level."""
    value = mixed(grams.astype(np.uint64) + np.uint64((level + 1) << 32))
    step = (value >> np.uint64(32)) | np.uint64(1)
    for _ in range(PROBES):
        yield (value & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
        value = value + step


def filled_segment(grams: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter of n-grams (32 bits each) at every level up to that of their count."""
    levels = np.log2(counts).astype(np.int64)
    size = int((levels + 1).sum()) * BITS_PER_ENTRY // 64 * 64 + 64
    bits = np.zeros(size, bool)
    for level in range(int(levels.max(initial=-1)) + 1):
        for spots in _spots(grams[levels >= level], level, size):
            bits[spots] = True
    return np.packbits(bits).tobytes()


def known_levels(segment: bytes, grams: np.ndarray) -> np.ndarray:
    """Levels of each n-gram found in a segment, 0 if it holds none: they are probed upwards until one is missing."""
    bits = np.frombuffer(segment, np.uint8)
    found = np.zeros(len(grams), np.uint8)
    left = np.arange(len(grams))
    while len(left):
        there = np.ones(len(left), bool)
        for spots in _spots(grams[left], int(found[left[0]]), 8 * len(bits)):
            there &= (bits[spots >> np.uint64(3)] >> (np.uint64(7) - (spots & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        left = left[there]
        found[left] += 1
    return found


def _add_up(part: pa.Table) -> pa.Table:
    """All word counts of one range of hashes, and the filter segment of its n-grams."""

    def joined(column: str, kind: str) -> np.ndarray:
        return np.concatenate([unpacked_numbers(packed, kind) for packed in part[column].to_pylist()])

    words, counts = _summed(joined("words", "<u8"), joined("word_counts", "<u4").astype(np.int64))
    once = joined("once", "<u4")
    grams, gram_counts = _summed(np.append(once, joined("more", "<u4")), np.append(np.ones(len(once), np.int64), joined("more_counts", "<u4")))
    return pa.table({"part": pa.array([part["part"][0].as_py()], pa.int32()), "words": [words.tobytes()], "counts": [counts.tobytes()], "segment": [filled_segment(grams, gram_counts)]})


def _unpack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, counts in zip(batch["words"], batch["counts"]):
            yield pa.record_batch([np.frombuffer(words.as_py(), "<i8"), np.frombuffer(counts.as_py(), "<i8")], names=["word", "count"])


@dataclass
class WordModel:
    """Totals of the training texts and exact counts of the most frequent words."""

    tokens: int
    distinct: int
    words: np.ndarray
    counts: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of a word by its count in training."""
        return np.log10((counts + ADDED) / (self.tokens + ADDED * (self.distinct + 1)))

    def log_probabilities(self, alone: np.ndarray, together: np.ndarray) -> np.ndarray:
        """log10 probability of each item after the one before it, by the counts of items and pairs; the last item is an end."""
        before = np.append(alone[-1:], alone[:-1])
        return np.log10((np.minimum(together, before) + PAIR_PRIOR * 10 ** self.base(alone)) / (before + PAIR_PRIOR))


def count_ngrams(texts: DataFrame) -> tuple[DataFrame, int]:
    """Word counts and filter segments of all ``texts`` (column content), one row per range of hashes, and the bits that number the ranges."""
    size = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    bits = max(4, int(size // PART_BYTES).bit_length())
    packed = texts.mapInArrow(_counter(bits), "part int, words binary, word_counts binary, once binary, more binary, more_counts binary")
    return stored(packed.groupBy("part").applyInArrow(_add_up, "part int, words binary, counts binary, segment binary"), "ngram-counts"), bits


def fit_words(parts: DataFrame) -> tuple[WordModel, DataFrame]:
    """The model of all words counted in ``parts``, and the counts (word, count) of those that it doesn't hold itself."""
    words = stored(parts.select("words", "counts").mapInArrow(_unpack_words, "word long, count long"), "word-counts")
    tokens, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    # The least power of two with few enough words above it.
    powers = dict(tuple(r) for r in words.groupBy(F.floor(F.log2("count")).cast("int")).count().collect())
    above = np.cumsum([powers.get(k, 0) for k in range(POWERS)][::-1])[::-1]
    least_count = 1 << next(k for k in range(POWERS) if above[k] <= FREQUENT_WORDS)
    table = words.where(F.col("count") >= least_count).toArrow()
    frequent, counts = (table[c].to_numpy() for c in ("word", "count"))
    order = np.argsort(frequent.view(np.uint64))
    return WordModel(tokens, distinct, frequent.view(np.uint64)[order], counts[order]), words.where(F.col("count") < least_count)


def _asker(bits: int, groups: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts in chunks (group -1), and for each chunk its distinct n-grams by segment, in order."""
    names = ["chunk", "part", "row", "content", "group"]

    def asked(chunk: int, items: np.ndarray, row: pa.DataType) -> pa.RecordBatch:
        grams = np.unique(np.concatenate(ngrams(items)))
        parts, starts = np.unique(grams >> np.uint64(64 - bits), return_index=True)
        short = (grams >> np.uint64(32 - bits)).astype("<u4")  # the range tells the bits above
        packed = [packed_numbers(part) for part in np.split(short, starts[1:])]
        return pa.record_batch([pa.array([chunk] * len(parts), pa.int64()), pa.array(parts.astype(np.int32)), pa.nulls(len(parts), row), pa.array(packed, pa.binary()), pa.array(groups[parts.astype(np.int64)])], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        held, size, row = [], 0, pa.null()
        for batch in _texts(batches):
            row, n = batch["row"].type, batch.num_rows
            yield pa.record_batch([pa.array([chunk] * n, pa.int64()), pa.nulls(n, pa.int32()), batch["row"], batch["content"], pa.array([-1] * n, pa.int32())], names=names)
            held.append(sequences(batch["content"].to_pylist())[0])
            size += len(held[-1])
            if size > LOOKUP_WORDS:
                yield asked(chunk, np.concatenate(held), row)
                chunk, held, size = chunk + 1, [], 0
        if held:
            yield asked(chunk, np.concatenate(held), row)

    return run


def _answerer(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = ((shared.value.get(part), unpacked_numbers(grams.as_py(), "<u4")) for part, grams in zip(batch["part"].to_pylist(), batch["content"]))
            levels = [bytes(len(grams)) if segment is None else known_levels(segment, grams).tobytes() for segment, grams in asked]
            yield pa.record_batch([batch["chunk"], batch["part"], pa.array(levels, pa.binary())], names=["chunk", "part", "levels"])

    return run


def _scorer(shared: Broadcast) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        model = WordModel(**shared.value)
        items, sizes = sequences(texts["content"].to_pylist())
        starts = np.cumsum(sizes) - sizes
        # Sorted n-grams of the chunk are in the order of the answers.
        levels = np.frombuffer(b"".join(answers.sort_by("part")["levels"].to_pylist()), np.uint8).astype(np.float64)
        counts = np.where(levels > 1, 2 ** (levels - 1) * MIDDLE, levels)
        alone, together = np.split(counts[np.unique(np.concatenate(ngrams(items)), return_inverse=True)[1]], 2)
        scores = model.log_probabilities(alone, together)

        distinct, place = np.unique(items, return_inverse=True)
        at = np.minimum(np.searchsorted(model.words, distinct), max(0, len(model.words) - 1))
        frequent = model.words[at] == distinct if len(model.words) else np.zeros(len(distinct), bool)
        values = np.where(frequent, model.base(model.counts[at] if len(model.words) else 0), 0)[place]
        frequent = frequent[place]
        ends = np.append(0, np.cumsum(np.add.reduceat(~frequent, starts, dtype=np.int64)))
        rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(items[~frequent].view(np.int64)))
        return pa.table([texts["row"], pa.array(sizes, pa.int64()), pa.array(np.add.reduceat(frequent, starts, dtype=np.int64)), pa.array(np.add.reduceat(values, starts)),
                         pa.array(np.add.reduceat(scores, starts)), rare], names=["row", "n_tokens", "frequent", "frequent_score", "score", "rare"])

    return run


def look_up(rows: DataFrame, parts: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` (row, content) in chunks, and what the filter knows of each chunk's n-grams (chunk, part, levels)."""
    spark = rows.sparkSession
    sizes = np.zeros(1 << bits, np.int64)
    for part, size in parts.select("part", F.octet_length("segment")).collect():
        sizes[part] = size
    groups = (np.cumsum(sizes) // GROUP_BYTES).astype(np.int32)
    schema = f"chunk long, part int, row {rows.schema['row'].dataType.simpleString()}, content binary, group int"
    path, answers = run_folder(spark, "asked-ngrams"), run_folder(spark, "ngram-levels")
    rows.mapInArrow(_asker(bits, groups), schema).write.partitionBy("group").parquet(path, compression="zstd")
    asked = spark.read.schema(schema).parquet(path)
    for group in np.unique(groups).tolist():
        first, last = np.flatnonzero(groups == group)[[0, -1]].tolist()
        segments = {r["part"]: bytes(r["segment"]) for r in parts.where(F.col("part").between(first, last)).select("part", "segment").collect()}
        shared = spark.sparkContext.broadcast(segments)
        asked.where(F.col("group") == group).mapInArrow(_answerer(shared), "chunk long, part int, levels binary").write.mode("append").parquet(answers)
        shared.unpersist()
    return asked.where("group = -1").select("chunk", "row", "content"), spark.read.schema("chunk long, part int, levels binary").parquet(answers)


def score_texts(docs: DataFrame, held_out: Column, text: str = "text") -> DataFrame:
    """The other columns of ``docs`` with held_out, n_tokens, n_known, train_tokens, base_score and score, learning from rows not held out.

    Tokens are words between ASCII white space, A-Z as a-z, and one end per text;
    null counts as empty.  base_score is the log10 probability under exact word
    counts with 0.1 added, score the one of the n-gram filter.  n_known counts
    tokens seen in training.  With nothing to learn from, every token is unknown.
    Columns of ``docs`` named like the new ones are replaced.
    """
    added = ["held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    carried = [c for c in docs.columns if c not in added and c != text]
    row = F.struct(*(docs[c] for c in carried), held_out.alias("held_out"), F.monotonically_increasing_id().alias("_row"))
    rows = docs.select(row.alias("row"), F.coalesce(docs[text], F.lit("")).cast("binary").alias("content"))
    parts, bits = count_ngrams(rows.where(~F.col("row.held_out")).select("content"))
    model, others = fit_words(parts)
    texts, levels = look_up(rows, parts, bits)
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, n_tokens long, frequent long, frequent_score double, score double, rare array<long>"
    scored = stored(texts.groupBy("chunk").cogroup(levels.groupBy("chunk")).applyInArrow(_scorer(shared), schema), "scored-texts")

    base = F.log10((F.coalesce("count", F.lit(0)) + ADDED) / F.lit(model.tokens + ADDED * (model.distinct + 1)))
    rare = scored.select("row._row", F.explode("rare").alias("word")).join(others, "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(base).alias("rare_score"), F.count("count").alias("rare_known"))
    whole = scored.join(rare, F.col("row._row") == F.col("_row"), "left")
    return whole.select(*(F.col("row")[c].alias(c) for c in [*carried, "held_out"]), "n_tokens", (F.col("frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
                        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
