"""Size-aware similarity join on word shingles: documents linked at a Jaccard threshold, and their groups.

Two sets above the threshold differ in few shingles, at most a fixed share of
their sizes.  Small and large sets use that differently:

* A small set is listed under all its subsets that lack up to that many
  shingles; two linked sets have such a subset in common.
* A large set is cut into more parts than there can be differences, by ranges of
  the shingles' hashes, and listed under each part but a few of the smallest, which
  unrelated sets share most often.  Further parts make up for those, so two linked
  sets agree in at least one listed part.  In short texts that part can be empty in
  both, which is no sign of likeness; a set is listed under an empty part once for each
  pair of its smallest shingles, of which two linked sets have one in common.

The boundary is the largest size at which subsets cost less than lists.  Within a
list, sets whose sizes and signatures rule out a link aren't joined, so passages that
many texts share don't chain them together.  Sets joined in some list form families.  Within a family, inverted lists of shingles are
scanned to count all overlaps exactly; large families are split into blocks that
are compared two by two, so no pair is ever written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.components import connected_components, least_labels
from capsight.llm.shingles import mixed, shingle_sets
from capsight.llm.storage import stored

#: What one listed subset may cost against one listed part, whose lists are longer and bring more false candidates.
SUBSET_GAIN = 32
#: From this size on, two linked sets agree in empty parts only less than once in 100 million times.
SCATTERED = 100
#: One byte of each of so many min-hashes estimates how alike two sets are.
SIGNATURE = 64
BATCH_BYTES = 1 << 20
BLOCK_SHINGLES = 400_000
#: Rows of (set, family) that are broadcast at most, about 30 MB; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


class Lists:
    """Under which keys a set is listed, for a threshold in percent."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.small = next(n for n in range(1, 1 << 20) if self._subsets(n) > SUBSET_GAIN * 2 * (self.differences(n) + 1))
        # Size classes of large sets: a set's partners are in its own class or the next.
        self.classes = [self.small]
        while self.classes[-1] < 1 << 40:
            self.classes.append(self._largest_partner(self.classes[-1]) + 1)
        self._parts: dict[int, tuple[int, np.ndarray]] = {}

    def _largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def differences(self, size: int) -> int:
        """Most shingles in which a set of ``size`` and a larger or equal one can differ when linked."""
        return (size + self._largest_partner(size)) * (100 - self.percent) // (100 + self.percent)

    def _subsets(self, size: int) -> int:
        return sum(comb(size, k) for k in range(self.differences(size) + 1))

    def parts(self, tag: int) -> tuple[int, np.ndarray]:
        """Of a size class: how many of a set's smallest parts are not listed, and where its parts end, as hashes; the last has no end."""
        if tag not in self._parts:
            most = self.differences(self.classes[tag + 1] - 1)
            spare = (most + 8) // 16
            # Two sets may leave out different parts, so both numbers are made up for.
            count = most + 1 + 2 * spare
            self._parts[tag] = spare, np.array([(k << 64) // count for k in range(1, count)], np.uint64)
        return self._parts[tag]

    def _smallest(self, found: np.ndarray) -> np.ndarray:
        """Sums of the pairs of a set's smallest shingles, so many that any two linked sets have a pair in common."""
        # The two smallest common shingles come after at most all those that the other set lacks.
        lacking = len(found) * (100 - self.percent) // 100
        a, b = np.triu_indices(min(len(found), lacking + 2), 1)
        return found[a] + found[b]

    def keys(self, found: np.ndarray) -> np.ndarray:
        """Keys of a sorted set of hashes."""
        size, keys = len(found), []
        with np.errstate(over="ignore"):
            if 0 < size <= self._largest_partner(self.small - 1):
                whole = found.sum()
                lacking = min(self.differences(min(size, self.small - 1)), size - 1)
                sums = [whole - found[list(rows)].sum() for k in range(lacking + 1) for rows in combinations(range(size), k)]
                keys.append(mixed(np.array(sums, np.uint64)))
            if size >= self.small:
                running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found)])
                own = int(np.searchsorted(self.classes, size, "right")) - 1
                for tag in range(max(0, own - 1), own + 1):
                    spare, ends = self.parts(tag)
                    edges = np.concatenate([[0], np.searchsorted(found, ends), [size]])
                    sizes = np.diff(edges)
                    part = mixed(np.arange(len(sizes), dtype=np.uint64) + np.uint64((tag + 1) << 32)) + running[edges[1:]] - running[edges[:-1]]
                    listed = np.argsort(sizes, kind="stable")[spare:]
                    keys.append(mixed(part[listed[sizes[listed] > 0]]))
                    if self.classes[tag] < SCATTERED and len(empty := listed[sizes[listed] == 0]):
                        keys.append(mixed(mixed(part[empty])[:, None] + self._smallest(found)).ravel())
        return np.concatenate(keys) if keys else found[:0]


def _set_hash(found: np.ndarray) -> int | None:
    """A set's hash as a signed number, null for the empty set."""
    if not len(found):
        return None
    with np.errstate(over="ignore"):
        return int(mixed(found + np.uint64(1)).sum().astype(np.int64))


_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, SIGNATURE, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(found: np.ndarray) -> bytes:
    """A byte of the smallest hash of a set under each of SIGNATURE orders; equal in about the share of shingles that two sets have in common."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), BATCH_BYTES >> 8):
        part = found[start : start + (BATCH_BYTES >> 8)]
        np.minimum(least, (part * _FACTORS[:, None]).min(axis=1), out=least)
    return mixed(least).astype(np.uint8).tobytes()


def least_agreement(percent: int) -> int:
    """Equal bytes of two signatures that linked sets reach, but for one pair in a billion."""
    share, missed = percent / 100, 0.0
    for equal in range(SIGNATURE):
        missed += comb(SIGNATURE, equal) * share**equal * (1 - share) ** (SIGNATURE - equal)
        if missed > 1e-9:
            return equal
    return SIGNATURE


def _in_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of ``column``."""
    for batch in batches:
        start = held = 0
        for i, size in enumerate(pc.binary_length(batch[column]).to_pylist()):
            held += size or 0
            if held > BATCH_BYTES:
                yield batch.slice(start, i + 1 - start)
                start, held = i + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def _sketcher(lists: Lists, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _in_chunks(batches, "content"):
            sets = shingle_sets(batch["content"].to_pylist(), words)
            hashes = [_set_hash(found) for found in sets]
            keys: list[np.ndarray | None] = []
            signatures: list[bytes | None] = []
            for value, found in zip(hashes, sets):
                # Equal sets have equal keys; one of them lists the keys for all in this task.
                new = value is not None and value not in seen
                keys.append(lists.keys(found).view(np.int64) if new else None)
                signatures.append(signature(found) if new else None)
                seen.add(value)
            columns = [batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(hashes, pa.int64()), pa.array(signatures, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["id", "n_shingles", "set", "signature", "keys"])

    return run


def likely_links(sizes: np.ndarray, signatures: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join all sets of a list, sorted by size, which could be linked directly or over others."""
    least, labels = least_agreement(percent), np.arange(len(sizes))
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    left, right = [], []
    for i in range(len(sizes) - 1):
        others = i + 1 + np.flatnonzero(labels[i + 1 : ends[i]] != labels[i])
        others = others[np.count_nonzero(signatures[others] == signatures[i], axis=1) >= least]
        if len(others):
            left.append(np.full(len(others), i))
            right.append(others)
            labels[np.isin(labels, labels[others])] = labels[i]
            if (labels == labels[0]).all():
                break
    return (np.concatenate(left), np.concatenate(right)) if left else (labels[:0], labels[:0])


def _joined_in_lists(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of sets that may be linked, from lists that come one after the other."""

    def links(table: pa.Table) -> pa.RecordBatch:
        keys, sets, sizes = (table[name].to_numpy() for name in ("key", "set", "n_shingles"))
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        starts = np.append(np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)), len(keys))
        pairs = starts[:-1][np.diff(starts) == 2]
        alike = np.count_nonzero(signatures[pairs] == signatures[pairs + 1], axis=1) >= least_agreement(percent)
        pairs = pairs[alike & (sizes[pairs + 1] * percent <= sizes[pairs] * 100)]
        a, b = [sets[pairs]], [sets[pairs + 1]]
        for start, end in zip(starts[:-1], starts[1:]):
            if end - start > 2:
                left, right = likely_links(sizes[start:end], signatures[start:end], percent)
                a.append(sets[start + left])
                b.append(sets[start + right])
        return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last list of a batch may go on in the next.
            keys = batch["key"].to_numpy()
            ended = int(np.searchsorted(keys, keys[-1]))
            if ended or (held and held[-1]["key"][-1].as_py() != keys[0]):
                yield links(pa.Table.from_batches([*held, batch.slice(0, ended)]))
                held = []
            held.append(batch.slice(ended))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def overlaps(sets: list[np.ndarray], percent: int, between: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs (i < j) of ``sets``, from inverted lists; with ``between``, only pairs of different marks."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = np.argsort(shingle, kind="stable")
    members, ends = owners[by_shingle], np.cumsum(np.bincount(shingle))
    starts, place = np.append(0, ends[:-1]), np.append(0, np.cumsum(sizes))
    left, right = [], []
    for i in range(len(sets)):
        own = shingle[place[i] : place[i + 1]]
        lengths = ends[own] - starts[own]
        spots = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(members[spots], minlength=len(sets))
        linked = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes - shared))
        linked = linked[linked > i]
        if between is not None:
            linked = linked[between[linked] != between[i]]
        left.append(np.full(len(linked), i))
        right.append(linked)
    return np.concatenate(left), np.concatenate(right)


def _comparer(percent: int, words: int) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        sets = shingle_sets(block["content"].to_pylist(), words)
        names = block["set"].to_pylist()
        # Where an id stands for several texts, only the one that was listed counts.
        fits = [i for i, found in enumerate(sets) if _set_hash(found) == names[i]]
        if len(fits) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        first, second, mark = (np.array(block[c].to_pylist())[fits] for c in ("_first", "_second", "_block"))
        a, b = overlaps([sets[i] for i in fits], percent, mark if first[0] != second[0] else None)
        labels = least_labels(len(fits), a, b)
        joined = np.flatnonzero(labels != np.arange(len(fits)))
        values = np.array(names)[fits]
        return pa.table({"a": pa.array(values[joined], pa.int64()), "b": pa.array(values[labels[joined]], pa.int64())})

    return run


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``: its group of documents linked directly or over others.

    Words are separated by ASCII white space, A-Z count as a-z, and a set holds the
    distinct shingles of ``words`` words; a text of fewer words is one shingle.  Sets
    are linked when 100 x intersection >= ``percent`` x union.  Null texts and texts
    without words link with nothing and keep their own id, as does any document
    without a partner; otherwise component_id is the smallest id of the group.  Rows
    with the same id are one document.  An empty table gives an empty result.
    """
    lists = Lists(percent)
    content = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("content")
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), content)
    sketches = stored(rows.mapInArrow(_sketcher(lists, words), "id long, n_shingles long, set long, signature binary, keys array<long>"), "sketches")

    together = Window.partitionBy("key").orderBy("set")
    listed = sketches.select("set", F.explode("keys").alias("key")).withColumn("first", F.first("set").over(together))
    listed = stored(listed.where("set <> first"), "shared-lists")
    members = listed.select("key", "set").unionByName(listed.select("key", F.col("first").alias("set"))).distinct()
    signed = sketches.where("signature is not null").select("set", "n_shingles", "signature").dropDuplicates(["set"])
    lists_in_order = members.join(signed, "set").repartition("key").sortWithinPartitions("key", "n_shingles").select("key", "set", "n_shingles", "signature")
    families = connected_components(lists_in_order.mapInArrow(_joined_in_lists(percent), "a long, b long"))

    sets = sketches.where("set is not null").join(families.withColumnRenamed("id", "set"), "set").groupBy("set", "component").agg(F.min("id").alias("id"), F.max("n_shingles").alias("size"))
    sets = stored(sets, "families")
    blocks = sets.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("_blocks"))
    members = sets.join(blocks, "component").withColumn("_block", F.pmod(F.xxhash64("set"), F.col("_blocks")).cast("int"))
    # Each block meets every other block of its family once.
    members = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    members = members.select("id", "set", "component", "_block", F.least("_block", "_other").alias("_first"), F.greatest("_block", "_other").alias("_second"))
    members = stored(members, "family-members")
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    compared = rows.join(members, "id").groupBy("component", "_first", "_second").applyInArrow(_comparer(percent, words), "a long, b long")
    groups = connected_components(compared)

    joined = sketches.join(groups.select(F.col("id").alias("set"), "component"), "set", "left").select("id", "n_shingles", F.coalesce("component", "set").alias("component"))
    joined = stored(joined, "components")
    smallest = joined.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"), F.count("*").alias("rows")).where("rows > 1")
    return joined.join(smallest, "component", "left").select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group does, the one with the smallest id."""
    groups = similar_groups(docs, words, percent, text, doc_id)
    gone = groups.where(F.col(doc_id) != F.col("component_id")).select(doc_id).distinct()
    return docs.join(gone, doc_id, "left_anti").select(*docs.columns)
