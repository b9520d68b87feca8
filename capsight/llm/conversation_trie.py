"""The prefix trie of all conversations, built as burst tries.

A turn is known by a 24-byte id, so a conversation is a byte string and a trie node a
prefix of it.  Conversations lie in containers, each under the prefix that all of them
share.  A container with too many bursts by the next turn, until all are small; the
prefixes that burst are the trie heads.  Shards then hold whole containers in the order
of their turns, and one sweep over a shard closes node after node.  The heads are summed
up from their children at the end, deepest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capsight.llm.storage import stored

#: Bytes of a turn's id: the length of its text, and the start of a SHA-256 digest of role and text.
LENGTH_BYTES, ID_BYTES = 4, 24
#: Distinct conversations up to which a container stays whole.
CONTAINER = 4096
BATCH = 4096

_NODE = "head binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NODE_TYPES = [pa.binary(), *[pa.int64()] * 7, pa.string()]
_SEQUENCE = pa.schema([("path", pa.binary()), ("low", pa.int64()), ("convs", pa.int64()), ("ends", pa.string())])
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _turn_id(role: Column, text: Column) -> Column:
    """A turn's id in hexadecimal digits."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.lpad(F.hex(F.octet_length(text)), 2 * LENGTH_BYTES, "0"), F.substring(F.sha2(content, 256), 1, 2 * (ID_BYTES - LENGTH_BYTES)))


def _first(path: str, turns: Column | int) -> Column:
    return F.substring(F.col(path), F.lit(1), F.lit(turns) * ID_BYTES)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation, from its lists of ids in ascending order."""
    rows: list[tuple] = []
    path = None
    low = convs = 0
    digest = hashlib.sha256()
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] == path:
                digest.update(b",")
            else:
                if path is not None:
                    rows.append((path, low, convs, digest.hexdigest()))
                path, low, convs, digest = row["path"], row["first"], 0, hashlib.sha256()
            convs += row["convs"]
            digest.update(row["ids"].encode())
        if len(rows) >= BATCH:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SEQUENCE)], schema=_SEQUENCE)
            rows.clear()
    if path is not None:
        rows.append((path, low, convs, digest.hexdigest()))
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SEQUENCE)], schema=_SEQUENCE)


def distinct_conversations(convs: DataFrame) -> DataFrame:
    """(path, low, convs, ends) for each distinct path of ``convs`` (conv_id, path).

    low is the smallest id, and ends the SHA-256 of all ids in ascending order.  That digest
    can only be taken in order, so ids are first joined within ranges of (path, id), of
    which a frequent conversation has many; what reads them in order sees few long rows.
    """
    ranged = convs.repartitionByRange("path", "conv_id").withColumn("range", F.spark_partition_id())
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    lists = ranged.groupBy("path", "range").agg(F.min("conv_id").alias("first"), F.count("*").alias("convs"), ids.alias("ids"))
    return lists.drop("range").repartition("path").sortWithinPartitions("path", "first").mapInArrow(_digests, "path binary, low long, convs long, ends string")


class _Open:
    """A node whose members are still being read."""

    def __init__(self) -> None:
        self.low: int | None = None
        self.convs = self.leaves = self.saved = 0
        self.ends = _NO_ENDS
        self.children: list[tuple] = []

    def add(self, low: int, convs: int) -> None:
        self.low = low if self.low is None else min(self.low, low)
        self.convs += convs


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers that come one after the other, each sorted by path.

    A node is sent when its parent closes, which is when the parent's smallest id is
    known; the top node of a container is sent with its path instead.
    """
    rows: list[tuple] = []
    path = b""
    open_nodes: list[_Open] = []

    def close() -> None:
        """Close the deepest open node, which ends the current path."""
        nonlocal path
        node, depth = open_nodes.pop(), len(path) // ID_BYTES
        if path:
            node.saved += (node.convs - 1) * int.from_bytes(path[-ID_BYTES : LENGTH_BYTES - ID_BYTES], "big")
        node.leaves = node.leaves or 1
        rows.extend((None, *child[:2], node.low, *child[2:]) for child in node.children)
        record = (node.low, depth, node.convs, len(node.children), node.leaves, node.saved, node.ends)
        if open_nodes:
            above = open_nodes[-1]
            above.add(node.low, node.convs)
            above.leaves += node.leaves
            above.saved += node.saved
            above.children.append(record)
            path = path[:-ID_BYTES]
        else:
            rows.append((path, *record[:2], None, *record[2:]))

    def shared(other: bytes) -> int:
        """Turns that the current path and another have in common at their beginning."""
        turns = min(len(path), len(other)) // ID_BYTES
        return next((i for i in range(turns) if path[i * ID_BYTES : (i + 1) * ID_BYTES] != other[i * ID_BYTES : (i + 1) * ID_BYTES]), turns)

    def flushed() -> pa.RecordBatch:
        names = [field.split()[0] for field in _NODE.split(", ")]
        batch = pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _NODE_TYPES)], names=names)
        rows.clear()
        return batch

    for batch in batches:
        for row in batch.to_pylist():
            common = shared(row["path"])
            # A path that leaves the container's own prefix belongs to the next container.
            while open_nodes and (common < row["cut"] or len(path) > common * ID_BYTES):
                close()
            if not open_nodes:
                open_nodes.append(_Open())
                path = row["path"][: row["cut"] * ID_BYTES]
            open_nodes.extend(_Open() for _ in range((len(row["path"]) - len(path)) // ID_BYTES))
            path = row["path"]
            open_nodes[-1].add(row["low"], row["convs"])
            open_nodes[-1].ends = row["ends"]
            if len(rows) >= BATCH:
                yield flushed()
    while open_nodes:
        close()
    if rows:
        yield flushed()


def _summed(children: DataFrame, ended: DataFrame, depth: int) -> DataFrame:
    """The trie heads at ``depth``, from the nodes below them and the conversations that end there."""
    below = children.select(_first("head", depth).alias("head"), "conv_id", "n_convs", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends"))
    here = ended.select(F.col("path").alias("head"), F.col("low").alias("conv_id"), F.col("convs").alias("n_convs"), F.lit(0).alias("n_children"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), "ends")
    sums = below.unionByName(here).groupBy("head").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends").alias("ends"))
    last = F.conv(F.hex(F.substring("head", depth * ID_BYTES - ID_BYTES + 1, LENGTH_BYTES)), 16, 10).cast("long") if depth else F.lit(0)
    return sums.select("head", "conv_id", F.lit(depth).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                       (F.col("saved_tokens") + (F.col("n_convs") - 1) * last).alias("saved_tokens"), F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, null first, and by content where that is equal; null roles
    and texts count as empty, and repeated rows as repeated turns.  ``conversations``
    (conv_id) may name further conversations, which have no turns.  A node stands for the
    first ``depth`` turns of its members, and the root, at depth 0, for all conversations.
    Returns conv_id, the node's smallest member; depth; parent_conv_id, that of its parent,
    null for the root; n_convs, its members; n_children; n_leaves, the childless nodes
    under it, itself included; saved_tokens, the text bytes saved under it when each node is
    stored once; and ends_sha256, the digest of the comma-separated ids of the members
    that end there.  Without any conversation the result is empty; further columns are ignored.
    """
    known = turns.select(F.col("conv_id").cast("long"), F.struct("turn", _turn_id(F.col("role"), F.col("text")).alias("id")).alias("at"))
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["id"])
    sequences = stored(distinct_conversations(known.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))), "sequences")

    whole: list[DataFrame] = []
    ended: list[DataFrame] = []
    active = sequences
    for depth in count():
        placed = active.withColumn("head", _first("path", depth))
        large = stored(placed.groupBy("head").count().where(F.col("count") > container).select("head"), "trie-heads")
        whole.append(placed.join(large, "head", "left_anti").withColumn("cut", F.lit(depth)))
        if large.isEmpty():
            break
        burst = stored(placed.join(large, "head", "left_semi").drop("head"), "burst")
        ended.append(burst.where(F.octet_length("path") == depth * ID_BYTES))
        active = burst.where(F.octet_length("path") > depth * ID_BYTES)

    containers = reduce(DataFrame.unionByName, whole)
    swept = stored(containers.repartition("head").sortWithinPartitions("head", "path").select("path", "cut", "low", "convs", "ends").mapInArrow(_sweep, _NODE), "trie-nodes")
    found = [swept.where("head is null or depth = 0")]
    below = swept.where("head is not null")
    children = below.where(F.col("depth") == len(ended))
    for depth in reversed(range(len(ended))):
        heads = stored(_summed(children, ended[depth], depth), "summed-heads")
        parents = heads.select(F.col("head").alias("above"), F.col("conv_id").alias("parent"))
        found.append(children.join(parents, _first("head", depth) == F.col("above")).withColumn("parent_conv_id", F.col("parent")).select(*swept.columns))
        children = heads.unionByName(below.where(F.col("depth") == depth)) if depth else heads
    if ended:
        found.append(children)
    return reduce(DataFrame.unionByName, found).drop("head")
