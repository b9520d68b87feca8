"""Exact deduplication by Grace hashing: partition by content until each table fits, then compare whole texts.

Every task first merges the equal texts it holds, so a text copied a billion
times crosses the network once per task.  The merged records are partitioned by
content into as many buckets as tables are needed to hold them all.  A task takes
its buckets one after another and fills one hash table with the whole texts of
each.  Where the texts of a bucket are larger than expected, those that don't fit
are written to the shared folder and partitioned again by another hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.storage import stored

TABLE_BYTES = 48 << 20
#: What a text takes in a table besides its own bytes.
ENTRY_BYTES = 200
#: With more tables than this, a task fills several in turn.
MAX_PARTITIONS = 10_000
_LOWEST = -(1 << 63)
_RECORD = "content binary, top long, tops long, copies long"
_FIELDS = pa.schema([("content", pa.binary()), ("top", pa.int64()), ("tops", pa.int64()), ("copies", pa.int64())])


def _merge(entry: list[int], top: int, tops: int, copies: int) -> None:
    """Add copies to a text's entry: its largest id, the rows that carry that id, all rows."""
    if top > entry[0]:
        entry[0], entry[1] = top, 0
    if top == entry[0]:
        entry[1] += tops
    entry[2] += copies


def _records(table: dict[bytes, list[int]], step: int = 2000) -> Iterator[pa.RecordBatch]:
    texts = list(table)
    for i in range(0, len(texts), step):
        part = texts[i : i + step]
        yield pa.record_batch([pa.array(part, pa.binary()), *(pa.array([table[t][k] for t in part], pa.int64()) for k in range(3))], schema=_FIELDS)


def _merged(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One record per distinct text and table filling; a full table is sent on and emptied."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list[int]] = {}
        held = 0
        for batch in batches:
            for text, key in zip(batch["content"], batch["key"]):
                text, key = text.as_py(), key.as_py()
                if (entry := table.get(text)) is None:
                    if held > limit:
                        yield from _records(table)
                        table, held = {}, 0
                    table[text] = [key, 1, 1]
                    held += len(text) + ENTRY_BYTES
                else:
                    _merge(entry, key, 1, 1)
        yield from _records(table)

    return run


def _settled(limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Groups of the texts that fit the table of their bucket, and the records of the others as they came; rows come by bucket."""
    schema = _FIELDS.append(pa.field("settled", pa.bool_()))

    def flagged(batch: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
        return pa.record_batch([*batch.columns, pa.array([settled] * batch.num_rows, pa.bool_())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, list[int]] = {}
        held, bucket = 0, 0
        for batch in batches:
            spilled = []
            numbers = [batch[name].to_pylist() for name in ("top", "tops", "copies")]
            for i, (text, number) in enumerate(zip(batch["content"], batch["bucket"].to_pylist())):
                text = text.as_py()
                if number != bucket:
                    for records in _records(table):
                        yield flagged(records, True)
                    table, held, bucket = {}, 0, number
                if (entry := table.get(text)) is not None:
                    _merge(entry, *(column[i] for column in numbers))
                elif held <= limit:
                    table[text] = [column[i] for column in numbers]
                    held += len(text) + ENTRY_BYTES
                else:
                    spilled.append(i)
            if spilled:
                yield flagged(pa.record_batch(batch.take(pa.array(spilled)).columns[:-1], schema=_FIELDS), False)
        for batch in _records(table):
            yield flagged(batch, True)

    return run


def text_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text: text_sha256 binary, keep_id, keep_rows (rows with that id), group_size."""
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("content"), F.coalesce(F.col(doc_id).cast("long"), F.lit(_LOWEST)).alias("key"))
    pending = rows.mapInArrow(_merged(table_bytes), _RECORD)
    groups, level, texts = None, 0, rows
    while True:
        size = texts.agg(F.sum(F.octet_length("content") + F.lit(ENTRY_BYTES).cast("long"))).first()[0] or 0
        tables = 2 * size // table_bytes + 1  # half full on average, as hashing spreads texts unevenly
        partitions = min(tables, MAX_PARTITIONS)
        bucket = F.pmod(F.xxhash64(F.lit(level), "content"), F.lit(-(-tables // partitions)))
        spread = pending.withColumn("bucket", bucket).repartition(partitions, F.xxhash64("content", F.lit(level))).sortWithinPartitions("bucket")
        level_out = spread.mapInArrow(_settled(table_bytes), f"{_RECORD}, settled boolean")
        # A settled text is known by its digest from here on; only unsettled ones keep their content.
        level_out = stored(level_out.select(
            F.when(F.col("settled"), F.unhex(F.sha2("content", 256))).alias("text_sha256"),
            F.when(~F.col("settled"), F.col("content")).alias("content"), "top", "tops", "copies"), "exact-groups")
        done = level_out.where("text_sha256 is not null").select(
            "text_sha256", F.nullif("top", F.lit(_LOWEST)).alias("keep_id"), F.col("tops").alias("keep_rows"), F.col("copies").alias("group_size"))
        groups = done if groups is None else groups.unionByName(done)
        texts = pending = level_out.where("text_sha256 is null").select("content", "top", "tops", "copies")
        if pending.isEmpty():
            return groups
        level += 1


def mark_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` with text_sha256 (binary), keep_id, group_size and kept.

    Texts are equal when identical without any change; null counts as empty.  Of
    equal texts the row with the largest id stays, and a null id is the smallest.
    Where several rows of a group share that id, exactly one of them stays.  An
    empty table gives an empty result; other columns pass through, and columns of
    ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    groups = text_groups(docs, text, doc_id, table_bytes).where("group_size > 1")
    groups = groups.withColumnsRenamed({"keep_id": "_top", "keep_rows": "_tops", "group_size": "_copies", "text_sha256": "_sha"})
    hashed = docs.withColumn("text_sha256", F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)))
    joined = hashed.join(groups, F.col("text_sha256") == F.col("_sha"), "left")
    alone = F.col("_sha").isNull()
    top = alone | F.col(doc_id).eqNullSafe(F.col("_top"))
    out = joined.withColumns({"keep_id": F.when(alone, F.col(doc_id)).otherwise(F.col("_top")), "group_size": F.coalesce("_copies", F.lit(1)), "kept": top})
    helpers = ["_sha", "_top", "_tops", "_copies"]
    if groups.where("_tops > 1").isEmpty():
        return out.drop(*helpers)
    tied = F.col("kept") & (F.coalesce("_tops", F.lit(1)) > 1)
    first = F.row_number().over(Window.partitionBy("text_sha256").orderBy(F.lit(0)))
    return out.where(~tied).unionByName(out.where(tied).withColumn("kept", first == 1)).drop(*helpers)


def drop_exact_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns."""
    return mark_exact_copies(docs, text, doc_id).where("kept").select(*docs.columns)
