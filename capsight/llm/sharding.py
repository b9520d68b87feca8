"""Sharding by histogram sort: shards of nearly equal bytes, one exchange.

Rows are ordered by a 128-bit key: the hash of the text, then the hash of the
id.  Bytes below candidate boundaries are counted over all partitions, and the
candidates are refined around each wanted boundary until its error is within
tolerance.  Equal texts are neighbours, so they share a shard unless a boundary
can only meet its tolerance inside their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capsight.llm.storage import stored

STEP = 12
CELL_BYTES = 64 << 20
MAX_CELLS = 4096


def _top_bits(high: str, low: str, bits: int) -> Column:
    """The first ``bits`` of a column's 64 bits after the ``high`` ones, as an array that compares equal for equal prefixes."""
    if bits <= 64:
        return F.array(F.shiftrightunsigned(high, 64 - bits) if bits else F.lit(0).cast("long"), F.lit(0).cast("long"))
    return F.array(F.col(high), F.shiftrightunsigned(low, 128 - bits))


def _digit(done: int) -> tuple[Column, int]:
    """The next bits after ``done`` bits of the key, and how many they are; a digit never spans both halves."""
    half, at = ("_high", done) if done < 64 else ("_low", done - 64)
    width = min(STEP, 64 - at)
    return F.shiftrightunsigned(half, 64 - at - width).bitwiseAND((1 << width) - 1), width


def boundaries(keys: DataFrame, shards: int, tolerance: float) -> tuple[list[int], int]:
    """Smallest 128-bit key of each shard but the first, and all bytes.

    ``keys`` has _high, _low and size.  Each round counts exact bytes in all
    candidate ranges around the open boundaries; what returns to the driver is at
    most 4096 sums per open boundary.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    # Open boundaries: the key prefix in which each lies, and the bytes before that prefix.
    open_: dict[int, tuple[int, int]] = {s: (0, 0) for s in range(1, shards)} if total else {}
    done = 0
    while open_:
        digit, width = _digit(done)
        prefixes = {prefix for prefix, _ in open_.values()}
        signed = [[v - (1 << 64) if v >> 63 else v for v in ((p, 0) if done <= 64 else (p >> (done - 64), p & ((1 << (done - 64)) - 1)))] for p in prefixes]
        prefix = _top_bits("_high", "_low", done)
        inside = keys.where(prefix.isin([F.array(*(F.lit(v).cast("long") for v in pair)) for pair in signed])) if done else keys
        counts = inside.groupBy(prefix.alias("p"), digit.alias("d")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
        bins: dict[int, list[tuple[int, int, int]]] = {}
        for (high, low), d, size, n in sorted(counts, key=lambda r: r["d"]):
            bins.setdefault(high % (1 << 64) if done <= 64 else (high % (1 << 64)) << (done - 64) | low, []).append((d, size, n))
        still: dict[int, tuple[int, int]] = {}
        for shard, (at, before) in open_.items():
            wanted, edge, last = total * shard / shards, before, done + width == 128
            for d, size, n in bins[at]:
                if edge + size >= wanted:
                    break
                edge += size
            key, error = min(((at << width | d), wanted - edge), ((at << width | d) + 1, edge + size - wanted), key=lambda x: x[1])
            if last or n == 1 or error <= tolerance * total / shards:
                found[shard] = key << (128 - done - width)
            else:
                still[shard] = (at << width | d, edge)
        open_, done = still, done + width
    return [found[s] for s in sorted(found)], total


def shard_by_bytes(docs: DataFrame, shards: int = 16, tolerance: float = 0.005, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with size (UTF-8 bytes of the text plus 1), shard (from 0) and slot (place in the shard, gapless from 0).

    Shards differ from their equal part by ``tolerance`` of it, or by half the row
    on the boundary if that is more.  Rows equal in id and text can't be told apart
    and share a shard.  A null text has no bytes; an empty table gives an empty
    result.  Columns of ``docs`` named like the new ones are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    keyed = docs.withColumns({"size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1, "_high": F.xxhash64(text), "_low": F.xxhash64(F.lit(1), F.col(doc_id))})
    keys = stored(keyed.select("size", "_high", "_low"), "shard-keys")
    starts, total = boundaries(keys, shards, tolerance)

    def unsigned(column: str) -> Column:
        return F.col(column).bitwiseXOR(F.lit(-(1 << 63)))

    shard = F.lit(0)
    for start in starts:
        high, low = (F.lit((half % (1 << 64)) - (1 << 63)) for half in (start >> 64, start))
        if start < 1 << 128:
            shard = shard + ((unsigned("_high") > high) | ((unsigned("_high") == high) & (unsigned("_low") >= low))).cast("int")
    # A shard is written by several tasks; each holds a cell of it, and the cells' row counts give their first slots.
    cells = min(MAX_CELLS, total // (shards * CELL_BYTES) + 1)
    place = {"shard": shard, "_cell": F.pmod(F.col("_low"), F.lit(cells)).cast("int")}
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(keys.withColumns(place).groupBy("shard", "_cell").count().select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")), "shard-cells")
    within = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_high", "_low")) - 1
    # At most shards x MAX_CELLS rows of three numbers.
    placed = keyed.withColumns(place).join(F.broadcast(firsts), ["shard", "_cell"]).withColumn("slot", F.col("_first") + within)
    return placed.select(*docs.columns, "size", "shard", "slot")
