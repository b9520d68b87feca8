"""Bounded, balanced samples of labelled text for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def with_excerpts(docs: DataFrame, chars: int, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the text replaced by excerpt (UTF-8), ``chars`` long, and place, a hash of the id.

    The excerpt starts where the hash says, so all parts of long texts are represented.
    """
    place = F.xxhash64(F.col(doc_id), F.lit("sample"))
    start = F.pmod(place, F.greatest(F.length(text) - chars, F.lit(1)).cast("long")) + 1
    return docs.withColumns({"place": place, "excerpt": F.substring(F.col(text), start.cast("int"), F.lit(chars)).cast("binary")}).drop(text)


def balanced_sample(rows: DataFrame, label: str, size: int) -> list[tuple]:
    """At most ``size`` (label, excerpt) pairs, as many of each label as there are to have, in a fixed order.

    Of a frequent label only places below a bound compete, a few times the rows
    wanted, so the task that ranks a label reads a bounded number of rows.
    """
    counts = dict(tuple(r) for r in rows.groupBy(label).count().limit(size).collect())
    if not counts:
        return []
    each = size // len(counts)
    bounds = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, (4 * each + 20) / n))))
    near = rows.where(F.shiftrightunsigned("place", 11) < bounds[F.col(label)] * float(1 << 53))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy(label).orderBy(F.shiftrightunsigned("place", 11), "place")))
    found = ranked.where(F.col("rank") <= each).select(label, "excerpt").collect()
    return sorted((r[0], bytes(r[1])) for r in found)
