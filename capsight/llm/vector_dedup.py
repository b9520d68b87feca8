"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector kept per group.

Identical vectors are merged first, so a vector repeated a billion times is
compared once.  Each vector lives in the cell of its nearest centre and visits
the next nearest ones, which catches partners across a border.  How many it visits
is measured on the centres at hand, since more cells have more borders.  Those who
live in a cell are compared with all its visitors, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.components import connected_components, least_labels
from capsight.llm.storage import schema_with, stored

CELL_ROWS = 500
MAX_CELLS = 4096
SAMPLE_ROWS = 40_000
#: Share of partners right at the threshold that must meet, and how many are tried.
RECALL = 0.995
TRIALS = 4000
BLOCK_ROWS = 1000
#: Visitors need less room than a square block, as few live in a cell.
VISITOR_ROWS = 8000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; the largest component is taken out first, so no square overflows."""
    vectors = np.asarray(vectors, np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``cells`` groups of unit vectors by direction; centres without members keep their place."""
    centres = vectors[:: max(1, len(vectors) // cells)][:cells].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(vectors[i : i + 4096] @ centres.T).argmax(1) for i in range(0, len(vectors), 4096)])
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts, axis=0)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[used] = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centres[used])
    return centres


def needed_visits(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> int:
    """Cells that each vector must be compared in for RECALL of its partners to be met.

    Tried on partners of ``vectors`` (unit rows) made in random directions, and on the
    least similar linked partner that each has among them, found by comparing all.
    """
    pick = np.random.default_rng(5)
    tried = vectors[pick.permutation(len(vectors))[:TRIALS]]
    aside = pick.normal(size=tried.shape)
    aside -= (aside * tried).sum(1, keepdims=True) * tried
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    pairs = [(tried, threshold * tried + max(0.0, 1 - threshold**2) ** 0.5 * aside)]
    for i in range(0, len(tried), 250):
        near = tried[i : i + 250] @ vectors.T
        near[near < threshold] = 2
        least = near.argmin(1)
        linked = near[np.arange(len(near)), least] < 1 - 1e-9
        pairs.append((tried[i : i + 250][linked], vectors[least[linked]]))
    made, found = pairs[0], tuple(np.concatenate(side) for side in zip(*pairs[1:]))
    needed = 1
    for a, b in (made, found):
        ranks = []
        for i in range(0, len(a), 250):
            to_a, to_b = a[i : i + 250] @ centres.T, b[i : i + 250] @ centres.T
            rows = np.arange(len(to_a))
            # A pair meets if either visits the cell in which the other lives.
            ranks.append(np.minimum((to_a > to_a[rows, to_b.argmax(1)][:, None]).sum(1), (to_b > to_b[rows, to_a.argmax(1)][:, None]).sum(1)) + 1)
        if ranks:
            needed = max(needed, int(np.quantile(np.concatenate(ranks), RECALL, method="higher")))
    return needed


def _assigner(centres: dict[int, np.ndarray], visits: dict[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to each vector the cells it is compared in, its own first; cells of other lengths of vectors differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].to_pylist()
            cells: list[list[int]] = [[]] * len(vectors)
            for size, known in centres.items():
                rows = [i for i, v in enumerate(vectors) if len(v) == size]
                for part in (rows[i : i + 2048] for i in range(0, len(rows), 2048)):
                    near = unit_rows(np.array([vectors[i] for i in part])) @ known.T
                    for i, found in zip(part, np.argsort(-near, axis=1, kind="stable")[:, : visits[size]]):
                        cells[i] = [size << 32 | int(c) for c in found]
            yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    return run


def _comparer(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        ids, copies, homes = (np.array(block[c].to_pylist(), np.int64) for c in ("id", "copies", "home"))
        lives, visits = (np.flatnonzero(np.array(block[c].to_pylist(), bool)) for c in ("lives", "visits"))
        cells = block["cells"].to_pylist()
        rows = unit_rows(np.array(block["vector"].to_pylist()))
        known, home = np.unique(homes, return_inverse=True)
        found = [np.zeros((2, 0), np.int64)]
        for i in range(0, len(lives), 250):
            part = lives[i : i + 250]
            seen = np.array([np.isin(known, cells[k]) for k in part])
            a, b = np.nonzero(rows[part] @ rows[visits].T >= threshold)
            b = visits[b]
            # A pair that meets in two cells counts in the cell of its smaller id if the other visits it, else in that of the larger.
            here = (ids[part[a]] < ids[b]) | ((ids[part[a]] > ids[b]) & ~seen[a, home[b]])
            found.append(np.array([part[a[here]], b[here]]))
        a, b = np.concatenate(found, axis=1)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        labels = least_labels(len(ids), a, b)
        some = np.flatnonzero(links)
        return pa.table({"id": pa.array(ids[some]), "links": pa.array(links[some].astype(np.int64)), "to": pa.array(ids[labels[some]])})

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.9, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    Vectors link when their cosine in double precision is at least ``threshold``;
    n_links counts the other rows linked directly, component_id is the smallest id
    reachable, and the row with that id is kept.  Vectors that are null, empty or
    all zero, or hold null or non-finite components, link with nothing, and neither
    do vectors of different lengths.  Centres are fitted to at most SAMPLE_ROWS
    vectors; all vectors are compared.  Rows with the same id are one vector.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce((F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")

    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector")).limit(min(total, SAMPLE_ROWS)).select("vector").toPandas()["vector"] if total else []
    by_size: dict[int, list] = {}
    for found in sample:
        by_size.setdefault(len(found), []).append(found)
    cells = min(MAX_CELLS, total // CELL_ROWS + 1)
    centres = {size: spherical_centres(unit_rows(np.array(found)), cells) for size, found in by_size.items()}
    visits = {size: needed_visits(unit_rows(np.array(found)), centres[size], threshold) for size, found in by_size.items()}
    # A length of vectors that the sample missed has one cell.
    for (size,) in distinct.select(F.size("vector")).distinct().collect():
        centres.setdefault(size, np.full((1, size), size**-0.5))
        visits.setdefault(size, 1)

    placed = stored(distinct.mapInArrow(_assigner(centres, visits), schema_with(distinct, "cells array<long>")), "placed-vectors")
    spread = placed.withColumns({"home": F.col("cells")[0], "cell": F.explode("cells")}).withColumn("lives", F.col("home") == F.col("cell"))
    blocks = spread.groupBy("cell").agg(F.ceil(F.count_if("lives") / BLOCK_ROWS).cast("int").alias("_homes"), F.ceil(F.count("*") / VISITOR_ROWS).cast("int").alias("_guests"))
    # At most one row per centre; a cell in which nobody lives has nothing to compare.
    members = spread.join(F.broadcast(blocks.where("_homes > 0")), "cell")
    members = members.withColumns({"_home": F.pmod(F.xxhash64("vector"), F.col("_homes")).cast("int"), "_guest": F.pmod(F.xxhash64("vector", F.lit(1)), F.col("_guests")).cast("int")})
    # Each block of those who live in a cell meets each block of its visitors, which they are as well.
    meets_homes = F.transform(F.sequence(F.lit(0), F.col("_homes") - 1), lambda x: F.struct(x.alias("first"), F.col("_guest").alias("second")))
    meets_guests = F.transform(F.sequence(F.lit(0), F.col("_guests") - 1), lambda x: F.struct(F.col("_home").alias("first"), x.alias("second")))
    members = members.withColumn("_meeting", F.explode(F.when(F.col("lives"), F.array_union(meets_homes, meets_guests)).otherwise(meets_homes)))
    members = members.select("cell", "_meeting", "id", "copies", "home", "vector", F.when(F.col("lives"), F.col("cells")).alias("cells"),
                             (F.col("lives") & (F.col("_meeting.first") == F.col("_home"))).alias("lives"), (F.col("_meeting.second") == F.col("_guest")).alias("visits"))
    compared = stored(members.groupBy("cell", "_meeting").applyInArrow(_comparer(threshold), "id long, links long, to long"), "vector-links")

    groups = connected_components(compared.select(F.col("id").alias("a"), F.col("to").alias("b")))
    smallest = groups.groupBy("component").agg(F.min("id").alias("smallest"))
    named = groups.join(smallest, "component").select("id", "smallest")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(links, "id", "left").join(named, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("smallest", "id").alias("component_id"))
    out = rows.join(known, "vector", "left").select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))
