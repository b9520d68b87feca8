"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capsight.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every end of ``edges`` (columns a and b, both long); component is one of its ids.

    Every round joins each vertex to the neighbour whose hash is smallest, itself
    included, and goes on with the graph of those neighbours.  Hash order makes the
    graph shrink by a constant factor a round, whatever its shape.
    """
    rounds: list[DataFrame] = []
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while not rounds or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id"))).alias("near"))
                        .select("a", F.least(F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id")), F.col("near"))["id"].alias("to")), "joined")
        rounds.append(joined)
        ends = edges.join(joined.withColumnRenamed("to", "x"), "a").join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        edges = stored(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    found = rounds[0].select(F.col("a").alias("id"), F.col("to").alias("component"))
    for joined in rounds[1:]:
        found = found.join(joined.withColumnRenamed("a", "component"), "component", "left").select("id", F.coalesce("to", "component").alias("component"))
    return found


def least_labels(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In memory: for each of ``size`` vertices the smallest one it can reach over the links ``a[i]``-``b[i]``."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        labels = labels[labels]
        if np.array_equal(before, labels):
            return labels
