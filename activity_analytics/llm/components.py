"""Connected components of a graph of any size, by alternating star contractions.

Every round replaces edges by edges to smaller neighbours, first towards each node's larger
neighbours and then towards its smaller ones. The number of rounds grows with the logarithm of the
graph, and no step gathers a node's neighbours in one place. Before each round, edges that happen to lie in one
task are contracted there, a bounded number at a time. Small graphs are done then, without a round, each of which costs the driver
a dozen shuffles to plan and keep track of.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_analytics.llm.stored import discard, stored

#: Edges that are contracted at once; they take some 100 MB.
MOST_EDGES = 1 << 20


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """One star operation over (node, other) pairs with node > other."""
    if larger:
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        moved = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        least = edges.groupBy("node").agg(F.min("other").alias("least"))
        moved = edges.join(least, "node").where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        moved = moved.union(least)
    return moved.where("node > other").distinct()


def least_reached(node: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some edges that reach a smaller one, each with the smallest it reaches."""
    names, flat = np.unique(np.concatenate([node, other]), return_inverse=True)
    x, y, root = flat[: len(node)], flat[len(node) :], np.arange(len(names))
    while len(x):
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    moved = root != np.arange(len(names))
    return names[moved], names[root[moved]]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer edges (node, other) that connect the same nodes."""
    held = [np.empty((2, 0), np.int64)]
    for batch in batches:
        held.append(np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(part.shape[1] for part in held) >= MOST_EDGES:
            held = [np.stack(least_reached(*np.concatenate(held, axis=1)))]
            if held[0].shape[1] > MOST_EDGES // 2:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, held.pop())), ["node", "other"])
                held = [np.empty((2, 0), np.int64)]
    yield pa.RecordBatch.from_arrays(list(map(pa.array, least_reached(*np.concatenate(held, axis=1)))), ["node", "other"])


def _done(edges: DataFrame) -> bool:
    """Whether each node has one edge only, to a node that has none."""
    ends = edges.select("node", F.lit(1).alias("up")).union(edges.select("other", F.lit(0)).distinct())
    return ends.groupBy("node").agg(F.count("*").alias("n"), F.max("up").alias("up")).where("n > 1 and up = 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (two long columns); component is the smallest node it reaches.

    Edges from a node to itself and repeated edges are allowed; nodes without another neighbour are left out.
    """
    a, b = edges.columns
    given = edges.select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("other")).where("node > other").distinct()
    current = stored(given.mapInArrow(_contracted, "node long, other long"), "links")
    while not _done(current):
        before, moved = current, _towards_least(_towards_least(current, larger=True), larger=False)
        current = stored(moved.mapInArrow(_contracted, "node long, other long"), "links")
        discard(before)
    return current.select("node", F.col("other").alias("component"))
