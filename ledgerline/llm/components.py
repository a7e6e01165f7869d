"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that a task contracts at once.
BLOCK = 1 << 20


def lowest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of the nodes 0 to n - 1, the smallest one reachable over the edges (a, b)."""
    low = np.arange(n)
    while True:
        x, y = low[a], low[b]
        if (x == y).all():
            return low
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges with the same components, each from a node to the smallest one that its block of edges connects it with."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate([batch.column(i).to_numpy() for i in (0, 1) for batch in held])
        nodes, places = np.unique(ends, return_inverse=True)
        low = lowest_reachable(*places.reshape(2, -1), len(nodes))
        hanging = np.flatnonzero(low != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[hanging]), pa.array(nodes[low[hanging]])], ["u", "v"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield stars(held)
            held = []
    if held:
        yield stars(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns `node` and `component`.

    `edges` has two long columns `a` and `b`, without nulls; a node without edges to others does not come out.
    Tasks first contract the edges they hold. Then, in every round, each node hands its larger neighbours to its
    smallest one, then its smaller ones, so that paths become stars in about as many rounds as their length has
    binary digits. A node with very many edges is only ever reduced to its minimum or joined, never gathered.
    """
    links = edges.select("a", "b").mapInArrow(_contract, "u long, v long").checkpoint()
    while True:
        # Done once all is stars: no node hangs on two others, or on one that hangs itself.
        ends = links.selectExpr("inline(array(struct(u AS node, v AS target), struct(v AS node, CAST(NULL AS long) AS target)))")
        ends = ends.groupBy("node").agg(F.min("target").alias("least"), F.max("target").alias("most"), F.count_if(F.col("target").isNull()).alias("held"))
        if ends.where("least < most OR (least IS NOT NULL AND held > 0)").isEmpty():
            return ends.select("node", F.coalesce("least", "node").alias("component"))
        both = links.selectExpr("inline(array(struct(u AS u, v AS v), struct(v AS u, u AS v)))")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        # The smallest neighbour takes the node itself, and with it the node's other neighbours.
        links = larger.join(lowest, "u").selectExpr("IF(v = m, u, v) AS u", "m AS v").mapInArrow(_contract, "u long, v long").checkpoint()
