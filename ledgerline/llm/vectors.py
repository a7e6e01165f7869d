"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again along random directions, at the median of each node. A pair is
parted by a split now and then, the more often the denser the vectors lie around it. So there are as many trees as the
depth needs, and a node whose vectors lie too close together is not split further: its vectors are all
compared. Cosines are computed inside leaves only. A pair that meets in several leaves is counted in one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components

#: Vectors that a leaf should hold, and vectors compared with one another in one task.
LEAF, BLOCK = 2000, 4000
#: Share of the pairs at the least cosine that may meet in no tree.
MISSED = 0.002
#: Vectors from which the first splits are learned, and vectors that each node needs for its split.
SAMPLE, NODE_SAMPLE = 20_000, 200
#: Where a node's projections are measured: the median, and how dense they lie around it.
QUANTILES = (0.35, 0.5, 0.65)


def _bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors as bytes; the others are dropped."""
    for batch in batches:
        ids, vectors = [], []
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if vector.is_valid and vector.values.null_count == 0:
                own = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                if np.isfinite(own).all() and own.any():
                    ids.append(i)
                    vectors.append(own.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())], ["vec_id", "vector"])


def _unit(vectors: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class Forest:
    """Random trees over `count` vectors of one length, for pairs with a cosine of `least` or more.

    Nodes are numbered from 1, and node n is split into 2n and 2n + 1. A cut takes 4 bytes for each leaf and tree.
    """

    def __init__(self, count: int, size: int, least: float, seed: int = 1):
        self.depth = max(0, int(np.ceil(np.log2(count / LEAF))))
        #: How far apart a pair at the least cosine lies along a direction, on average.
        self.apart = np.sqrt(2 / np.pi * (2 - 2 * least))
        # Evenly spread vectors have a density of 0.4 at the median; a fifth is left for denser nodes.
        self.least_together = 0.8 * max(1 - 0.4 * self.apart, 0.1) ** self.depth
        trees = int(np.ceil(np.log(MISSED) / np.log(1 - self.least_together))) if self.depth else 1
        self.directions = np.random.default_rng(seed).normal(size=(trees, self.depth, size))
        self.cuts = np.full((trees, 1 << self.depth), np.nan, np.float32)

    def nodes(self, x: np.ndarray, levels: int) -> np.ndarray:
        """The node of every vector in every tree after so many levels."""
        trees = np.arange(len(self.cuts))
        node = np.ones((len(x), len(trees)), np.int32)
        for level in range(levels):
            cut = self.cuts[trees, np.minimum(node, self.cuts.shape[1] - 1)]
            node = np.where(np.isnan(cut), node, 2 * node + (x @ self.directions[:, level].T > cut))
        return node.astype(np.int32)

    def learn(self, sample: np.ndarray, measure: Callable[[Forest, int], tuple[np.ndarray, ...]]) -> None:
        """Cut level by level: by `sample` while it reaches every node well, then by what `measure` returns.

        That is the tree, the node and the projections at `QUANTILES` of every node of a level.
        """
        together = np.ones((len(self.cuts), 1), np.float32)
        for level in range(self.depth):
            first = 1 << level
            tree, node, at = self._measure(sample, level) if len(sample) >= NODE_SAMPLE * first else measure(self, level)
            density = (QUANTILES[2] - QUANTILES[0]) / np.maximum(at[:, 2] - at[:, 0], 1e-9)
            density += np.maximum(density - 0.4, 0)  # a part of the node may be denser still
            kept = together[tree, node - first] * (1 - self.apart * density)
            split = kept >= self.least_together
            self.cuts[tree[split], node[split]] = at[split, 1]
            together = np.zeros((len(self.cuts), 2 * first), np.float32)
            for side in (0, 1):
                together[tree[split], 2 * (node[split] - first) + side] = kept[split]

    def _measure(self, sample: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
        nodes, at, found = self.nodes(sample, level), sample @ self.directions[:, level].T, []
        for tree in range(len(self.cuts)):
            order = np.argsort(nodes[:, tree], kind="stable")
            known, begin = np.unique(nodes[order, tree], return_index=True)
            found += [(tree, n, np.quantile(own, QUANTILES)) for n, own in zip(known, np.split(at[order, tree], begin[1:]), strict=True) if n >= 1 << level]
        return np.array([f[0] for f in found], int), np.array([f[1] for f in found], int), np.array([f[2] for f in found]).reshape(-1, 3)


def _measured(vectors: DataFrame, count: int) -> Callable[[Forest, int], tuple[np.ndarray, ...]]:
    """Measures the nodes of a level in Spark, on about `NODE_SAMPLE` vectors in each."""

    def measure(forest: Forest, level: int) -> tuple[np.ndarray, ...]:
        shared = vectors.sparkSession.sparkContext.broadcast(forest)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = _unit(batch.column(0).to_pylist())
                    nodes, at = shared.value.nodes(x, level), x @ shared.value.directions[:, level].T
                    row, tree = np.nonzero(nodes >= 1 << level)
                    yield pa.RecordBatch.from_arrays([pa.array(tree.astype(np.int32)), pa.array(nodes[row, tree]), pa.array(at[row, tree])], ["tree", "node", "at"])

        share = min(1.0, NODE_SAMPLE * (1 << level) / count)
        chosen = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(level)), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))).select("vector")
        quantiles = F.percentile_approx("at", list(QUANTILES), 1000)
        rows = chosen.mapInArrow(project, "tree int, node int, at double").groupBy("tree", "node").agg(quantiles.alias("at"))
        found = rows.select("tree", "node", *(F.col("at")[i] for i in range(3))).toArrow()
        tree, node, *at = (c.to_numpy() for c in found.columns)
        return tree, node, np.stack(at, 1)

    return measure


def _compare_leaves(least: float):
    """Within each task: how many vectors each one links with for the first time here, and links that connect."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = table.to_pydict()
        x, weight = _unit(rows["vector"]), np.array(rows["copies"])
        first_block, ids = np.array(rows["block"]), rows["vec_id"]
        earlier = np.array([own[: key[1].as_py()] for own in rows["nodes"]], np.int32).T
        crossing = key[3].as_py() != key[4].as_py()
        counts, group, a, b = np.zeros(len(x), np.int64), np.arange(len(x)), [], []
        for begin in range(0, len(x), 256):
            part = slice(begin, begin + 256)
            linked = x[part] @ x.T >= least
            linked[np.arange(len(linked)), np.arange(begin, begin + len(linked))] = False
            if crossing:
                linked &= first_block[part, None] != first_block
            row, other = np.nonzero(linked)
            for nodes in earlier:
                new = nodes[row + begin] != nodes[other]
                row, other = row[new], other[new]
            counts[part] = np.bincount(row, weight[other], len(linked)).astype(np.int64)
            for i in np.flatnonzero(linked.any(1)):
                others = np.flatnonzero(linked[i])
                groups, at = np.unique(group[others], return_index=True)
                for g, j in zip(groups, others[at], strict=True):
                    if g != group[begin + i]:
                        a.append(ids[begin + i])
                        b.append(ids[j])
                        group[group == g] = group[begin + i]
        some = np.flatnonzero(counts)
        none = [None] * len(some)
        return pa.table({"a": pa.array([ids[i] for i in some] + a, pa.int64()), "b": pa.array(none + b, pa.int64()), "links": pa.array(counts[some].tolist() + [0] * len(a), pa.int64())})

    return run


def similar_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is `least` or more, and group them over links.

    `vectors` needs a unique long `vec_id` and an array `embedding`; other columns are dropped. Vectors that are
    null, empty or zero, or hold null or non-finite components, link with nothing, and neither do vectors of different
    lengths. Equal vectors are collapsed first and count with their number.

    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest vec_id reachable)
    and `kept` (whether that is the vector itself). Links are found with high probability, not with certainty; every
    link found is exact. Crowded leaves are cut into blocks, and every pair of blocks is a task.
    """
    usable = vectors.select("vec_id", "embedding").mapInArrow(_bytes, "vec_id long, vector binary").checkpoint()
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).checkpoint()
    lengths = {r[0]: r[1] for r in distinct.groupBy(F.length("vector")).count().orderBy(F.desc("count")).limit(100).collect()}
    forests = {}
    for length, count in lengths.items():
        own = distinct.where(F.length("vector") == length).select("vec_id", "vector")
        forests[length] = Forest(count, length // 8, least)
        if forests[length].depth:
            sample = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()
            forests[length].learn(_unit([bytes(r[0]) for r in sample]), _measured(own, count))
    shared = vectors.sparkSession.sparkContext.broadcast(forests)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_pylist()
            lengths = np.array([len(v) for v in own])
            nodes: list = [[1]] * len(own)
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                if int(length) in shared.value:
                    forest = shared.value[int(length)]
                    for i, found in zip(at, forest.nodes(_unit([own[i] for i in at]), forest.depth).tolist(), strict=True):
                        nodes[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.list_(pa.int32()))], ["vec_id", "vector", "copies", "nodes"])

    routed = distinct.select("vec_id", "vector", "copies").mapInArrow(route, "vec_id long, vector binary, copies long, nodes array<int>").checkpoint()
    leaf = ["length", "tree", "node"]
    crowds = routed.select(F.length("vector").alias("length"), F.posexplode("nodes").alias("tree", "node")).groupBy(leaf).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = routed.select("*", F.length("vector").alias("length"), F.posexplode("nodes").alias("tree", "node")).join(crowds, leaf).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tasks = rows.withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")).drop("other", "blocks")
    found = tasks.groupBy(*leaf, "x", "y").applyInArrow(_compare_leaves(least), "a long, b long, links long").checkpoint()
    links = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("b IS NOT NULL").select("a", "b")).withColumnsRenamed({"node": "first_id", "component": "group"})
    own = distinct.withColumnRenamed("vec_id", "first_id").join(links, "first_id", "left").join(groups, "first_id", "left")
    own = usable.join(own, "vector").select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("group", "first_id").alias("group"))
    component = F.coalesce("group", "vec_id")
    return vectors.select("vec_id").join(own, "vec_id", "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.9 or more."""
    return similar_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
