"""A Merkle manifest of a dataset: one root for all rows, and for each row a short proof that it belongs.

Rows are the leaves. Those of one group (for instance a language) form a tree in which every two consecutive
nodes have a parent, and the groups' roots form one more tree. Each tree is an append-only log: a node is written
as soon as it is complete, children before their parent. Where a node lies in such a log follows from its level and
place alone, so a proof reads the siblings it needs without a search.

A log is cut into aligned segments, each built by one task. The roots of the segments are the leaves of the next round.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerline.operators.ranking import rank_by_order

#: Levels of a tree that one segment holds, if not told otherwise; it has up to 2**LEVELS leaves.
LEVELS = 10
#: Columns of a log, and of the proof of every node that is a leaf in some round.
LOG = "tree string, segment long, leaves long, nodes binary"
PATHS = "tree string, place long, path array<string>"


def leaf_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row: each value's UTF-8 length, a colon and the value as text, or '-' for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _joined(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a tree with so many levels above its leaves, in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def add(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)

    for leaf in leaves:
        add(leaf, 0)
        level = 0
        while level < levels and len(waiting[level]) == 2:
            add(_joined(waiting[level]), level + 1)
            waiting[level] = []
            level += 1
    for level in range(levels):  # the last run of a level may hold one node
        if waiting[level]:
            add(_joined(waiting[level]), level + 1)
            waiting[level] = []
    return log


def position(level: int, place: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree with so many leaves holds the nodes at `place` of a level, from the sizes of subtrees.

    Before a subtree come the nodes that its preceding leaves complete: twice their number less its binary ones.
    """
    before = place << level
    held = np.minimum(1 << level, leaves - before)
    size = sum((held + (1 << k) - 1) >> k for k in range(level + 1))
    return 2 * before - np.bitwise_count(before).astype(np.int64) + size - 1


def levels_of(leaves: int, most: int) -> int:
    """Levels above the leaves within one segment of a tree with so many leaves."""
    return min(most, (leaves - 1).bit_length())


def _segment_log(levels: int):
    """Builds one segment from its leaves."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        leaves = table["leaves"][0].as_py()
        log = completion_log(table["digest"].to_pylist(), levels_of(leaves, levels))
        return pa.table({"tree": [key[0].as_py()], "segment": [key[1].as_py()], "leaves": [leaves], "nodes": [bytes.fromhex("".join(log))]})

    return build


def sibling_paths(nodes: bytes, leaves: int, held: int, places: np.ndarray, levels: int) -> list[list[str]]:
    """For each of these leaves of a segment, its sibling on every level: 'L' or 'R' for the side, then the digest; '' for none.

    The segment holds `held` of the `leaves` of its tree.
    """
    steps = []
    for level in range(levels_of(leaves, levels)):
        sibling = (places >> level) ^ 1
        at = position(level, np.minimum(sibling, (held - 1) >> level), held)
        there = sibling << level < held
        steps.append([f"{'R' if s & 1 else 'L'}{nodes[32 * a : 32 * a + 32].hex()}" if t else "" for s, a, t in zip(sibling.tolist(), at.tolist(), there.tolist(), strict=True)])
    return [list(path) for path in zip(*steps, strict=True)] if steps else [[] for _ in places]


def _own_paths(row: dict, places: np.ndarray | None, levels: int) -> tuple[np.ndarray, list[list[str]]]:
    """The paths of the leaves of one segment at the given places (default: all), which go on with that of the segment."""
    first = row["segment"] << levels
    held = min(1 << levels, row["leaves"] - first)
    places = np.arange(first, first + held) if places is None else places
    return places, [own + row["path"] for own in sibling_paths(row["nodes"], row["leaves"], held, places - first, levels)]


def _write_log(nodes: DataFrame, path: str, levels: int) -> list[DataFrame]:
    """Build the trees of `nodes` (tree, place, leaves, digest) round by round, until each has one segment left."""
    spark, rounds = nodes.sparkSession, []
    while True:
        segments = nodes.select("tree", F.shiftright("place", levels).alias("segment"), "place", "leaves", "digest")
        segments.groupBy("tree", "segment").applyInArrow(_segment_log(levels), LOG).write.parquet(f"{path}/round={len(rounds)}")
        log = spark.read.schema(LOG).parquet(f"{path}/round={len(rounds)}")
        rounds.append(log)
        if (log.agg(F.max("leaves")).first()[0] or 0) <= 1 << levels:
            return rounds
        left = F.shiftright(F.col("leaves") + ((1 << levels) - 1), levels)
        nodes = log.select("tree", F.col("segment").alias("place"), left.alias("leaves"), _root(log).alias("digest"))


def _root(log: DataFrame) -> Column:
    """The last node of a segment's log is its root."""
    return F.lower(F.hex(F.substring("nodes", -32, 32)))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's place in its tree, from 0, and the number of leaves of that tree."""
    ranked = rank_by_order(rows, ["tree", *order])
    trees = ranked.groupBy("tree").agg(F.min("rank").alias("first"), F.count("*").alias("leaves"))
    return ranked.join(trees, "tree").withColumn("place", F.col("rank") - F.col("first")).drop("rank", "first")


@dataclass
class Manifest:
    """The rows with their places (`row`, `tree`, `place`, `leaves`), the logs of their trees and of the roots."""

    rows: DataFrame
    logs: list[DataFrame]
    roots: DataFrame
    top: list[DataFrame]
    #: The root of the whole dataset; None without rows.
    root: str | None
    levels: int

    def _to_top(self) -> DataFrame:
        """The path from the root of every tree to that of the dataset, by place among the roots."""
        paths = self.top[-1].select("tree", F.col("segment").alias("place"), F.array().cast("array<string>").alias("path"))
        return self._descend(paths, self.top)

    def _descend(self, paths: DataFrame, logs: list[DataFrame]) -> DataFrame:
        """From the paths of the segments of the last of these rounds to those of the leaves of the first."""
        levels = self.levels

        def below(key: tuple, table: pa.Table) -> pa.Table:
            places, paths = _own_paths(table.to_pylist()[0], None, levels)
            return pa.table([pa.array([key[0].as_py()] * len(places), pa.string()), pa.array(places, pa.int64()), pa.array(paths, pa.list_(pa.string()))], ["tree", "place", "path"])

        for log in reversed(logs):
            segments = log.join(paths.withColumnRenamed("place", "segment"), ["tree", "segment"])
            paths = segments.groupBy("tree", "segment").applyInArrow(below, PATHS)
        return paths

    def proofs(self) -> DataFrame:
        """Every `row` with `subroot`, the root of its tree, and `proof`, its siblings from the leaf to the dataset's root."""
        tops = self.roots.join(self._to_top().drop("tree"), "place").select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "path")
        paths = self._descend(tops.select("tree", F.lit(0).cast("long").alias("place"), "path"), self.logs[1:])
        segments = self.logs[0].join(paths.withColumnRenamed("place", "segment"), ["tree", "segment"]).join(tops.select("tree", "subroot"), "tree")
        rows = self.rows.select("row", "tree", "place", F.shiftright("place", self.levels).alias("segment"))
        levels = self.levels

        def read(rows: pa.Table, log: pa.Table) -> pa.Table:
            proofs, subroots = [], []
            if rows.num_rows:
                segment = log.to_pylist()[0]
                places, proofs = _own_paths(segment, rows["place"].to_numpy(), levels)
                subroots = [segment["subroot"]] * len(places)
            return rows.select(["row"]).append_column("subroot", pa.array(subroots, pa.string())).append_column("proof", pa.array(proofs, pa.list_(pa.string())))

        schema = StructType([rows.schema["row"], StructField("subroot", StringType()), StructField("proof", ArrayType(StringType()))])
        return rows.groupBy("tree", "segment").cogroup(segments.groupBy("tree", "segment")).applyInArrow(read, schema)


def build_manifest(rows: DataFrame, group: str, order: list[str], out: str, levels: int = LEVELS) -> Manifest:
    """Write the manifest of `rows` below `out`, a new folder.

    `rows` has `leaf` (see `leaf_digest`), the column `group`, and `order`, columns that set the order of the leaves of a
    group; rows that are equal in them follow their digests. Any other columns stay. Null is a group of its own and comes
    first. Without rows there is no root.
    """
    # A sign before the value keeps null apart from empty text, and the order of both.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    whole = rows.select(tree.alias("tree"), F.struct("*").alias("row"))
    placed = _numbered(whole, [f"row.{c}" for c in [*order, "leaf"]]).checkpoint()
    logs = _write_log(placed.select("tree", "place", "leaves", F.col("row.leaf").alias("digest")), f"{out}/trees", levels)
    roots = logs[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), _root(logs[-1]).alias("digest"))
    roots = _numbered(roots, ["group"]).checkpoint()
    top = _write_log(roots.select("tree", "place", "leaves", "digest"), f"{out}/roots", levels)
    root = top[-1].select(_root(top[-1])).first()
    return Manifest(placed, logs, roots, top, root and root[0], levels)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to; equal to the manifest's root only if the row is unchanged."""

    def parent(node: Column, sibling: Column) -> Column:
        digest = F.substring(sibling, 2, 64)
        return F.sha2(F.when(F.startswith(sibling, F.lit("L")), F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(proof, leaf, parent)


def verify_copies(rows: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Prove the copy of every row against the manifest of all rows, which is written below `out`.

    Besides what `build_manifest` needs, `rows` has `copy`, the digest of the row as it stands in the copy. Returns all
    given columns and `subroot`, `root`, `proof_sha256` (of the siblings' digests, from the leaf to the root),
    `folded_root` (where the copy leads to) and `verified`; a given column with such a name is replaced.
    """
    manifest = build_manifest(rows, group, order, out)
    added = {
        "subroot": F.col("subroot"),
        "root": F.lit(manifest.root).cast("string"),
        "proof_sha256": F.sha2(F.array_join(F.transform("proof", lambda s: F.substring(s, 2, 64)), ""), 256),
        "folded_root": fold(F.col("row.copy"), F.col("proof")),
    }
    proved = manifest.proofs().select(*(f"row.{c}" for c in rows.columns if c not in (*added, "verified")), *(c.alias(n) for n, c in added.items()))
    return proved.withColumn("verified", F.col("folded_root") == F.col("root"))
