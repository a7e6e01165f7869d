"""The manifest against a plain construction of the same trees, on groups of many sizes."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest
from ledgerline.session import fresh_dir


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 13, 31, 32, 33])
def test_nodes_lie_where_the_formula_says(leaves):
    level, height = [str(i) for i in range(leaves)], (leaves - 1).bit_length()
    log = manifest.completion_log(level, height)
    for k in range(height + 1):
        assert [log[p] for p in manifest.position(k, np.arange(len(level)), leaves)] == level
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
    assert len(log) == len(set(log))


def test_every_row_is_proved(spark):
    sizes = {None: 3, "": 1, "a": 37, "b": 16, "é": 5}
    rows = [(i, group, f"text {i}" if i % 5 else None, "taken") for group, n in sizes.items() for i in range(n, 0, -1)] + [(7, "a", "text 7", "taken")]
    table = spark.createDataFrame(rows, "id long, group string, text string, proof string").withColumn("leaf", manifest.leaf_digest("id", "text")).repartition(4)
    made = manifest.build_manifest(table, "group", ["id"], fresh_dir(spark, "manifest-test"), levels=2)  # several rounds on few rows
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    roots = {}
    for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted((r[0], digest(field(r[0]), field(r[2]))) for r in rows if r[1] == group)
        roots[group] = plain_root([leaf for _, leaf in own])
    assert made.root == plain_root(list(roots.values()))
    got = made.proofs().select("row.*", "subroot", manifest.fold(F.col("row.leaf"), F.col("proof")).alias("folded"), manifest.fold(F.sha2("row.leaf", 256), F.col("proof")).alias("forged")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.subroot == roots[r.group] and r.folded == made.root != r.forged


def test_an_empty_table_has_no_root(spark):
    made = manifest.build_manifest(spark.createDataFrame([], "id long, g string, leaf string"), "g", ["id"], fresh_dir(spark, "manifest-test"))
    assert made.root is None and made.proofs().count() == 0
