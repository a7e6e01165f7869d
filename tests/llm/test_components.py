"""Connected components against a walk over the same edges."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm.components import connected_components


@pytest.mark.parametrize(("nodes", "edges"), [(600, 500), (80, 400), (700, None)])
def test_components_of_scattered_edges(spark, nodes, edges):
    random = np.random.default_rng(nodes)
    ids = random.permutation(nodes) * 3
    pairs = np.stack([ids[:-1], ids[1:]], 1) if edges is None else ids[random.integers(0, nodes, (edges, 2))]
    near: dict[int, set[int]] = {}
    for a, b in pairs.tolist():
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want: dict[int, int] = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in want:
                want[node] = start
                waiting += near[node]
    found = connected_components(spark.createDataFrame(pairs.tolist(), "a long, b long").repartition(16)).collect()
    assert len({r.node for r in found}) == len(found)
    assert {r.node: r.component for r in found} == {a: c for a, c in want.items() if near[a] != {a}}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
    assert connected_components(spark.createDataFrame([(4, 4)], "a long, b long")).isEmpty()
