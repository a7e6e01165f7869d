"""Hard negatives against a comparison of all vectors."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import negatives


def plain(rows, is_anchor):
    usable = [(i, label, np.floor(256 * np.array(v + [0.0] * (6 - len(v)))).astype(int)) for i, label, v in rows if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels, x = np.array([u[0] for u in usable]), np.array([u[1] for u in usable]), np.stack([u[2] for u in usable])
    found = []
    for i in np.flatnonzero(is_anchor(ids)):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if j != i and labels[j] == labels[i]][:5]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            found += [(ids[i], ids[p], rank + 1, ids[n], score[p], score[n]) for rank, n in enumerate(fits[:5])]
    return sorted(found)


def test_equals_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SAMPLE", 100)
    monkeypatch.setattr(negatives, "BLOCK", 50)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6))
    vectors = (centres[rng.integers(0, 8, 900)] + rng.normal(0, 0.2, (900, 6))).tolist()
    vectors[:250] = [vectors[0]] * 250  # one vector on a large share of the rows: ties go by id
    vectors[300:305] = [None, [], [1.0, 2.0], [float("nan")] * 6, [None, 1.0]]
    rows = [(i, int(rng.integers(0, 4)) if i % 50 else None, v) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, rank int").repartition(3)
    got = negatives.hard_negatives(table, "vec_id % 9 = 0")
    want = plain(rows, lambda ids: ids % 9 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([(1, 1, [1.0]), (2, None, [1.0]), (3, 2, None)], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(table, "true").count() == 0
    assert negatives.hard_negatives(table.limit(0), "true").count() == 0


def test_ring_search_skips_leaves():
    rng = np.random.default_rng(3)
    x = np.round((rng.normal(size=(20, 8)) * 900)[rng.integers(0, 20, 4000)] + rng.normal(0, 20, (4000, 8)))
    tree = negatives.Tree(x[:1000], float((x * x).sum(1).max()))
    child, leaf, to_top, to_below = tree.place(x)
    for i in range(negatives.WAYS):
        for at, node, distance in ((child, np.zeros(len(x), int), to_top), (leaf, child + 1, to_below)):
            np.minimum.at(tree.least[:, i], (node, at), distance[:, i])
            np.maximum.at(tree.most[:, i], (node, at), distance[:, i])
    score = x[:50] @ x.T
    best = np.sort(score, 1)[:, -5]
    read = tree.leaves(x[:50], best[None], score.max(1)[None])
    needed = np.zeros_like(read)
    row, other = np.nonzero(score >= best[:, None])
    needed[row, (child * negatives.WAYS + leaf)[other]] = True
    assert not (needed & ~read).any() and read.mean() < 0.5
