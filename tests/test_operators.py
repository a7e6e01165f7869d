"""Numbering, ranking, quantiles and chains against brute-force versions."""

from __future__ import annotations

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.operators import numbering
from ledgerline.operators.chains import resolve_chains
from ledgerline.operators.quantiles import exact_quantiles, relative_error_quantiles
from ledgerline.operators.ranking import rank_by_order


def test_rank_by_key_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(numbering, "ROWS_PER_BUCKET", 300)
    keys = random.Random(1).sample(range(10**9), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = {r.k: r.rank for r in numbering.rank_by_key(df, "k").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_rank_by_key_ignores_partitioning(spark):
    df = spark.createDataFrame([(k,) for k in range(100, 0, -3)], "k long")
    a = sorted(numbering.rank_by_key(df.repartition(5), "k").collect())
    b = sorted(numbering.rank_by_key(df.coalesce(1), "k").collect())
    assert a == b


def test_rank_by_order(spark):
    rows = [(i % 7, f"v{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(6)
    got = {(r.a, r.b): r.rank for r in rank_by_order(df, [F.col("a").desc(), F.col("b").asc()]).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(rows, key=lambda x: (-x[0], x[1])))}
    assert got == want


def _exact(values, q):
    s = sorted(values)
    k = math.ceil(q * len(s) - 1e-12)
    return s[max(k, 1) - 1]


def test_quantiles(spark):
    rnd = random.Random(5)
    # One hot group with most rows, some small groups, zeros and a single-row group.
    rows = [("hot", rnd.lognormvariate(3, 2)) for _ in range(20000)]
    rows += [("small", float(v)) for v in (0, 0, 1, 2, 3, 100)] + [("one", 7.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    approx = {r.g: r for r in relative_error_quantiles(df, ["g"], "v", qs).collect()}
    exact = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, vals in pdf.groupby("g")["v"]:
        for name, q in qs.items():
            want = _exact(list(vals), q)
            assert exact[g][name] == want
            assert abs(approx[g][name] - want) <= 0.01 * abs(want) + 1e-12
        assert approx[g].lines == len(vals) == exact[g].lines


def test_resolve_chains(spark):
    # 1 -> 2 -> 3 (stop); 4 -> 9 (absent); 5 -> 6 -> 5 (cycle); 7 -> 5 (leads into the cycle); 8 -> 8.
    nodes = spark.createDataFrame(
        [(1, 2, None), (2, 3, None), (3, None, "top"), (4, 9, None), (5, 6, None), (6, 5, None), (7, 5, None), (8, 8, None)],
        "id long, next long, label string",
    )
    got = {r.id: (r.end_label, r.end_id, r.steps) for r in resolve_chains(nodes).collect()}
    assert got[1] == ("top", 3, 2) and got[2] == ("top", 3, 1) and got[3] == ("top", 3, 0)
    assert got[4] == ("missing", None, 1)
    assert got[5] == got[6] == got[7] == got[8] == (None, None, None)
