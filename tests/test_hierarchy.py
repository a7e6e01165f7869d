"""Supervisor chains, cycles and subtree sizes against a plain walk of every chain."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from helpers import data_root
from ledgerline.plans import hierarchy


def walk(root):
    staff = pq.read_table(f"{root}/staff.parquet").to_pandas()
    sup = {int(r.employee_id): (None if r.supervisor_id != r.supervisor_id or r.supervisor_id is None else int(r.supervisor_id))
           for r in staff.itertuples()}
    chain, cycles, chains = {}, set(), {}
    for x in sup:
        seq, cur, seen = [x], x, {x}
        while True:
            n = sup[cur]
            if n is None:
                chain[x] = (cur, len(seq) - 1, "top" if cur == x else "ok")
                break
            if n not in sup:
                chain[x] = (None, len(seq), "orphan")
                break
            if n in seen:
                chain[x] = (None, None, "cycle")
                cycles.add(tuple(sorted(seq[seq.index(n):])))
                break
            seq.append(n)
            seen.add(n)
            cur = n
        chains[x] = seq
    subs = {x: [0, 0] for x in sup}
    for seq in chains.values():
        for d, a in enumerate(seq[1:], 1):
            subs[a][0] += 1
            subs[a][1] = max(subs[a][1], d)
    return chain, cycles, {k: tuple(v) for k, v in subs.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hierarchy_matches_walk(spark, scale):
    root = f"{data_root()}/{scale}"
    chain, cycles, subs = walk(root)
    got = {r.employee_id: (r.top_supervisor_id, r.depth, r.status) for r in hierarchy.supervisor_chain(spark, root).collect()}
    assert got == chain
    assert {tuple(r.members) for r in hierarchy.supervisor_cycles(spark, root).collect()} == cycles
    got_subs = {r.employee_id: (r.subordinates, r.levels) for r in hierarchy.supervisor_subtree_size(spark, root).collect()}
    assert got_subs == subs


def test_long_chain_and_cycles(spark):
    # A chain of 300 links, a 3-cycle with a tail, and a self-reference.
    rows = [(i, i + 1) for i in range(1, 300)] + [(300, None)]
    rows += [(1001, 1002), (1002, 1003), (1003, 1001), (1004, 1001), (1005, 1004), (2000, 2000)]
    from seed import make

    staff = make(spark, "staff", [{"employee_id": a, "supervisor_id": b} for a, b in rows])
    chain = {r.employee_id: (r.top_supervisor_id, r.depth, r.status) for r in hierarchy.chains_to_top(staff).collect()}
    assert chain[1] == (300, 299, "ok") and chain[300] == (300, 0, "top")
    assert chain[1005][2] == "cycle" and chain[2000][2] == "cycle"
    cyc = {r.cycle_id: (list(r.members), r.length) for r in hierarchy.cycles(staff).collect()}
    assert cyc == {1001: ([1001, 1002, 1003], 3), 2000: ([2000], 1)}
    sizes = {r.employee_id: (r.subordinates, r.levels) for r in hierarchy.subtree_sizes(staff).collect()}
    assert sizes[300] == (299, 299) and sizes[1] == (0, 0)
    # 1001 is reached by 1002, 1003 (cycle), 1004 and 1005 (tail); the farthest is 1005 (2 links).
    assert sizes[1001] == (4, 2)
    # 1002 is reached by 1001 (1 link), 1003 (2), 1004 (2) and 1005 (3).
    assert sizes[1002] == (4, 3)
    assert sizes[2000] == (0, 0)


def test_cycle_with_tails_of_unequal_length(spark):
    from seed import make

    # A cycle of 11 and, on two of its members, tails of 7 and 2.
    rows = [(i, i % 11 + 1) for i in range(1, 12)]
    rows += [(101, 4)] + [(i, i - 1) for i in range(102, 108)] + [(201, 9), (202, 201)]
    staff = make(spark, "staff", [{"employee_id": a, "supervisor_id": b} for a, b in rows])
    tail = {4: 7, 9: 2}
    levels = {x: max((x - c) % 11 + tail.get(c, 0) for c in range(1, 12)) for x in range(1, 12)}
    got = {r.employee_id: (r.subordinates, r.levels) for r in hierarchy.subtree_sizes(staff).collect()}
    assert {x: got[x] for x in range(1, 12)} == {x: (19, levels[x]) for x in range(1, 12)}
    assert got[101] == (6, 6) and got[107] == (0, 0) and got[201] == (1, 1)


def test_sizes_of_a_very_long_chain_and_cycle(spark):
    chain = spark.range(1, 100_001).selectExpr("id AS employee_id", "IF(id < 100000, id + 1, NULL) AS supervisor_id")
    ring = spark.range(10_000).selectExpr("id + 1000000 AS employee_id", "(id + 1) % 10000 + 1000000 AS supervisor_id")
    sizes = hierarchy.subtree_sizes(chain.union(ring))
    wrong = "subordinates != levels OR levels != IF(employee_id <= 100000, employee_id - 1, 9999)"
    assert sizes.count() == 110_000
    assert sizes.where(wrong).count() == 0
