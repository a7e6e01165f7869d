"""Following single-successor links (a functional graph) with pointer doubling.

Each node names at most one successor, as a staff row names its supervisor.
Walking every chain one link per round would take as many rounds as the
longest chain; pointer doubling halves the remaining distance each round, so
the number of joins grows with the logarithm of the chain length.  Every
round's state is cut from its lineage with a reliable checkpoint.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

MISSING = "missing"


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow each node's chain to its end.

    ``nodes`` has unique ``id``, ``next`` (successor id or null) and ``label``
    (non-null marks a node where chains stop).  A node with neither a label
    nor a successor must not occur.  Returns ``id``, ``end_label`` and
    ``end_id`` of the stopping node, and ``steps``, the number of links
    followed.  A chain that reaches an id absent from ``nodes`` stops with
    ``end_label`` = 'missing', ``end_id`` null and the last link counted.  A
    chain that never stops (it enters a cycle) has null ``end_label``.
    """
    state = nodes.select(
        "id",
        F.when(F.col("label").isNull(), F.col("next")).alias("ptr"),
        F.when(F.col("label").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("steps"),
        F.col("label").alias("end_label"),
        F.when(F.col("label").isNotNull(), F.col("id")).alias("end_id"),
    ).checkpoint(eager=True)
    open_before = state.filter(F.col("end_label").isNull()).count()
    while open_before:
        t = state.select(
            F.col("id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("steps").alias("t_steps"),
            F.col("end_label").alias("t_label"),
            F.col("end_id").alias("t_end"),
        )
        done = state.filter(F.col("end_label").isNotNull())
        todo = state.filter(F.col("end_label").isNull()).join(t, F.col("ptr") == F.col("t_id"), "left")
        missing = F.col("t_id").isNull()
        resolved = F.col("t_label").isNotNull()
        stepped = todo.select(
            "id",
            F.when(missing | resolved, F.lit(None)).otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(missing, F.col("steps")).otherwise(F.col("steps") + F.col("t_steps")).alias("steps"),
            F.when(missing, F.lit(MISSING)).otherwise(F.col("t_label")).alias("end_label"),
            F.when(missing, F.lit(None)).otherwise(F.col("t_end")).alias("end_id"),
        )
        state = done.unionByName(stepped).checkpoint(eager=True)
        open_now = state.filter(F.col("end_label").isNull()).count()
        if open_now == open_before:
            # Nothing resolved in a whole round: the rest lead into cycles.
            break
        open_before = open_now
    return state.select(
        "id",
        "end_label",
        "end_id",
        F.when(F.col("end_label").isNotNull(), F.col("steps")).alias("steps"),
    )


def cycle_members(links: DataFrame) -> DataFrame:
    """Nodes on a cycle, with the smallest id of their cycle as ``cycle_id``.

    ``links`` has ``id`` and ``next``, restricted to nodes whose chain never
    stops, so every successor is itself in ``links``.  After k doublings each
    node knows the node 2^k links ahead and the smallest id within those 2^k
    links; once 2^k reaches the number of nodes, the node ahead lies on the
    cycle and, for a node on the cycle, the smallest id is its cycle's.
    """
    n = links.count()
    if n == 0:
        return links.select("id", F.col("id").alias("cycle_id")).limit(0)
    state = links.select("id", F.col("next").alias("jump"), F.least("id", "next").alias("low")).checkpoint(eager=True)
    for _ in range(max(1, math.ceil(math.log2(n))) + 1):
        ahead = state.select(F.col("id").alias("a_id"), F.col("jump").alias("a_jump"), F.col("low").alias("a_low"))
        state = (
            state.join(ahead, F.col("jump") == F.col("a_id"))
            .select("id", F.col("a_jump").alias("jump"), F.least("low", "a_low").alias("low"))
            .checkpoint(eager=True)
        )
    on_cycle = state.select(F.col("jump").alias("id")).distinct()
    return state.join(on_cycle, "id", "left_semi").select("id", F.col("low").alias("cycle_id"))


def tree_sizes(links: DataFrame) -> DataFrame:
    """How many nodes lie below each node of a forest (``below``), and over how many links (``height``).

    ``links`` has unique ``id`` and ``next`` (null at a root; otherwise an id
    in ``links``).  In round k a node hands what it counted within 2^k links to
    the node 2^k links ahead, so one row per node is all that is ever stored.
    """
    zero = F.lit(0).cast("long")
    state = stored(links.select("id", F.col("next").alias("jump"), zero.alias("below"), zero.alias("height")))
    step = 1
    while True:
        climbing = state.filter(F.col("jump").isNotNull())
        if climbing.isEmpty():
            return state.drop("jump")
        handed = climbing.groupBy(F.col("jump").alias("id")).agg(
            F.sum(F.col("below") + 1).alias("more"), F.max(F.col("height") + step).alias("reach")
        )
        ahead = climbing.select(F.col("id").alias("jump"), F.col("jump").alias("far"))
        moved = climbing.select("id", "jump").join(ahead, "jump").select("id", "far")
        state = stored(
            state.join(handed, "id", "left")
            .join(moved, "id", "left")
            .select(
                "id",
                F.col("far").alias("jump"),
                (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"),
                F.greatest("height", "reach").alias("height"),
            )
        )
        step *= 2


def cycle_heights(members: DataFrame) -> DataFrame:
    """The most links from any node that leads into a cycle to each member of that cycle.

    ``members`` has ``id``, ``next`` (both on the cycle), ``length`` of the
    cycle and ``height`` of the tree that hangs on the member.  ``wide`` covers
    the 2^k members that end at a node; ``height`` is put together from such
    stretches by the binary digits of the length, so that every member counts once.
    """
    behind = members.select(F.col("next").alias("id"), F.col("id").alias("behind"))
    state = stored(
        members.join(behind, "id").select(
            "id", "behind", "length", F.col("height").alias("wide"), F.lit(None).cast("long").alias("height")
        )
    )
    longest = state.agg(F.max("length")).first()[0] or 0
    step = 1
    while step <= longest:
        there = state.select(
            F.col("id").alias("behind"), F.col("behind").alias("far"), F.col("wide").alias("far_wide"), F.col("height").alias("far_height")
        )
        counted = F.col("length").bitwiseAND(F.lit(step).cast("long")) != 0
        state = stored(
            state.join(there, "behind")
            .select(
                "id",
                F.col("far").alias("behind"),
                "length",
                F.greatest("wide", F.col("far_wide") + step).alias("wide"),
                F.when(counted, F.greatest("wide", F.col("far_height") + step)).otherwise(F.col("height")).alias("height"),
            )
        )
        step *= 2
    return state.select("id", "height")
