"""Per-group quantiles that never hand a whole group to one task.

Two strategies:

* ``relative_error_quantiles`` counts values in logarithmic buckets per group
  (a mergeable relative-error sketch).  The counting is an ordinary partial
  aggregate, and the cumulative scan per group runs over at most a few
  thousand buckets, however many rows the group holds.
* ``exact_quantiles`` sorts the rows across the cluster by (group, value) with
  a range partitioning, ranks them globally and picks the row at the wanted
  rank of each group.  A hot group is simply spread over many sorted ranges.

The quantile of fraction q over n values is the smallest value u with at
least q*n values <= u, i.e. the value of rank ceil(q*n).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.ranking import rank_by_order


def _target_rank(n, q) -> F.Column:
    """ceil(q * n) in exact integer arithmetic."""
    fr = Fraction(q).limit_denominator(1_000_000)
    num, den = fr.numerator, fr.denominator
    return ((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def relative_error_quantiles(
    df: DataFrame, groups: list[str], value: str, fractions: dict[str, float], rel_err: float = 0.005
) -> DataFrame:
    """Quantiles of non-negative ``value`` per group, each within ``rel_err`` of the exact one.

    Returns the group columns, ``lines`` (exact count) and one double column per
    entry of ``fractions``.
    """
    gamma = (1 + rel_err) / (1 - rel_err)
    log_gamma = math.log(gamma)
    v = F.col(value).cast("double")
    bucket = F.when(v <= 0, F.lit(None)).otherwise(F.ceil(F.log(v) / F.lit(log_gamma)))
    counts = (
        df.select(*groups, bucket.cast("int").alias("_b"))
        .groupBy(*groups, "_b")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Zero values sort first: nulls first in ascending order.
    w = Window.partitionBy(*groups).orderBy(F.col("_b").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cum = counts.withColumn("_cum", F.sum("_n").over(w)).withColumn(
        "_lines", F.sum("_n").over(Window.partitionBy(*groups))
    )
    rep = F.when(F.col("_b").isNull(), F.lit(0.0)).otherwise(
        F.lit(2.0) * F.exp(F.col("_b") * F.lit(log_gamma)) / F.lit(gamma + 1)
    )
    order = F.coalesce(F.col("_b"), F.lit(-(2**31)))
    aggs = [F.first("_lines").alias("lines")]
    for name, q in fractions.items():
        hit = F.col("_cum") >= _target_rank(F.col("_lines"), q)
        # The representative of the first bucket whose cumulative count reaches the rank.
        aggs.append(F.min_by(rep, F.when(hit, order)).alias(name))
    return cum.groupBy(*groups).agg(*aggs)


def exact_quantiles(
    df: DataFrame, groups: list[str], value: str, fractions: dict[str, float]
) -> DataFrame:
    """Exact quantiles of ``value`` per group (nulls in ``value`` are skipped)."""
    rows = df.select(*groups, value).filter(F.col(value).isNotNull())
    ranked = rank_by_order(rows, [*(F.col(g).asc_nulls_first() for g in groups), F.col(value).asc()], "_r")
    bounds = ranked.groupBy(*groups).agg(
        F.min("_r").alias("_start"), F.count(F.lit(1)).alias("_lines")
    )
    wanted = None
    for name, q in fractions.items():
        t = bounds.select(
            *groups, "_lines", F.lit(name).alias("_q"),
            (F.col("_start") + _target_rank(F.col("_lines"), q) - 1).alias("_r"),
        )
        wanted = t if wanted is None else wanted.unionByName(t)
    picked = ranked.join(wanted.select("_r", "_q", "_lines"), "_r")
    return (
        picked.groupBy(*groups, F.col("_lines").alias("lines"))
        .pivot("_q", list(fractions))
        .agg(F.first(F.col(value)))
    )
