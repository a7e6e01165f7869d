"""Global ranking by an arbitrary sort order without a single-task window.

``orderBy`` range-partitions and sorts the rows across the cluster.  The
sorted layout is then fixed with a reliable checkpoint, so that partition
counts and in-partition positions come from the same materialisation; each
row's rank is the number of rows in earlier partitions plus its position.
Only one row per partition reaches the offset window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_order(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order``; ``order`` should be total."""
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    parts = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    offsets = parts.select(
        "_pid",
        "_first",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_first", "_offset")
    )
