"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total_before(df: DataFrame, group: str, order: list[str], value: str, total: str = "before") -> DataFrame:
    """Add ``total``: the sum of ``value`` over the group's rows that come earlier in ``order``, 0 for the first.

    ``order`` should be total within a group, null is a group too, and null values count as 0.  The rows are sorted across
    the cluster and each stretch of a group is summed by itself; what the stretches before it add up to is found from one
    row per stretch.  So a group with a large share of all rows is spread over many tasks.
    """
    money = F.coalesce(F.col(value), F.lit(0)).cast("decimal(28,2)")
    sorted_rows = df.orderBy(group, *order).select("*", F.spark_partition_id().alias("_part"), money.alias("_value")).checkpoint()
    stretch = Window.partitionBy("_part", group)
    sums = sorted_rows.groupBy("_part", group).agg(F.sum("_value").cast("decimal(28,2)").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("_part").alias("_p"), F.col(group).alias("_g"), F.sum("_sum").over(earlier).alias("_earlier"))
    # Only stretches that go on from another partition have something before them.
    sums = sums.filter(F.col("_earlier").isNotNull())
    within = F.sum("_value").over(stretch.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    found = sorted_rows.withColumn("_within", within).join(sums, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")), "left")
    before = F.coalesce("_within", F.lit(0)) + F.coalesce("_earlier", F.lit(0))
    return found.select(*df.columns, before.cast("decimal(28,2)").alias(total))
