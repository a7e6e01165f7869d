"""Groups of records that are linked directly or through others, in plain DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored


def linked_groups(keys: DataFrame) -> DataFrame:
    """The smallest id that each id is linked with (``lowest``), over any number of steps.

    ``keys`` has a long ``id`` and a ``key``; ids that share a key are linked.  Ids that are linked with no smaller one do
    not come out.  Each key first links its ids with the smallest of them, so a key costs as many links as it has ids.
    Then every id hands its neighbours on to the smallest one, first the larger and then the smaller neighbours, which
    turns chains into stars in about as many rounds as their length has binary digits.
    """
    held = keys.filter(F.col("id").isNotNull() & F.col("key").isNotNull()).distinct()
    first = held.groupBy("key").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    links = stored(held.join(first, "key").filter("id > low").select("id", "low").distinct())
    while True:
        # Finished once every id hangs on one other, and none of those hangs on another itself.
        ends = links.select(F.inline(F.array(
            F.struct(F.col("id").alias("end"), F.col("low").alias("on"), F.lit(0).alias("holds")),
            F.struct(F.col("low").alias("end"), F.lit(None).cast("long").alias("on"), F.lit(1).alias("holds")),
        )))
        open_ends = ends.groupBy("end").agg(F.min("on").alias("least"), F.max("on").alias("most"), F.max("holds").alias("holds"))
        if open_ends.filter("least < most OR (least IS NOT NULL AND holds = 1)").isEmpty():
            return links.select("id", F.col("low").alias("lowest"))
        both = links.union(links.select("low", "id")).toDF("id", "near")
        lowest = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("low"))
        larger = both.filter("near > id").join(lowest, "id").select(F.col("near").alias("id"), "low").distinct()
        smallest = larger.groupBy("id").agg(F.min("low").alias("least"))
        handed = larger.join(smallest, "id").select(F.when(F.col("low") == F.col("least"), F.col("id")).otherwise(F.col("low")).alias("id"), F.col("least").alias("low"))
        links = stored(handed.distinct())
