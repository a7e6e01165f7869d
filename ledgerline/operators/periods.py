"""Periods of days: unions of overlapping ones and how many cover each day.

All results are bounded by the calendar: periods with the same first day are reduced to the longest before they are
sorted, so however many there are for one key, few remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """The union of each key's periods (``date_from`` to ``date_to``, both included) as separate ones that do not touch.

    Periods with a null or reversed date cover no day.
    """
    longest = periods.filter("date_from <= date_to").groupBy(*keys, "date_from").agg(F.max("date_to").alias("date_to"))
    own = Window.partitionBy(*keys).orderBy("date_from")
    reached = F.max("date_to").over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = longest.withColumn("_new", F.coalesce(F.col("date_from") > F.date_add(reached, 1), F.lit(True)).cast("int"))
    numbered = starts.withColumn("_period", F.sum("_new").over(own))
    return numbered.groupBy(*keys, "_period").agg(F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to")).drop("_period")


def covered_days(periods: DataFrame, key: str) -> DataFrame:
    """Per key, the days covered by at least one period (``once``) and by two or more (``twice``)."""
    edges = periods.select(key, F.inline(F.array(
        F.struct(F.col("date_from").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("date_to", 1).alias("day"), F.lit(-1).alias("change")),
    ))).groupBy(key, "day").agg(F.sum("change").alias("change"))
    own = Window.partitionBy(key).orderBy("day")
    stretches = edges.select(key, F.sum("change").over(own).alias("level"), F.datediff(F.lead("day").over(own), "day").alias("days"))
    total = lambda least: F.coalesce(F.sum(F.when(F.col("level") >= least, F.col("days"))), F.lit(0)).cast("int")
    return stretches.groupBy(key).agg(total(1).alias("once"), total(2).alias("twice"))
