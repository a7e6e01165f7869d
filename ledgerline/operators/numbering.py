"""Dense, gap-free numbering of rows by a unique key, independent of partitioning.

``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id`` depends on the physical layout.  Instead the
key range is cut into buckets at sampled quantiles, each bucket is numbered
with its own window (a bounded number of rows per task), and each bucket's
offset is the prefix sum of the bucket counts, a table with one row per
bucket.  The result is a function of the key values only.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered by one task.  Keys are single longs, so a bucket is small.
ROWS_PER_BUCKET = 4_000_000


def _bucket_splits(df: DataFrame, key: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return [-math.inf, math.inf]
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(key, probs, 1.0 / (10 * buckets))
    inner = sorted(set(float(c) for c in cuts if c is not None))
    return [-math.inf, *inner, math.inf]


def rank_by_key(df: DataFrame, key: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based rank of ``key`` in ascending order.

    ``key`` must be a non-null numeric column that is unique in ``df``; ties
    would be numbered in an arbitrary order.  The row count and the bucket
    cuts are the only values brought to the driver (one number per bucket).
    """
    n = df.count()
    buckets = max(1, math.ceil(n / ROWS_PER_BUCKET))
    splits = _bucket_splits(df, key, buckets)
    if len(splits) <= 2:
        bucketed = df.withColumn("_bucket", F.lit(0))
    else:
        bucketed = Bucketizer(
            splits=splits, inputCol="_key_as_double", outputCol="_bucket", handleInvalid="keep"
        ).transform(df.withColumn("_key_as_double", F.col(key).cast("double")))
        bucketed = bucketed.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_key_as_double")

    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = Window.partitionBy("_bucket").orderBy(F.col(key).asc())
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )
