"""Reference checks against the distinct keys of a parent table.

The checked table is evaluated once and joined once per reference. Which join to use is left to adaptive
execution: it sends small key sets to every executor and splits the partitions of hot references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flag_missing_refs(df: DataFrame, column: str, keys: DataFrame, flag: str, unique: bool = False) -> DataFrame:
    """Add boolean ``flag``: the ``column`` value is not null and does not occur in the first column of ``keys``.

    ``unique`` tells that ``keys`` holds no value twice, which saves a shuffle.
    """
    known = keys.select(F.col(keys.columns[0]).alias(column)).dropna()
    known = (known if unique else known.distinct()).withColumn("_known", F.lit(True))
    missing = F.col(column).isNotNull() & F.col("_known").isNull()
    return df.join(known, column, "left").select(*df.columns, missing.alias(flag))
