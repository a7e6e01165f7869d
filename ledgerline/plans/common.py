"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_table


def load(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def distinct_material(material: DataFrame, *cols: str) -> DataFrame:
    """Material rows with identical repeats taken once, projected to ``cols``.

    Rows equal in ``material_id`` are copies of each other, so the distinct
    projection keeps ``material_id`` and shuffles only the columns a job needs
    instead of whole rows.
    """
    keep = ["material_id", *[c for c in cols if c != "material_id"]]
    return material.select(*keep).distinct()


def zero_money() -> Column:
    return F.lit(0).cast("decimal(28,2)")


def month_start(col: Column) -> Column:
    return F.trunc(col, "month")
