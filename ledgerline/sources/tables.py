"""Read the firm's tables and feeds under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.spec import TABLES, TableSpec, spec_for


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def typed_scan(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table and cast it to the spec's columns, in declared order.

    Casts between equal types are removed by the optimizer, and unused columns
    are pruned from the scan, so the projection costs nothing when the files
    already carry the declared types.
    """
    raw = spark.read.parquet(path)
    missing = [c.name for c in spec.columns if c.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return typed_scan(spark, table_path(root, name), spec_for(name))


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """All ten firm tables (or the named ones) as lazily scanned DataFrames."""
    return {n: read_table(spark, root, n) for n in (names or TABLES)}
