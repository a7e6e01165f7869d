"""Small text expressions shared by the jobs: name keys, blanks and key rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(col: Column) -> Column:
    """Trim surrounding white space, then lower-case (full Unicode).

    ``trim`` only strips the space character, so a regex strips every kind of
    white space; ``lower`` uses Java's Unicode case mapping.
    """
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def blank_to_null(col: Column) -> Column:
    """Null for null, empty or all-space text; the text trimmed of spaces otherwise."""
    t = F.trim(col)
    return F.when(t == "", F.lit(None)).otherwise(t)


def render(col: Column) -> Column:
    """Text form of a stored value: decimal ids, plain decimals, YYYY-MM-DD dates."""
    return col.cast("string")


def row_key(*cols: Column) -> Column:
    """Key values joined by '|', a null part rendered as empty text."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
