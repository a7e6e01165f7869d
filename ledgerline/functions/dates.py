"""Calendar dates from loosely formatted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import blank_to_null

# Four-digit year, one- or two-digit month and day, any mix of '-', '/' or '.'.
YMD_PATTERN = r"^(\d{4})[-/.](\d{1,2})[-/.](\d{1,2})\z"


def parse_ymd(text: Column) -> tuple[Column, Column]:
    """Return (date, failed).  Blank text gives (null, false).

    The parts are re-assembled with zero padding and parsed strictly, so a day
    that does not exist in its month (2024-02-30) gives null and fails.
    """
    t = blank_to_null(text)
    norm = F.concat_ws(
        "-",
        F.regexp_extract(t, YMD_PATTERN, 1),
        F.lpad(F.regexp_extract(t, YMD_PATTERN, 2), 2, "0"),
        F.lpad(F.regexp_extract(t, YMD_PATTERN, 3), 2, "0"),
    )
    value = F.when(t.rlike(YMD_PATTERN), F.try_to_date(norm, "yyyy-MM-dd"))
    failed = t.isNotNull() & value.isNull()
    return value, failed
