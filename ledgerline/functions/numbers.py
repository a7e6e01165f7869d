"""Numeric text to typed values, rounding half away from zero and flagging junk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import blank_to_null

# Optional sign, ASCII digits with at most one point and at least one digit.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def coerce_number(text: Column, target: T.DataType) -> tuple[Column, Column]:
    """Return (value, failed) for one numeric text column.

    Blank text gives (null, false).  Text outside the accepted syntax, or whose
    value rounded to the target scale does not fit the target precision, gives
    (null, true).  Casting text to a decimal rounds half up (away from zero)
    and ``try_cast`` turns an overflow into null.
    """
    t = blank_to_null(text)
    if isinstance(target, T.DecimalType):
        as_decimal = target
    else:  # ids: eight digits, no fraction
        as_decimal = T.DecimalType(8, 0)
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(as_decimal))
    value = parsed if isinstance(target, T.DecimalType) else parsed.cast(target)
    failed = t.isNotNull() & parsed.isNull()
    return value, failed
