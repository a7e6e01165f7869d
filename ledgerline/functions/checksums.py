"""Czech bank account and company id (ICO) validators as native Column expressions.

Both are unrolled weighted digit sums, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the Czech bank account mod-11 check, applied left to right to a
# ten-digit zero-padded number (the same weights serve the prefix).
BANK_ACCOUNT_WEIGHTS = (6, 3, 7, 9, 10, 5, 8, 4, 2, 1)

# Weights of the Czech company id (ICO) check, applied to its first seven digits.
COMPANY_ID_WEIGHTS = (8, 7, 6, 5, 4, 3, 2)

# [prefix-]number/bank: prefix 2-6 digits, number 1-10 digits, bank code 4 digits.
BANK_ACCOUNT_PATTERN = r"^(\d{2,6}-)?\d{1,10}/\d{4}\z"


def _weighted_sum(digits: Column, weights) -> Column:
    total = F.lit(0)
    for i, w in enumerate(weights, start=1):
        total = total + F.substring(digits, i, 1).cast("int") * F.lit(w)
    return total


def bank_account_valid(account: Column) -> Column:
    """1 when the account has the right layout and both mod-11 sums divide by 11, else 0.

    A missing prefix counts as all zeros; the bank code is not checked; null gives 0.
    """
    prefix = F.lpad(F.regexp_extract(account, r"^(\d{2,6})-", 1), 10, "0")
    number = F.lpad(F.regexp_extract(account, r"^(?:\d{2,6}-)?(\d{1,10})/", 1), 10, "0")
    ok = (
        account.rlike(BANK_ACCOUNT_PATTERN)
        & (_weighted_sum(prefix, BANK_ACCOUNT_WEIGHTS) % 11 == 0)
        & (_weighted_sum(number, BANK_ACCOUNT_WEIGHTS) % 11 == 0)
    )
    return F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("int")


def company_id_valid(company_id: Column) -> Column:
    """1 when the first eight characters are digits and the eighth is the check digit.

    Characters after the eighth are ignored; null or malformed input gives 0.
    """
    digits = F.substring(company_id, 1, 8)
    check = (F.lit(11) - _weighted_sum(digits, COMPANY_ID_WEIGHTS) % 11) % 10
    ok = company_id.rlike(r"^\d{8}") & (check == F.substring(digits, 8, 1).cast("int"))
    return F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("int")
