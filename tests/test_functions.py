"""Column expressions: checksums, formats, numeric text and dates, on hand-made values."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.checksums import bank_account_valid, company_id_valid
from ledgerline.functions.dates import parse_ymd
from ledgerline.functions.numbers import coerce_number
from ledgerline.functions.text import name_key
from ledgerline.operators.rules import (
    EMAIL_PATTERN,
    HEALTH_CARD_PATTERN,
    ID_CARD_PATTERN,
    PHONE_PATTERN,
    POSTAL_CODE_PATTERN,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_bank_accounts(spark):
    good = ["0000111333/2700", "86-0199488014/0300", "19/0100", "0/0000", "19-19/0100"]
    bad = ["18/0100", "87-19/0100", "87-18/0100", "0-19/0100", "19/100", "19", None, "19/0100\n"]
    assert _one(spark, good, bank_account_valid) == [1] * len(good)
    assert _one(spark, bad, bank_account_valid) == [0] * len(bad)


def test_company_ids(spark):
    good = ["25596641", "00000060", "00000051", "00000019", "000000199"]
    bad = ["00000018", "0000019", None, "x00000019"]
    assert _one(spark, good, company_id_valid) == [1] * len(good)
    assert _one(spark, bad, company_id_valid) == [0] * len(bad)


@pytest.mark.parametrize(
    "pattern,passing,failing",
    [
        (EMAIL_PATTERN, ["a.b+c@x-y.cz", "a@b.c", "a@..cz"], ["a@b", "a b@c.cz", "a@b.c1", "jiří@x.cz", "a@b.cz\n"]),
        (PHONE_PATTERN, ["+420 777 777 777", "777777777", "tel 777777777 x", "+420 777 777"], ["777-777-777", "77777777"]),
        (POSTAL_CODE_PATTERN, ["06484", "602000"], ["6020", "602 00"]),
        (ID_CARD_PATTERN, ["AB123456", "xAB123456"], ["ab123456", "A1234567"]),
        (HEALTH_CARD_PATTERN, ["123"], ["12/3", " 123", "123\n"]),
    ],
)
def test_patterns(spark, pattern, passing, failing):
    assert all(_one(spark, passing, lambda c: c.rlike(pattern)))
    assert not any(_one(spark, failing, lambda c: c.rlike(pattern)))


def test_price_text(spark):
    values = [" 12 ", "2.345", "-2.345", "2,5", "cca 5", "", "   ", None, "+.5", "1e5", "9" * 20]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        *coerce_number(F.col("v"), T.DecimalType(18, 2))
    ).collect()
    got = [(r[0], r[1]) for r in rows]
    D = decimal.Decimal
    assert got == [
        (D("12.00"), False), (D("2.35"), False), (D("-2.35"), False), (None, True), (None, True),
        (None, False), (None, False), (None, False), (D("0.50"), False), (None, True), (None, True),
    ]


def test_id_text(spark):
    values = ["12", " 12.5 ", "123456789", "-7", "abc"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        *coerce_number(F.col("v"), T.LongType())
    ).collect()
    assert [(r[0], r[1]) for r in rows] == [(12, False), (13, False), (None, True), (-7, False), (None, True)]


def test_dates(spark):
    values = ["2024/7/3", "2024.07.03", "2024-07", "03.07.2024", "2024-02-30", "2024-07-03T08:00", " 2024-7-3 ", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(*parse_ymd(F.col("v"))).collect()
    d = dt.date(2024, 7, 3)
    assert [(r[0], r[1]) for r in rows] == [
        (d, False), (d, False), (None, True), (None, True), (None, True), (None, True), (d, False),
        (None, False), (None, False),
    ]


def test_name_key(spark):
    assert _one(spark, ["  DOKONČENÁ ", "Nová", None, " a b "], name_key) == ["dokončená", "nová", None, "a b"]
