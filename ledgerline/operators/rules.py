"""Row rules and their evaluation over whole tables.

A rule is a named condition over one row that is *true when the row
violates it*, together with the value to report.  All rules of a table are
evaluated in one projection and the failures exploded into rows, so a table
is scanned once however many rules it has.  A rule whose condition is null
(for instance a comparison with a missing value) is not violated.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.checksums import bank_account_valid, company_id_valid
from ledgerline.functions.text import render, row_key
from ledgerline.spec import TableSpec

VIOLATION_COLUMNS = ["table", "rule", "row_key", "value"]


@dataclass(frozen=True)
class RowRule:
    name: str
    family: str
    violated: Callable[[], Column]
    value: Callable[[], Column]


# Patterns of the text formats, in Java regex syntax.  ``\z`` anchors at the
# very end, so a trailing newline does not pass; unanchored patterns search.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]+\z"
PHONE_PATTERN = r"(\+\d{3} ?)?(\d{3} ?){2}\d{3}"
POSTAL_CODE_PATTERN = r"\d{5}"
ID_CARD_PATTERN = r"[A-Z]{2}\d{6}"
HEALTH_CARD_PATTERN = r"^\d+\z"


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def format_rule(column: str, pattern: str) -> RowRule:
    return RowRule(
        f"format:{column}",
        "format",
        lambda: _present(F.col(column)) & ~F.col(column).rlike(pattern),
        lambda: F.col(column),
    )


def tax_id_rule() -> RowRule:
    def expected() -> Column:
        return F.concat(F.lit("CZ"), F.coalesce(F.col("company_id"), F.lit("")))

    return RowRule(
        "format:tax_id",
        "format",
        lambda: _present(F.col("tax_id")) & (F.col("tax_id") != expected()),
        lambda: F.col("tax_id"),
    )


def range_rule(column: str, bad: Callable[[Column], Column]) -> RowRule:
    return RowRule(f"range:{column}", "range", lambda: bad(F.col(column)), lambda: render(F.col(column)))


def flag_rule(column: str, source: str, flag: Callable[[Column], Column]) -> RowRule:
    return RowRule(f"check:{column}", "check", lambda: flag(F.col(source)) == 0, lambda: F.col(source))


FORMAT_RULES: dict[str, list[RowRule]] = {
    "client": [
        format_rule("email", EMAIL_PATTERN),
        format_rule("phone", PHONE_PATTERN),
        format_rule("postal_code", POSTAL_CODE_PATTERN),
    ],
    "job_order": [format_rule("postal_code", POSTAL_CODE_PATTERN)],
    "employee": [format_rule("email", EMAIL_PATTERN), format_rule("phone", PHONE_PATTERN)],
    "contractor": [tax_id_rule()],
    "staff": [
        format_rule("postal_code", POSTAL_CODE_PATTERN),
        format_rule("id_card", ID_CARD_PATTERN),
        format_rule("health_card", HEALTH_CARD_PATTERN),
    ],
}

RANGE_RULES: dict[str, list[RowRule]] = {
    "staff": [
        range_rule("hourly_rate", lambda c: c <= 0),
        range_rule("paid_leave_days", lambda c: c < 0),
        range_rule("unpaid_leave_days", lambda c: c < 0),
    ],
    "equipment": [range_rule("price", lambda c: c < 0)],
    "material": [range_rule("price", lambda c: c < 0)],
}

FLAG_RULES: dict[str, list[RowRule]] = {
    "employee": [flag_rule("account_valid", "bank_account", bank_account_valid)],
    "contractor": [flag_rule("company_id_valid", "company_id", company_id_valid)],
}


def not_null_rules(spec: TableSpec) -> list[RowRule]:
    out = []
    for c in spec.columns:
        if not c.required:
            continue
        if isinstance(c.dtype, T.StringType):
            bad = (lambda n: lambda: F.col(n).isNull() | (F.col(n) == ""))(c.name)
        else:
            bad = (lambda n: lambda: F.col(n).isNull())(c.name)
        out.append(RowRule(f"not_null:{c.name}", "not_null", bad, (lambda n: lambda: render(F.col(n)))(c.name)))
    return out


def width_rules(spec: TableSpec) -> list[RowRule]:
    out = []
    for c in spec.columns:
        if c.width is not None:
            bad = (lambda n, w: lambda: F.octet_length(F.col(n)) > w)(c.name, c.width)
        elif c.digits is not None:
            bad = (lambda n, d: lambda: F.abs(F.col(n).cast("decimal(38,0)")) >= F.lit(10**d).cast("decimal(38,0)"))(
                c.name, c.digits
            )
        else:
            continue
        out.append(RowRule(f"width:{c.name}", "width", bad, (lambda n: lambda: render(F.col(n)))(c.name)))
    return out


def table_rules(spec: TableSpec, families: set[str] | None = None) -> list[RowRule]:
    rules = (
        not_null_rules(spec)
        + width_rules(spec)
        + FORMAT_RULES.get(spec.name, [])
        + RANGE_RULES.get(spec.name, [])
        + FLAG_RULES.get(spec.name, [])
    )
    if families is not None:
        rules = [r for r in rules if r.family in families or r.name in families]
    return rules


def key_of(spec: TableSpec) -> Column:
    return row_key(*[F.col(k) for k in spec.key])


def failed_rules(df: DataFrame, rules: list[RowRule]) -> Column:
    """Array of (rule, value) structs for the rules a row breaks."""
    slots = [
        F.when(F.coalesce(r.violated(), F.lit(False)), F.struct(F.lit(r.name).alias("rule"), r.value().cast("string").alias("value")))
        for r in rules
    ]
    if not slots:
        return F.array().cast("array<struct<rule:string,value:string>>")
    return F.filter(F.array(*slots), lambda s: s.isNotNull())


def row_violations(df: DataFrame, spec: TableSpec, rules: list[RowRule]) -> DataFrame:
    """One row per (row, broken rule): table, rule, row_key, value."""
    return (
        df.select(key_of(spec).alias("row_key"), F.explode(failed_rules(df, rules)).alias("v"))
        .select(F.lit(spec.name).alias("table"), "v.rule", "row_key", "v.value")
    )
