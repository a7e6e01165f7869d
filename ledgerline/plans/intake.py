"""Material intake: conversion of the raw text feed, numbering and loading into material.

The intake arrives as text.  Conversion, numbering and validation are plain
column expressions plus one numbering pass; references are checked against
distinct parent keys.  Accepted rows are written as new files that are read together
with the stored ones, and rejected rows go to a quarantine, each run into its own
folder, so a rerun never appends twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import parse_ymd
from ledgerline.functions.numbers import coerce_number
from ledgerline.operators.joins import flag_missing_refs
from ledgerline.operators.numbering import rank_by_key
from ledgerline.plans.common import load
from ledgerline.session import fresh_dir
from ledgerline.spec import MATERIAL, MONEY, QUANTITY

NUMERIC_TARGETS = {
    "order_id": T.LongType(),
    "employee_id": T.LongType(),
    "quantity": QUANTITY,
    "price": MONEY,
}


def _sorted_names(flags: dict[str, F.Column]) -> F.Column:
    """Sorted array of the names whose flag is true (names given in sorted order)."""
    slots = [F.when(flag, F.lit(name)) for name, flag in sorted(flags.items())]
    return F.filter(F.array(*slots), lambda s: s.isNotNull())


def converted_numbers(intake: DataFrame) -> DataFrame:
    cols, failed = [], {}
    for name, target in NUMERIC_TARGETS.items():
        value, bad = coerce_number(F.col(name), target)
        cols.append(value.alias(name))
        failed[name] = bad
    return intake.select("intake_id", *cols, _sorted_names(failed).alias("failed"))


def coerce_intake_numbers(spark: SparkSession, root: str) -> DataFrame:
    return converted_numbers(load(spark, root, "material_intake")["material_intake"])


def parsed_dates(intake: DataFrame) -> DataFrame:
    value, bad = parse_ymd(F.col("order_date"))
    return intake.select("intake_id", value.alias("order_date"), bad.alias("failed"))


def parse_intake_dates(spark: SparkSession, root: str) -> DataFrame:
    return parsed_dates(load(spark, root, "material_intake")["material_intake"])


def stored_max_id(material: DataFrame) -> int:
    m = material.agg(F.max("material_id").alias("m")).first()["m"]
    return int(m or 0)


def numbered_intake(intake: DataFrame, first_free_after: int) -> DataFrame:
    """Every intake row with ``material_id`` = M + rank of its intake_id."""
    return rank_by_key(intake, "intake_id", "_rank").withColumn(
        "material_id", (F.lit(first_free_after) + F.col("_rank")).cast("bigint")
    ).drop("_rank")


def intake_ids(t: dict[str, DataFrame]) -> DataFrame:
    m = stored_max_id(t["material"])
    return numbered_intake(t["material_intake"].select("intake_id"), m)


def assign_intake_ids(spark: SparkSession, root: str) -> DataFrame:
    return intake_ids(load(spark, root, "material_intake", "material"))


def late_rows(intake: DataFrame, lag_days: int = 30) -> DataFrame:
    order_date, _ = parse_ymd(F.col("order_date"))
    received = F.to_date("received_at")
    return (
        intake.select("intake_id", order_date.alias("order_date"), received.alias("received_date"))
        .filter(F.col("order_date").isNotNull())
        .withColumn("lag", F.datediff("received_date", "order_date").cast("int"))
        .filter(F.col("lag") > lag_days)
    )


def late_intake_report(spark: SparkSession, root: str, lag_days: int = 30) -> DataFrame:
    return late_rows(load(spark, root, "material_intake")["material_intake"], lag_days)


LATE_INTAKE_REPORT_SQL = """
with p as (
  select intake_id, trim(order_date) as t, cast(received_at as date) as received_date from material_intake
), d as (
  select intake_id, received_date,
    case when regexp_matches(t, '^\\d{4}[-/.]\\d{1,2}[-/.]\\d{1,2}$')
      then try_cast(regexp_extract(t, '^(\\d{4})', 1) || '-' ||
                    lpad(regexp_extract(t, '^\\d{4}[-/.](\\d{1,2})', 1), 2, '0') || '-' ||
                    lpad(regexp_extract(t, '(\\d{1,2})$', 1), 2, '0') as date) end as order_date
  from p
)
select intake_id, order_date, received_date, cast(received_date - order_date as integer) as lag
from d where order_date is not null and received_date - order_date > 30
"""


# -- validation and load -----------------------------------------------------------------

TEXT_WIDTHS = {"kind": 32, "unit": 16, "vendor": 32, "contract_path": 255}
REQUIRED = ["order_id", "employee_id", "kind", "quantity", "unit", "price", "order_date"]


def _blank_is_null(c: F.Column) -> F.Column:
    return F.when(F.trim(c) != "", c)


def validated_intake(t: dict[str, DataFrame], numbered: DataFrame) -> DataFrame:
    """Converted intake rows with the sorted list of broken rules.

    ``numbered`` holds the raw intake columns plus ``material_id``.  The
    result carries the typed material columns, the raw text columns
    (prefixed ``raw_``) and ``rules``.
    """
    cols = {}
    flags = {}
    for name, target in NUMERIC_TARGETS.items():
        value, bad = coerce_number(F.col(name), target)
        cols[name] = value
        flags[f"convert:{name}"] = bad
    date_value, date_bad = parse_ymd(F.col("order_date"))
    cols["order_date"] = date_value
    flags["convert:order_date"] = date_bad
    for name in ("kind", "unit", "vendor", "contract_path"):
        cols[name] = _blank_is_null(F.col(name))
    typed = numbered.select(
        "intake_id",
        "material_id",
        *[F.col(c).alias(f"raw_{c}") for c in ("order_id", "employee_id", "kind", "quantity", "unit", "price", "vendor", "order_date", "contract_path", "received_at")],
        *[v.alias(k) for k, v in cols.items()],
        *[v.alias(f"_f_{i}") for i, v in enumerate(flags.values())],
    )
    flag_names = list(flags)
    checked = flag_missing_refs(typed, "order_id", t["job_order"].select("order_id"), "_no_order")
    checked = flag_missing_refs(checked, "employee_id", t["buyer"].select("employee_id"), "_no_buyer")
    rule_flags = {name: F.col(f"_f_{i}") for i, name in enumerate(flag_names)}
    for c in REQUIRED:
        rule_flags[f"not_null:{c}"] = F.col(c).isNull()
    for c, w in TEXT_WIDTHS.items():
        rule_flags[f"width:{c}"] = F.coalesce(F.octet_length(F.col(c)) > w, F.lit(False))
    rule_flags["range:price"] = F.coalesce(F.col("price") < 0, F.lit(False))
    rule_flags["ref:order_id"] = F.col("_no_order")
    rule_flags["ref:employee_id"] = F.col("_no_buyer")
    return checked.withColumn("rules", _sorted_names(rule_flags)).withColumn(
        "accepted", F.size("rules") == 0
    ).drop(*[f"_f_{i}" for i in range(len(flag_names))], "_no_order", "_no_buyer")


def as_material(validated: DataFrame) -> DataFrame:
    return validated.filter("accepted").select(
        *[F.col(c.name).cast(c.dtype).alias(c.name) for c in MATERIAL.columns]
    )


def as_quarantine(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("accepted")).select(
        "intake_id",
        "material_id",
        F.col("raw_received_at").alias("received_at"),
        *[F.col(f"raw_{c}").alias(c) for c in ("order_id", "employee_id", "kind", "quantity", "unit", "price", "vendor", "order_date", "contract_path")],
        "rules",
    )


def write_load(spark: SparkSession, validated: DataFrame, out: str) -> DataFrame:
    """Write the accepted rows as new files of the material table, the quarantine and one result per intake row."""
    as_material(validated).write.mode("overwrite").parquet(f"{out}/material")
    as_quarantine(validated).write.mode("overwrite").parquet(f"{out}/quarantine")
    validated.select("intake_id", "material_id", "accepted", "rules").write.mode("overwrite").parquet(f"{out}/results")
    return spark.read.parquet(f"{out}/results")


def material_with_loads(spark: SparkSession, root: str, *loads: str) -> DataFrame:
    """The material table below ``root`` together with the rows that the given loads have added."""
    added = [spark.read.schema(MATERIAL.schema).parquet(f"{out}/material") for out in loads]
    return reduce(DataFrame.unionByName, added, load(spark, root, "material")["material"])


def load_material_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the intake batch into the material table.

    ``out`` receives the accepted rows, the quarantine and the results; it defaults to a fresh folder below the
    checkpoint root.  The tables below ``root`` are only read; see ``material_with_loads`` for the grown table.
    """
    out = out or fresh_dir(spark, "material-intake-load")
    t = load(spark, root, "material_intake", "material", "job_order", "buyer")
    numbered = numbered_intake(t["material_intake"], stored_max_id(t["material"]))
    return write_load(spark, validated_intake(t, numbered).checkpoint(), out)


# -- payment references ----------------------------------------------------------------

SEQUENCE_START = 10_000_000
SEQUENCE_MAX = 99_999_999


def payment_refs(employee: DataFrame) -> DataFrame:
    """One reference for each employee id: the smallest stored one, or the next after all stored ones.

    Raises ValueError before anything is returned if the sequence has too few numbers left.
    """
    per_id = employee.groupBy("employee_id").agg(F.min("payment_ref").alias("payment_ref"))
    kept = per_id.filter(F.col("payment_ref").isNotNull()).select(
        "employee_id", F.col("payment_ref").cast("int"), F.lit(False).alias("assigned")
    )
    top = employee.agg(F.max("payment_ref").alias("m")).first()["m"]
    base = max(SEQUENCE_START - 1, int(top) if top is not None else SEQUENCE_START - 1)
    lacking = per_id.filter(F.col("payment_ref").isNull() & F.col("employee_id").isNotNull()).select("employee_id")
    if base + lacking.count() > SEQUENCE_MAX:
        raise ValueError(f"payment references would pass {SEQUENCE_MAX}")
    assigned = rank_by_key(lacking, "employee_id", "_rank").select(
        "employee_id", (F.lit(base) + F.col("_rank")).cast("int").alias("payment_ref"), F.lit(True).alias("assigned")
    )
    return kept.unionByName(assigned)


def fill_payment_refs(spark: SparkSession, root: str) -> DataFrame:
    return payment_refs(load(spark, root, "employee")["employee"])


FILL_PAYMENT_REFS_SQL = """
with p as (select employee_id, min(payment_ref) as r from employee group by 1),
n as (select greatest(9999999, coalesce(max(payment_ref), 9999999)) as base from employee)
select employee_id, r as payment_ref, false as assigned from p where r is not null
union all
select employee_id, cast(n.base + row_number() over (order by employee_id) as integer), true
from p, n where r is null and employee_id is not null
"""

