"""Audit jobs: every declared rule of the ten tables, checked over whole tables.

Row rules (formats, widths, ranges, mandatory columns, checksums) run in one
projection per table.  Key and reference rules aggregate keys first, so a
repeated or dangling key costs one row per distinct key before anything is
joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.checksums import bank_account_valid, company_id_valid
from ledgerline.functions.text import row_key
from ledgerline.operators.joins import flag_missing_refs
from ledgerline.operators.rules import VIOLATION_COLUMNS, failed_rules, key_of, row_violations, table_rules
from ledgerline.plans.common import load
from ledgerline.session import fresh_dir
from ledgerline.spec import PAYSLIP_LITERAL_KEY, TABLES

ALL_TABLES = list(TABLES)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_violations(t: dict[str, DataFrame], rules: set[str], tables: list[str] | None = None) -> DataFrame:
    """Distinct (table, rule, row_key, value) for the named rules or rule families."""
    frames = []
    for name in tables or ALL_TABLES:
        selected = table_rules(TABLES[name], rules)
        if selected:
            frames.append(row_violations(t[name], TABLES[name], selected))
    return _union(frames).distinct()


def _checker(rules: set[str], tables: list[str]):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return rule_violations(load(spark, root, *tables), rules, tables)

    return run


check_emails = _checker({"format:email"}, ["client", "employee"])
check_emails.__doc__ = "E-mail addresses of clients and employees that break the address pattern."
check_phones = _checker({"format:phone"}, ["client", "employee"])
check_phones.__doc__ = "Phone numbers of clients and employees without a recognisable nine-digit number."
check_postal_codes = _checker({"format:postal_code"}, ["client", "job_order", "staff"])
check_postal_codes.__doc__ = "Postal codes without five consecutive digits."
check_id_cards = _checker({"format:id_card"}, ["staff"])
check_id_cards.__doc__ = "Identity card numbers without two capitals followed by six digits."
check_health_cards = _checker({"format:health_card"}, ["staff"])
check_health_cards.__doc__ = "Health card numbers that are not digits only."
check_tax_ids = _checker({"format:tax_id"}, ["contractor"])
check_tax_ids.__doc__ = "Tax ids that are not 'CZ' followed by the company id."
check_ranges = _checker({"range"}, ["staff", "equipment", "material"])
check_ranges.__doc__ = "Rates, leave entitlements and prices outside their allowed range."
check_not_null = _checker({"not_null"}, ALL_TABLES)
check_not_null.__doc__ = "Missing values (null or empty text) in mandatory columns."
check_lengths = _checker({"width"}, ALL_TABLES)
check_lengths.__doc__ = "Text wider than its byte width and numbers with too many digits."


def _fmt_sql(table: str, rule: str, key: str, col: str, pattern: str) -> str:
    return (
        f"select distinct '{table}' as \"table\", '{rule}' as rule, cast({key} as varchar) as row_key, {col} as value "
        f"from {table} where {col} is not null and {col} <> '' and not regexp_matches({col}, '{pattern}')"
    )


CHECK_EMAILS_SQL = " union ".join(
    _fmt_sql(t, "format:email", k, "email", r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]+\z")
    for t, k in (("client", "client_id"), ("employee", "employee_id"))
)
CHECK_PHONES_SQL = " union ".join(
    _fmt_sql(t, "format:phone", k, "phone", r"(\+\d{3} ?)?(\d{3} ?){2}\d{3}")
    for t, k in (("client", "client_id"), ("employee", "employee_id"))
)
CHECK_POSTAL_CODES_SQL = " union ".join(
    _fmt_sql(t, "format:postal_code", k, "postal_code", r"\d{5}")
    for t, k in (("client", "client_id"), ("job_order", "order_id"), ("staff", "employee_id"))
)
CHECK_ID_CARDS_SQL = _fmt_sql("staff", "format:id_card", "employee_id", "id_card", r"[A-Z]{2}\d{6}")
CHECK_HEALTH_CARDS_SQL = _fmt_sql("staff", "format:health_card", "employee_id", "health_card", r"^\d+\z")
CHECK_TAX_IDS_SQL = """
select distinct 'contractor' as "table", 'format:tax_id' as rule, cast(employee_id as varchar) as row_key,
       tax_id as value
from contractor where tax_id is not null and tax_id <> '' and tax_id <> 'CZ' || coalesce(company_id, '')
"""
CHECK_RANGES_SQL = """
select distinct 'staff' as "table", 'range:hourly_rate' as rule, cast(employee_id as varchar) as row_key,
       cast(hourly_rate as varchar) as value from staff where hourly_rate <= 0
union select distinct 'staff', 'range:paid_leave_days', cast(employee_id as varchar),
       cast(paid_leave_days as varchar) from staff where paid_leave_days < 0
union select distinct 'staff', 'range:unpaid_leave_days', cast(employee_id as varchar),
       cast(unpaid_leave_days as varchar) from staff where unpaid_leave_days < 0
union select distinct 'equipment', 'range:price', cast(equipment_id as varchar), cast(price as varchar)
       from equipment where price < 0
union select distinct 'material', 'range:price', cast(material_id as varchar), cast(price as varchar)
       from material where price < 0
"""


# -- keys ----------------------------------------------------------------------------------

KEY_COLUMNS = ["table", "key_columns", "row_key", "rows"]


def key_violations(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    """Key values on two or more rows or with a null part, with their row count.

    ``groupBy`` aggregates partially on each executor first, so a key that
    repeats on a third of the rows costs one partial count per task.
    """
    cols = [F.col(k) for k in key]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in cols])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") >= 2) | any_null)
        .select(
            F.lit(table).alias("table"),
            F.lit(",".join(key)).alias("key_columns"),
            row_key(*cols).alias("row_key"),
            "rows",
        )
    )


def primary_key_violations(t: dict[str, DataFrame]) -> DataFrame:
    frames = [key_violations(t[n], n, TABLES[n].key) for n in ALL_TABLES]
    frames.append(key_violations(t["payslip"], "payslip", PAYSLIP_LITERAL_KEY))
    return _union(frames)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_violations(load(spark, root, *ALL_TABLES))


# -- references --------------------------------------------------------------------------


def reference_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Non-null references without a parent row; each table is read once for all references that it holds."""
    frames = []
    for name in ALL_TABLES:
        spec = TABLES[name]
        if not spec.foreign_keys:
            continue
        refs = {f"_ref{i}": fk for i, fk in enumerate(spec.foreign_keys)}
        rows = t[name].select(key_of(spec).alias("row_key"), *(F.col(fk.column).alias(ref) for ref, fk in refs.items()))
        for ref, fk in refs.items():
            rows = flag_missing_refs(rows, ref, t[fk.parent].select(fk.parent_column), f"{ref}_missing")
        found = [F.when(F.col(f"{ref}_missing"), F.struct(F.lit(f"ref:{fk.column}").alias("rule"), F.col(ref).cast("string").alias("value"))) for ref, fk in refs.items()]
        frames.append(rows.select("row_key", F.inline(F.array_compact(F.array(*found)))).select(F.lit(name).alias("table"), "rule", "row_key", "value"))
    return _union(frames).distinct()


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return reference_violations(load(spark, root, *ALL_TABLES))


CHECK_FOREIGN_KEYS_SQL = " union ".join(
    f"select distinct '{c}' as \"table\", 'ref:{col}' as rule, {key} as row_key, cast({col} as varchar) as value "
    f"from {c} x where {col} is not null and not exists (select 1 from {p} y where y.{pc} = x.{col})"
    for c, key, col, p, pc in (
        ("job_order", "cast(order_id as varchar)", "client_id", "client", "client_id"),
        ("contractor", "cast(employee_id as varchar)", "employee_id", "employee", "employee_id"),
        ("staff", "cast(employee_id as varchar)", "employee_id", "employee", "employee_id"),
        ("staff", "cast(employee_id as varchar)", "supervisor_id", "staff", "employee_id"),
        ("buyer", "cast(employee_id as varchar)", "employee_id", "staff", "employee_id"),
        ("work_assignment", "coalesce(cast(order_id as varchar), '') || '|' || coalesce(cast(employee_id as varchar), '')", "order_id", "job_order", "order_id"),
        ("work_assignment", "coalesce(cast(order_id as varchar), '') || '|' || coalesce(cast(employee_id as varchar), '')", "employee_id", "employee", "employee_id"),
        ("payslip", "coalesce(cast(employee_id as varchar), '') || '|' || coalesce(strftime(period, '%Y-%m-%d'), '')", "employee_id", "employee", "employee_id"),
        ("equipment", "cast(equipment_id as varchar)", "employee_id", "buyer", "employee_id"),
        ("material", "cast(material_id as varchar)", "order_id", "job_order", "order_id"),
        ("material", "cast(material_id as varchar)", "employee_id", "buyer", "employee_id"),
    )
)


# -- checksum flags -----------------------------------------------------------------------


def bank_account_flags(employee: DataFrame) -> DataFrame:
    return (
        employee.select("employee_id", "bank_account")
        .distinct()
        .withColumn("account_valid", bank_account_valid(F.col("bank_account")))
    )


def validate_bank_accounts(spark: SparkSession, root: str) -> DataFrame:
    return bank_account_flags(load(spark, root, "employee")["employee"])


def company_id_flags(contractor: DataFrame) -> DataFrame:
    return (
        contractor.select("employee_id", "company_id")
        .distinct()
        .withColumn("company_id_valid", company_id_valid(F.col("company_id")))
    )


def validate_company_ids(spark: SparkSession, root: str) -> DataFrame:
    return company_id_flags(load(spark, root, "contractor")["contractor"])


def _duck_weighted(col: str, weights) -> str:
    return " + ".join(f"cast(substr({col}, {i}, 1) as integer) * {w}" for i, w in enumerate(weights, 1))


_BANK_W = (6, 3, 7, 9, 10, 5, 8, 4, 2, 1)
_PFX = "lpad(coalesce(regexp_extract(bank_account, '^(\\d{2,6})-', 1), ''), 10, '0')"
_NUM = "lpad(regexp_extract(bank_account, '^(?:\\d{2,6}-)?(\\d{1,10})/', 1), 10, '0')"

VALIDATE_BANK_ACCOUNTS_SQL = f"""
select employee_id, bank_account,
  case when bank_account is not null and regexp_matches(bank_account, '^(\\d{{2,6}}-)?\\d{{1,10}}/\\d{{4}}\\z')
        and ({_duck_weighted(_PFX, _BANK_W)}) % 11 = 0
        and ({_duck_weighted(_NUM, _BANK_W)}) % 11 = 0
       then 1 else 0 end as account_valid
from (select distinct employee_id, bank_account from employee)
"""

VALIDATE_COMPANY_IDS_SQL = f"""
select employee_id, company_id,
  case when company_id is not null and regexp_matches(company_id, '^\\d{{8}}')
        and (11 - ({_duck_weighted('company_id', (8, 7, 6, 5, 4, 3, 2))}) % 11) % 10
            = cast(substr(company_id, 8, 1) as integer)
       then 1 else 0 end as company_id_valid
from (select distinct employee_id, company_id from contractor)
"""


# -- the whole audit ----------------------------------------------------------------------


def counted_findings(t: dict[str, DataFrame]) -> DataFrame:
    """Findings of the row rules and the number of rows of every key value, from one pass over each table.

    One row per (table, rule, row_key, value) with ``rows``, and ``broken``, whether a rule is broken there. Every row
    of a table counts under the rule 'key', so those counts also add up to the size of the table.
    """
    frames = []
    for name, spec in TABLES.items():
        keys = {"key": spec.key} | ({"key:period": PAYSLIP_LITERAL_KEY} if name == "payslip" else {})
        record = lambda rule, row_key, value, broken: F.struct(rule.alias("rule"), row_key.alias("row_key"), value.alias("value"), broken.alias("broken"))
        counted = [
            record(F.lit(rule), row_key(*map(F.col, key)), F.lit(None).cast("string"), reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key]))
            for rule, key in keys.items()
        ]
        found = F.transform(failed_rules(t[name], table_rules(spec)), lambda v: record(v.rule, F.col("_key"), v.value, F.lit(True)))
        records = t[name].withColumn("_key", key_of(spec)).select(F.inline(F.concat(F.array(*counted), found)))
        frames.append(records.withColumn("table", F.lit(name)))
    grouped = _union(frames).groupBy("table", "rule", "row_key", "value").agg(F.count(F.lit(1)).alias("rows"), F.max("broken").alias("broken"))
    return grouped.withColumn("broken", F.col("broken") | (F.col("rule").startswith("key") & (F.col("rows") > 1)))


def all_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Every broken rule of the ten tables: one row per (table, rule, row_key, value)."""
    return counted_findings(t).filter("broken").select(*VIOLATION_COLUMNS).unionByName(reference_violations(t))


def audit_all_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit every table and write the violations as one Parquet table."""
    out = out or fresh_dir(spark, "audit")
    all_violations(load(spark, root, *ALL_TABLES)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def violation_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Violations per table and rule, next to each table's number of rows."""
    found = counted_findings(t).groupBy("table", "rule").agg(F.count_if("broken").alias("violations"), F.sum("rows").alias("rows"))
    refs = reference_violations(t).groupBy("table", "rule").agg(F.count(F.lit(1)).alias("violations"))
    counts = found.unionByName(refs, allowMissingColumns=True)
    size = F.max(F.when(F.col("rule") == "key", F.col("rows"))).over(Window.partitionBy("table"))  # a row per rule
    return counts.withColumn("rows_checked", size).filter("violations > 0").select("table", "rule", "violations", "rows_checked")


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return violation_summary(load(spark, root, *ALL_TABLES))
