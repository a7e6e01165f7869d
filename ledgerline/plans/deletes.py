"""Deletes that follow the declared foreign keys: cascade, clear or refuse.

The actions are those of the table specs.  Doomed keys stay in DataFrames (the
id set to delete may itself be large), and each table is joined once with the
removed keys of every table it refers to.  The blocking check runs first, and
nothing is written when it finds a row.  Changed tables are written whole to a
fresh folder; the input tables are never overwritten, so a failed run leaves
them as they were.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import row_key
from ledgerline.plans.common import load
from ledgerline.session import fresh_dir
from ledgerline.spec import TABLES


def _ids(values, column: str, spark: SparkSession) -> DataFrame:
    if isinstance(values, DataFrame):
        return values.select(F.col(values.columns[0]).cast("long").alias(column)).dropna().distinct()
    return spark.createDataFrame([(int(v),) for v in values], f"{column} long").distinct()


def touched_tables(*tables: str) -> list[str]:
    """``tables`` and all others that a delete from them may change or that may block it, parents first."""
    losing, touched = set(tables), set(tables)
    for name, spec in TABLES.items():
        for fk in spec.foreign_keys:
            if fk.parent in losing:
                touched.add(name)
                if fk.on_delete == "cascade":
                    losing.add(name)
    return [n for n in TABLES if n in touched]


def _flagged(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    return rows.join(keys.distinct().withColumn(flag, F.lit(True)), keys.columns, "left").fillna(False, [flag])


def _any(flags: list[str]) -> Column:
    return reduce(lambda a, b: a | b, map(F.col, flags), F.lit(False))


def delete_rows(spark: SparkSession, t: dict[str, DataFrame], table: str, ids: DataFrame, out: str) -> DataFrame:
    """Delete the rows of one table named by ``ids``, which holds one or more of its columns (see ``delete_keys``)."""
    return delete_keys(spark, t, {table: ids}, out)


def delete_keys(spark: SparkSession, t: dict[str, DataFrame], named: dict[str, DataFrame], out: str) -> DataFrame:
    """Delete the named rows of any tables together and follow the declared action of every reference to them.

    ``named`` has for each table one or more of its columns, or ``row_key``, its key as text; a row named there goes even
    if its reference would forbid the delete of another. ``t`` holds at least the ``touched_tables``. Returns one row per
    (table, row_key, outcome): 'deleted', or for a cleared reference for instance 'supervisor_cleared'.  If a
    row that would stay forbids the delete, only the 'blocking' rows come out and nothing is written.
    """
    gone: dict[str, DataFrame] = {}
    judged: dict[str, DataFrame] = {}
    losing = []
    parents = {fk.parent for spec in TABLES.values() for fk in spec.foreign_keys}
    for name in touched_tables(*named):
        spec = TABLES[name]
        rows = t[name].withColumn("row_key", row_key(*map(F.col, spec.key)))
        flags: dict[str, list[str]] = {"cascade": [], "set_null": [], "restrict": []}
        if name in named:
            rows = _flagged(rows, named[name], "_named")
            flags["cascade"].append("_named")
        # A reference to the same table comes last: it needs the rows that the others remove.
        for fk in sorted(spec.foreign_keys, key=lambda fk: fk.parent == name):
            if fk.parent == name:
                gone[name] = rows.filter(_any(flags["cascade"])).select(*spec.key).checkpoint()
            if fk.parent in gone:
                rows = _flagged(rows, gone[fk.parent].select(F.col(fk.parent_column).alias(fk.column)), f"_{fk.column}")
                flags[fk.on_delete].append(f"_{fk.column}")
        outcome = F.when(_any(flags["cascade"]), "deleted").when(_any(flags["restrict"]), "blocking")
        for flag in flags["set_null"]:
            outcome = outcome.when(F.col(flag), f"{flag[1:].removesuffix('_id')}_cleared")
        kept = [F.when(~F.col(f"_{c}"), F.col(c)).alias(c) if f"_{c}" in flags["set_null"] else F.col(c) for c in spec.column_names]
        judged[name] = rows.select(*kept, "row_key", outcome.alias("outcome"))
        if flags["cascade"]:
            losing.append(name)
        if flags["cascade"] and name in parents - set(gone):
            gone[name] = judged[name].filter("outcome = 'deleted'").select(*spec.key).checkpoint()
    outcomes = reduce(DataFrame.union, [df.select(F.lit(n).alias("table"), "row_key", "outcome") for n, df in judged.items()])
    outcomes = outcomes.filter(F.col("outcome").isNotNull()).distinct().checkpoint()
    blocking = outcomes.filter("outcome = 'blocking'")
    if not blocking.isEmpty():
        return blocking
    for name in losing:
        staying = judged[name].filter("outcome IS NULL OR outcome != 'deleted'").select(*TABLES[name].column_names)
        staying.write.mode("errorifexists").parquet(f"{out}/{name}")
    return outcomes


# -- the three clean-up jobs -----------------------------------------------------------------


def retired_staff(t: dict[str, DataFrame], before: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Staff who left before ``before`` and answer for no equipment: the default purge set."""
    left = t["staff"].filter(F.col("termination_date") < F.lit(before)).select("employee_id")
    return left.join(t["equipment"], "employee_id", "left_anti")


def delete_employees(spark: SparkSession, root: str, employee_ids=None, out: str | None = None) -> DataFrame:
    """Delete the given employees (default: staff who left before 2010 and hold no equipment) and their dependants."""
    t = load(spark, root, *touched_tables("employee"))
    ids = retired_staff(t) if employee_ids is None else _ids(employee_ids, "employee_id", spark)
    return delete_rows(spark, t, "employee", ids, out or fresh_dir(spark, "delete-employees"))


def finished_before(t: dict[str, DataFrame], before: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Orders whose construction ended before ``before``: the default archive set."""
    return t["job_order"].filter(F.col("end_date") < F.lit(before)).select("order_id")


def delete_orders(spark: SparkSession, root: str, order_ids=None, out: str | None = None) -> DataFrame:
    """Delete the given orders (default: finished before 2010) with assignments and material."""
    t = load(spark, root, *touched_tables("job_order"))
    ids = finished_before(t) if order_ids is None else _ids(order_ids, "order_id", spark)
    return delete_rows(spark, t, "job_order", ids, out or fresh_dir(spark, "delete-orders"))


def dormant_clients(t: dict[str, DataFrame]) -> DataFrame:
    """Clients that no order refers to: the default clean-up set."""
    return t["client"].select("client_id").join(t["job_order"].select("client_id"), "client_id", "left_anti")


def delete_clients(spark: SparkSession, root: str, client_ids=None, out: str | None = None) -> DataFrame:
    """Delete the given clients (default: those without orders) unless an order refers to them."""
    t = load(spark, root, *touched_tables("client"))
    ids = dormant_clients(t) if client_ids is None else _ids(client_ids, "client_id", spark)
    return delete_rows(spark, t, "client", ids, out or fresh_dir(spark, "delete-clients"))


def retired_with_equipment(t: dict[str, DataFrame], before: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Keys of the staff who left before ``before`` and of all equipment that they answer for."""
    left = t["staff"].filter(F.col("termination_date") < F.lit(before)).select("employee_id")
    held = t["equipment"].join(left, "employee_id", "left_semi")
    keys = {"staff": left, "equipment": held}
    return reduce(DataFrame.union, [rows.select(F.lit(n).alias("table"), row_key(*map(F.col, TABLES[n].key)).alias("row_key")) for n, rows in keys.items()])


def delete_table_rows(spark: SparkSession, root: str, keys: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Delete given rows of any of the ten tables together.

    ``keys`` has ``table`` and ``row_key`` (key values as text, joined by '|'); by default it holds the staff who left
    before 2015 and their equipment.  A key without a row deletes nothing.
    """
    keys = retired_with_equipment(load(spark, root, "staff", "equipment")) if keys is None else keys
    keys = keys.select("table", "row_key").distinct().checkpoint()
    names = [r[0] for r in keys.select("table").distinct().collect()]
    if unknown := sorted(set(names) - set(TABLES)):
        raise ValueError(f"no such table: {', '.join(unknown)}")
    named = {n: keys.filter(F.col("table") == n).select("row_key") for n in names or ["employee"]}
    return delete_keys(spark, load(spark, root, *touched_tables(*named)), named, out or fresh_dir(spark, "delete-rows"))


# -- what deleting one employee would do ----------------------------------------------------


def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("employee_id")).agg(F.count(F.lit(1)).alias(name))


def single_delete_impact(t: dict[str, DataFrame]) -> DataFrame:
    """Per employee id, the effect of deleting that id alone, from per-id counts.

    Every table is reduced to one count per id before the joins, so the
    result costs a handful of aggregates whatever the number of employees.
    """
    reports = _count_by(
        t["staff"].filter(F.col("supervisor_id") != F.col("employee_id")), "supervisor_id", "n_reports"
    )
    counts = [
        _count_by(t["employee"], "employee_id", "n_employee"),
        _count_by(t["contractor"], "employee_id", "n_contractor"),
        _count_by(t["staff"], "employee_id", "n_staff"),
        _count_by(t["buyer"], "employee_id", "n_buyer"),
        _count_by(t["work_assignment"], "employee_id", "n_work"),
        _count_by(t["payslip"], "employee_id", "n_payslip"),
        _count_by(t["material"], "employee_id", "n_material"),
        _count_by(t["equipment"], "employee_id", "n_equipment"),
        reports,
    ]
    ids = t["employee"].select("employee_id").dropna().distinct()
    joined = reduce(lambda a, c: a.join(c, "employee_id", "left"), counts, ids).fillna(0)
    has_staff = F.col("n_staff") > 0
    has_buyer = has_staff & (F.col("n_buyer") > 0)
    removed = (
        F.col("n_employee") + F.col("n_contractor") + F.col("n_staff") + F.col("n_work") + F.col("n_payslip")
        + F.when(has_staff, F.col("n_buyer")).otherwise(0)
        + F.when(has_buyer, F.col("n_material")).otherwise(0)
    )
    blocking = F.when(has_buyer, F.col("n_equipment")).otherwise(0)
    return joined.select(
        "employee_id",
        (blocking > 0).alias("blocked"),
        removed.cast("bigint").alias("removed_rows"),
        F.when(has_staff, F.col("n_reports")).otherwise(0).cast("bigint").alias("cleared_supervisors"),
        blocking.cast("bigint").alias("blocking_equipment"),
    )


def delete_impact(spark: SparkSession, root: str) -> DataFrame:
    return single_delete_impact(load(spark, root, *touched_tables("employee")))


DELETE_IMPACT_SQL = """
with ids as (select distinct employee_id from employee where employee_id is not null),
c as (
  select i.employee_id,
    (select count(*) from employee x where x.employee_id = i.employee_id) as n_employee,
    (select count(*) from contractor x where x.employee_id = i.employee_id) as n_contractor,
    (select count(*) from staff x where x.employee_id = i.employee_id) as n_staff,
    (select count(*) from buyer x where x.employee_id = i.employee_id) as n_buyer,
    (select count(*) from work_assignment x where x.employee_id = i.employee_id) as n_work,
    (select count(*) from payslip x where x.employee_id = i.employee_id) as n_payslip,
    (select count(*) from material x where x.employee_id = i.employee_id) as n_material,
    (select count(*) from equipment x where x.employee_id = i.employee_id) as n_equipment,
    (select count(*) from staff x where x.supervisor_id = i.employee_id and x.employee_id <> i.employee_id) as n_reports
  from ids i
)
select employee_id,
  (n_staff > 0 and n_buyer > 0 and n_equipment > 0) as blocked,
  n_employee + n_contractor + n_staff + n_work + n_payslip
    + case when n_staff > 0 then n_buyer else 0 end
    + case when n_staff > 0 and n_buyer > 0 then n_material else 0 end as removed_rows,
  case when n_staff > 0 then n_reports else 0 end as cleared_supervisors,
  case when n_staff > 0 and n_buyer > 0 then n_equipment else 0 end as blocking_equipment
from c
"""
