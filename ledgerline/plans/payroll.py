"""Payroll reports over payslips and staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.common import load, month_start
from ledgerline.session import fresh_dir


def payroll_by_period(payslip: DataFrame) -> DataFrame:
    return payslip.groupBy("period").agg(
        F.count(F.lit(1)).alias("payslip_rows"),
        F.countDistinct("employee_id").alias("employees"),
        F.sum("hours_worked").cast("bigint").alias("hours_worked"),
        F.sum("wage").cast("decimal(28,2)").alias("wage"),
        F.sum("bonus").cast("bigint").alias("bonus"),
        F.count(F.when(F.col("wage").isNull(), 1)).alias("open_payslips"),
    )


def monthly_payroll(spark: SparkSession, root: str) -> DataFrame:
    return payroll_by_period(load(spark, root, "payslip")["payslip"])


MONTHLY_PAYROLL_SQL = """
select period, count(*) as payslip_rows, count(distinct employee_id) as employees,
       sum(hours_worked) as hours_worked, cast(sum(wage) as decimal(28,2)) as wage,
       sum(bonus) as bonus, count(*) - count(wage) as open_payslips
from payslip group by period
"""


def implied_rates(t: dict[str, DataFrame]) -> DataFrame:
    staff = t["staff"].select("employee_id", "hourly_rate")
    slips = (
        t["payslip"]
        .filter((F.col("hours_worked") > 0) & F.col("wage").isNotNull())
        .select("employee_id", "period", "hours_worked", "wage")
        .distinct()
    )
    implied = F.col("wage").cast("double") / F.col("hours_worked").cast("double")
    return slips.join(staff, "employee_id").select(
        "employee_id",
        "period",
        "hours_worked",
        "wage",
        "hourly_rate",
        implied.alias("implied_rate"),
        F.when(F.col("hourly_rate") > 0, implied / F.col("hourly_rate").cast("double") - 1).alias("deviation"),
    )


def implied_hourly_rate(spark: SparkSession, root: str) -> DataFrame:
    return implied_rates(load(spark, root, "payslip", "staff"))


IMPLIED_HOURLY_RATE_SQL = """
select p.employee_id, p.period, p.hours_worked, p.wage, s.hourly_rate,
       cast(p.wage as double) / p.hours_worked as implied_rate,
       case when s.hourly_rate > 0 then cast(p.wage as double) / p.hours_worked / s.hourly_rate - 1 end as deviation
from (select distinct employee_id, period, hours_worked, wage from payslip
      where hours_worked > 0 and wage is not null) p
join staff s on s.employee_id = p.employee_id
"""


def leave_usage(t: dict[str, DataFrame]) -> DataFrame:
    staff = t["staff"].select("employee_id", "paid_leave_days", "unpaid_leave_days")
    taken = (
        t["payslip"]
        .distinct()
        .join(staff.select("employee_id").distinct(), "employee_id", "left_semi")
        .groupBy("employee_id", F.year("period").alias("year"))
        .agg(
            F.coalesce(F.sum("paid_leave"), F.lit(0)).cast("bigint").alias("paid_taken"),
            F.coalesce(F.sum("unpaid_leave"), F.lit(0)).cast("bigint").alias("unpaid_taken"),
        )
    )
    return taken.join(staff, "employee_id").select(
        "employee_id",
        F.col("year").cast("int"),
        "paid_taken",
        F.col("paid_leave_days").alias("paid_entitled"),
        (F.col("paid_taken") > F.col("paid_leave_days")).alias("over_paid"),
        "unpaid_taken",
        F.col("unpaid_leave_days").alias("unpaid_entitled"),
        (F.col("unpaid_taken") > F.col("unpaid_leave_days")).alias("over_unpaid"),
    )


def leave_usage_vs_entitlement(spark: SparkSession, root: str) -> DataFrame:
    return leave_usage(load(spark, root, "payslip", "staff"))


LEAVE_USAGE_VS_ENTITLEMENT_SQL = """
with t as (
  select employee_id, cast(year(period) as integer) as year,
         coalesce(sum(paid_leave), 0) as paid_taken, coalesce(sum(unpaid_leave), 0) as unpaid_taken
  from (select distinct * from payslip) p
  where exists (select 1 from staff s where s.employee_id = p.employee_id)
  group by 1, 2
)
select t.employee_id, t.year, t.paid_taken, s.paid_leave_days as paid_entitled,
       t.paid_taken > s.paid_leave_days as over_paid, t.unpaid_taken,
       s.unpaid_leave_days as unpaid_entitled, t.unpaid_taken > s.unpaid_leave_days as over_unpaid
from t join staff s on s.employee_id = t.employee_id
"""


def missing_months(payslip: DataFrame) -> DataFrame:
    """Months between a worker's first and last payslip that hold none.

    Each worker's calendar is bounded by the span of payslip dates, so the
    exploded months grow with workers, not with payslip rows.
    """
    months = payslip.select("employee_id", month_start(F.col("period")).alias("month")).distinct()
    span = months.groupBy("employee_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(
        "employee_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    return calendar.join(months, ["employee_id", "month"], "left_anti")


def payslip_gaps(spark: SparkSession, root: str) -> DataFrame:
    return missing_months(load(spark, root, "payslip")["payslip"])


PAYSLIP_GAPS_SQL = """
with m as (select distinct employee_id, cast(date_trunc('month', period) as date) as month from payslip),
s as (select employee_id, min(month) as lo, max(month) as hi from m group by 1),
c as (select employee_id, cast(unnest(generate_series(lo, hi, interval 1 month)) as date) as month from s)
select c.employee_id, c.month from c
where not exists (select 1 from m where m.employee_id = c.employee_id and m.month = c.month)
"""


def staff_without_payslip(t: dict[str, DataFrame], month: dt.date | None = None) -> DataFrame:
    payslip = t["payslip"]
    if month is None:
        latest = payslip.agg(F.max("period").alias("p")).first()["p"]
        if latest is None:
            return t["staff"].select("employee_id", "hire_date", "termination_date").limit(0)
        month = latest.replace(day=1)
    first = month.replace(day=1)
    last = (first + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    paid = payslip.filter(F.col("period").between(F.lit(first), F.lit(last))).select("employee_id").distinct()
    employed = t["staff"].filter(
        (F.col("hire_date") <= F.lit(last))
        & (F.col("termination_date").isNull() | (F.col("termination_date") >= F.lit(first)))
    )
    return employed.join(paid, "employee_id", "left_anti").select("employee_id", "hire_date", "termination_date")


def missing_current_payslips(spark: SparkSession, root: str, month: dt.date | None = None) -> DataFrame:
    return staff_without_payslip(load(spark, root, "staff", "payslip"), month)


MISSING_CURRENT_PAYSLIPS_SQL = """
with m as (select cast(date_trunc('month', max(period)) as date) as lo from payslip),
b as (select lo, cast(lo + interval 1 month - interval 1 day as date) as hi from m)
select s.employee_id, s.hire_date, s.termination_date from staff s, b
where s.hire_date <= b.hi and (s.termination_date is null or s.termination_date >= b.lo)
  and not exists (select 1 from payslip p where p.employee_id = s.employee_id
                  and p.period between b.lo and b.hi)
"""


# -- upsert of the payslip entry feed ------------------------------------------------------

MEASURES = ["hours_worked", "wage", "paid_leave", "unpaid_leave", "bonus"]
PAYSLIP_COLUMNS = ["period", "hours_worked", "wage", "paid_leave", "unpaid_leave", "bonus", "employee_id"]


def latest_entries(entries: DataFrame) -> DataFrame:
    """The winning entry per (employee_id, period): greatest entered_at, then entry_id.

    ``max_by`` is a partial aggregate, so a worker-month with many entries is
    reduced on each executor before the shuffle.
    """
    win = F.max_by(F.struct(*MEASURES, "entry_id", "entered_at"), F.struct("entered_at", "entry_id"))
    return (
        entries.groupBy("employee_id", "period")
        .agg(win.alias("w"), F.count(F.lit(1)).alias("entries"))
        .select("employee_id", "period", *[F.col(f"w.{m}").alias(m) for m in MEASURES],
                F.col("w.entry_id").alias("entry_id"), F.col("w.entered_at").alias("entered_at"), "entries")
    )


def merged_payslips(t: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(new payslip table, quarantined entries of unknown workers)."""
    known = t["employee"].select("employee_id").distinct()
    entries = t["payslip_entry"]
    usable = entries.join(known, "employee_id", "left_semi")
    unknown = entries.join(known, "employee_id", "left_anti")
    winners = latest_entries(usable).select(*PAYSLIP_COLUMNS)
    kept = t["payslip"].join(winners.select("employee_id", "period"), ["employee_id", "period"], "left_anti")
    return kept.select(*PAYSLIP_COLUMNS).unionByName(winners), unknown


def merge_payslip_entries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the merged payslip table and the quarantine to a new folder; return the table."""
    out = out or fresh_dir(spark, "payslip-merge")
    merged, unknown = merged_payslips(load(spark, root, "payslip", "payslip_entry", "employee"))
    merged.write.mode("errorifexists").parquet(f"{out}/payslip")
    unknown.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/payslip")


MERGE_PAYSLIP_ENTRIES_SQL = """
with e as (
  select * from payslip_entry x where exists (select 1 from employee y where y.employee_id = x.employee_id)
), w as (
  select * from (
    select *, row_number() over (partition by employee_id, period order by entered_at desc, entry_id desc) as rn
    from e) where rn = 1
)
select period, hours_worked, wage, paid_leave, unpaid_leave, bonus, employee_id from payslip p
where not exists (select 1 from w where w.employee_id = p.employee_id and w.period = p.period)
union all
select period, hours_worked, wage, paid_leave, unpaid_leave, bonus, employee_id from w
"""


# -- every version of a payslip -----------------------------------------------------------------

MEASURES = ["hours_worked", "wage", "paid_leave", "unpaid_leave", "bonus"]


def payslip_versions(entries: DataFrame) -> DataFrame:
    """Each state that a payslip has had, with the time from and to which it was valid."""
    state = F.struct("entry_id", *MEASURES)
    latest = entries.groupBy("employee_id", "period", "entered_at").agg(F.max_by(state, "entry_id").alias("s")).select("employee_id", "period", "entered_at", "s.*")
    own = Window.partitionBy("employee_id", "period").orderBy("entered_at")
    measures = F.struct(*MEASURES)
    # A lag is null only before the first entry, as a struct of nulls is not null itself.
    before = latest.withColumn("_before", F.lag(measures).over(own))
    starts = before.filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(measures)).drop("_before")
    return starts.select(
        "employee_id", "period", F.row_number().over(own).alias("version"), *MEASURES, "entry_id",
        F.col("entered_at").alias("valid_from"), F.lead("entered_at").over(own).alias("valid_to"),
    )


def payslip_history(spark: SparkSession, root: str) -> DataFrame:
    return payslip_versions(load(spark, root, "payslip_entry")["payslip_entry"])
