"""Workforce reports: headcount, tenure, assignments, subtypes and shared identifiers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.checksums import company_id_valid
from ledgerline.functions.text import name_key
from ledgerline.plans.common import load, month_start

# -- headcount per month ---------------------------------------------------------------


def monthly_headcount(staff: DataFrame) -> DataFrame:
    """Headcount on each month's first day, from +1/-1 events and a running sum.

    A staff row counts from the first month start on or after hiring through
    the month start on or before leaving; the running sum runs over the
    calendar of months, whose length is bounded by the span of dates.
    """
    hire, term = F.col("hire_date"), F.col("termination_date")
    first_counted = F.when(F.dayofmonth(hire) == 1, hire).otherwise(F.add_months(month_start(hire), 1))
    stop = F.add_months(month_start(term), 1)
    counted = term.isNull() | (stop > first_counted)
    events = staff.select(
        F.explode(
            F.when(
                counted,
                F.array(
                    F.struct(first_counted.alias("month"), F.lit(1).alias("delta")),
                    F.struct(stop.alias("month"), F.lit(-1).alias("delta")),
                ),
            ).otherwise(F.array())
        ).alias("e")
    ).select("e.month", "e.delta").filter(F.col("month").isNotNull())
    deltas = events.groupBy("month").agg(F.sum("delta").alias("delta"))
    hires = staff.groupBy(month_start(hire).alias("month")).agg(F.count(F.lit(1)).alias("hires"))
    leavers = (
        staff.filter(term.isNotNull())
        .groupBy(month_start(term).alias("month"))
        .agg(F.count(F.lit(1)).alias("leavers"))
    )
    span = staff.agg(
        month_start(F.min(hire)).alias("lo"),
        month_start(F.greatest(F.max(hire), F.coalesce(F.max(term), F.max(hire)))).alias("hi"),
    )
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # All deltas before the first calendar month are zero: nobody is counted
    # before the earliest hire.
    return (
        months.join(deltas, "month", "left")
        .join(hires, "month", "left")
        .join(leavers, "month", "left")
        .select(
            "month",
            F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("headcount"),
            F.coalesce("hires", F.lit(0)).cast("bigint").alias("hires"),
            F.coalesce("leavers", F.lit(0)).cast("bigint").alias("leavers"),
        )
    )


def headcount_by_month(spark: SparkSession, root: str) -> DataFrame:
    return monthly_headcount(load(spark, root, "staff")["staff"])


HEADCOUNT_BY_MONTH_SQL = """
with span as (
  select date_trunc('month', min(hire_date)) as lo,
         date_trunc('month', greatest(max(hire_date), coalesce(max(termination_date), max(hire_date)))) as hi
  from staff
), months as (
  select cast(unnest(generate_series(lo, hi, interval 1 month)) as date) as month from span
)
select m.month,
  (select count(*) from staff s where s.hire_date <= m.month
     and (s.termination_date is null or s.termination_date >= m.month)) as headcount,
  (select count(*) from staff s where date_trunc('month', s.hire_date) = m.month) as hires,
  (select count(*) from staff s where date_trunc('month', s.termination_date) = m.month) as leavers
from months m
"""


# -- tenure on a day -------------------------------------------------------------------


def tenure_on(staff: DataFrame, as_of: dt.date) -> DataFrame:
    day = F.lit(as_of)
    term = F.col("termination_date")
    end = F.when(term.isNotNull() & (term < day), term).otherwise(day)
    return staff.select(
        "employee_id",
        "hire_date",
        F.greatest(F.datediff(end, F.col("hire_date")), F.lit(0)).cast("int").alias("tenure_days"),
        ((F.col("hire_date") <= day) & (term.isNull() | (term > day))).alias("active"),
    )


def staff_tenure(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    return tenure_on(load(spark, root, "staff")["staff"], as_of)


STAFF_TENURE_SQL = """
select employee_id, hire_date,
  cast(greatest(least(coalesce(termination_date, date '2026-12-31'), date '2026-12-31') - hire_date, 0) as integer)
    as tenure_days,
  hire_date <= date '2026-12-31' and (termination_date is null or termination_date > date '2026-12-31') as active
from staff
"""


# -- span of control ----------------------------------------------------------------


def span_of_control(staff: DataFrame) -> DataFrame:
    reports = (
        staff.filter(F.col("supervisor_id").isNotNull())
        .groupBy("supervisor_id")
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    known = staff.select(F.col("employee_id").alias("supervisor_id")).distinct().withColumn(
        "_known", F.lit(True)
    )
    return reports.join(known, "supervisor_id", "left").select(
        "supervisor_id", "direct_reports", F.coalesce("_known", F.lit(False)).alias("supervisor_in_staff")
    )


def direct_reports(spark: SparkSession, root: str) -> DataFrame:
    return span_of_control(load(spark, root, "staff")["staff"])


DIRECT_REPORTS_SQL = """
select supervisor_id, count(*) as direct_reports,
       exists (select 1 from staff t where t.employee_id = s.supervisor_id) as supervisor_in_staff
from staff s where supervisor_id is not null group by supervisor_id
"""


# -- peak number of parallel orders per worker ---------------------------------------


def peak_parallel_orders(assignment: DataFrame) -> DataFrame:
    """Largest number of distinct orders covering one day, per worker.

    Coverage is swept with +1/-1 events.  Events are first summed per
    (worker, order, day), and then per (worker, day), so every window runs over
    at most one row per calendar day, never over a worker's raw rows.
    """
    a = assignment.filter(
        F.col("date_from").isNotNull()
        & (F.col("date_to").isNull() | (F.col("date_to") >= F.col("date_from")))
    )
    ev = a.select(
        "employee_id",
        "order_id",
        F.explode(
            F.array(
                F.struct(F.col("date_from").alias("day"), F.lit(1).alias("d")),
                F.struct(F.date_add("date_to", 1).alias("day"), F.lit(-1).alias("d")),
            )
        ).alias("e"),
    ).select("employee_id", "order_id", "e.day", "e.d").filter(F.col("day").isNotNull())
    per_order = ev.groupBy("employee_id", "order_id", "day").agg(F.sum("d").alias("d"))
    w_order = Window.partitionBy("employee_id", "order_id").orderBy("day")
    cover = per_order.withColumn("c", F.sum("d").over(w_order.rowsBetween(Window.unboundedPreceding, 0)))
    # The order starts or stops covering the worker's day when its count crosses zero.
    flips = cover.withColumn(
        "on", (F.col("c") > 0).cast("int") - F.coalesce(F.lag((F.col("c") > 0).cast("int")).over(w_order), F.lit(0))
    ).filter(F.col("on") != 0)
    per_day = flips.groupBy("employee_id", "day").agg(F.sum("on").alias("on"))
    w_day = Window.partitionBy("employee_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    level = per_day.withColumn("orders", F.sum("on").over(w_day))
    return level.groupBy("employee_id").agg(
        F.max("orders").cast("int").alias("peak_orders"),
        F.min_by("day", F.struct(-F.col("orders"), F.col("day"))).alias("first_peak_date"),
    )


def peak_concurrent_assignments(spark: SparkSession, root: str) -> DataFrame:
    return peak_parallel_orders(load(spark, root, "work_assignment")["work_assignment"])


PEAK_CONCURRENT_ASSIGNMENTS_SQL = """
with a as (
  select employee_id, order_id, date_from, date_to from work_assignment
  where date_from is not null and (date_to is null or date_to >= date_from)
), days as (
  select distinct employee_id, date_from as day from a
), cov as (
  select d.employee_id, d.day, count(distinct a.order_id) as n
  from days d join a on a.employee_id = d.employee_id
   and a.date_from <= d.day and (a.date_to is null or a.date_to >= d.day)
  group by 1, 2
)
select c.employee_id, cast(p.peak as integer) as peak_orders, min(c.day) as first_peak_date
from cov c join (select employee_id, max(n) as peak from cov group by 1) p
  on p.employee_id = c.employee_id and p.peak = c.n
group by 1, 2
"""


# -- staffing mix per order -----------------------------------------------------------


def staffing_mix(t: dict[str, DataFrame]) -> DataFrame:
    pairs = t["work_assignment"].select("order_id", "employee_id").distinct()
    is_staff = t["staff"].select("employee_id").distinct().withColumn("_s", F.lit(1))
    is_contractor = t["contractor"].select("employee_id").distinct().withColumn("_c", F.lit(1))
    kinds = (
        pairs.join(is_staff, "employee_id", "left")
        .join(is_contractor, "employee_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("_s").alias("staff_workers"),
            F.count("_c").alias("contractor_workers"),
            F.count(F.when(F.col("_s").isNull() & F.col("_c").isNull(), 1)).alias("other_workers"),
        )
    )
    return t["job_order"].select("order_id").join(kinds, "order_id", "left").select(
        "order_id",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("staff_workers", "contractor_workers", "other_workers")
        ],
    )


def order_staffing_mix(spark: SparkSession, root: str) -> DataFrame:
    return staffing_mix(load(spark, root, "job_order", "work_assignment", "staff", "contractor"))


ORDER_STAFFING_MIX_SQL = """
with p as (select distinct order_id, employee_id from work_assignment),
k as (
  select p.order_id,
    exists (select 1 from staff s where s.employee_id = p.employee_id) as st,
    exists (select 1 from contractor c where c.employee_id = p.employee_id) as co
  from p
)
select o.order_id,
  count(case when k.st then 1 end) as staff_workers,
  count(case when k.co then 1 end) as contractor_workers,
  count(case when k.order_id is not null and not k.st and not k.co then 1 end) as other_workers
from job_order o left join k on k.order_id = o.order_id group by o.order_id
"""


# -- contractor firms ----------------------------------------------------------------


def firms(t: dict[str, DataFrame]) -> DataFrame:
    c = t["contractor"].filter(F.col("company_id").isNotNull())
    per_firm = c.groupBy("company_id").agg(
        F.countDistinct("employee_id").alias("workers"),
        F.countDistinct("company_name").alias("names"),
    )
    per_worker = t["work_assignment"].groupBy("employee_id").agg(F.count(F.lit(1)).alias("_n"))
    work = (
        c.select("company_id", "employee_id")
        .distinct()
        .join(per_worker, "employee_id")
        .groupBy("company_id")
        .agg(F.sum("_n").alias("assignments"))
    )
    return per_firm.join(work, "company_id", "left").select(
        "company_id",
        "workers",
        "names",
        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"),
        company_id_valid(F.col("company_id")).alias("company_id_valid"),
    )


def contractor_firms(spark: SparkSession, root: str) -> DataFrame:
    return firms(load(spark, root, "contractor", "work_assignment"))


# -- assignment lengths per kind of work -------------------------------------------


def assignment_lengths(assignment: DataFrame) -> DataFrame:
    days = F.datediff("date_to", "date_from") + 1
    return (
        assignment.filter(
            F.col("work_kind").isNotNull()
            & F.col("date_from").isNotNull()
            & F.col("date_to").isNotNull()
            & (F.col("date_to") >= F.col("date_from"))
        )
        .groupBy("work_kind")
        .agg(
            F.count(F.lit(1)).alias("assignments"),
            F.avg(days).cast("double").alias("avg_days"),
            F.max(days).cast("int").alias("max_days"),
        )
    )


def assignment_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return assignment_lengths(load(spark, root, "work_assignment")["work_assignment"])


ASSIGNMENT_DURATION_STATS_SQL = """
select work_kind, count(*) as assignments, avg(date_to - date_from + 1) as avg_days,
       cast(max(date_to - date_from + 1) as integer) as max_days
from work_assignment
where work_kind is not null and date_from is not null and date_to is not null and date_to >= date_from
group by work_kind
"""


# -- assignments outside the employment period -------------------------------------


def outside_employment(t: dict[str, DataFrame]) -> DataFrame:
    s = t["staff"].select("employee_id", "hire_date", "termination_date")
    a = t["work_assignment"].filter(F.col("date_from").isNotNull()).select(
        "order_id", "employee_id", "date_from"
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("date_from") < F.col("hire_date"), F.lit("before_hire")),
            F.when(
                F.col("termination_date").isNotNull() & (F.col("date_from") > F.col("termination_date")),
                F.lit("after_termination"),
            ),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        a.join(s, "employee_id")
        .select("order_id", "employee_id", "date_from", F.explode(reasons).alias("reason"), "hire_date", "termination_date")
        .distinct()
    )


def assignments_outside_employment(spark: SparkSession, root: str) -> DataFrame:
    return outside_employment(load(spark, root, "work_assignment", "staff"))


ASSIGNMENTS_OUTSIDE_EMPLOYMENT_SQL = """
select distinct a.order_id, a.employee_id, a.date_from, 'before_hire' as reason, s.hire_date, s.termination_date
from work_assignment a join staff s using (employee_id)
where a.date_from is not null and a.date_from < s.hire_date
union
select distinct a.order_id, a.employee_id, a.date_from, 'after_termination', s.hire_date, s.termination_date
from work_assignment a join staff s using (employee_id)
where a.date_from is not null and s.termination_date is not null and a.date_from > s.termination_date
"""


# -- workers in both subtypes or in none -----------------------------------------------


def subtype_anomalies(t: dict[str, DataFrame]) -> DataFrame:
    ids = t["employee"].select("employee_id").distinct()
    s = t["staff"].select("employee_id").distinct().withColumn("_s", F.lit(True))
    c = t["contractor"].select("employee_id").distinct().withColumn("_c", F.lit(True))
    flagged = ids.join(s, "employee_id", "left").join(c, "employee_id", "left")
    kind = (
        F.when(F.col("_s") & F.col("_c"), "both")
        .when(F.col("_s").isNull() & F.col("_c").isNull(), "neither")
    )
    return flagged.select("employee_id", kind.alias("kind")).filter(F.col("kind").isNotNull())


def subtype_overlap(spark: SparkSession, root: str) -> DataFrame:
    return subtype_anomalies(load(spark, root, "employee", "staff", "contractor"))


SUBTYPE_OVERLAP_SQL = """
select employee_id, case when st and co then 'both' else 'neither' end as kind from (
  select distinct e.employee_id,
    exists (select 1 from staff s where s.employee_id = e.employee_id) as st,
    exists (select 1 from contractor c where c.employee_id = e.employee_id) as co
  from employee e)
where (st and co) or (not st and not co)
"""


# -- identifiers shared between records -----------------------------------------------


def shared_values(df: DataFrame, value: F.Column, value_name: str, id_col: str, count_name: str, list_name: str) -> DataFrame:
    """Values held by two or more distinct ids, with the sorted id list.

    The (value, id) pairs are made distinct first, so the list aggregate sees
    each id once; the list itself is the requested output.
    """
    pairs = df.select(value.alias(value_name), F.col(id_col)).filter(
        F.col(value_name).isNotNull() & (F.col(value_name) != "") & F.col(id_col).isNotNull()
    ).distinct()
    return (
        pairs.groupBy(value_name)
        .agg(F.count(F.lit(1)).alias(count_name), F.array_sort(F.collect_list(id_col)).alias(list_name))
        .filter(F.col(count_name) >= 2)
    )


def shared_health_cards(spark: SparkSession, root: str) -> DataFrame:
    staff = load(spark, root, "staff")["staff"]
    return shared_values(staff, F.col("health_card"), "health_card", "employee_id", "holders", "employee_ids")


SHARED_HEALTH_CARDS_SQL = """
select health_card, count(*) as holders, list_sort(list(employee_id)) as employee_ids
from (select distinct health_card, employee_id from staff
      where health_card is not null and health_card <> '' and employee_id is not null)
group by 1 having count(*) >= 2
"""


def duplicate_client_candidates(spark: SparkSession, root: str) -> DataFrame:
    client = load(spark, root, "client")["client"]
    return shared_values(client, name_key(F.col("email")), "email_key", "client_id", "clients", "client_ids")


DUPLICATE_CLIENT_CANDIDATES_SQL = """
select email_key, count(*) as clients, list_sort(list(client_id)) as client_ids
from (select distinct lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) as email_key, client_id from client)
where email_key is not null and email_key <> '' and client_id is not null
group by 1 having count(*) >= 2
"""
