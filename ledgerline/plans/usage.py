"""What workers and machines were used for, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.periods import covered_days, merged_periods
from ledgerline.plans.common import load, month_start

LAST_DAY = dt.date(2026, 12, 31)
#: Payslips and assignments for each task that shares out pay.
ROWS_PER_TASK = 50_000


def labour_tasks(t: dict[str, DataFrame]) -> int:
    """In how many partitions pay is shared out.

    An assignment becomes a row for every month, so partitions sized by the assignments' own bytes would be far too large.
    """
    return 1 + (t["payslip"].count() + t["work_assignment"].count()) // ROWS_PER_TASK


def labour_shares(t: dict[str, DataFrame], tasks: int) -> DataFrame:
    """Each worker's shares of the orders in a month: order_id, month, employee_id, labour_cost and first.

    A month's pay is divided by the days that the worker was assigned to each order; without any, it goes to a null order.
    Separate periods on one order have a share each, of which one a month is the `first`.
    """
    wage = F.coalesce("wage", F.lit(0)) + F.coalesce("bonus", F.lit(0))
    slips = t["payslip"].select("employee_id", month_start(F.col("period")).alias("month"), wage.alias("wage")).repartition(tasks, "employee_id", "month")
    pay = slips.groupBy("employee_id", "month").agg(F.sum("wage").cast("double").alias("pay"))
    # Days outside a worker's paid months have no share, which also closes open assignments.
    paid = t["payslip"].groupBy("employee_id").agg(F.min(month_start(F.col("period"))).alias("since"), F.max(F.last_day("period")).alias("until"))
    start = F.when(F.col("date_from").isNotNull(), F.greatest("date_from", "since"))
    work = t["work_assignment"].join(paid, "employee_id").select("employee_id", "order_id", start.alias("date_from"), F.least("date_to", "until").alias("date_to"))
    periods = merged_periods(work.repartition(tasks, "employee_id", "order_id"), ["employee_id", "order_id"])
    before = F.lag("date_to").over(Window.partitionBy("employee_id", "order_id").orderBy("date_from"))
    months = periods.withColumn("before", before).withColumn("month", F.explode(F.sequence(month_start(F.col("date_from")), month_start(F.col("date_to")), F.expr("interval 1 month"))))
    days = F.datediff(F.least("date_to", F.last_day("month")), F.greatest("date_from", "month")) + 1
    worked = months.select("employee_id", "order_id", "month", days.alias("days"), F.coalesce(F.col("before") < F.col("month"), F.lit(True)).alias("first"))
    worked = worked.repartition(tasks, "employee_id", "month").withColumn("all_days", F.sum("days").over(Window.partitionBy("employee_id", "month")))
    share = F.coalesce(F.col("pay") * F.col("days") / F.col("all_days"), "pay")
    return pay.join(worked, ["employee_id", "month"], "left").select("order_id", "month", "employee_id", share.alias("labour_cost"), F.coalesce("first", F.lit(True)).alias("first"))


def labour_cost_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Wages and bonuses of every month by the orders that the workers were assigned to."""
    t = load(spark, root, "payslip", "work_assignment")
    tasks = labour_tasks(t)
    shares = labour_shares(t, tasks).repartition(tasks, "order_id", "month")
    workers = F.count(F.when(F.col("first"), F.col("employee_id")))
    return shares.groupBy("order_id", "month").agg(workers.alias("workers"), F.sum("labour_cost").alias("labour_cost"))


LABOUR_COST_BY_ORDER_SQL = """
with pay as (
  select employee_id, date_trunc('month', period)::date as month, sum(coalesce(wage, 0) + coalesce(bonus, 0))::double as pay
  from payslip group by all
), days as (
  select p.employee_id, p.month, w.order_id, count(distinct d.day) as days
  from pay p join work_assignment w on w.employee_id = p.employee_id
  cross join unnest(generate_series(p.month, last_day(p.month), interval 1 day)) as d(day)
  where d.day >= w.date_from and (w.date_to is null or d.day <= w.date_to) group by all
), shares as (
  select p.employee_id, p.month, d.order_id, p.pay * coalesce(d.days / sum(d.days) over (partition by p.employee_id, p.month), 1) as share
  from pay p left join days d on d.employee_id = p.employee_id and d.month = p.month
)
select order_id, month, count(distinct employee_id) as workers, sum(share) as labour_cost from shares group by all
"""


def utilised_equipment(t: dict[str, DataFrame], as_of: dt.date = LAST_DAY) -> DataFrame:
    """Days each machine was on a site, and on two sites at once, against the days it has been owned."""
    owned = t["equipment"].select("equipment_id", "purchase_date")
    until = F.least(F.coalesce("date_to", F.lit(as_of)), F.lit(as_of))
    uses = t["equipment_use"].withColumn("date_to", until).filter("date_from <= date_to").join(owned, "equipment_id")
    uses = uses.withColumn("date_from", F.greatest("date_from", "purchase_date"))
    periods = merged_periods(uses, ["equipment_id", "order_id"])
    orders = periods.groupBy("equipment_id").agg(F.count_distinct("order_id").alias("orders"))
    used = covered_days(periods, "equipment_id").join(orders, "equipment_id")
    days = F.greatest(F.datediff(F.lit(as_of), "purchase_date") + 1, F.lit(0)).cast("int")
    found = owned.join(used, "equipment_id", "left").fillna(0, ["once", "twice", "orders"]).withColumn("owned_days", days)
    share = F.when(F.col("owned_days") > 0, F.col("once") / F.col("owned_days"))
    return found.select("equipment_id", "owned_days", F.col("once").alias("site_days"), F.col("twice").alias("double_booked_days"), "orders", share.alias("utilisation"))


def equipment_utilisation(spark: SparkSession, root: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    return utilised_equipment(load(spark, root, "equipment", "equipment_use"), as_of)


EQUIPMENT_UTILISATION_SQL = """
with days as (
  select e.equipment_id, d.day, count(distinct u.order_id) as orders
  from equipment e join equipment_use u on u.equipment_id = e.equipment_id
  cross join unnest(generate_series(greatest(u.date_from, e.purchase_date), least(coalesce(u.date_to, date '2026-12-31'), date '2026-12-31'), interval 1 day)) as d(day)
  where u.date_from is not null and (u.date_to is null or u.date_to >= u.date_from) group by all
), orders as (
  select e.equipment_id, count(distinct u.order_id) as orders from equipment e join equipment_use u on u.equipment_id = e.equipment_id
  where u.date_from <= coalesce(u.date_to, date '2026-12-31') and greatest(u.date_from, e.purchase_date) <= least(coalesce(u.date_to, date '2026-12-31'), date '2026-12-31')
  group by all
), used as (select equipment_id, count(*) as once, count(*) filter (orders > 1) as twice from days group by all)
select e.equipment_id, greatest(date '2026-12-31' - purchase_date + 1, 0)::integer as owned_days,
  coalesce(once, 0)::integer as site_days, coalesce(twice, 0)::integer as double_booked_days, coalesce(o.orders, 0) as orders,
  coalesce(once, 0) / nullif(greatest(date '2026-12-31' - purchase_date + 1, 0), 0) as utilisation
from equipment e left join used u on u.equipment_id = e.equipment_id left join orders o on o.equipment_id = e.equipment_id
"""


def site_presence(t: dict[str, DataFrame], as_of: dt.date = LAST_DAY) -> DataFrame:
    """Periods in which the numbers of workers and of machines on a site stay the same."""
    until = F.least(F.coalesce("date_to", F.lit(as_of)), F.lit(as_of))
    changes = []
    for table, who, workers, machines in (("work_assignment", "employee_id", 1, 0), ("equipment_use", "equipment_id", 0, 1)):
        there = merged_periods(t[table].withColumn("date_to", until), ["order_id", who])
        edge = lambda day, sign, w=workers, m=machines: F.struct(day.alias("from_date"), F.lit(sign * w).alias("workers"), F.lit(sign * m).alias("machines"))
        changes.append(there.select("order_id", F.inline(F.array(edge(F.col("date_from"), 1), edge(F.date_add("date_to", 1), -1)))))
    days = changes[0].union(changes[1]).groupBy("order_id", "from_date").agg(F.sum("workers").alias("workers"), F.sum("machines").alias("machines"))
    own = Window.partitionBy("order_id").orderBy("from_date")  # a row per day at most
    level = days.filter("workers != 0 OR machines != 0").select(
        "order_id", "from_date", F.date_sub(F.lead("from_date").over(own), 1).alias("to_date"), F.sum("workers").over(own).alias("workers"), F.sum("machines").over(own).alias("machines")
    )
    return level.filter("workers > 0 OR machines > 0")


def site_presence_timeline(spark: SparkSession, root: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    return site_presence(load(spark, root, "work_assignment", "equipment_use"), as_of)
