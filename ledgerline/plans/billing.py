"""Invoices, client payments and the margin of orders."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key
from ledgerline.operators.numbering import rank_by_key
from ledgerline.operators.totals import total_before
from ledgerline.plans.common import distinct_material, load, month_start, zero_money
from ledgerline.plans.reports import order_overview
from ledgerline.plans.usage import labour_shares, labour_tasks
from ledgerline.session import fresh_dir
from ledgerline.spec import RECORDS

LAST_DAY = dt.date(2026, 12, 31)


def _money(name: str, condition=None) -> F.Column:
    value = F.col(name) if condition is None else F.when(condition, F.col(name))
    return F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")


def settled_invoices(t: dict[str, DataFrame], as_of: dt.date = LAST_DAY) -> DataFrame:
    """What each client's payments settle: invoices that are due earliest go first, each in full before the next.

    Credit notes count as payments.  One client may hold any share of the invoices (see ``total_before``).
    """
    issued = t["invoice"].filter(F.col("issued_on") <= F.lit(as_of))
    issued = issued.join(t["job_order"].select("order_id", "client_id"), "order_id", "left")
    paid = t["client_payment"].distinct().filter(F.col("paid_on") <= F.lit(as_of)).select("client_id", "amount")
    notes = issued.filter("amount < 0").select("client_id", (-F.col("amount")).alias("amount"))
    credit = paid.union(notes).filter("client_id IS NOT NULL").groupBy("client_id").agg(_money("amount").alias("credit"))
    owed = issued.filter("amount > 0").select("invoice_id", "client_id", "due_on", "amount")
    placed = total_before(owed, "client_id", ["due_on", "invoice_id"], "amount").join(credit, "client_id", "left")
    left = F.greatest(F.coalesce("credit", F.lit(0)) - F.col("before"), F.lit(0))
    settled = F.least(F.col("amount"), left).cast("decimal(28,2)")
    open_amount = (F.col("amount") - F.col("paid")).cast("decimal(28,2)")
    late = F.when((F.col("open_amount") > 0) & (F.col("due_on") < F.lit(as_of)), F.datediff(F.lit(as_of), "due_on")).otherwise(0)
    return (
        placed.withColumn("paid", settled)
        .withColumn("open_amount", open_amount)
        .select("invoice_id", "client_id", "amount", "paid", "open_amount", late.alias("overdue_days"))
    )


def invoice_settlement(spark: SparkSession, root: str, as_of: dt.date = LAST_DAY) -> DataFrame:
    return settled_invoices(load(spark, root, "invoice", "job_order", "client_payment"), as_of)


INVOICE_SETTLEMENT_SQL = """
with issued as (
  select i.*, o.client_id from invoice i left join job_order o on o.order_id = i.order_id where issued_on <= date '2026-12-31'
), credit as (
  select client_id, sum(amount) as credit from (
    select client_id, amount from (select distinct * from client_payment) where paid_on <= date '2026-12-31'
    union all select client_id, -amount from issued where amount < 0
  ) group by 1
), placed as (
  select i.*, case when i.client_id is null then 0 else greatest(coalesce(c.credit, 0), 0) end as credit,
    sum(i.amount) over (partition by i.client_id order by due_on, invoice_id) - i.amount as earlier
  from issued i left join credit c on c.client_id = i.client_id where i.amount > 0
), settled as (
  select *, least(amount, greatest(credit - earlier, 0)) as paid from placed
)
select invoice_id, client_id, amount, cast(paid as decimal(28,2)) as paid, cast(amount - paid as decimal(28,2)) as open_amount,
  cast(case when amount > paid and due_on < date '2026-12-31' then date '2026-12-31' - due_on else 0 end as integer) as overdue_days
from settled
"""


def payment_ledger(t: dict[str, DataFrame]) -> DataFrame:
    """Per client, what was agreed, invoiced and paid; the row with a null client holds what belongs to none."""
    agreed = t["order_price"].filter("employee_id IS NULL").groupBy("order_id").agg(_money("price").alias("order_value"))
    invoiced = t["invoice"].groupBy("order_id").agg(_money("amount").alias("invoiced"))
    by_order = agreed.unionByName(invoiced, allowMissingColumns=True).join(t["job_order"].select("order_id", "client_id"), "order_id", "left")
    paid = t["client_payment"].distinct().groupBy("client_id").agg(_money("amount").alias("paid"))
    known = t["client"].select("client_id").union(t["job_order"].select("client_id")).filter("client_id IS NOT NULL").distinct()
    rows = by_order.drop("order_id").unionByName(paid, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    total = rows.groupBy("client_id").agg(*(_money(c).alias(c) for c in ("order_value", "invoiced", "paid")))
    return total.withColumn("balance", (F.col("invoiced") - F.col("paid")).cast("decimal(28,2)"))


def client_payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    return payment_ledger(load(spark, root, "client", "job_order", "order_price", "invoice", "client_payment"))


CLIENT_PAYMENT_LEDGER_SQL = """
with rows as (
  select o.client_id, p.price as order_value, null as invoiced, null as paid
  from order_price p left join job_order o on o.order_id = p.order_id where p.employee_id is null
  union all select o.client_id, null, i.amount, null from invoice i left join job_order o on o.order_id = i.order_id
  union all select client_id, null, null, amount from (select distinct * from client_payment)
  union all select client_id, null, null, null from client where client_id is not null
  union all select client_id, null, null, null from job_order where client_id is not null
)
select client_id, cast(coalesce(sum(order_value), 0) as decimal(28,2)) as order_value,
  cast(coalesce(sum(invoiced), 0) as decimal(28,2)) as invoiced, cast(coalesce(sum(paid), 0) as decimal(28,2)) as paid,
  cast(coalesce(sum(invoiced), 0) - coalesce(sum(paid), 0) as decimal(28,2)) as balance
from rows group by 1
"""


def order_margins(t: dict[str, DataFrame]) -> DataFrame:
    """Each order's agreed price less material, contractors' prices and the pay of the firm's own workers."""
    own, other = F.col("employee_id").isNull(), F.col("employee_id").isNotNull()
    prices = t["order_price"].groupBy("order_id").agg(
        F.sum(F.when(own, F.col("price"))).cast("decimal(28,2)").alias("price"), _money("price", other).alias("contractor_cost")
    )
    labour = labour_shares(t, labour_tasks(t)).groupBy("order_id").agg(F.sum("labour_cost").alias("labour_cost"))
    orders = order_overview(t).select("order_id", "material_cost").join(prices, "order_id", "left").join(labour, "order_id", "left")
    costs = orders.withColumns({"contractor_cost": F.coalesce("contractor_cost", zero_money()), "labour_cost": F.coalesce("labour_cost", F.lit(0.0))})
    margin = (F.col("price") - F.col("material_cost") - F.col("contractor_cost")).cast("double") - F.col("labour_cost")
    return costs.select("order_id", "price", "material_cost", "contractor_cost", "labour_cost", margin.alias("margin"))


def order_profitability(spark: SparkSession, root: str) -> DataFrame:
    return order_margins(load(spark, root, "job_order", "order_price", "material", "work_assignment", "payslip"))


def monthly_cash_flow(t: dict[str, DataFrame]) -> DataFrame:
    """Money received and spent in every month, with the balance so far; months without any are filled in."""
    wage = (F.coalesce("wage", F.lit(0)) + F.coalesce("bonus", F.lit(0))).alias("amount")
    flows = {
        "received": t["client_payment"].distinct().select(F.col("paid_on").alias("day"), "amount"),
        "material": distinct_material(t["material"], "order_date", "price").select(F.col("order_date").alias("day"), F.col("price").alias("amount")),
        "equipment": t["equipment"].distinct().select(F.col("purchase_date").alias("day"), F.col("price").alias("amount")),
        "wages": t["payslip"].select(F.col("period").alias("day"), wage),
    }
    sums = [f.groupBy(month_start(F.col("day")).alias("month")).agg(_money("amount").alias(name)) for name, f in flows.items()]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sums).filter("month IS NOT NULL").checkpoint()
    every = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    total = months.unionByName(every, allowMissingColumns=True).groupBy("month").agg(*(_money(name).alias(name) for name in flows))
    net = (F.col("received") - F.col("material") - F.col("equipment") - F.col("wages")).cast("decimal(28,2)")
    # One row per month of the calendar, so one task sums them up.
    return total.withColumn("net", net).withColumn("balance", F.sum("net").over(Window.orderBy("month")).cast("decimal(28,2)"))


def cash_flow_by_month(spark: SparkSession, root: str) -> DataFrame:
    return monthly_cash_flow(load(spark, root, "client_payment", "material", "equipment", "payslip"))


CASH_FLOW_BY_MONTH_SQL = """
with flows as (
  select paid_on as day, amount as received, 0 as material, 0 as equipment, 0 as wages from (select distinct * from client_payment)
  union all select order_date, 0, price, 0, 0 from (select distinct * from material)
  union all select purchase_date, 0, 0, price, 0 from equipment
  union all select period, 0, 0, 0, coalesce(wage, 0) + coalesce(bonus, 0) from payslip
  union all select unnest(generate_series(
    (select least((select min(paid_on) from client_payment), (select min(order_date) from material), (select min(purchase_date) from equipment), (select min(period) from payslip))),
    (select last_day(greatest((select max(paid_on) from client_payment), (select max(order_date) from material), (select max(purchase_date) from equipment), (select max(period) from payslip)))),
    interval 1 day))::date, 0, 0, 0, 0
), months as (
  select date_trunc('month', day)::date as month, sum(received) as received, sum(material) as material, sum(equipment) as equipment, sum(wages) as wages
  from flows where day is not null group by 1
)
select *, received - material - equipment - wages as net, sum(received - material - equipment - wages) over (order by month) as balance from months
"""


def final_invoices(t: dict[str, DataFrame], as_of: dt.date = LAST_DAY, days_to_pay: int = 30) -> DataFrame:
    """An invoice, or a credit note, for each finished order whose invoices do not add up to its price."""
    finished = t["job_order"].filter((F.col("end_date") <= F.lit(as_of)) & (name_key(F.col("status")) == "dokončená")).select("order_id")
    price = t["order_price"].filter("employee_id IS NULL AND price IS NOT NULL").groupBy("order_id").agg(_money("price").alias("price"))
    invoiced = t["invoice"].groupBy("order_id").agg(_money("amount").alias("invoiced"))
    amount = (F.col("price") - F.coalesce("invoiced", F.lit(0))).cast("decimal(18,2)")
    due = finished.join(price, "order_id").join(invoiced, "order_id", "left").select("order_id", amount.alias("amount")).filter("amount != 0").checkpoint()
    top = t["invoice"].agg(F.max("invoice_id")).first()[0] or 0
    numbered = rank_by_key(due, "order_id", "_rank").withColumn("invoice_id", (F.lit(top) + F.col("_rank")).cast("long"))
    dated = numbered.withColumns({"issued_on": F.lit(as_of), "due_on": F.lit(as_of + dt.timedelta(days_to_pay))})
    return dated.select(*RECORDS["invoice"].column_names)


def issue_final_invoices(spark: SparkSession, root: str, as_of: dt.date = LAST_DAY, days_to_pay: int = 30, out: str | None = None) -> DataFrame:
    """Write the due invoices to ``out`` as new files of the invoice table; with them added, a second run issues nothing."""
    out = out or fresh_dir(spark, "final-invoices")
    final_invoices(load(spark, root, "job_order", "order_price", "invoice"), as_of, days_to_pay).write.parquet(f"{out}/invoice")
    return spark.read.schema(RECORDS["invoice"].schema).parquet(f"{out}/invoice")
