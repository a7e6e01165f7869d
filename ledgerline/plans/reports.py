"""Order and workforce reports over the firm's tables.

Every report aggregates the big tables (material, work_assignment) on their
own keys first, with Spark's map-side partial aggregation, and only then joins
the per-key results to the order or employee tables.  A hot order or worker
therefore never lands whole in one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key
from ledgerline.plans.common import distinct_material, load, zero_money

NAMES = ["employee_id", "first_name", "last_name"]


# -- material bought for one order -------------------------------------------


def materials_of_order(t: dict[str, DataFrame], order_id: int = 1) -> DataFrame:
    """Distinct material rows of one order, if that order exists."""
    order = t["job_order"].filter(F.col("order_id") == order_id).select("order_id").distinct()
    lines = distinct_material(
        t["material"].filter(F.col("order_id") == order_id),
        "order_id", "kind", "quantity", "unit", "price",
    )
    return lines.join(order, "order_id", "left_semi").select(
        "material_id", "kind", "quantity", "unit", "price"
    )


def order_materials(spark: SparkSession, root: str, order_id: int = 1) -> DataFrame:
    return materials_of_order(load(spark, root, "job_order", "material"), order_id)


ORDER_MATERIALS_SQL = """
select distinct m.material_id, m.kind, m.quantity, m.unit, m.price
from material m
where m.order_id = 1 and exists (select 1 from job_order o where o.order_id = 1)
"""


# -- employees who bought expensive equipment -------------------------------


def expensive_equipment_buyers(t: dict[str, DataFrame], min_price=10000) -> DataFrame:
    buyers = (
        t["equipment"].filter(F.col("price") > F.lit(min_price)).select("employee_id").distinct()
    )
    return t["employee"].join(buyers, "employee_id", "left_semi").select(*NAMES).distinct()


def big_equipment_buyers(spark: SparkSession, root: str, min_price=10000) -> DataFrame:
    return expensive_equipment_buyers(load(spark, root, "equipment", "employee"), min_price)


BIG_EQUIPMENT_BUYERS_SQL = """
select distinct e.employee_id, e.first_name, e.last_name
from employee e join equipment q on q.employee_id = e.employee_id
where q.price > 10000
"""


# -- employees working on sites in a city -----------------------------------


def employees_in_city(t: dict[str, DataFrame], city: str = "Brno") -> DataFrame:
    orders = t["job_order"].filter(F.col("city") == city).select("order_id").distinct()
    workers = (
        t["work_assignment"]
        .select("order_id", "employee_id")
        .join(orders, "order_id", "left_semi")
        .select("employee_id")
        .distinct()
    )
    return t["employee"].join(workers, "employee_id", "left_semi").select(*NAMES).distinct()


def employees_working_in_city(spark: SparkSession, root: str, city: str = "Brno") -> DataFrame:
    return employees_in_city(load(spark, root, "employee", "work_assignment", "job_order"), city)


EMPLOYEES_WORKING_IN_CITY_SQL = """
select distinct e.employee_id, e.first_name, e.last_name
from employee e
join work_assignment a on a.employee_id = e.employee_id
join job_order o on o.order_id = a.order_id
where o.city = 'Brno'
"""


# -- material cost per order -------------------------------------------------


def order_material_totals(material: DataFrame) -> DataFrame:
    """Per order: summed price and number of distinct material rows."""
    return (
        distinct_material(material, "order_id", "price")
        .groupBy("order_id")
        .agg(F.sum("price").alias("material_cost"), F.count(F.lit(1)).alias("material_lines"))
    )


def material_cost(t: dict[str, DataFrame]) -> DataFrame:
    totals = order_material_totals(t["material"])
    orders = t["job_order"].select("order_id", "city", "end_date")
    return orders.join(totals, "order_id").select(
        "order_id", "city", "end_date", F.col("material_cost").cast("decimal(28,2)")
    )


def material_cost_per_order(spark: SparkSession, root: str) -> DataFrame:
    return material_cost(load(spark, root, "job_order", "material"))


MATERIAL_COST_PER_ORDER_SQL = """
select o.order_id, o.city, o.end_date, cast(sum(m.price) as decimal(28,2)) as material_cost
from job_order o join (select distinct * from material) m on m.order_id = o.order_id
group by o.order_id, o.city, o.end_date
"""


# -- orders per employee ------------------------------------------------------


def order_counts(t: dict[str, DataFrame]) -> DataFrame:
    counts = (
        t["work_assignment"]
        .select("employee_id", "order_id")
        .distinct()
        .groupBy("employee_id")
        .agg(F.count("order_id").alias("order_count"))
    )
    people = t["employee"].select(*NAMES).distinct()
    return people.join(counts, "employee_id", "left").select(
        *NAMES, F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")
    )


def orders_per_employee(spark: SparkSession, root: str) -> DataFrame:
    return order_counts(load(spark, root, "employee", "work_assignment"))


ORDERS_PER_EMPLOYEE_SQL = """
select e.employee_id, e.first_name, e.last_name, count(distinct a.order_id) as order_count
from (select distinct employee_id, first_name, last_name from employee) e
left join work_assignment a on a.employee_id = e.employee_id
group by e.employee_id, e.first_name, e.last_name
"""


# -- employees with at least one assignment --------------------------------


def assigned_employees(t: dict[str, DataFrame]) -> DataFrame:
    workers = t["work_assignment"].select("employee_id").distinct()
    return t["employee"].join(workers, "employee_id", "left_semi").select(*NAMES).distinct()


def employees_with_work(spark: SparkSession, root: str) -> DataFrame:
    return assigned_employees(load(spark, root, "employee", "work_assignment"))


EMPLOYEES_WITH_WORK_SQL = """
select distinct e.employee_id, e.first_name, e.last_name
from employee e
where exists (select 1 from work_assignment a where a.employee_id = e.employee_id)
"""


# -- staff living in a city that has a site ---------------------------------


def staff_in_site_cities(t: dict[str, DataFrame]) -> DataFrame:
    cities = t["job_order"].select("city").dropna().distinct()
    residents = (
        t["staff"]
        .select("employee_id", "city")
        .join(cities, "city", "left_semi")
        .select("employee_id")
        .distinct()
    )
    return t["employee"].join(residents, "employee_id", "left_semi").select(*NAMES).distinct()


def employees_living_in_order_city(spark: SparkSession, root: str) -> DataFrame:
    return staff_in_site_cities(load(spark, root, "employee", "staff", "job_order"))


# -- one line per order -------------------------------------------------------


def order_overview(t: dict[str, DataFrame]) -> DataFrame:
    totals = order_material_totals(t["material"])
    workers = (
        t["work_assignment"]
        .select("order_id", "employee_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count("employee_id").alias("workers"))
    )
    return (
        t["job_order"]
        .select("order_id", "client_id", "city", "status")
        .join(totals, "order_id", "left")
        .join(workers, "order_id", "left")
        .select(
            "order_id",
            "client_id",
            "city",
            "status",
            F.coalesce(F.col("material_cost").cast("decimal(28,2)"), zero_money()).alias(
                "material_cost"
            ),
            F.coalesce("material_lines", F.lit(0)).cast("bigint").alias("material_lines"),
            F.coalesce("workers", F.lit(0)).cast("bigint").alias("workers"),
        )
    )


def order_cost_overview(spark: SparkSession, root: str) -> DataFrame:
    return order_overview(load(spark, root, "job_order", "material", "work_assignment"))


ORDER_COST_OVERVIEW_SQL = """
select o.order_id, o.client_id, o.city, o.status,
       cast(coalesce(m.cost, 0) as decimal(28,2)) as material_cost,
       coalesce(m.lines, 0) as material_lines,
       coalesce(w.workers, 0) as workers
from job_order o
left join (select order_id, sum(price) as cost, count(*) as lines
           from (select distinct * from material) group by order_id) m on m.order_id = o.order_id
left join (select order_id, count(distinct employee_id) as workers
           from work_assignment group by order_id) w on w.order_id = o.order_id
"""


# -- the k most expensive orders ----------------------------------------------


def top_material_orders(t: dict[str, DataFrame], k: int = 20) -> DataFrame:
    """Top k by material cost; ``orderBy().limit()`` keeps k rows per partition, then merges."""
    top = (
        material_cost(t)
        .orderBy(F.col("material_cost").desc(), F.col("order_id").asc())
        .limit(k)
        .select("order_id", "city", "material_cost")
    )
    w = Window.orderBy(F.col("material_cost").desc(), F.col("order_id").asc())
    # At most k rows remain, so one task ranks them.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "order_id", "city", "material_cost")


def top_orders_by_material_cost(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return top_material_orders(load(spark, root, "job_order", "material"), k)


TOP_ORDERS_BY_MATERIAL_COST_SQL = f"""
select cast(row_number() over (order by material_cost desc, order_id) as integer) as rank,
       order_id, city, material_cost
from ({MATERIAL_COST_PER_ORDER_SQL}) c
order by material_cost desc, order_id
limit 20
"""


# -- orders lacking material or workers ---------------------------------------

ORDER_COLS = ["order_id", "client_id", "city", "status"]


def orders_lacking(job_order: DataFrame, child: DataFrame) -> DataFrame:
    used = child.select("order_id").distinct()
    return job_order.join(used, "order_id", "left_anti").select(*ORDER_COLS)


def orders_without_material(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "job_order", "material")
    return orders_lacking(t["job_order"], t["material"])


ORDERS_WITHOUT_MATERIAL_SQL = """
select order_id, client_id, city, status from job_order o
where not exists (select 1 from material m where m.order_id = o.order_id)
"""


def orders_without_workers(spark: SparkSession, root: str) -> DataFrame:
    t = load(spark, root, "job_order", "work_assignment")
    return orders_lacking(t["job_order"], t["work_assignment"])


ORDERS_WITHOUT_WORKERS_SQL = """
select order_id, client_id, city, status from job_order o
where not exists (select 1 from work_assignment a where a.order_id = o.order_id)
"""


# -- per client history --------------------------------------------------------


def client_history(t: dict[str, DataFrame]) -> DataFrame:
    stats = t["job_order"].groupBy("client_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("open_orders"),
    )
    clients = t["client"].select("client_id").distinct()
    return clients.join(stats, "client_id", "left").select(
        "client_id",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        "first_start",
        "last_start",
        F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
    )


def client_order_history(spark: SparkSession, root: str) -> DataFrame:
    return client_history(load(spark, root, "client", "job_order"))


CLIENT_ORDER_HISTORY_SQL = """
select c.client_id, count(o.order_id) as orders, min(o.start_date) as first_start,
       max(o.start_date) as last_start,
       count(case when o.order_id is not null and o.end_date is null then 1 end) as open_orders
from (select distinct client_id from client) c
left join job_order o on o.client_id = c.client_id
group by c.client_id
"""


# -- orders under construction on a day -------------------------------------


def orders_active_on(job_order: DataFrame, day: dt.date) -> DataFrame:
    d = F.lit(day)
    return job_order.filter(
        (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d))
    ).select("order_id", "city", "status", "start_date", "end_date")


def active_orders_on_date(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    return orders_active_on(load(spark, root, "job_order")["job_order"], day)


ACTIVE_ORDERS_ON_DATE_SQL = """
select order_id, city, status, start_date, end_date from job_order
where start_date <= date '2024-01-01' and (end_date is null or end_date >= date '2024-01-01')
"""


# -- orders per status ----------------------------------------------------------


def status_counts(job_order: DataFrame) -> DataFrame:
    key = name_key(F.col("status"))
    return (
        job_order.select(F.when(key.isNull() | (key == ""), "unknown").otherwise(key).alias("status_key"))
        .groupBy("status_key")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return status_counts(load(spark, root, "job_order")["job_order"])


ORDER_STATUS_COUNTS_SQL = """
select coalesce(nullif(lower(trim(status)), ''), 'unknown') as status_key, count(*) as orders
from job_order group by 1
"""
