"""Purchasing reports: vendors, cities, buyers, equipment and unit prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key
from ledgerline.operators.quantiles import exact_quantiles, relative_error_quantiles
from ledgerline.operators.ranking import rank_by_order
from ledgerline.plans.common import distinct_material, load, month_start, zero_money
from ledgerline.plans.reports import order_material_totals


def _vendor_key() -> F.Column:
    k = name_key(F.col("vendor"))
    return F.when(k != "", k)


# -- vendor ranking ---------------------------------------------------------------


def vendor_ranking(material: DataFrame) -> DataFrame:
    per_vendor = (
        distinct_material(material, "vendor", "price", "order_id")
        .select(_vendor_key().alias("vendor_key"), "price", "order_id")
        .filter(F.col("vendor_key").isNotNull())
        .groupBy("vendor_key")
        .agg(
            F.sum("price").cast("decimal(28,2)").alias("total_price"),
            F.count(F.lit(1)).alias("material_lines"),
            F.countDistinct("order_id").alias("orders"),
        )
    )
    return rank_by_order(
        per_vendor, [F.col("total_price").desc(), F.col("vendor_key").asc()], "rank"
    ).select("vendor_key", "total_price", "material_lines", "orders", F.col("rank").cast("int").alias("rank"))


def vendor_spend_ranking(spark: SparkSession, root: str) -> DataFrame:
    return vendor_ranking(load(spark, root, "material")["material"])


VENDOR_SPEND_RANKING_SQL = """
with v as (
  select nullif(lower(regexp_replace(vendor, '^\\s+|\\s+$', '', 'g')), '') as vendor_key,
         price, order_id
  from (select distinct * from material)
), g as (
  select vendor_key, cast(sum(price) as decimal(28,2)) as total_price, count(*) as material_lines,
         count(distinct order_id) as orders
  from v where vendor_key is not null group by vendor_key
)
select *, cast(row_number() over (order by total_price desc, vendor_key) as integer) as rank from g
"""


# -- spend per city and month ---------------------------------------------------


def city_month_cost(t: dict[str, DataFrame]) -> DataFrame:
    per_order_month = (
        distinct_material(t["material"], "order_id", "order_date", "price")
        .groupBy("order_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("price").alias("_cost"), F.count(F.lit(1)).alias("_lines"))
    )
    orders = t["job_order"].select("order_id", "city")
    return (
        per_order_month.join(orders, "order_id")
        .groupBy("city", "month")
        .agg(
            F.sum("_cost").cast("decimal(28,2)").alias("material_cost"),
            F.sum("_lines").cast("bigint").alias("material_lines"),
            F.countDistinct("order_id").alias("orders"),
        )
    )


def material_cost_by_city_month(spark: SparkSession, root: str) -> DataFrame:
    return city_month_cost(load(spark, root, "material", "job_order"))


MATERIAL_COST_BY_CITY_MONTH_SQL = """
select o.city, cast(date_trunc('month', m.order_date) as date) as month,
       cast(sum(m.price) as decimal(28,2)) as material_cost, count(*) as material_lines,
       count(distinct m.order_id) as orders
from (select distinct * from material) m join job_order o on o.order_id = m.order_id
group by 1, 2
"""


# -- what each purchaser bought ---------------------------------------------------


def purchaser_spend(t: dict[str, DataFrame]) -> DataFrame:
    eq = t["equipment"].groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("equipment_count"), F.sum("price").alias("equipment_total")
    )
    mat = (
        distinct_material(t["material"], "employee_id", "price")
        .groupBy("employee_id")
        .agg(F.count(F.lit(1)).alias("material_lines"), F.sum("price").alias("material_total"))
    )
    return eq.join(mat, "employee_id", "full").select(
        "employee_id",
        F.coalesce("equipment_count", F.lit(0)).cast("bigint").alias("equipment_count"),
        F.coalesce(F.col("equipment_total").cast("decimal(28,2)"), zero_money()).alias("equipment_total"),
        F.coalesce("material_lines", F.lit(0)).cast("bigint").alias("material_lines"),
        F.coalesce(F.col("material_total").cast("decimal(28,2)"), zero_money()).alias("material_total"),
    )


def buyer_spend(spark: SparkSession, root: str) -> DataFrame:
    return purchaser_spend(load(spark, root, "equipment", "material"))


BUYER_SPEND_SQL = """
with e as (select employee_id, count(*) as c, sum(price) as s from equipment group by 1),
     m as (select employee_id, count(*) as c, sum(price) as s from (select distinct * from material) group by 1)
select coalesce(e.employee_id, m.employee_id) as employee_id,
       coalesce(e.c, 0) as equipment_count, cast(coalesce(e.s, 0) as decimal(28,2)) as equipment_total,
       coalesce(m.c, 0) as material_lines, cast(coalesce(m.s, 0) as decimal(28,2)) as material_total
from e full join m on e.employee_id = m.employee_id
"""


# -- equipment per kind -----------------------------------------------------------


def equipment_kinds(equipment: DataFrame) -> DataFrame:
    return (
        equipment.select(name_key(F.col("kind")).alias("kind_key"), "price", "employee_id")
        .filter(F.col("kind_key") != "")
        .groupBy("kind_key")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").cast("decimal(28,2)").alias("total_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.countDistinct("employee_id").alias("buyers"),
        )
    )


def equipment_by_kind(spark: SparkSession, root: str) -> DataFrame:
    return equipment_kinds(load(spark, root, "equipment")["equipment"])


EQUIPMENT_BY_KIND_SQL = """
select lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) as kind_key, count(*) as items,
       cast(sum(price) as decimal(28,2)) as total_price, min(price) as min_price,
       max(price) as max_price, count(distinct employee_id) as buyers
from equipment where lower(regexp_replace(kind, '^\\s+|\\s+$', '', 'g')) <> ''
group by 1
"""


# -- per city activity --------------------------------------------------------------


def city_summary(t: dict[str, DataFrame]) -> DataFrame:
    orders = t["job_order"].filter(F.col("city").isNotNull())
    staff = t["staff"].filter(F.col("city").isNotNull())
    cities = orders.select("city").union(staff.select("city")).distinct()
    sites = orders.groupBy("city").agg(F.count(F.lit(1)).alias("orders"))
    residents = staff.groupBy("city").agg(F.countDistinct("employee_id").alias("residents"))
    cost = (
        order_material_totals(t["material"])
        .join(orders.select("order_id", "city"), "order_id")
        .groupBy("city")
        .agg(F.sum("material_cost").alias("material_cost"))
    )
    return (
        cities.join(sites, "city", "left")
        .join(residents, "city", "left")
        .join(cost, "city", "left")
        .select(
            "city",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("residents", F.lit(0)).cast("bigint").alias("residents"),
            F.coalesce(F.col("material_cost").cast("decimal(28,2)"), zero_money()).alias("material_cost"),
        )
    )


def city_activity(spark: SparkSession, root: str) -> DataFrame:
    return city_summary(load(spark, root, "job_order", "staff", "material"))


CITY_ACTIVITY_SQL = """
with c as (select city from job_order where city is not null
           union select city from staff where city is not null),
     o as (select city, count(*) as n from job_order group by 1),
     r as (select city, count(distinct employee_id) as n from staff group by 1),
     m as (select o.city, sum(m.price) as s
           from (select distinct * from material) m join job_order o on o.order_id = m.order_id group by 1)
select c.city, coalesce(o.n, 0) as orders, coalesce(r.n, 0) as residents,
       cast(coalesce(m.s, 0) as decimal(28,2)) as material_cost
from c left join o on o.city = c.city left join r on r.city = c.city left join m on m.city = c.city
"""


# -- unit prices ---------------------------------------------------------------------


def priced_lines(material: DataFrame) -> DataFrame:
    """Distinct material rows with a positive quantity and a non-negative price."""
    return (
        distinct_material(material, "order_id", "kind", "unit", "quantity", "price")
        .filter((F.col("quantity") > 0) & (F.col("price") >= 0))
        .withColumn("unit_price", F.col("price").cast("double") / F.col("quantity").cast("double"))
    )


def unit_price_quantiles(material: DataFrame) -> DataFrame:
    q = relative_error_quantiles(
        priced_lines(material), ["kind", "unit"], "unit_price",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )
    return q.select("kind", "unit", F.col("lines").cast("bigint"), "p50", "p90", "p99")


def material_unit_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return unit_price_quantiles(load(spark, root, "material")["material"])


def price_outliers(material: DataFrame, factor: float = 5.0) -> DataFrame:
    lines = priced_lines(material)
    medians = exact_quantiles(lines, ["kind", "unit"], "unit_price", {"median_unit_price": 0.5})
    medians = medians.select("kind", "unit", "median_unit_price").filter(
        F.col("median_unit_price") > 0
    )
    return (
        lines.join(medians, ["kind", "unit"])
        .filter(F.col("unit_price") > F.lit(factor) * F.col("median_unit_price"))
        .select("material_id", "order_id", "kind", "unit", "unit_price", "median_unit_price")
    )


def material_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return price_outliers(load(spark, root, "material")["material"])


MATERIAL_PRICE_OUTLIERS_SQL = """
with l as (
  select material_id, order_id, kind, unit, cast(price as double) / cast(quantity as double) as unit_price
  from (select distinct * from material) where quantity > 0 and price >= 0
), r as (
  select *, row_number() over (partition by kind, unit order by unit_price) as rn,
         count(*) over (partition by kind, unit) as n from l
), med as (
  select kind, unit, min(unit_price) as median_unit_price from r
  where rn = (n + 1) // 2 group by 1, 2
)
select l.material_id, l.order_id, l.kind, l.unit, l.unit_price, med.median_unit_price
from l join med using (kind, unit)
where med.median_unit_price > 0 and l.unit_price > 5 * med.median_unit_price
"""


# -- distinct vendors per city -------------------------------------------------------


def city_vendor_estimates(t: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Vendors per site city from mergeable HLL sketches built per order.

    Sketching per order first bounds the join input to one row per order, so
    an order holding a large share of the lines is reduced before it moves.
    """
    per_order = (
        distinct_material(t["material"], "order_id", "vendor")
        .select("order_id", _vendor_key().alias("vendor_key"))
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.hll_sketch_agg("vendor_key", lg_config_k).alias("_sketch"),
        )
    )
    return (
        per_order.join(t["job_order"].select("order_id", "city"), "order_id")
        .groupBy("city")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.hll_union_agg("_sketch", True).alias("_sketch"),
        )
        .select(
            "city",
            "lines",
            F.coalesce(F.hll_sketch_estimate("_sketch").cast("double"), F.lit(0.0)).alias(
                "vendors_estimate"
            ),
        )
    )


def vendor_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return city_vendor_estimates(load(spark, root, "material", "job_order"))
