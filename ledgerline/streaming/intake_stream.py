"""Streaming jobs over the material intake feed.

The intake is read as a file stream.  Replayed submissions (equal in every
column but the arrival id and time) are recognised with streaming state, so
each submission counts once however late its copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.numbers import coerce_number
from ledgerline.session import fresh_dir
from ledgerline.spec import MONEY
from ledgerline.streaming.common import (
    changelog_writer,
    latest_state,
    run_until_caught_up,
    stream_table,
    submission_columns,
    submission_key,
)


def material_cost_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running material cost per order; pass the same ``out`` to resume after a stop."""
    out = out or fresh_dir(spark, "material-cost-stream")
    intake = stream_table(spark, root, "material_intake")
    order_id, _ = coerce_number(F.col("order_id"), T.LongType())
    price, _ = coerce_number(F.col("price"), MONEY)
    costs = (
        intake.dropDuplicates(submission_columns(intake.columns))
        .select(order_id.alias("order_id"), price.alias("price"))
        .filter(F.col("order_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("price").cast("decimal(28,2)").alias("intake_cost"),
            F.count(F.lit(1)).alias("intake_lines"),
        )
    )
    run_until_caught_up(
        costs.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(changelog_writer(out))
    )
    return latest_state(spark, out, ["order_id"], ["order_id", "intake_cost", "intake_lines"])


def intake_replay_dedup_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each submission once, with its first id, copy count and arrival span."""
    out = out or fresh_dir(spark, "intake-dedup-stream")
    intake = stream_table(spark, root, "material_intake")
    subs = (
        intake.groupBy(submission_key(intake.columns).alias("submission"))
        .agg(
            F.min("intake_id").alias("intake_id"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    run_until_caught_up(
        subs.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(changelog_writer(out))
    )
    cols = ["submission", "intake_id", "copies", "first_received_at", "last_received_at"]
    return latest_state(spark, out, ["submission"], cols).drop("submission")


def intake_arrivals_by_day(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows, new submissions and distinct orders per arrival day; pass the same ``out`` to resume.

    Two running aggregates are kept as stream state: rows per day and order, and for each submission its
    first arrival. Rows may come in any order and as late as they like; a day's counts are simply corrected.
    """
    out = out or fresh_dir(spark, "intake-arrivals-stream")
    intake = stream_table(spark, root, "material_intake")
    day = F.to_date("received_at").alias("day")
    orders = intake.groupBy(day, F.trim("order_id").alias("order_key")).agg(F.count(F.lit(1)).alias("rows"))
    firsts = intake.groupBy(submission_key(intake.columns).alias("submission")).agg(
        F.min(F.struct("intake_id", day)).alias("first")
    )
    for name, state in (("orders", orders), ("firsts", firsts)):
        run_until_caught_up(
            state.writeStream.outputMode("update")
            .option("checkpointLocation", f"{out}/{name}/checkpoint")
            .foreachBatch(changelog_writer(f"{out}/{name}"))
        )
    days = latest_state(spark, f"{out}/orders", ["day", "order_key"], ["day", "order_key", "rows"])
    new = latest_state(spark, f"{out}/firsts", ["submission"], ["submission", "first"])
    days = days.groupBy("day").agg(F.sum("rows").alias("intakes"), F.count("order_key").alias("orders"))
    new = new.groupBy("first.day").agg(F.count(F.lit(1)).alias("new_submissions"))
    return days.join(new, "day", "left").select(
        "day", "intakes", F.coalesce("new_submissions", F.lit(0)).cast("long").alias("new_submissions"), "orders"
    )


INTAKE_REPLAY_DEDUP_STREAM_SQL = """
select min(intake_id) as intake_id, count(*) as copies, min(received_at) as first_received_at,
       max(received_at) as last_received_at
from material_intake
group by order_id, employee_id, kind, quantity, unit, price, vendor, order_date, contract_path
"""

INTAKE_ARRIVALS_BY_DAY_SQL = """
with f as (
  select *, intake_id = min(intake_id) over (
      partition by order_id, employee_id, kind, quantity, unit, price, vendor, order_date, contract_path) as first
  from material_intake
)
select cast(received_at as date) as day, count(*) as intakes,
       count(case when first then 1 end) as new_submissions, count(distinct trim(order_id)) as orders
from f group by 1
"""

MATERIAL_COST_STREAM_SQL = """
with s as (
  select distinct order_id, employee_id, kind, quantity, unit, price, vendor, order_date, contract_path
  from material_intake
), c as (
  select case when regexp_matches(trim(order_id), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')
              then try_cast(round(cast(trim(order_id) as decimal(38,10)), 0) as decimal(8,0)) end as oid,
         case when regexp_matches(trim(price), '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$')
              then try_cast(round(cast(trim(price) as decimal(38,10)), 2) as decimal(18,2)) end as p
  from s
)
select cast(oid as bigint) as order_id, cast(sum(p) as decimal(28,2)) as intake_cost, count(*) as intake_lines
from c where oid is not null and p is not null group by 1
"""
