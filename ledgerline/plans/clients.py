"""Merging client records that belong to one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import name_key
from ledgerline.operators.groups import linked_groups
from ledgerline.plans.common import load
from ledgerline.session import fresh_dir


def matching_keys(client: DataFrame) -> DataFrame:
    """What two records of one customer share: the surname together with the e-mail address or the phone number.

    Case and surrounding white space do not matter, nor how a phone number is written: its last nine digits count.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = {"email": F.nullif(name_key(F.col("email")), F.lit("")), "phone": F.when(F.length(digits) >= 9, F.right(digits, F.lit(9)))}
    name = F.nullif(name_key(F.col("last_name")), F.lit(""))
    key = lambda kind, contact: F.when(name.isNotNull() & contact.isNotNull(), F.struct(F.lit(kind).alias("kind"), name.alias("name"), contact.alias("contact")))
    return client.select(F.col("client_id").alias("id"), F.explode(F.array(*(key(*c) for c in contacts.items()))).alias("key")).filter("key IS NOT NULL")


def merge_clients(spark: SparkSession, t: dict[str, DataFrame], out: str) -> DataFrame:
    """Write ``client`` with one record per customer, the one with the smallest id, and ``job_order`` with its orders moved there.

    Returns every client_id with its ``survivor_id`` and the orders that stood under it before.
    """
    lowest = linked_groups(matching_keys(t["client"])).toDF("client_id", "survivor_id")
    t["client"].distinct().join(lowest, "client_id", "left_anti").select(*t["client"].columns).write.mode("errorifexists").parquet(f"{out}/client")
    moved = t["job_order"].join(lowest, "client_id", "left").withColumn("client_id", F.coalesce("survivor_id", "client_id"))
    moved.select(*t["job_order"].columns).write.mode("errorifexists").parquet(f"{out}/job_order")
    orders = t["job_order"].groupBy("client_id").agg(F.count(F.lit(1)).alias("orders"))
    found = t["client"].select("client_id").distinct().join(lowest, "client_id", "left").join(orders, "client_id", "left")
    return found.select("client_id", F.coalesce("survivor_id", "client_id").alias("survivor_id"), F.coalesce("orders", F.lit(0)).alias("orders"))


def merge_duplicate_clients(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return merge_clients(spark, load(spark, root, "client", "job_order"), out or fresh_dir(spark, "merge-clients"))
