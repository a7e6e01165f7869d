"""Supervisor hierarchy of in-house staff: chains to the top, cycles and subtree sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.chains import MISSING, cycle_heights, cycle_members, resolve_chains, tree_sizes
from ledgerline.plans.common import load


def _nodes(staff: DataFrame) -> DataFrame:
    links = staff.select(F.col("employee_id").alias("id"), F.col("supervisor_id").alias("next")).filter(
        F.col("id").isNotNull()
    )
    return links.withColumn("label", F.when(F.col("next").isNull(), F.lit("top")))


def chains_to_top(staff: DataFrame) -> DataFrame:
    ends = resolve_chains(_nodes(staff).dropDuplicates(["id"]))
    status = (
        F.when(F.col("end_label") == "top", F.when(F.col("steps") == 0, "top").otherwise("ok"))
        .when(F.col("end_label") == MISSING, "orphan")
        .otherwise("cycle")
    )
    return staff.select(F.col("employee_id").alias("id")).join(ends, "id", "left").select(
        F.col("id").alias("employee_id"),
        F.when(F.col("end_label") == "top", F.col("end_id")).alias("top_supervisor_id"),
        F.col("steps").cast("int").alias("depth"),
        status.alias("status"),
    )


def supervisor_chain(spark: SparkSession, root: str) -> DataFrame:
    return chains_to_top(load(spark, root, "staff")["staff"])


def _cycle_bound(staff: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ends of every chain, links among the nodes whose chain never stops)."""
    nodes = _nodes(staff).dropDuplicates(["id"])
    ends = resolve_chains(nodes)
    looping = nodes.join(ends.filter(F.col("end_label").isNull()).select("id"), "id", "left_semi")
    return ends, looping.select("id", "next")


def cycles(staff: DataFrame) -> DataFrame:
    _, looping = _cycle_bound(staff)
    members = cycle_members(looping)
    return members.groupBy("cycle_id").agg(
        F.array_sort(F.collect_list("id")).alias("members"), F.count(F.lit(1)).cast("int").alias("length")
    )


def supervisor_cycles(spark: SparkSession, root: str) -> DataFrame:
    return cycles(load(spark, root, "staff")["staff"])


def subtree_sizes(staff: DataFrame) -> DataFrame:
    """Subordinates and levels below each staff row; members of a cycle count each other.

    Cycles are cut first, which leaves trees that hang on their members.
    """
    _, looping = _cycle_bound(staff)
    members = cycle_members(looping).checkpoint()
    nodes = _nodes(staff).dropDuplicates(["id"]).select("id", "next")
    linked = nodes.join(nodes.select(F.col("id").alias("next")), "next").join(members, "id", "left_anti")
    trees = tree_sizes(nodes.select("id").join(linked.select("id", "next"), "id", "left"))

    on_cycle = members.join(trees, "id").join(looping, "id")
    totals = on_cycle.groupBy("cycle_id").agg(
        F.count(F.lit(1)).alias("length"), (F.sum(F.col("below") + 1) - 1).alias("others")
    )
    on_cycle = on_cycle.join(totals, "cycle_id")
    around = on_cycle.select("id", "others").join(cycle_heights(on_cycle.select("id", "next", "length", "height")), "id")

    sizes = trees.join(around.withColumnRenamed("height", "longest"), "id", "left").select(
        "id", F.coalesce("others", "below").alias("subordinates"), F.coalesce("longest", "height").alias("levels")
    )
    return staff.select(F.col("employee_id").alias("id")).join(sizes, "id", "left").select(
        F.col("id").alias("employee_id"),
        F.coalesce("subordinates", F.lit(0)).cast("bigint").alias("subordinates"),
        F.coalesce("levels", F.lit(0)).cast("int").alias("levels"),
    )


def supervisor_subtree_size(spark: SparkSession, root: str) -> DataFrame:
    return subtree_sizes(load(spark, root, "staff")["staff"])
