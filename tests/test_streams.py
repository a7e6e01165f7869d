"""Streams over a feed that grows file by file, out of order and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.streaming import intake_stream, payslip_stream

JOBS = [
    (intake_stream.intake_arrivals_by_day, ["day", "intakes", "new_submissions", "orders"]),
    (intake_stream.material_cost_stream, ["order_id", "intake_cost", "intake_lines"]),
]


@pytest.mark.parametrize("job, columns", JOBS)
def test_restarted_stream_equals_one_run(spark, tmp_path, job, columns):
    root = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    intake = spark.read.parquet(f"{root}/material_intake.parquet")
    quarters = intake.withColumn("quarter", F.ntile(4).over(Window.orderBy("intake_id")))
    folder = str(tmp_path / "firm" / "material_intake.parquet")
    for part in (2, 0, 3, 1):
        quarters.where(F.col("quarter") == part + 1).drop("quarter").coalesce(1).write.mode("append").parquet(folder)
        got = job(spark, str(tmp_path / "firm"), str(tmp_path / "state"))
    rows = lambda df: sorted(map(str, df.select(columns).collect()))
    assert rows(got) == rows(job(spark, root))


@pytest.mark.parametrize("job, feed", [
    (intake_stream.intake_arrivals_by_day, "material_intake"),
    (intake_stream.material_cost_stream, "material_intake"),
    (intake_stream.intake_replay_dedup_stream, "material_intake"),
    (payslip_stream.payslip_entry_stream, "payslip_entry"),
])
def test_small_files_that_wait_together_are_one_batch(spark, tmp_path, job, feed):
    rows = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{feed}.parquet")
    rows.repartition(5).write.parquet(str(tmp_path / "firm" / f"{feed}.parquet"))
    job(spark, str(tmp_path / "firm"), str(tmp_path / "state"))
    assert {p.name for p in (tmp_path / "state").rglob("batch=*")} == {"batch=0"}
