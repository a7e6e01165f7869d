"""Current state of every payslip from the entry feed, kept by a streaming aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import fresh_dir
from ledgerline.streaming.common import changelog_writer, latest_state, run_until_caught_up, stream_table

MEASURES = ["hours_worked", "wage", "paid_leave", "unpaid_leave", "bonus"]
COLUMNS = ["employee_id", "period", *MEASURES, "entry_id", "entered_at", "entries"]


def payslip_entry_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Winning entry (latest entered_at, then entry_id) per worker and month, with entry counts.

    The state per (employee_id, period) is the best entry so far and a count;
    late corrections simply win when their entry time is greater.  Pass the
    same ``out`` to resume from the checkpoint.
    """
    out = out or fresh_dir(spark, "payslip-entry-stream")
    feed = stream_table(spark, root, "payslip_entry")
    best = F.max_by(F.struct(*MEASURES, "entry_id", "entered_at"), F.struct("entered_at", "entry_id"))
    state = (
        feed.groupBy("employee_id", "period")
        .agg(best.alias("w"), F.count(F.lit(1)).alias("entries"))
        .select(
            "employee_id", "period",
            *[F.col(f"w.{c}").alias(c) for c in (*MEASURES, "entry_id", "entered_at")],
            "entries",
        )
    )
    run_until_caught_up(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(changelog_writer(out))
    )
    return latest_state(spark, out, ["employee_id", "period"], COLUMNS)


PAYSLIP_ENTRY_STREAM_SQL = """
select employee_id, period, hours_worked, wage, paid_leave, unpaid_leave, bonus, entry_id, entered_at, entries
from (
  select *, row_number() over (partition by employee_id, period order by entered_at desc, entry_id desc) as rn,
         count(*) over (partition by employee_id, period) as entries
  from payslip_entry) where rn = 1
"""
