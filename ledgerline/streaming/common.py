"""Stream plumbing: file-stream sources, an idempotent changelog sink and its latest state.

Streaming aggregations run in update mode.  Each micro-batch's updated rows
are written to their own folder named by the batch id, overwritten if the
batch is replayed after a failure, so the sink is exactly-once.  The current
state of a key is its row from the latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerline.session import is_folder
from ledgerline.sources.tables import table_path
from ledgerline.spec import spec_for


def stream_table(spark: SparkSession, root: str, name: str, bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Read a table as a stream under the declared schema.

    A table is a folder to which files are added, or a single file.  Every micro-batch loads and stores the state of all
    partitions, so batches are measured by size: many small files that wait together are one batch.
    """
    stream = spark.readStream.schema(spec_for(name).schema).option("maxBytesPerTrigger", bytes_per_trigger)
    path = table_path(root, name)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def changelog_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    return write


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop; a rerun resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def latest_state(spark: SparkSession, out: str, keys: list[str], columns: list[str]) -> DataFrame:
    updates = spark.read.parquet(f"{out}/updates")
    rest = [c for c in columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch")).alias("s"))
    return latest.select(*keys, *[F.col(f"s.{c}").alias(c) for c in rest]).select(*columns)


def submission_columns(columns: list[str]) -> list[str]:
    """Intake columns that identify a submission: all but the arrival id and time."""
    return [c for c in columns if c not in ("intake_id", "received_at")]


def submission_key(columns: list[str]) -> F.Column:
    """Exact text key of a submission; null fields are left out, so nulls compare equal."""
    return F.to_json(F.struct(*[F.col(c) for c in submission_columns(columns)]))
