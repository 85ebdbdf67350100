"""Read input tables as file streams and run Structured Streaming jobs over them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.paths import is_folder
from ledgerfold.sources.schemas import SCHEMAS
from ledgerfold.sources.tables import nullify_non_finite, table_path
from ledgerfold.workspace import materialize

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size options for a streaming job.

    By default the job processes all available files in one micro-batch and returns.
    ``files_per_batch`` limits the files per micro-batch, oldest first. With an ``interval``
    such as ``"1 minute"`` the job runs on a processing-time trigger until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, pace: Pace
) -> DataFrame:
    """Read a table's Parquet files as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    path = table_path(data_dir, table_name)
    # The file source requires a directory or a glob, so match a single file with a glob.
    pattern = path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    return nullify_non_finite(reader.parquet(pattern))


def run_stream(
    stream_df: DataFrame, job_dir: str, batch_handler: BatchHandler, pace: Pace
) -> None:
    """Run a streaming query that calls ``batch_handler`` on each micro-batch.

    The checkpoint is stored under ``job_dir``. On restart, Spark replays the unfinished batch with
    the same rows and batch ID. Jobs use that ID as the version of their stored tables, which skip
    versions they already have, giving exactly-once semantics.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{job_dir}/progress")
        .foreachBatch(batch_handler)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_aggregation(
    agg_df: DataFrame, job_dir: str, batch_handler: BatchHandler, pace: Pace
) -> None:
    """Run a streaming aggregation with :func:`run_stream`, passing updated rows to the handler.

    Spark commits state only as rows are produced, and fails a partially consumed batch. Each
    batch is therefore materialized first, even a replayed batch that the handler will skip.
    """
    run_stream(
        agg_df,
        job_dir,
        lambda batch_df, batch_id: batch_handler(materialize(batch_df), batch_id),
        pace,
    )
