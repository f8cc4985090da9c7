"""Run streaming queries with `foreachBatch` handlers, and replay tables as streams.

Late reports and prices must never be dropped, so a watermark could never evict state from Spark's
state store. The jobs keep their state in partitioned Parquet tables instead, and every handler
is idempotent when a batch is reprocessed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources import files

REPLAY_BATCHES = 3
BYTES_PER_FILE = 64 << 20

BatchHandler = Callable[[DataFrame, int], object]


def idempotent_sum_sql(column: str) -> str:
    """Build a SQL aggregate that sums `column` over an existing row and a new row flagged `is_new`.

    If both rows have the same `batch_id`, the batch was already applied and the existing value is kept.
    """
    already_applied = "count(*) > 1 AND min(batch_id) = max(batch_id)"
    return f"if({already_applied}, sum({column}) FILTER (WHERE is_new IS NULL), sum({column}))"


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint_dir`.

    `every` is the processing-time trigger interval, such as "5 minutes". If it is omitted, the
    query processes all available data and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def run_available_now(
    stream: DataFrame, handler: BatchHandler, checkpoint_dir: str
) -> None:
    """Process all data that has arrived since the last run, blocking until done."""
    start(stream, handler, checkpoint_dir).awaitTermination()


def files_per_batch(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    """Return the `maxFilesPerTrigger` needed to process `n_files` in about `n_batches` micro-batches."""
    return max(1, math.ceil(n_files / n_batches))


def replay(
    table: DataFrame, n_bytes: int, time_column: str, landing_dir: str
) -> DataFrame:
    """Range-partition an archived table of `n_bytes` into files by time, and read them as a stream.

    The files are written only once, so a query resuming from a checkpoint sees the same files.
    """
    spark = table.sparkSession
    if not files.exists(spark, f"{landing_dir}/_complete"):
        n_files = REPLAY_BATCHES * max(
            1, math.ceil(n_bytes / REPLAY_BATCHES / BYTES_PER_FILE)
        )
        indexed_df = table.withColumn("position", F.monotonically_increasing_id())
        partitioned_df = indexed_df.repartitionByRange(
            n_files, time_column, "position"
        ).drop("position")
        files.write_over(partitioned_df, landing_dir)
        files.write_text(spark, f"{landing_dir}/_complete", "")
    max_files = files_per_batch(len(files.list_names(spark, landing_dir)))
    return (
        spark.readStream.schema(table.schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(landing_dir)
    )
