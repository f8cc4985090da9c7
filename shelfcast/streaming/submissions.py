"""Stream per-store forecast files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.frames import summarize
from shelfcast.operators.submission import FILE_SUFFIX, step_columns
from shelfcast.runtime import materialize, resolve_work_dir
from shelfcast.sources import files
from shelfcast.sources.stored import PartitionedTable
from shelfcast.sources.submission_files import load_lines, read_lines, restore_files
from shelfcast.sources.tables import RetailTables
from shelfcast.streaming.runner import run_available_now, files_per_batch

# IDs end with the store and window, so each new (store, window) pair gets its own partition.
# Hashing only serves to cap the partition count when IDs are malformed.
MAX_BUCKETS = 16_384
_BUCKET = f"int(pmod(xxhash64(substring_index(id, '_', -3)), {MAX_BUCKETS}))"


def _deduplicate_lines(lines: DataFrame, count_expr: str) -> DataFrame:
    steps = step_columns()
    agg_exprs = {
        "line": f"max(struct(file_name, {', '.join(steps)}))",
        "n_lines": count_expr,
        "batch_id": "max(batch_id)",
    }
    step_exprs = [f"line.{step}" for step in steps]
    return summarize(lines, ["id"], agg_exprs).selectExpr(
        "id",
        "line.file_name",
        "n_lines",
        *step_exprs,
        "batch_id",
        f"{_BUCKET} AS bucket",
    )


def _merge_batch(stored_and_new: DataFrame) -> DataFrame:
    """Merge existing and new rows by id. Matching batch IDs mean the lines were already counted."""
    return _deduplicate_lines(
        stored_and_new, "if(min(batch_id) = max(batch_id), max(n_lines), sum(n_lines))"
    )


class CurrentLinesHandler:
    """Batch handler that keeps one line per id in `table`, taken from the file whose name sorts last."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = PartitionedTable(spark, path, "bucket")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch by id and upsert it into `table`."""
        deduped_df = _deduplicate_lines(
            batch_df.selectExpr("*", f"{batch_id}L AS batch_id"), "count(*)"
        )
        self.table.merge(materialize(deduped_df), ["id"], _merge_batch)


def stream_submission_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest per-store forecast files as they arrive, keeping one current line per id."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/submission_stream"
    landing_dir = f"{job_dir}/arrivals"
    handler = CurrentLinesHandler(spark, f"{job_dir}/current_lines")
    if not files.exists(spark, landing_dir):
        restore_files(RetailTables(spark, data_dir).submission_lines, landing_dir)
    if n_files := sum(
        name.endswith(FILE_SUFFIX) for name in files.list_names(spark, landing_dir)
    ):
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch(n_files))
        run_available_now(
            load_lines(reader, landing_dir), handler, f"{job_dir}/checkpoint"
        )
    else:
        handler(read_lines(spark, landing_dir), batch_id=0)
    return handler.table.read().drop("batch_id", "bucket")
