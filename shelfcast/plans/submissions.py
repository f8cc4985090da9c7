"""Jobs that build the per-store files and the final submission from forecasts or raw source files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.models import StoreTrees, get_store_ids
from shelfcast.operators.recursion import get_required_days, forecast_by_week
from shelfcast.operators.submission import (
    FILE_SUFFIX,
    WINDOWS,
    step_columns,
    submission_lines,
)
from shelfcast.runtime import run_concurrently, resolve_work_dir
from shelfcast.sources import files
from shelfcast.sources.raw_csv import (
    FILE_NAMES,
    export_sources,
    has_csv_sources,
    stage_sources,
)
from shelfcast.sources.staging import StagedFeatures
from shelfcast.sources.submission_files import (
    merge_files,
    read_lines,
    read_submission,
    restore_files,
    write_store_files,
)
from shelfcast.sources.tables import DEFAULT_FORECASTER, SUBMISSION_LINES, RetailTables

STORE_FILES_DIR = "partial_submissions"
FINAL_FILE = "final_submission.csv"

log = logging.getLogger(__name__)


def export_partial_submissions(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    work_dir: str | None = None,
) -> DataFrame:
    """Write a daily forecast as one CSV per store and window, with one row per series."""
    tables = RetailTables(spark, data_dir)
    output_dir = f"{resolve_work_dir(spark, work_dir)}/{STORE_FILES_DIR}"
    write_store_files(
        submission_lines(tables.forecast_of(forecaster), tables.products), output_dir
    )
    store_id_expr = "regexp_replace(file_name, '_[^_]*$', '') AS store_id"
    return read_lines(spark, output_dir).selectExpr(
        "id", store_id_expr, *step_columns()
    )


def merge_final_submission(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Merge a directory of per-store CSV forecast files into the final submission.

    If the directory holds their rows as a table instead, the files are first restored from that table.
    """
    input_dir = data_dir
    final_path = f"{resolve_work_dir(spark, work_dir)}/{FINAL_FILE}"
    names = files.list_names(spark, data_dir)
    if f"{SUBMISSION_LINES}.parquet" in names or not any(
        name.endswith(FILE_SUFFIX) for name in names
    ):
        input_dir = f"{resolve_work_dir(spark)}/{STORE_FILES_DIR}"
        restore_files(RetailTables(spark, data_dir).submission_lines, input_dir)
    merge_files(spark, input_dir, final_path)
    return read_submission(spark, final_path)


def _run_pending_stages(
    spark: SparkSession, work_dir: str, **stages: Callable[[], object]
) -> None:
    """Run `stages` concurrently, skipping any that have a completion marker in `work_dir`."""

    def run_stage(name: str) -> None:
        marker_path = f"{work_dir}/finished/{name}"
        if files.exists(spark, marker_path):
            log.info("Stage %s is already finished", name)
        else:
            stages[name]()
            files.write_text(spark, marker_path, "")

    run_concurrently(spark, [partial(run_stage, name) for name in stages])


def build_submission(
    tree_nodes: DataFrame,
    source_dir: str,
    work_dir: str,
    output_dir: str,
    file_names: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Build the final submission from the CSV sources using the saved models in `tree_nodes`.

    Each stage overwrites its own output and writes a completion marker to `work_dir`, so an
    interrupted run can be resumed and reruns only incomplete stages. Use a new `work_dir` when
    the sources or models change.
    """
    spark = tree_nodes.sparkSession
    tables = RetailTables(spark, f"{work_dir}/tables")
    staged = StagedFeatures(spark, work_dir)
    store_files_dir = f"{output_dir}/{STORE_FILES_DIR}"
    final_path = f"{output_dir}/{FINAL_FILE}"
    run_stages = partial(_run_pending_stages, spark, work_dir)

    def forecast_window(window: str) -> None:
        products = staged.products.read()
        start = WINDOWS[window].first
        trees = StoreTrees(tree_nodes, get_store_ids(products))
        features = staged.load(days=get_required_days(start)).where(trees.has_model)
        forecast = forecast_by_week(features, trees, start).selectExpr(
            "id", "d", "predictions"
        )
        files.write_over(forecast, f"{work_dir}/forecast/{window}")

    def export_store_files() -> None:
        forecast = spark.read.parquet(
            *(f"{work_dir}/forecast/{window}" for window in WINDOWS)
        )
        write_store_files(
            submission_lines(forecast, staged.products.read()), store_files_dir
        )

    run_stages(
        ingest=lambda: stage_sources(spark, source_dir, tables.folder, file_names)
    )
    run_stages(
        calendar=lambda: staged.stage_calendar(tables.calendar.table),
        products=lambda: staged.stage_products(tables.series),
        price_features=lambda: staged.stage_price_features(*tables.inputs),
        sales_features=lambda: staged.stage_sales_features(
            tables.series, tables.calendar
        ),
    )
    run_stages(
        **{f"forecast_{window}": partial(forecast_window, window) for window in WINDOWS}
    )
    run_stages(export=export_store_files)
    run_stages(merge=lambda: merge_files(spark, store_files_dir, final_path))
    return read_submission(spark, final_path)


def raw_files_to_submission(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from the sales, calendar and price CSVs to the final submission.

    If `data_dir` holds Parquet tables, they are first exported to CSV. Trained models are loaded
    from `model_dir` if given, otherwise from the tree table in `data_dir`.
    """
    tables, run_dir, source_dir = (
        RetailTables(spark, data_dir, model_dir),
        resolve_work_dir(spark, work_dir),
        data_dir,
    )
    if not has_csv_sources(spark, data_dir):
        source_dir = f"{run_dir}/sources"
        _run_pending_stages(
            spark, run_dir, deliver=lambda: export_sources(tables, source_dir)
        )
    return build_submission(tables.tree_nodes, source_dir, run_dir, f"{run_dir}/output")
