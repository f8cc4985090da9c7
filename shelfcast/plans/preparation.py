"""Jobs that build the calendar, product table and daily panel from raw sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scalars import text
from shelfcast.operators.calendar import calendar_features
from shelfcast.operators.frames import union_all
from shelfcast.operators.panel import long_sales, sales_panel
from shelfcast.operators.quality import profile_columns, profile_day_columns
from shelfcast.runtime import resolve_work_dir
from shelfcast.sources.raw_csv import export_sources, has_csv_sources, stage_sources
from shelfcast.sources.staging import StagedFeatures
from shelfcast.sources.tables import CALENDAR, PRICES, SALES, RetailTables
from shelfcast.timeline import Days


def profile_tables(tables: RetailTables) -> DataFrame:
    """Return one row per sales, calendar and price column, with control totals for load validation."""
    profiles = [
        (SALES, profile_columns(tables.products)),
        (SALES, profile_day_columns(tables.sales.series(), tables.sales.day_labels)),
        (CALENDAR, profile_columns(tables.raw(CALENDAR))),
        (PRICES, profile_columns(tables.raw(PRICES))),
    ]
    return union_all(
        df.selectExpr(f"{text(table_name)} AS table_name", "*")
        for table_name, df in profiles
    )


def ingest_raw_files(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stage the sales, calendar and price CSV files as Parquet, and profile the result.

    If `data_dir` contains Parquet tables instead, they are exported to CSV first.
    """
    output_dir = resolve_work_dir(spark, work_dir)
    source_dir = data_dir
    if not has_csv_sources(spark, data_dir):
        source_dir = f"{output_dir}/sources"
        export_sources(RetailTables(spark, data_dir), source_dir)
    return profile_tables(stage_sources(spark, source_dir, f"{output_dir}/tables"))


def prepare_calendar(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Stage the calendar with integer day indexes and the date features used by the models."""
    calendar_df = calendar_features(RetailTables(spark, data_dir).raw(CALENDAR))
    return StagedFeatures(spark, resolve_work_dir(spark, work_dir)).stage_calendar(
        calendar_df
    )


def unpivot_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sales history to one row per series and day, keeping zeros and nulls."""
    return long_sales(RetailTables(spark, data_dir).sales.series())


def build_sales_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    first_added: int | None = None,
    last_added: int | None = None,
) -> DataFrame:
    """Build the daily panel from each series' first sale onward, with future days and calendar columns.

    By default, the 28 days after the sales history are appended.
    """
    tables = RetailTables(spark, data_dir)
    future_days = tables.sales.days.following()
    added_days = Days(first_added or future_days.first, last_added or future_days.last)
    return sales_panel(tables.sales.series(), tables.calendar, added_days)


def products_by_state(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage each series' IDs and release day by state. If `state` is set, overwrite only that partition."""
    series = RetailTables(spark, data_dir).sales.series().in_state(state)
    return StagedFeatures(spark, resolve_work_dir(spark, work_dir)).stage_products(
        series
    )
