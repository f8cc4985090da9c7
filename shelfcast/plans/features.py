"""Price and sales features, alone and as the assembled model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.encodings import assortment, target_encode
from shelfcast.operators.features import feature_rows
from shelfcast.operators.frames import cast_by_type, select_columns
from shelfcast.operators.panel import mask_holdout
from shelfcast.operators.prices import filter_prices_by_state
from shelfcast.operators.rolling import (
    RECENT_MEANS,
    compute_rolling_means,
    get_horizon_mean_specs,
    impute_rolling_means,
)
from shelfcast.runtime import resolve_work_dir
from shelfcast.sources.staging import StagedFeatures
from shelfcast.sources.stored import PartitionedTable
from shelfcast.sources.tables import RetailTables
from shelfcast.timeline import FIRST_YEAR, HORIZON, VALIDATION

COMPACT_NAMES = ("id", "store_id", "d", "sales", "snap", "n_items", "sell_price")
COMPACT_PREFIXES = ("rolling_mean_", "avg_", "std_", "price_")


def recent_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two short-term rolling means that a recursive forecast updates every week."""
    series = RetailTables(spark, data_dir).sales.series()
    return compute_rolling_means(series, RECENT_MEANS).selectExpr(
        "id", "d", *RECENT_MEANS
    )


def horizon_rolling_means(
    spark: SparkSession, data_dir: str, *, horizon: int = HORIZON
) -> DataFrame:
    """Compute the long-term and day-of-month rolling means, available a full horizon in advance."""
    tables = RetailTables(spark, data_dir)
    mean_specs = get_horizon_mean_specs(tables.calendar, horizon)
    return compute_rolling_means(tables.sales.series(), mean_specs).selectExpr(
        "id", "d", *mean_specs
    )


def imputed_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing rolling means with per-series averages, for models that cannot handle nulls."""
    return impute_rolling_means(RetailTables(spark, data_dir).series)


def target_encodings(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = VALIDATION.first,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Add series- and group-level target encodings from the training period to each daily row."""
    tables = RetailTables(spark, data_dir)
    return target_encode(
        tables.series, tables.calendar, cutoff=cutoff, first_year=first_year
    )


def assortment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count released items per store, department and day."""
    tables = RetailTables(spark, data_dir)
    return assortment(tables.sales.series().products, tables.days)


def price_features(
    spark: SparkSession,
    data_dir: str,
    *,
    state: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage the weekly price features by state. Given a `state`, replace only that one."""
    tables = RetailTables(spark, data_dir)
    staging = StagedFeatures(spark, resolve_work_dir(spark, work_dir))
    series = tables.sales.series().in_state(state)
    return staging.stage_price_features(
        series, tables.calendar, filter_prices_by_state(tables.prices, state)
    )


def sales_features(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: int = VALIDATION.first,
    first_year: int = FIRST_YEAR,
    state: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stage the 16 daily sales features by store. Given a `state`, replace only its stores."""
    tables = RetailTables(spark, data_dir)
    series = tables.sales.series().in_state(state)
    staging = StagedFeatures(spark, resolve_work_dir(spark, work_dir))
    return staging.stage_sales_features(series, tables.calendar, cutoff, first_year)


def feature_table(
    spark: SparkSession, data_dir: str, *, cutoff: int = VALIDATION.first
) -> DataFrame:
    """Assemble the model input of all stores: ids, calendar, price and sales features."""
    return feature_rows(*RetailTables(spark, data_dir).inputs, cutoff=cutoff)


def load_store_features(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "CA_1",
    work_dir: str | None = None,
) -> DataFrame:
    """Stage the feature tables for all stores, then load one store without scanning the others."""
    staging = StagedFeatures(spark, resolve_work_dir(spark, work_dir))
    staging.stage_all(*RetailTables(spark, data_dir).inputs)
    return staging.load(store)


def compact_feature_export(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = COMPACT_NAMES,
    prefixes: Sequence[str] = COMPACT_PREFIXES,
    work_dir: str | None = None,
) -> DataFrame:
    """Write selected features in single precision, partitioned by store, with holdout sales masked."""
    features_df = feature_rows(*RetailTables(spark, data_dir).inputs, by_store=True)
    selected_df = select_columns(
        mask_holdout(features_df, VALIDATION.first), [*names, "store_id"], prefixes
    )
    table = PartitionedTable(
        spark, f"{resolve_work_dir(spark, work_dir)}/compact_features", "store_id"
    )
    table.replace(cast_by_type(selected_df, "double", "float"))
    return table.read()
