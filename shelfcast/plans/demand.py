"""Demand reports covering sales uplift, revenue, price response and sales distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand
from shelfcast.operators.panel import training_days
from shelfcast.sources.tables import RetailTables
from shelfcast.timeline import FIRST_YEAR, VALIDATION


def _load_training_days(tables: RetailTables) -> DataFrame:
    return training_days(
        tables.sales.series(), tables.calendar, VALIDATION.first, FIRST_YEAR
    )


def _load_weekly_sales(tables: RetailTables) -> DataFrame:
    return demand.weekly_sales(tables.sales.series(), tables.calendar, tables.prices)


def snap_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales on SNAP (food benefit) days and non-SNAP days, by state and department."""
    return demand.benefit_day_lift(_load_training_days(RetailTables(spark, data_dir)))


def event_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each calendar event's sales uplift over non-event days, by store and category."""
    return demand.event_lift(_load_training_days(RetailTables(spark, data_dir)))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units, revenue and share of store revenue by store, department and week."""
    return demand.department_revenue(_load_weekly_sales(RetailTables(spark, data_dir)))


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how weekly unit sales respond to price changes, by store and department."""
    return demand.response_to_price_changes(
        _load_weekly_sales(RetailTables(spark, data_dir))
    )


def price_elasticity(
    spark: SparkSession, data_dir: str, *, cutoff: int = VALIDATION.first
) -> DataFrame:
    """Estimate the within-series price elasticity of weekly demand, by state and department."""
    return demand.price_elasticities(
        _load_weekly_sales(RetailTables(spark, data_dir)), cutoff
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of daily per-series sales for levels 1 to 9."""
    return demand.sales_percentiles(RetailTables(spark, data_dir).sales.series())


def approx_items_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items sold per week and node for levels 1 to 9."""
    tables = RetailTables(spark, data_dir)
    return demand.items_sold(tables.sales.series(), tables.calendar)
