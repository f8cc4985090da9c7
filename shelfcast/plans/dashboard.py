"""Dashboard tables that break down forecast accuracy across the hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scalars import node_label
from shelfcast.operators.dashboard import (
    forecast_curves,
    largest_contributions,
    pivot_level_sales_by_date,
)
from shelfcast.operators.hierarchy import LEVELS, NODE_KEY
from shelfcast.operators.scoring import Evaluator
from shelfcast.sources.tables import DEFAULT_FORECASTER, RetailTables
from shelfcast.timeline import VALIDATION, Days

REPORTED_LEVELS = range(2, 9)
STATE_LEVEL = 2


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    start: int = VALIDATION.first,
    max_level: int = 5,
) -> DataFrame:
    """Return recent history, plus actuals and forecast from `start`, for displayed nodes up to `max_level`."""
    tables = RetailTables(spark, data_dir)
    days = Days.starting(start)
    return forecast_curves(
        tables.series, tables.calendar, tables.forecast_of(forecaster), days, max_level
    )


def full_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard time series for all twelve levels."""
    return dashboard_series(spark, data_dir, max_level=len(LEVELS))


def dashboard_node_report(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    start: int = VALIDATION.first,
) -> DataFrame:
    """Report each node's RMSSE and revenue weight for levels 2 to 8."""
    tables = RetailTables(spark, data_dir)
    evaluator = Evaluator.prepare(*tables.inputs, Days.starting(start), REPORTED_LEVELS)
    scores_df = evaluator.node_scores(tables.forecast_of(forecaster))
    return scores_df.selectExpr(*NODE_KEY, f"{node_label()} AS node", "rmsse", "weight")


def worst_nodes(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    start: int = VALIDATION.first,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` nodes per level by contribution to the forecast's WRMSSE."""
    tables = RetailTables(spark, data_dir)
    evaluator = Evaluator.prepare(*tables.inputs, Days.starting(start))
    return largest_contributions(
        evaluator.node_scores(tables.forecast_of(forecaster)), n
    )


def level_series_by_date(
    spark: SparkSession,
    data_dir: str,
    *,
    level: int = STATE_LEVEL,
    nodes: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot a level's daily sales to one column per node. The state level defaults to all calendar states."""
    tables = RetailTables(spark, data_dir)
    if nodes is None and level == STATE_LEVEL:
        nodes = sorted(tables.calendar.state_flags)
    return pivot_level_sales_by_date(
        tables.sales.series(), tables.calendar, level, nodes
    )
