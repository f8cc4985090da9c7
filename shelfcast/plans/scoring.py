"""Jobs that compute a forecast's hierarchical score (WRMSSE) and its intermediate tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.feed import revise_series, winning_reports
from shelfcast.operators.forecasts import forecast_coverage, join_actuals
from shelfcast.operators.hierarchy import NODE_KEY, node_daily_sales
from shelfcast.operators.prices import daily_sales_with_prices
from shelfcast.operators.scoring import (
    WEIGHT_DAYS,
    Evaluator,
    compute_node_mse,
    compute_node_scales,
    compute_node_weights,
    compute_rmsse,
)
from shelfcast.operators.submission import lines_to_forecast
from shelfcast.runtime import run_concurrently, resolve_work_dir
from shelfcast.sources.stored import write_table
from shelfcast.sources.tables import DEFAULT_FORECASTER, RetailTables
from shelfcast.timeline import FUTURE, VALIDATION, Days

log = logging.getLogger(__name__)


def hierarchy_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily sales for every node in the 12 hierarchy levels."""
    return node_daily_sales(RetailTables(spark, data_dir).series)


def daily_revenue(
    spark: SparkSession, data_dir: str, *, cutoff: int = VALIDATION.first
) -> DataFrame:
    """Compute daily revenue per series from weekly prices for the 28 days before `cutoff`."""
    tables = RetailTables(spark, data_dir)
    days = Days.before(cutoff, WEIGHT_DAYS)
    return daily_sales_with_prices(
        tables.sales.series(days), tables.calendar, tables.prices, days
    )


def revenue_weights(
    spark: SparkSession, data_dir: str, *, cutoff: int = VALIDATION.first
) -> DataFrame:
    """Weight every node by its share of its level's revenue in the 28 days before `cutoff`."""
    tables = RetailTables(spark, data_dir)
    series = tables.sales.series(Days.before(cutoff, WEIGHT_DAYS))
    return compute_node_weights(series, tables.calendar, tables.prices, cutoff)


def naive_scale(
    spark: SparkSession, data_dir: str, *, cutoff: int = VALIDATION.first
) -> DataFrame:
    """Compute each node's RMSSE scale: the mean squared day-to-day change in its training sales."""
    return compute_node_scales(RetailTables(spark, data_dir).series, cutoff)


def align_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    start: int = VALIDATION.first,
) -> DataFrame:
    """Join actual sales to a forecast on series and day for the 28 days from `start`."""
    tables = RetailTables(spark, data_dir)
    days = Days.starting(start)
    return join_actuals(tables.sales.series(days), tables.forecast_of(forecaster), days)


def node_rmsse(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    start: int = VALIDATION.first,
) -> DataFrame:
    """Compute a forecast's root mean squared scaled error (RMSSE) for every node."""
    tables = RetailTables(spark, data_dir)
    mse_df = compute_node_mse(
        tables.series, tables.forecast_of(forecaster), Days.starting(start)
    )
    return compute_rmsse(mse_df, compute_node_scales(tables.series, start)).selectExpr(
        *NODE_KEY, "mse", "scale", "rmsse"
    )


def score_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    start: int = VALIDATION.first,
) -> DataFrame:
    """Score a forecast for the 28 days from `start`, per hierarchy level and overall.

    Missing, duplicate and unknown keys do not fail the job, but their counts are logged.
    """
    tables = RetailTables(spark, data_dir)
    days = Days.starting(start)

    def log_coverage() -> None:
        counts = forecast_coverage(
            tables.forecast_of(forecaster), tables.products, days
        ).first()
        log_level = logging.WARNING if any(counts) else logging.INFO
        log.log(
            log_level,
            "Keys of %s: %d missing, %d repeated, %d unknown",
            forecaster,
            *counts,
        )

    evaluator, _ = run_concurrently(
        spark, [lambda: Evaluator.prepare(*tables.inputs, days), log_coverage]
    )
    return evaluator.score(tables.forecast_of(forecaster))


def forecaster_leaderboard(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Rank all forecasters at each level, and save the scales and weights for scoring later forecasts."""
    tables = RetailTables(spark, data_dir)
    evaluator = Evaluator.prepare(*tables.inputs)
    benchmarks_df = write_table(
        evaluator.benchmarks, f"{resolve_work_dir(spark, work_dir)}/node_benchmarks"
    )
    return replace(evaluator, benchmarks=benchmarks_df).leaderboard(tables.forecasts)


def score_submission_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation rows in the per-store submission files."""
    tables = RetailTables(spark, data_dir)
    return Evaluator.prepare(*tables.inputs).score(
        lines_to_forecast(tables.submission_lines)
    )


def score_future_against_feed(
    spark: SparkSession, data_dir: str, *, forecaster: str = DEFAULT_FORECASTER
) -> DataFrame:
    """Score a forecast for the future period against the latest actuals from the sales feed."""
    tables = RetailTables(spark, data_dir)
    latest_reports_df = winning_reports(tables.feed, tables.products, tables.days)
    updated_series = revise_series(
        tables.sales.series(), latest_reports_df, tables.days.last
    )
    evaluator = Evaluator.prepare(
        updated_series, tables.calendar, tables.prices, FUTURE
    )
    return evaluator.score(tables.forecast_of(forecaster))
