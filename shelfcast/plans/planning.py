"""Planning jobs: price scenarios, prediction intervals, reconciliation and intermittent demand."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.encodings import encoding_profiles
from shelfcast.operators.features import expand_profiles
from shelfcast.operators.frames import derive, summarize, union_all
from shelfcast.operators.planning import intermittent_demand, prediction_intervals
from shelfcast.operators.prices import price_profiles
from shelfcast.operators.reconciliation import reconcile
from shelfcast.operators.recursion import get_required_days, forecast_by_week
from shelfcast.runtime import run_concurrently, materialize
from shelfcast.sources.tables import DEFAULT_FORECASTER, RetailTables
from shelfcast.timeline import HORIZON, Days


def price_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    changes_pct: Sequence[int] = (-10, 0, 10),
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast units and revenue per series, applying each percentage change to all future prices.

    Changes take effect the week after the last observed day, and all price features are recomputed.
    """
    tables = RetailTables(spark, data_dir, model_dir)
    series, calendar, prices_df = tables.inputs
    future_days = series.days.following()
    last_known_week = calendar.through_week_of(series.days.last).weeks[-1]
    encodings = materialize(
        encoding_profiles(series, calendar, future_days.first - HORIZON)
    )

    def forecast_scenario(change_pct: int) -> DataFrame:
        factor_expr = f"if(wm_yr_wk > {last_known_week.key}, 1 + {change_pct} / 100, 1)"
        price_features = price_profiles(
            series,
            calendar,
            derive(prices_df, {"sell_price": f"sell_price * {factor_expr}"}),
        )
        features_df = expand_profiles(
            series,
            calendar,
            encodings,
            price_features,
            get_required_days(future_days.first),
        )
        features_df = materialize(features_df.where(tables.trees.has_model))
        daily_prices_df = (
            features_df.where(future_days.covers())
            .select("id", "d", "dept_id", "sell_price")
            .hint("merge")
        )
        forecast_df = forecast_by_week(
            features_df, tables.trees, future_days.first
        ).join(daily_prices_df, ["id", "d"])
        agg_exprs = {
            "units": "sum(predictions)",
            "revenue": "coalesce(sum(predictions * sell_price), 0D)",
        }
        series_totals_df = summarize(
            forecast_df, ["id", "store_id", "dept_id"], agg_exprs
        )
        return series_totals_df.selectExpr(f"{change_pct} AS change_pct", "*")

    return union_all(
        run_concurrently(
            spark,
            [partial(forecast_scenario, change_pct) for change_pct in changes_pct],
        )
    )


def reconcile_hierarchy_forecast(
    spark: SparkSession, data_dir: str, *, forecaster: str = DEFAULT_FORECASTER
) -> DataFrame:
    """Reconcile series forecasts with upper-level weekday means into a coherent hierarchical forecast."""
    tables = RetailTables(spark, data_dir)
    future_days = tables.sales.days.following()
    return reconcile(
        tables.sales.series(Days.before(future_days.first)),
        tables.forecast_of(forecaster),
        future_days,
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    forecaster: str = DEFAULT_FORECASTER,
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Estimate medians and prediction intervals for the future period from the last 28 days of errors."""
    tables = RetailTables(spark, data_dir)
    future_days = tables.sales.days.following()
    forecast_df = tables.forecast_of(forecaster)
    return prediction_intervals(
        tables.series,
        forecast_df,
        Days.before(future_days.first),
        future_days,
        percentiles,
    )


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, *, smoothing: float = 0.1
) -> DataFrame:
    """Measure each series' demand intermittency and variability, and forecast it with Croston's method."""
    return intermittent_demand(RetailTables(spark, data_dir).sales.series(), smoothing)
