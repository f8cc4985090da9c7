"""Backtests of a baseline and the saved per-store models against historical sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.diagnostics import ablation, error_growth
from shelfcast.operators.forecasts import seasonal_naive
from shelfcast.operators.frames import union_all
from shelfcast.operators.recursion import get_required_days
from shelfcast.operators.scoring import Evaluator
from shelfcast.plans.forecasting import load_scorable_features, saved_model_forecast
from shelfcast.runtime import run_concurrently, materialize, resolve_work_dir
from shelfcast.sources.stored import write_table
from shelfcast.sources.tables import RetailTables
from shelfcast.timeline import HORIZON, VALIDATION, Days


def seasonal_naive_backtest(
    spark: SparkSession, data_dir: str, *, start: int = VALIDATION.first
) -> DataFrame:
    """Score the seasonal naive baseline (sales lagged by 28 days), which any model should outperform."""
    tables = RetailTables(spark, data_dir)
    days = Days.starting(start)
    return Evaluator.prepare(*tables.inputs, days).score(
        seasonal_naive(tables.series, days)
    )


def saved_model_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = VALIDATION.first,
    model_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Forecast 28 days from `start` with the saved models, and write the forecast and its scores."""
    tables = RetailTables(spark, data_dir, model_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    forecast_df = saved_model_forecast(tables, start).selectExpr(
        "id", "d", "predictions"
    )
    saved_forecast_df = write_table(forecast_df, f"{output_dir}/forecast")
    scores_df = Evaluator.prepare(*tables.inputs, Days.starting(start)).score(
        saved_forecast_df
    )
    return write_table(scores_df, f"{output_dir}/scores")


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, *, n_origins: int = 3
) -> DataFrame:
    """Backtest the saved models on consecutive horizons, ending with the validation period.

    Encodings, scales and weights are recomputed for each origin to prevent data leakage.
    """
    tables = RetailTables(spark, data_dir)

    def run_backtest(start: int) -> DataFrame:
        forecast_df = saved_model_forecast(tables, start)
        scores_df = Evaluator.prepare(*tables.inputs, Days.starting(start)).score(
            forecast_df
        )
        return materialize(scores_df.selectExpr(f"{start} AS start_day", "*"))

    start_days = [
        VALIDATION.first - HORIZON * offset for offset in reversed(range(n_origins))
    ]
    return union_all(
        run_concurrently(spark, [partial(run_backtest, start) for start in start_days])
    )


def error_by_horizon_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recursive forecast error by horizon week with that of the same models using actuals."""
    return error_growth(
        *load_scorable_features(
            RetailTables(spark, data_dir), get_required_days(VALIDATION.first)
        )
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance for each saved model by ablating one feature at a time."""
    return ablation(*load_scorable_features(RetailTables(spark, data_dir), VALIDATION))
