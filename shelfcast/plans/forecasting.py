"""Jobs that forecast from saved per-store models, a rolling-mean baseline or external forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.encodings import encoding_profiles
from shelfcast.operators.features import expand_profiles
from shelfcast.operators.feed import issued_before_noon, revise_rows, winning_reports
from shelfcast.operators.forecasts import (
    blend,
    select_champion_forecasts,
    forecast_totals,
)
from shelfcast.operators.hierarchy import SERIES_LEVEL
from shelfcast.operators.models import ExpressionModel, StoreTrees
from shelfcast.operators.recursion import (
    WEEKS_PER_HORIZON,
    get_required_days,
    explain_by_week,
    forecast_by_week,
)
from shelfcast.operators.scoring import Evaluator
from shelfcast.runtime import run_concurrently
from shelfcast.sources.tables import DEFAULT_FORECASTER, RetailTables
from shelfcast.timeline import (
    FORECAST_DAYS,
    FUTURE,
    HORIZON,
    VALIDATION,
    DAYS_PER_WEEK,
    Days,
)


def load_features_and_trees(
    tables: RetailTables,
    days: Days,
    cutoff: int = VALIDATION.first,
    hidden_from: int | None = None,
) -> tuple[DataFrame, StoreTrees]:
    """Return the features for all series over `days`, along with the saved models."""
    tasks = [
        lambda: encoding_profiles(tables.series, tables.calendar, cutoff),
        lambda: tables.price_profiles,
        lambda: tables.trees,
    ]
    encodings, price_features, trees = run_concurrently(tables.spark, tasks)
    series = (
        tables.series if hidden_from is None else tables.series.hidden_from(hidden_from)
    )
    return (
        expand_profiles(series, tables.calendar, encodings, price_features, days),
        trees,
    )


def load_scorable_features(
    tables: RetailTables,
    days: Days,
    cutoff: int = VALIDATION.first,
    hidden_from: int | None = None,
) -> tuple[DataFrame, StoreTrees]:
    """Return the features over `days` for stores that have a saved model, along with those models."""
    features_df, trees = load_features_and_trees(tables, days, cutoff, hidden_from)
    return features_df.where(trees.has_model), trees


def saved_model_forecast(
    tables: RetailTables,
    start: int,
    n_weeks: int = WEEKS_PER_HORIZON,
    cutoff: int | None = None,
) -> DataFrame:
    """Forecast from day `start` with the saved models, masking sales from that day onward.

    Target encodings use data before `cutoff`, which should match the models' training cutoff.
    The default holds out the last 28 days of the history.
    """
    cutoff = min(start, cutoff or tables.sales.days.last + 1 - HORIZON)
    features_df, trees = load_scorable_features(
        tables, get_required_days(start, n_weeks), cutoff, hidden_from=start
    )
    return forecast_by_week(features_df, trees, start, n_weeks).drop("sales")


def score_with_saved_models(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Run non-recursive batch inference on the feature table with each store's saved model."""
    tables = RetailTables(spark, data_dir, model_dir)
    features_df, trees = load_scorable_features(tables, tables.days)
    return trees.predict(features_df, keep=["id", "d", "store_id"])


def recursive_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = VALIDATION.first,
    n_weeks: int = WEEKS_PER_HORIZON,
    cutoff: int | None = None,
    model_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Forecast with the saved models, feeding each week's predictions into the next week's features."""
    return saved_model_forecast(
        RetailTables(spark, data_dir, model_dir, store), start, n_weeks, cutoff
    )


def long_horizon_forecast(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Forecast all eight weeks of the validation and future periods without using their actuals."""
    return recursive_forecast(
        spark,
        data_dir,
        n_weeks=len(FORECAST_DAYS) // DAYS_PER_WEEK,
        model_dir=model_dir,
    )


def explain_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = VALIDATION.first,
    model_dir: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Decompose each recursive forecast prediction into a base value and feature contributions.

    The base value is the mean prediction over the store's rows with non-null sales before `start`.
    """
    tables = RetailTables(spark, data_dir, model_dir, store)
    encodings = encoding_profiles(tables.series, tables.calendar, start)

    def build_features(days: Days) -> DataFrame:
        features_df = expand_profiles(
            tables.series, tables.calendar, encodings, tables.price_profiles, days
        )
        return features_df.where(tables.trees.has_model)

    train_df = build_features(Days(tables.days.first, start - 1)).where(
        "sales IS NOT NULL"
    )
    return explain_by_week(
        build_features(get_required_days(start)),
        tables.trees.with_expectations(train_df),
        start,
    )


def recursive_mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the validation period recursively with a lagged 28-day mean baseline."""
    series = RetailTables(spark, data_dir).sales.series()
    daily_df = series.daily(get_required_days(VALIDATION.first), since="release")
    model = ExpressionModel("rolling_mean_7_28", ["rolling_mean_7_28"])
    return forecast_by_week(daily_df, model).selectExpr("id", "d", "predictions")


def reforecast_after_new_week(
    spark: SparkSession, data_dir: str, *, weeks_known: int = 1
) -> DataFrame:
    """Reforecast the rest of the future period once its first `weeks_known` weeks are reported.

    Only reports issued before noon UTC on the first day of the new forecast are used.
    """
    tables = RetailTables(spark, data_dir)
    start = FUTURE.first + DAYS_PER_WEEK * weeks_known
    n_weeks = WEEKS_PER_HORIZON - weeks_known
    features_df, trees = load_scorable_features(
        tables, get_required_days(start, n_weeks)
    )
    reports_df = issued_before_noon(tables.feed, tables.calendar, start)
    latest_reports_df = winning_reports(reports_df, tables.products, tables.days)
    return forecast_by_week(
        revise_rows(features_df, latest_reports_df), trees, start, n_weeks
    ).drop("sales")


def blend_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    first: str = DEFAULT_FORECASTER,
    second: str = "challenger",
) -> DataFrame:
    """Blend two forecasters over the future period with per-store weights fitted on validation data."""
    tables = RetailTables(spark, data_dir)
    series = tables.sales.series(VALIDATION)
    return blend(
        series,
        tables.forecast_of(first),
        tables.forecast_of(second),
        VALIDATION,
        FUTURE,
    )


def champion_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each store's future forecast from the forecaster with its best validation score."""
    tables = RetailTables(spark, data_dir)
    champions_df = Evaluator.prepare(*tables.inputs, levels=[SERIES_LEVEL]).champions(
        tables.forecasts
    )
    return select_champion_forecasts(
        tables.products, tables.forecasts, champions_df, FUTURE
    )


def hierarchy_forecast_totals(
    spark: SparkSession, data_dir: str, *, forecaster: str = DEFAULT_FORECASTER
) -> DataFrame:
    """Aggregate the future forecast to each hierarchy level, in units and revenue at announced prices."""
    tables = RetailTables(spark, data_dir)
    series = tables.sales.series(FUTURE)
    forecast_df = tables.forecast_of(forecaster)
    return forecast_totals(series, tables.calendar, tables.prices, forecast_df, FUTURE)
