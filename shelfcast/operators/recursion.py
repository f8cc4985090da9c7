"""Recursive forecasting that feeds each week's predictions into the next week's features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.functions.scalars import quoted, text
from shelfcast.operators.frames import derive, summarize
from shelfcast.operators.models import Model, StoreTrees, require_features
from shelfcast.operators.rolling import RECENT_MEANS, RECENT_LOOKBACK_DAYS
from shelfcast.runtime import materialize
from shelfcast.timeline import HORIZON, VALIDATION, DAYS_PER_WEEK, Days

WEEKS_PER_HORIZON = HORIZON // DAYS_PER_WEEK

_SERIES_KEYS = ("id", "store_id")


def get_required_days(start: int, n_weeks: int = WEEKS_PER_HORIZON) -> Days:
    """Return the days a forecast reads: its horizon plus the lookback window of its rolling means."""
    return Days(start - RECENT_LOOKBACK_DAYS, start + DAYS_PER_WEEK * n_weeks - 1)


def forecast_by_week(
    features_df: DataFrame,
    model: Model,
    start: int = VALIDATION.first,
    n_weeks: int = WEEKS_PER_HORIZON,
) -> DataFrame:
    """Forecast `n_weeks` from `start`, returning `id`, `d`, `store_id`, `sales` and `predictions`.

    Actual sales from `start` onward are never passed to the model. Before each week, the recent
    means are recomputed from earlier sales and predictions; other features keep their stored values.

    Beyond one horizon, the long-term means would leak sales from the forecast period, so a longer
    forecast fails unless its features were built with those sales masked.
    """
    inputs_df = _select_forecast_inputs(features_df, model, start, n_weeks)
    horizon = Days.starting(start, DAYS_PER_WEEK * n_weeks)
    if isinstance(model, StoreTrees):
        return model.predict_weeks(inputs_df, horizon, RECENT_MEANS)
    return _predict_weeks(materialize(inputs_df), model, horizon)


def explain_by_week(
    features_df: DataFrame, trees: StoreTrees, start: int = VALIDATION.first
) -> DataFrame:
    """Decompose each `forecast_by_week` prediction into a `contribution` per `feature`."""
    inputs_df = _select_forecast_inputs(features_df, trees, start, WEEKS_PER_HORIZON)
    return trees.explain_weeks(inputs_df, Days.starting(start), RECENT_MEANS)


def _select_forecast_inputs(
    features_df: DataFrame, model: Model, start: int, n_weeks: int
) -> DataFrame:
    require_features(model.features, [*features_df.columns, *RECENT_MEANS])
    sales_expr = "double(sales)"
    if DAYS_PER_WEEK * n_weeks > HORIZON:
        leakage_message = text(
            f"Hide sales from day {start} on to forecast more than {HORIZON} days"
        )
        sales_expr = f"if(d >= {start} AND sales IS NOT NULL, raise_error({leakage_message}), {sales_expr})"
    precomputed_cols = [
        quoted(name)
        for name in model.features
        if name not in (*RECENT_MEANS, *_SERIES_KEYS, "d")
    ]
    filtered_df = features_df.where(get_required_days(start, n_weeks).covers())
    return filtered_df.selectExpr(
        *_SERIES_KEYS, "d", f"{sales_expr} AS sales", *precomputed_cols
    )


def _daily_array_sql(value_expr: str, days: Days) -> str:
    return array_of(f"max(if(d = {day}, {value_expr}, NULL))" for day in days)


def _predict_weeks(inputs_df: DataFrame, model: Model, horizon: Days) -> DataFrame:
    """Run the recursive weekly forecast for any model as a chain of DataFrame transformations.

    Each series keeps its recent sales and predictions in one short array, so all series are
    processed together and each week adds a single small shuffle to the query plan.
    """
    lookback = Days.before(horizon.first, RECENT_LOOKBACK_DAYS)
    lookback_exprs = {"past": f"slice(known, d - {lookback.last}, {len(lookback)})"}
    mean_exprs = {
        name: mean.sql("past", len(lookback)) for name, mean in RECENT_MEANS.items()
    }
    history_df = summarize(
        inputs_df, _SERIES_KEYS, {"known": _daily_array_sql("sales", lookback)}
    )
    for week in (
        Days.starting(week_start, DAYS_PER_WEEK)
        for week_start in range(horizon.first, horizon.last, DAYS_PER_WEEK)
    ):
        week_features_df = inputs_df.where(week.covers()).drop("sales")
        daily_df = history_df.join(
            week_features_df.hint("merge"), list(_SERIES_KEYS), "left"
        )
        scored_df = model.predict(
            derive(derive(daily_df, lookback_exprs), mean_exprs),
            keep=[*_SERIES_KEYS, "d", "known"],
        )
        updated_history_expr = (
            f"concat(first(known), {_daily_array_sql('predictions', week)})"
        )
        history_df = summarize(scored_df, _SERIES_KEYS, {"known": updated_history_expr})

    forecast_df = inputs_df.where(horizon.covers()).join(
        history_df.hint("merge"), list(_SERIES_KEYS)
    )
    return forecast_df.selectExpr(
        "id",
        "d",
        "store_id",
        "sales",
        f"get(known, d - ({lookback.first})) AS predictions",
    )
