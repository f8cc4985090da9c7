"""Prediction intervals and intermittent demand forecasts for inventory planning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, array_sum
from shelfcast.operators.forecasts import pack_forecast
from shelfcast.operators.frames import derive, summarize
from shelfcast.operators.hierarchy import SERIES_LEVEL
from shelfcast.operators.prices import PRICE_KEY
from shelfcast.operators.scoring import compute_node_scales
from shelfcast.operators.series import DEPARTMENT_KEYS, SeriesTable
from shelfcast.operators.skew import with_exclusive_cumsum
from shelfcast.timeline import Days


def prediction_intervals(
    series: SeriesTable,
    forecast: DataFrame,
    calibration_days: Days,
    target_days: Days,
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the predictions for `target_days` with demand `percentiles` estimated from past errors.

    Errors on `calibration_days` are scaled by the series' typical day-to-day change, so series of
    different volumes can be pooled by store and department. Percentiles are exact, and large pools
    are ranked across many tasks. They are null if the prediction or spread is null or the pool is empty.
    """
    series = series.stored()
    all_days = Days(calibration_days.first, target_days.last)
    spreads_df = compute_node_scales(
        series, calibration_days.first, [SERIES_LEVEL]
    ).selectExpr(
        "key2 AS store_id", "key1 AS item_id", "nullif(sqrt(scale), 0D) AS spread"
    )
    joined = (
        series.during(all_days)
        .join(spreads_df, on=PRICE_KEY)
        .join(pack_forecast(forecast, all_days))
        .stored()
    )
    daily_df = joined.daily(all_days).selectExpr(
        "id",
        "d",
        *DEPARTMENT_KEYS,
        "sales",
        "spread",
        "get(predictions, day_no) AS predictions",
    )

    errors_df = daily_df.where(calibration_days.covers()).selectExpr(
        *DEPARTMENT_KEYS, "id", "(sales - predictions) / spread AS error"
    )
    ranked_df = with_exclusive_cumsum(
        errors_df.where("error IS NOT NULL"),
        "n_below",
        F.lit(1),
        F.struct(*DEPARTMENT_KEYS),
        [F.col("error"), F.col("id")],
    )
    counts_df = summarize(errors_df, DEPARTMENT_KEYS, {"n_errors": "count(error)"})
    percentile_exprs = {
        f"p{p}": f"min(error) FILTER (WHERE 100 * (n_below + 1) >= {p} * n_errors)"
        for p in percentiles
    }
    percentiles_df = summarize(
        joined.join_departments(ranked_df, counts_df, n_values=1),
        [*DEPARTMENT_KEYS, "n_errors"],
        percentile_exprs,
    )

    intervals_df = joined.join_departments(
        daily_df.where(target_days.covers()), percentiles_df, len(percentile_exprs) + 1
    )
    intervals_df = derive(
        intervals_df,
        {name: f"predictions + spread * {name}" for name in percentile_exprs},
    )
    clipped_exprs = (
        f"if({name} < 0, 0D, {name}) AS {name}" for name in percentile_exprs
    )
    return intervals_df.selectExpr(
        "id",
        "d",
        "store_id",
        "predictions",
        "coalesce(n_errors, 0) AS n_errors",
        *clipped_exprs,
    )


def intermittent_demand(series: SeriesTable, smoothing: float) -> DataFrame:
    """Compute each series' intermittency, demand variability and Croston (1972) daily demand rate.

    A demand is a day with positive sales; its gap is the inter-demand interval, counting only non-null days.
    The rate is the smoothed demand size divided by the smoothed gap, or 0 if there is no demand.
    """

    def build_smoothing_expr(array_col: str) -> str:
        update_expr = f"coalesce({1 - smoothing}D * level + {smoothing}D * x, x)"
        return f"aggregate({array_col}, double(NULL), (level, x) -> {update_expr})"

    sales_since_release = (
        f"slice(history, release - {series.days.first - 1}, {len(series.days)})"
    )
    demands = series.derive(known=f"array_compact({sales_since_release})").derive(
        sizes="filter(known, x -> x > 0)",
        places="array_compact(transform(known, (x, i) -> if(x > 0, i, NULL)))",
    )
    demand_stats = demands.derive(
        gaps="transform(places, (place, i) -> coalesce(place - get(places, i - 1), 1))",
        mean_size=array_mean("sizes"),
    )
    sum_squared_deviations = array_sum("sizes", "pow(x - mean_size, 2)")
    return demand_stats.frame.selectExpr(
        "id",
        "store_id",
        "size(sizes) AS n_demands",
        f"{array_mean('gaps')} AS mean_gap",
        f"try_divide({sum_squared_deviations}, n_demands * pow(mean_size, 2)) AS size_cv2",
        f"{build_smoothing_expr('sizes')} AS smoothed_size",
        f"{build_smoothing_expr('gaps')} AS smoothed_gap",
        "coalesce(smoothed_size / smoothed_gap, 0D) AS predictions",
    )
