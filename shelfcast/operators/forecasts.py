"""Join, validate and combine daily forecasts, given as rows of `id`, `d` and `predictions`.

Forecasts are joined to series on exact id and day, never by position, and duplicates count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.scalars import matching_labels, nan_to_null
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.frames import join_by_store, pack_rows, summarize, union_all
from shelfcast.operators.hierarchy import rollup
from shelfcast.operators.prices import WEEK_PRICE_EXPR, with_prices
from shelfcast.operators.series import ID_COLUMNS, SeriesTable
from shelfcast.timeline import FORECAST_DAYS, HORIZON, Days

MAX_FORECASTERS = 1000

_PREDICTION_EXPR = nan_to_null("predictions")


def pack_forecast(
    forecast: DataFrame,
    days: Days,
    keys: Sequence[str] = ("id",),
    name: str = "predictions",
) -> DataFrame:
    """Collect each key's predictions over `days` into the array column `name`."""
    return pack_rows(
        forecast.where(days.covers()), keys, f"d - {days.first}", _PREDICTION_EXPR, name
    )


def cross_join_forecasters(rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Cross join `rows` with the distinct `forecaster` values in `forecasts`.

    Forecasters are a few named teams or models, so their names fit in one array. The job fails
    if there are more than `MAX_FORECASTERS`.
    """
    forecasters = forecasts.select("forecaster").distinct().limit(MAX_FORECASTERS + 1)
    error_expr = f"raise_error('There are more than {MAX_FORECASTERS} forecasters')"
    names_expr = (
        f"if(count(*) > {MAX_FORECASTERS}, {error_expr}, collect_list(forecaster))"
    )
    names = forecasters.selectExpr(names_expr).scalar()
    return rows.withColumn("forecasters", names).selectExpr(
        "* EXCEPT (forecasters)", "explode(forecasters) AS forecaster"
    )


def seasonal_naive(series: SeriesTable, days: Days, lag: int = HORIZON) -> DataFrame:
    """Return a baseline forecast of the sales `lag` days earlier, filling null sales with 0."""
    lagged_sales = series.daily(Days(days.first - lag, days.last - lag))
    return lagged_sales.selectExpr(
        "id", f"d + {lag} AS d", "coalesce(sales, 0D) AS predictions"
    )


def join_actuals(series: SeriesTable, forecast: DataFrame, days: Days) -> DataFrame:
    """Return the actual sales, prediction and residual of every series on each of `days`."""
    deduplicated = summarize(
        forecast.where(days.covers()),
        ["id", "d"],
        {"predictions": f"max({_PREDICTION_EXPR})", "n_rows": "count(*)"},
    )
    actuals = series.daily(days).selectExpr(*ID_COLUMNS, "d", "sales")
    return actuals.join(deduplicated.hint("merge"), ["id", "d"], "left").selectExpr(
        *actuals.columns,
        "predictions",
        "sales - predictions AS residual",
        "n_rows IS NOT NULL AS has_row",
    )


def find_forecast_violations(
    forecasts: DataFrame, products: DataFrame, days: Days = FORECAST_DAYS
) -> DataFrame:
    """Return violations of the rule of exactly one value per forecaster, series and day in `days`.

    Rows are deduplicated before any join. Expected days are compared as one array per forecaster
    and series, so only the missing days are exploded into rows.
    """
    key_stats = summarize(
        forecasts,
        ["forecaster", "id", "d"],
        {"n_rows": "count(*)", "no_value": f"count({_PREDICTION_EXPR}) < count(*)"},
    )
    known_ids = products.selectExpr("id", "true AS is_known")
    violation_labels = matching_labels(
        {
            "unknown_id": "is_known IS NULL",
            "outside_horizon": f"NOT {days.covers()}",
            "repeated": "n_rows > 1",
            "no_value": "no_value",
        }
    )
    invalid_rows = key_stats.join(known_ids, "id", "left").selectExpr(
        "forecaster", "id", "d", f"explode({violation_labels}) AS problem", "n_rows"
    )
    covered_days = summarize(
        forecasts.where(days.covers()), ["forecaster", "id"], {"days": "collect_set(d)"}
    )
    expected_keys = cross_join_forecasters(products.selectExpr("id"), forecasts)
    missing_days = (
        f"array_except(sequence({days.first}, {days.last}), coalesce(days, array()))"
    )
    missing_rows = expected_keys.join(
        covered_days, ["forecaster", "id"], "left"
    ).selectExpr(
        "forecaster",
        "id",
        f"explode({missing_days}) AS d",
        "'missing' AS problem",
        "0L AS n_rows",
    )
    return union_all([invalid_rows, missing_rows])


def forecast_coverage(
    forecast: DataFrame, products: DataFrame, days: Days
) -> DataFrame:
    """Return one row with the counts of `missing`, `repeated` and `unknown` keys over `days`."""
    key_stats = summarize(
        forecast.where(days.covers()), ["id", "d"], {"n_rows": "count(*)"}
    )
    id_stats = summarize(
        key_stats, ["id"], {"n_keys": "count(*)", "n_repeated": "count_if(n_rows > 1)"}
    )
    joined = products.selectExpr("id", "true AS is_known").join(id_stats, "id", "full")
    counts = {
        "missing": f"sum({len(days)} - coalesce(n_keys, 0)) FILTER (WHERE is_known)",
        "repeated": "sum(n_repeated)",
        "unknown": "sum(n_keys) FILTER (WHERE is_known IS NULL)",
    }
    return summarize(
        joined, [], {name: f"coalesce({sql}, 0)" for name, sql in counts.items()}
    )


def forecast_totals(
    series: SeriesTable,
    calendar: Calendar,
    prices: DataFrame,
    forecast: DataFrame,
    days: Days,
) -> DataFrame:
    """Roll up forecast units and revenue per node and day."""
    series_with_prices = with_prices(
        series.join(pack_forecast(forecast, days)), calendar, prices, days
    )
    rows = calendar.attach(
        series_with_prices.daily(days), week_no=calendar.week_no
    ).selectExpr(
        *ID_COLUMNS,
        "d",
        "get(predictions, day_no) AS units",
        f"{WEEK_PRICE_EXPR} AS price",
    )
    aggregates = {
        "n_forecast": "count(units)",
        "units": "coalesce(sum(units), 0D)",
        "revenue": "coalesce(sum(units * price), 0D)",
    }
    return rollup(rows, aggregates, by=["d"])


def blend(
    series: SeriesTable,
    forecast_a: DataFrame,
    forecast_b: DataFrame,
    fit_days: Days,
    predict_days: Days,
) -> DataFrame:
    """Blend two forecasts over `predict_days` using per-store weights fitted on `fit_days`.

    The weight of `forecast_a` is the least-squares solution clipped to [0, 1], or 0.5 if the
    forecasts are identical. Where only one forecast has a value, that value is used.
    """
    all_days = Days(
        min(fit_days.first, predict_days.first), max(fit_days.last, predict_days.last)
    )
    packed = [
        pack_forecast(forecast_a, all_days, name="a"),
        pack_forecast(forecast_b, all_days, name="b"),
    ]
    rows = series.during(all_days).join(*packed).stored().daily(all_days)
    rows = rows.selectExpr(
        "id", "d", "store_id", "sales", "get(a, day_no) a", "get(b, day_no) b"
    )

    fit_rows = rows.where(f"{fit_days.covers()} AND (sales + a + b) IS NOT NULL")
    ols_weight = "try_divide(sum((sales - b) * (a - b)), sum((a - b) * (a - b)))"
    clipped_weight = f"least(greatest(coalesce({ols_weight}, 0.5D), 0D), 1D)"
    weights = summarize(fit_rows, ["store_id"], {"weight": clipped_weight})
    weighted_rows = join_by_store(rows.where(predict_days.covers()), weights).fillna(
        {"weight": 0.5}
    )
    predictions = "coalesce(weight * a + (1 - weight) * b, a, b) AS predictions"
    return weighted_rows.selectExpr("id", "d", "store_id", "weight", predictions)


def select_champion_forecasts(
    products: DataFrame, forecasts: DataFrame, champions: DataFrame, days: Days
) -> DataFrame:
    """Return each series' predictions over `days` from its store's champion `forecaster`."""
    series_champions = join_by_store(products.selectExpr("id", "store_id"), champions)
    packed = pack_forecast(forecasts, days, ["id", "forecaster"])
    return (
        series_champions.join(packed.hint("merge"), ["id", "forecaster"], "left")
        .selectExpr(
            "*", f"posexplode(sequence({days.first}, {days.last})) AS (day_no, d)"
        )
        .selectExpr(
            "id", "d", *champions.columns, "get(predictions, day_no) AS predictions"
        )
    )
