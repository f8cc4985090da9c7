"""Weekly shelf prices, the features derived from them, and revenue."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, array_stddev, pad_with_zeros
from shelfcast.functions.scalars import (
    alias_expressions,
    nan_to_null,
    relative_change,
    text,
)
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.frames import derive, pack_rows
from shelfcast.operators.series import DEPARTMENT_KEYS, ID_COLUMNS, SeriesTable
from shelfcast.runtime import materialize
from shelfcast.timeline import Days

PRICE_KEY = ("store_id", "item_id")
WEEK_PRICE_EXPR = "get(prices, week_no)"

# SQL expressions over a price profile and `week_no`. A missing price in an adjacent week counts as no change.
PRICE_FEATURES = {
    "sell_price": WEEK_PRICE_EXPR,
    "price_last_week": relative_change(
        WEEK_PRICE_EXPR, "get(prices, week_no - 1)", default=0
    ),
    "price_next_week": relative_change(
        WEEK_PRICE_EXPR, "get(prices, week_no + 1)", default=0
    ),
    "price_same_dept": f"try_divide({WEEK_PRICE_EXPR}, get(department_prices, week_no))",
    "price_mean": relative_change(WEEK_PRICE_EXPR, "usual_price"),
    "price_std": "price_std",
}


def filter_prices_by_state(prices: DataFrame, state: str | None) -> DataFrame:
    """Filter to prices whose `store_id` starts with `state`, or return all prices if `state` is None."""
    return (
        prices
        if state is None
        else prices.where(f"startswith(store_id, {text(state)})")
    )


def price_histories(
    prices: DataFrame, calendar: Calendar, days: Days | None = None
) -> DataFrame:
    """Return one row per store and item with a `prices` array indexed by `week_no`.

    If `days` is given, only the weeks that overlap it are read. Rows are deduplicated, and weeks
    outside the calendar are dropped.
    """
    filtered_df = prices.where(calendar.in_weeks_of(days or calendar.days))
    return pack_rows(
        filtered_df, PRICE_KEY, calendar.week_no, nan_to_null("sell_price"), "prices"
    )


def with_prices(
    series: SeriesTable, calendar: Calendar, prices: DataFrame, days: Days | None = None
) -> SeriesTable:
    """Add the `prices` array to each series; it is null for a series that has no price rows."""
    return series.join(price_histories(prices, calendar, days), on=PRICE_KEY)


def daily_sales_with_prices(
    series: SeriesTable, calendar: Calendar, prices: DataFrame, days: Days
) -> DataFrame:
    """Return one row per series and day in `days`, with `sales`, that week's `sell_price` and `revenue`."""
    priced_series = with_prices(series, calendar, prices, days)
    return calendar.attach(
        priced_series.daily(days), week_no=calendar.week_no
    ).selectExpr(
        *ID_COLUMNS,
        "d",
        "sales",
        f"{WEEK_PRICE_EXPR} AS sell_price",
        f"sales * {WEEK_PRICE_EXPR} AS revenue",
    )


def price_profiles(
    series: SeriesTable, calendar: Calendar, prices: DataFrame
) -> DataFrame:
    """Return one row per series with the price columns required by `PRICE_FEATURES`.

    Only weeks from `release_week` onward are used, weighted equally. Future weeks are included
    because prices are announced in advance.
    """
    priced_products = with_prices(
        series.with_frame(series.stored_products), calendar, prices
    ).derive(d="release")
    post_release_df = calendar.attach(
        priced_products.frame, release_week=calendar.week_no
    ).selectExpr(
        "id",
        *DEPARTMENT_KEYS,
        "release_week",
        "transform(prices, (price, week_no) -> if(week_no >= release_week, price, NULL)) AS prices",
    )
    profiles_df = derive(post_release_df, {"usual_price": array_mean("prices")})
    profiles_df = materialize(
        derive(profiles_df, {"price_std": array_stddev("prices", "usual_price")})
    )
    department_means_df = _department_mean_prices(profiles_df, len(calendar.weeks))
    return series.join_departments(
        profiles_df, department_means_df, len(calendar.weeks)
    ).drop(*DEPARTMENT_KEYS)


def _department_mean_prices(profiles_df: DataFrame, n_weeks: int) -> DataFrame:
    """Compute the weekly mean price per store and department using element-wise array sums."""

    def sum_by_week(element_expr: str) -> Column:
        vectors = array_to_vector(
            F.expr(pad_with_zeros("prices", n_weeks, element_expr))
        )
        return vector_to_array(Summarizer.sum(vectors))

    sums_df = (
        profiles_df.where("prices IS NOT NULL")
        .groupBy(*DEPARTMENT_KEYS)
        .agg(
            sum_by_week("x").alias("totals"),
            sum_by_week("int(x IS NOT NULL)").alias("counts"),
        )
    )
    means_expr = "zip_with(totals, counts, (total, n) -> try_divide(total, n)) AS department_prices"
    return sums_df.selectExpr(*DEPARTMENT_KEYS, means_expr)


def weekly_price_features(
    series: SeriesTable, calendar: Calendar, profiles_df: DataFrame, **extra_exprs: str
) -> DataFrame:
    """The price features, and any `extra` SQL, of each series from the week of its release on.

    Rows come clustered by state, ready to be written state by state.
    """
    series_with_profiles = (
        series.with_frame(series.stored_products)
        .join(profiles_df)
        .clustered_by("state_id")
    )
    return (
        series_with_profiles.frame.selectExpr(
            "*", f"posexplode({calendar.week_keys}) AS (week_no, wm_yr_wk)"
        )
        .where("week_no >= release_week")
        .selectExpr(
            "id",
            "state_id",
            "wm_yr_wk",
            *alias_expressions({**PRICE_FEATURES, **extra_exprs}),
        )
    )
