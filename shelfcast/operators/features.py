"""Build the model's feature table, with one row per series and day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.operators.calendar import CALENDAR_COLUMNS, Calendar
from shelfcast.operators.encodings import (
    ENCODINGS,
    assortment_profiles,
    encoding_profiles,
    encoding_values,
)
from shelfcast.operators.frames import derive, add_codegen_barrier, pack_rows
from shelfcast.operators.prices import PRICE_FEATURES, price_profiles
from shelfcast.operators.rolling import (
    MAX_LOOKBACK_DAYS,
    MEAN_NAMES,
    get_all_mean_specs,
    compute_rolling_means,
)
from shelfcast.operators.series import ID_COLUMNS, SeriesTable
from shelfcast.runtime import run_concurrently
from shelfcast.timeline import FIRST_YEAR, VALIDATION, Days

SALES_FEATURES = (*MEAN_NAMES, *ENCODINGS, "n_items")
NUMERIC_FEATURES = (*SALES_FEATURES, *PRICE_FEATURES)
FEATURE_TABLE_COLUMNS = (
    *ID_COLUMNS,
    "d",
    "sales",
    "release",
    *CALENDAR_COLUMNS,
    "snap",
    *PRICE_FEATURES,
    *SALES_FEATURES,
)


def with_assortment(
    series: SeriesTable, enriched: SeriesTable, days: Days
) -> SeriesTable:
    """Compute each department's `assortment` over `days` from `series` and join it to `enriched`."""
    assortments = assortment_profiles(series.stored_products, days)
    return enriched.with_frame(
        series.join_departments(enriched.frame, assortments, len(days))
    )


def _daily_sales_feature_rows(
    series: SeriesTable,
    enriched: SeriesTable,
    calendar: Calendar,
    days: Days,
    first_year: int,
) -> DataFrame:
    """Explode `enriched` (`series` joined to its encodings) into daily sales feature rows."""
    rows = compute_rolling_means(
        with_assortment(series, enriched, days), get_all_mean_specs(calendar), days
    )
    rows = add_codegen_barrier(derive(rows, {"n_items": "get(assortment, day_no)"}))
    rows = calendar.attach(rows, week_no=calendar.week_no).where(
        calendar.since_year(first_year)
    )
    return add_codegen_barrier(
        derive(derive(rows, {"snap": calendar.snap}), encoding_values())
    )


def sales_feature_rows(
    series: SeriesTable,
    calendar: Calendar,
    days: Days | None = None,
    cutoff: int = VALIDATION.first,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """The 16 sales features from `first_year` on, clustered by store for writing.

    Rolling means see the whole history. Encodings see only the days from `first_year` up to
    `cutoff`, so that held-out sales cannot leak into them.
    """
    series, days = series.stored_by_id(), days or series.days.with_future()
    encodings = encoding_profiles(series, calendar, cutoff, first_year)
    enriched = series.join(encodings).clustered_by("store_id")
    rows = _daily_sales_feature_rows(series, enriched, calendar, days, first_year)
    return rows.selectExpr("id", "store_id", "d", "sales", *SALES_FEATURES)


def feature_rows(
    series: SeriesTable,
    calendar: Calendar,
    prices: DataFrame,
    days: Days | None = None,
    cutoff: int = VALIDATION.first,
    first_year: int = FIRST_YEAR,
    by_store: bool = False,
) -> DataFrame:
    """Ids, calendar, price and sales features on `days`, computed from the sources.

    Only the rows of `days` are ever made, so a forecast does not pay for the features of the
    whole history. By default they are the history and the horizon after it. `by_store` clusters
    the rows for a write that is partitioned by store.
    """
    series, days = series.stored(), days or series.days.with_future()
    encodings, series_prices = feature_profiles(
        series, calendar, prices, cutoff, first_year
    )
    return expand_profiles(
        series, calendar, encodings, series_prices, days, first_year, by_store
    )


def feature_profiles(
    series: SeriesTable,
    calendar: Calendar,
    prices: DataFrame,
    cutoff: int,
    first_year: int = FIRST_YEAR,
) -> list[DataFrame]:
    """Compute the `encoding_profiles` and `price_profiles` of `series` concurrently."""
    return run_concurrently(
        prices.sparkSession,
        [
            lambda: encoding_profiles(series, calendar, cutoff, first_year),
            lambda: price_profiles(series, calendar, prices),
        ],
    )


def expand_profiles(
    series: SeriesTable,
    calendar: Calendar,
    encodings: DataFrame,
    series_prices: DataFrame,
    days: Days,
    first_year: int = FIRST_YEAR,
    by_store: bool = False,
) -> DataFrame:
    """Build the `feature_rows` output from precomputed `encoding_profiles` and `price_profiles`."""
    enriched = series.during(Days(days.first - MAX_LOOKBACK_DAYS, days.last)).join(
        encodings, series_prices
    )
    if by_store:
        enriched = enriched.clustered_by("store_id")
    return daily_features(series, enriched, calendar, days, first_year)


def daily_features(
    series: SeriesTable,
    enriched: SeriesTable,
    calendar: Calendar,
    days: Days,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Build the `feature_rows` output from `enriched` (`series` joined to its `feature_profiles`)."""
    rows = _daily_sales_feature_rows(series, enriched, calendar, days, first_year)
    return add_codegen_barrier(derive(rows, PRICE_FEATURES)).selectExpr(
        *FEATURE_TABLE_COLUMNS
    )


def join_feature_tables(
    sales_features: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    price_features: DataFrame,
) -> DataFrame:
    """Build the `feature_rows` output by joining previously staged tables.

    Products and prices are first combined into one row per series, so the daily rows are
    shuffled only once.
    """
    weekly_prices = price_features.where(calendar.in_weeks_of(calendar.days)).join(
        products, "id", "semi"
    )
    packed_prices = pack_rows(
        weekly_prices,
        ["id"],
        calendar.week_no,
        f"struct({', '.join(PRICE_FEATURES)})",
        "weeks",
    )
    products_with_prices = products.drop("store_id").join(
        packed_prices.hint("merge"), "id", "left"
    )
    rows = sales_features.join(products_with_prices.hint("merge"), "id", "left")
    rows = calendar.attach(rows, week_no=calendar.week_no)
    price_exprs = {name: f"get(weeks, week_no).{name}" for name in PRICE_FEATURES}
    return add_codegen_barrier(
        derive(rows, {"snap": calendar.snap, **price_exprs})
    ).selectExpr(*FEATURE_TABLE_COLUMNS)
