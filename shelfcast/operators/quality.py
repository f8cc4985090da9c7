"""Data quality checks for sales, price and calendar issues that affect features or scores."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from shelfcast.functions.arrays import array_count
from shelfcast.functions.scalars import (
    count_true,
    nan_to_null,
    quoted,
    stack_rows,
    null_safe_sum,
    text,
)
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.frames import derive, pack_rows, summarize, union_all
from shelfcast.operators.panel import long_sales, week_sales_expressions, series_weeks
from shelfcast.operators.prices import PRICE_KEY, WEEK_PRICE_EXPR, with_prices
from shelfcast.operators.series import SeriesTable
from shelfcast.timeline import Days

_PRICE = nan_to_null("sell_price")
_HAS_SALES = "coalesce(array_max(history) > 0, false)"


def count_price_issues(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Count the price rows or weeks that fail each quality check, per store and item."""
    weekly_df = summarize(
        prices,
        [*PRICE_KEY, "wm_yr_wk"],
        {
            "n_rows": "count(*)",
            "price": f"min({_PRICE})",
            "differs": f"min({_PRICE}) < max({_PRICE}) OR count({_PRICE}) NOT IN (0, count(*))",
        },
    )
    checks = {
        "repeated_price": "sum(n_rows - 1)",
        "missing_price": "count_if(price IS NULL)",
        "nonpositive_price": "count_if(price <= 0)",
        "price_outside_calendar": f"count_if(NOT {calendar.in_weeks_of(calendar.days)})",
        "conflicting_price": "count_if(differs)",
        "n_weeks": "count(*)",
    }
    return summarize(weekly_df, PRICE_KEY, checks)


def count_issues_by_store(series: SeriesTable, price_issues_df: DataFrame) -> DataFrame:
    """Return the issue count `n` per store and `check_name`, given the output of `count_price_issues`."""
    sales_issues_df = series.frame.selectExpr(
        *PRICE_KEY,
        "id",
        f"{array_count('history', 'x IS NULL')} - {len(series.gaps)} AS null_sales",
        f"{array_count('history', 'x < 0')} AS negative_sales",
        f"{_HAS_SALES} AS ever_sold",
    )
    checks = {
        "null_sales": "sum(null_sales)",
        "negative_sales": "sum(negative_sales)",
        "never_sold": "count_if(NOT ever_sold)",
        "never_priced": "count_if(n_weeks IS NULL)",
        "repeated_price": "sum(repeated_price)",
        "missing_price": "sum(missing_price)",
        "nonpositive_price": "sum(nonpositive_price)",
        "price_without_series": "sum(n_weeks) FILTER (WHERE id IS NULL)",
        "price_outside_calendar": "sum(price_outside_calendar)",
    }
    counts_df = summarize(
        sales_issues_df.join(price_issues_df, list(PRICE_KEY), "full"),
        ["store_id"],
        checks,
    )
    rows = ((text(check), f"coalesce({check}, 0L)") for check in checks)
    return counts_df.selectExpr("store_id", stack_rows(rows, ["check_name", "n"]))


def find_key_violations(
    products: DataFrame, price_issues_df: DataFrame, calendar: Calendar, days: Days
) -> DataFrame:
    """Report duplicate series IDs, conflicting prices and calendar gaps as `problem`, `key` and `n`.

    A gap is a day missing from the calendar, within either `days` or its own range, or a non-consecutive date.
    """
    duplicate_ids_df = summarize(products, ["id"], {"n": "count(*)"}).where("n > 1")
    conflicting_prices_df = price_issues_df.where("conflicting_price > 0")
    expected_days_df = products.sparkSession.range(
        min(days.first, calendar.days.first), max(days.last, calendar.days.last) + 1
    )
    missing_days_df = expected_days_df.toDF("d").join(calendar.table, "d", "anti")
    expected_dates_df = calendar.table.selectExpr(
        "d - 1 AS d", "date_sub(date, 1) AS expected"
    )
    date_gaps_df = calendar.table.join(expected_dates_df, "d").where("date != expected")
    return union_all(
        [
            duplicate_ids_df.selectExpr(
                "'repeated_series_id' AS problem", "id AS key", "n"
            ),
            conflicting_prices_df.selectExpr(
                "'conflicting_price' AS problem",
                "concat(item_id, '_', store_id) AS key",
                "conflicting_price AS n",
            ),
            missing_days_df.selectExpr(
                "'calendar_gap' AS problem", "concat('d_', d) AS key", "1L AS n"
            ),
            date_gaps_df.selectExpr(
                "'calendar_gap' AS problem", "concat('after d_', d) AS key", "1L AS n"
            ),
        ]
    )


def find_unpriced_weeks(
    series: SeriesTable, calendar: Calendar, prices: DataFrame, weight_days: Days
) -> DataFrame:
    """Find weeks in which a series has sales but no price, and count the unpriced units within `weight_days`."""
    filtered_prices_df = prices.where(calendar.in_weeks_of(series.days))
    price_flags_df = pack_rows(
        filtered_prices_df,
        PRICE_KEY,
        calendar.week_no,
        f"{_PRICE} IS NOT NULL",
        "has_value",
    )
    weekly_df = series_weeks(series.join(price_flags_df, on=PRICE_KEY), calendar)
    unit_exprs = {
        day: f"if({sales} > 0, {sales}, NULL)"
        for day, sales in week_sales_expressions(series, calendar).items()
    }
    weight_unit_exprs = (
        f"if({weight_days.covers(day)}, {units}, NULL)"
        for day, units in unit_exprs.items()
    )
    return (
        weekly_df.where("get(has_value, week_no) IS NOT TRUE")
        .selectExpr(
            "id",
            "store_id",
            "wm_yr_wk",
            "if(get(has_value, week_no) IS NULL, 'no_row', 'no_value') AS reason",
            f"{count_true(f'{units} IS NOT NULL' for units in unit_exprs.values())} AS n_days",
            f"bigint({null_safe_sum(unit_exprs.values())}) AS units",
            f"bigint({null_safe_sum(weight_unit_exprs)}) AS weight_units",
        )
        .where("n_days > 0")
    )


def find_zero_sales_runs(
    series: SeriesTable, calendar: Calendar, prices: DataFrame, min_days: int
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with sales of exactly 0 after a series' first sale."""
    last_day = series.days.last
    boundaries_expr = f"filter(sequence(release, {last_day + 1}), day -> NOT {series.sales_on('day')} <=> 0D)"
    runs_expr = """zip_with(breaks, slice(breaks, 2, size(breaks)),
        (before, after) -> named_struct('first_day', before + 1, 'last_day', after - 1))"""
    long_runs_expr = (
        f"filter({runs_expr}, run -> run.last_day - run.first_day >= {min_days - 1})"
    )
    priced_series = with_prices(series, calendar, prices, series.days).derive(
        breaks=f"if({_HAS_SALES}, {boundaries_expr}, array())"
    )
    runs_df = priced_series.frame.selectExpr(
        "id", *PRICE_KEY, "prices", f"inline({long_runs_expr})"
    )
    daily_df = calendar.attach(
        runs_df.selectExpr("*", "explode(sequence(first_day, last_day)) AS d"),
        week_no=calendar.week_no,
    )
    agg_exprs = {
        "n_days": "int(count(*))",
        "n_priced_days": f"int(count({WEEK_PRICE_EXPR}))",
    }
    run_stats_df = summarize(
        daily_df, ["id", *PRICE_KEY, "first_day", "last_day"], agg_exprs
    )
    return derive(run_stats_df, {"is_open": f"last_day = {last_day}"}).drop("item_id")


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row count, null count, total string length and numeric sum of each column."""
    agg_exprs = {}
    for field in df.schema:
        column = quoted(field.name)
        n_chars = (
            f"sum(length({column}))"
            if isinstance(field.dataType, StringType)
            else "NULL"
        )
        total = (
            f"sum(double({column}))"
            if isinstance(field.dataType, NumericType)
            else "NULL"
        )
        agg_exprs[field.name] = (
            f"named_struct('n_rows', count(*), 'n_null', count(*) - count({column}), "
            f"'n_chars', bigint({n_chars}), 'total', double({total}))"
        )
    unpivot_expr = stack_rows(
        ((text(name), quoted(name)) for name in agg_exprs), ["column_name", "found"]
    )
    return (
        summarize(df, [], agg_exprs)
        .selectExpr(unpivot_expr)
        .selectExpr("column_name", "found.*")
    )


def profile_day_columns(series: SeriesTable, labels: Mapping[int, str]) -> DataFrame:
    """Profile the day columns in `labels` like `profile_columns`, but without thousands of aggregates."""
    agg_exprs = {
        "n_rows": "count(*)",
        "n_null": "count_if(sales IS NULL)",
        "total": "sum(sales)",
    }
    labels_csv = ",".join(labels.get(day, "") for day in series.days)
    label_expr = f"split({text(labels_csv)}, ',')[d - {series.days.first}]"
    return summarize(long_sales(series), ["d"], agg_exprs).selectExpr(
        f"{label_expr} AS column_name", *agg_exprs
    )
