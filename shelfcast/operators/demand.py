"""Demand analysis: sales distributions and the effects of benefit days, events and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.scalars import count_true, null_safe_sum
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.frames import (
    broadcast_if_small,
    derive,
    add_codegen_barrier,
    summarize,
)
from shelfcast.operators.hierarchy import NODE_KEY, UPPER_KEYS, UPPER_LEVELS, rollup
from shelfcast.operators.panel import week_sales_expressions, series_weeks
from shelfcast.operators.prices import (
    PRICE_FEATURES,
    PRICE_KEY,
    WEEK_PRICE_EXPR,
    with_prices,
)
from shelfcast.operators.series import DEPARTMENT_KEYS, ID_COLUMNS, SeriesTable
from shelfcast.operators.skew import with_exclusive_cumsum
from shelfcast.runtime import materialize
from shelfcast.timeline import DAYS_PER_WEEK

PERCENTILES = (50, 90, 99)
# HyperLogLog sketches with 2**13 registers estimate distinct counts with about 1% standard error.
SKETCH_BITS = 13


def benefit_day_lift(training_rows: DataFrame) -> DataFrame:
    """Compare mean sales on SNAP benefit days with other days, by state and department."""
    aggregates = {
        "n_snap": "count_if(snap = 1)",
        "n_other": "count_if(snap != 1)",
        "avg_snap": "avg(sales) FILTER (WHERE snap = 1)",
        "avg_other": "avg(sales) FILTER (WHERE snap != 1)",
    }
    summary = summarize(training_rows, ["state_id", "dept_id"], aggregates)
    return derive(summary, {"lift": "try_divide(avg_snap, avg_other)"})


def event_lift(training_rows: DataFrame) -> DataFrame:
    """Compare sales on each event with the non-event baseline for the same series and weekday."""
    keys = ["store_id", "cat_id", "event_name_1"]
    totals = summarize(
        training_rows,
        ["id", "dayofweek", *keys],
        {"n": "count(*)", "units": "sum(sales)"},
    )
    baseline = "max(if(event_name_1 IS NULL, units / n, NULL)) OVER (PARTITION BY id, dayofweek)"
    events = derive(totals, {"baseline": baseline}).where(
        "event_name_1 IS NOT NULL AND baseline IS NOT NULL"
    )
    aggregates = {
        "n_rows": "sum(n)",
        "avg_event": "sum(units) / sum(n)",
        "avg_baseline": "sum(n * baseline) / sum(n)",
    }
    return derive(
        summarize(events, keys, aggregates),
        {"lift": "try_divide(avg_event, avg_baseline)"},
    )


def weekly_sales(
    series: SeriesTable, calendar: Calendar, prices: DataFrame
) -> DataFrame:
    """Return units sold and price per series and week.

    A week `is_complete` if the series was released, all seven days have non-null sales and the
    price is positive. Rows stay partitioned by store and item.
    """
    sales_exprs = week_sales_expressions(series, calendar).values()
    n_non_null = count_true(f"{expr} IS NOT NULL" for expr in sales_exprs)
    weeks = series_weeks(
        with_prices(series, calendar, prices, series.days), calendar
    ).selectExpr(
        *ID_COLUMNS,
        "week_no",
        "wm_yr_wk",
        "week_end",
        f"{null_safe_sum(sales_exprs)} AS units",
        f"{WEEK_PRICE_EXPR} AS sell_price",
        f"{PRICE_FEATURES['price_last_week']} AS price_last_week",
        f"week_start >= release AND {n_non_null} = {DAYS_PER_WEEK} AND {WEEK_PRICE_EXPR} > 0 AS is_complete",
    )
    return add_codegen_barrier(weeks)


def department_revenue(weekly: DataFrame) -> DataFrame:
    """Return each department's weekly units, revenue and share of store revenue."""
    aggregates = {
        "units": "bigint(sum(units))",
        "revenue": "coalesce(sum(units * sell_price), 0D)",
    }
    share = "try_divide(revenue, sum(revenue) OVER (PARTITION BY store_id, wm_yr_wk))"
    return derive(
        summarize(weekly, [*DEPARTMENT_KEYS, "wm_yr_wk"], aggregates),
        {"store_share": share},
    )


def response_to_price_changes(weekly: DataFrame) -> DataFrame:
    """Compute week-over-week unit lift for price cuts, price rises and unchanged prices."""
    window = f"OVER (PARTITION BY {', '.join(PRICE_KEY)} ORDER BY week_no)"
    lag_exprs = {
        f"previous_{name}": f"lag({name}) {window}"
        for name in ("week_no", "units", "sell_price")
    }
    week_pairs = derive(weekly.where("is_complete"), lag_exprs).where(
        "previous_week_no = week_no - 1"
    )
    direction = """CASE WHEN sell_price < previous_sell_price THEN 'cut'
        WHEN sell_price > previous_sell_price THEN 'rise' ELSE 'same' END"""
    aggregates = {
        "n_weeks": "count(*)",
        "avg_price_last_week": "avg(price_last_week)",
        "units": "bigint(sum(units))",
        "previous_units": "bigint(sum(previous_units))",
    }
    response = summarize(
        derive(week_pairs, {"direction": direction}),
        [*DEPARTMENT_KEYS, "direction"],
        aggregates,
    )
    return derive(response, {"lift": "try_divide(units, previous_units)"})


def price_elasticities(weekly: DataFrame, cutoff: int) -> DataFrame:
    """Estimate the log-log price elasticity per state and department, before day `cutoff`.

    Each series has its own intercept (a fixed effect), so the slope is the pooled within-series
    covariance divided by the pooled within-series variance of log price.
    """
    training_weeks = weekly.where(f"is_complete AND units >= 0 AND week_end < {cutoff}")
    moments = {
        "n": "count(*)",
        "covariance": "covar_pop(ln(sell_price), log1p(units))",
        "variance": "var_pop(ln(sell_price))",
    }
    series_moments = summarize(
        training_weeks, [*PRICE_KEY, "state_id", "dept_id"], moments
    )
    aggregates = {
        "n_series": "count(*)",
        "n_weeks": "sum(n)",
        "elasticity": "try_divide(sum(n * covariance), sum(n * variance))",
    }
    return summarize(series_moments, ["state_id", "dept_id"], aggregates)


def sales_percentiles(series: SeriesTable) -> DataFrame:
    """Compute daily sales percentiles of released series for each node above the item levels.

    Daily units have low cardinality, so a histogram is smaller than a sketch and gives exact
    percentiles. Ranking is distributed across tasks for nodes with very many distinct values.
    """
    daily_sales = series.daily(since="release").where("sales IS NOT NULL")
    value_counts = summarize(daily_sales, [*UPPER_KEYS, "sales"], {"n": "count(*)"})
    histograms = materialize(
        rollup(value_counts, {"n": "sum(n)"}, ["sales"], UPPER_LEVELS)
    )
    node_totals = broadcast_if_small(
        summarize(histograms, NODE_KEY, {"n_all": "sum(n)"})
    )
    ranked = with_exclusive_cumsum(
        histograms, "n_below", F.col("n"), F.struct(*NODE_KEY), [F.col("sales")]
    )
    percentiles = {
        f"p{p}": f"min(sales) FILTER (WHERE 100 * (n_below + n) >= {p} * n_all)"
        for p in PERCENTILES
    }
    return summarize(
        ranked.join(node_totals, list(NODE_KEY)),
        NODE_KEY,
        {"n_values": "sum(n)", **percentiles},
    )


def items_sold(series: SeriesTable, calendar: Calendar) -> DataFrame:
    """Count selling days and approximate distinct items sold per upper-level node and week."""
    n_days = count_true(
        f"{sales} > 0" for sales in week_sales_expressions(series, calendar).values()
    )
    weeks = series_weeks(series, calendar).selectExpr(
        *ID_COLUMNS, "wm_yr_wk", f"{n_days} AS n_days"
    )
    sketches = summarize(
        weeks.where("n_days > 0"),
        [*UPPER_KEYS, "wm_yr_wk"],
        {
            "n_days": "sum(n_days)",
            "items": f"hll_sketch_agg(xxhash64(item_id), {SKETCH_BITS})",
        },
    )
    aggregates = {
        "n_selling_days": "sum(n_days)",
        "n_items_sold": "hll_sketch_estimate(hll_union_agg(items))",
    }
    return rollup(sketches, aggregates, ["wm_yr_wk"], UPPER_LEVELS)
