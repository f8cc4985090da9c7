"""Target encoding and assortment size features."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.scalars import alias_expressions
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.frames import summarize
from shelfcast.operators.panel import training_days
from shelfcast.operators.series import DEPARTMENT_KEYS, SeriesTable
from shelfcast.runtime import materialize
from shelfcast.timeline import FIRST_YEAR, VALIDATION, Days

SERIES_ENCODINGS = (
    "avg_item_store",
    "std_item_store",
    "avg_item_state",
    "avg_dept_store",
    "avg_dept_state",
)
# Maps each encoding to the panel column by which a series' sales are grouped and averaged.
CALENDAR_ENCODINGS = {
    "avg_snap": "snap",
    "avg_event": "event_name_1",
    "avg_weekofmonth": "weekofmonth",
}
ENCODINGS = (*SERIES_ENCODINGS, *CALENDAR_ENCODINGS)


def _mean_of_cells(cells: str) -> str:
    return f"try_divide({array_sum(cells, 'x.units')}, {array_sum(cells, 'x.n')})"


def _means_by(key: str) -> str:
    mean = _mean_of_cells(f"filter(cells, cell -> cell.{key} = value)")
    distinct_values = f"array_distinct(array_compact(cells.{key}))"
    return f"map_from_entries(transform({distinct_values}, value -> (value, {mean})))"


def _pooled_mean(*keys: str) -> str:
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    return f"try_divide(sum(units) {window}, sum(n) {window})"


def _series_statistics(
    series: SeriesTable, training_rows: DataFrame, by_calendar: Mapping[str, str]
) -> DataFrame:
    """Compute per-series moments in one pass by pre-aggregating on the calendar columns."""
    keys = list(dict.fromkeys(by_calendar.values()))
    moments = {"n": "count(*)", "units": "sum(sales)", "variance": "var_pop(sales)"}
    cells = summarize(training_rows, ["id", *keys], moments)
    cells_by_id = summarize(
        cells, ["id"], {"cells": f"collect_list(({', '.join([*keys, *moments])}))"}
    )
    totals = series.with_frame(series.stored_products).join(cells_by_id)
    totals = totals.derive(
        n=array_sum("cells", "x.n"), units=array_sum("cells", "x.units")
    )
    sum_of_squares = array_sum(
        "cells", "x.n * (x.variance + pow(x.units / x.n - units / n, 2))"
    )
    return totals.frame.selectExpr(
        "* EXCEPT (cells)",
        "try_divide(units, n) AS avg_item_store",
        f"sqrt(try_divide({sum_of_squares}, n - 1)) AS std_item_store",
        *alias_expressions({name: _means_by(key) for name, key in by_calendar.items()}),
    )


def encoding_profiles(
    series: SeriesTable,
    calendar: Calendar,
    cutoff: int = VALIDATION.first,
    first_year: int = FIRST_YEAR,
    by_calendar: Mapping[str, str] = CALENDAR_ENCODINGS,
) -> DataFrame:
    """Return one row of encodings per series, fitted on sales from `first_year` up to day `cutoff`.

    Each encoding in `by_calendar` is a map from column value to mean sales. Item and department
    means are pooled from pre-aggregated series totals, so each window partition has at most
    one row per store.
    """
    series = series.stored()
    repartitioned = series.with_frame(series.frame.repartition(series.partitions, "id"))
    training_rows = training_days(repartitioned, calendar, cutoff, first_year)
    series_stats = materialize(_series_statistics(series, training_rows, by_calendar))
    dept_totals = summarize(
        series_stats,
        [*DEPARTMENT_KEYS, "state_id"],
        {"units": "sum(units)", "n": "sum(n)"},
    )
    dept_encodings = dept_totals.selectExpr(
        *DEPARTMENT_KEYS,
        "try_divide(units, n) AS avg_dept_store",
        f"{_pooled_mean('state_id', 'dept_id')} AS avg_dept_state",
    )
    item_encodings = series_stats.selectExpr(
        "*", f"{_pooled_mean('state_id', 'item_id')} AS avg_item_state"
    )
    profiles = series.join_departments(item_encodings, dept_encodings, n_values=2)
    return profiles.selectExpr("id", *SERIES_ENCODINGS, *by_calendar)


def encoding_values(
    by_calendar: Mapping[str, str] = CALENDAR_ENCODINGS,
) -> dict[str, str]:
    """Return SQL expressions for the encodings of a panel row joined to its profile."""
    lookup_exprs = {name: f"{name}[{key}]" for name, key in by_calendar.items()}
    return {**{name: name for name in SERIES_ENCODINGS}, **lookup_exprs}


def target_encode(
    series: SeriesTable,
    calendar: Calendar,
    days: Days | None = None,
    cutoff: int = VALIDATION.first,
    first_year: int = FIRST_YEAR,
    by_calendar: Mapping[str, str] = CALENDAR_ENCODINGS,
) -> DataFrame:
    """Return `id`, `d` and encodings per panel day from `first_year` on, including holdout days."""
    series = series.stored()
    profiles = encoding_profiles(series, calendar, cutoff, first_year, by_calendar)
    rows = calendar.attach(
        series.join(profiles).daily(days or series.days.with_future(), since="release")
    )
    return (
        rows.where(calendar.since_year(first_year))
        .selectExpr("*", f"{calendar.snap} AS snap")
        .selectExpr("id", "d", *alias_expressions(encoding_values(by_calendar)))
    )


def assortment_profiles(products: DataFrame, days: Days) -> DataFrame:
    """Return an `assortment` array of released series counts over `days` per store and department.

    Releases are pre-aggregated by day, so the running sum has at most one row per day.
    """
    release_counts = summarize(
        products, [*DEPARTMENT_KEYS, "release"], {"n": "count(*)"}
    )
    window = f"OVER (PARTITION BY {', '.join(DEPARTMENT_KEYS)} ORDER BY release)"
    intervals = release_counts.selectExpr(
        *DEPARTMENT_KEYS,
        f"sum(n) {window} AS n_items",
        f"greatest(release, {days.first}) AS first_day",
        f"least(lead(release) {window} - 1, {days.last}) AS last_day",
    ).where("first_day <= last_day")
    sorted_intervals = "sort_array(collect_list((first_day, last_day, n_items)))"
    counts = f"transform({sorted_intervals}, step -> array_repeat(step.n_items, step.last_day - step.first_day + 1))"
    leading_zeros = f"array_repeat(0L, min(first_day) - {days.first})"
    return summarize(
        intervals,
        DEPARTMENT_KEYS,
        {"assortment": f"concat({leading_zeros}, flatten({counts}))"},
    )


def assortment(products: DataFrame, days: Days) -> DataFrame:
    """Return cumulative release counts (`n_items`) per day, store and department, omitting zeros."""
    counts = assortment_profiles(products, days).selectExpr(
        *DEPARTMENT_KEYS, "posexplode_outer(assortment) AS (day_no, n_items)"
    )
    return counts.where("n_items > 0").selectExpr(
        f"day_no + {days.first} AS d", *DEPARTMENT_KEYS, "n_items"
    )
