"""Long-format views of the series table: one row per series and day, or per series and week."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.functions.scalars import is_in
from shelfcast.operators.calendar import CALENDAR_COLUMNS, Calendar
from shelfcast.operators.frames import derive
from shelfcast.operators.series import ID_COLUMNS, SeriesTable
from shelfcast.timeline import Days


def _is_input_day(series: SeriesTable) -> str:
    return f"({series.days.covers()} AND NOT {is_in('d', series.gaps)})"


def long_sales(series: SeriesTable) -> DataFrame:
    """Return one row per series and input day, preserving leading zeros and nulls."""
    return (
        series.daily()
        .selectExpr(*ID_COLUMNS, "d", "sales")
        .where(_is_input_day(series))
    )


def sales_panel(
    series: SeriesTable, calendar: Calendar, added: Days | None
) -> DataFrame:
    """Return daily rows from each series' release onward, with calendar columns and its state's SNAP flag.

    Pre-release days are excluded because their zeros do not reflect demand. Days in `added`
    that are missing from the input are included with null sales.
    """
    added = added or series.days
    panel_days = Days(series.days.first, max(series.days.last, added.last))
    daily_df = calendar.attach(series.daily(panel_days, since="release"))
    return daily_df.where(f"{_is_input_day(series)} OR {added.covers()}").selectExpr(
        *ID_COLUMNS,
        "d",
        "sales",
        "release",
        *CALENDAR_COLUMNS,
        f"{calendar.snap} AS snap",
    )


def training_days(
    series: SeriesTable, calendar: Calendar, cutoff: int, first_year: int
) -> DataFrame:
    """Return panel rows with non-null sales from `first_year` up to day `cutoff` (exclusive)."""
    panel_df = sales_panel(series, calendar, added=None)
    return panel_df.where(
        f"d < {cutoff} AND year >= {first_year} AND sales IS NOT NULL"
    )


def mask_holdout(daily_df: DataFrame, cutoff: int) -> DataFrame:
    """Set `sales` to null from day `cutoff` onward without dropping rows."""
    return derive(daily_df, {"sales": f"if(d < {cutoff}, sales, NULL)"})


def series_weeks(series: SeriesTable, calendar: Calendar) -> DataFrame:
    """Return one row per series and calendar week that overlaps the sales history.

    Adds `week_no`, `wm_yr_wk`, `week_start` and `week_end`. As in `SeriesTable.daily`, each row
    retains the array columns of its series.
    """
    week_starts = array_of(week.days.first for week in calendar.weeks)
    week_ends = array_of(week.days.last for week in calendar.weeks)
    return (
        series.frame.selectExpr(
            "*", f"posexplode({calendar.week_keys}) AS (week_no, wm_yr_wk)"
        )
        .selectExpr(
            "*",
            f"{week_starts}[week_no] AS week_start",
            f"{week_ends}[week_no] AS week_end",
        )
        .where(f"week_start <= {series.days.last} AND week_end >= {series.days.first}")
    )


def week_sales_expressions(series: SeriesTable, calendar: Calendar) -> dict[str, str]:
    """Map the SQL expression for each day of a `series_weeks` row to the expression for its sales."""
    max_week_length = max(len(week.days) for week in calendar.weeks)
    day_exprs = [f"week_start + {offset}" for offset in range(max_week_length)]
    return {
        day: f"if({day} <= week_end, {series.sales_on(day)}, NULL)" for day in day_exprs
    }
