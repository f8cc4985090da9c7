"""The retail calendar: date features, price weeks and SNAP benefit-day flags."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_of
from shelfcast.functions.scalars import (
    day_index,
    is_in,
    alias_expressions,
    quoted,
    text,
)
from shelfcast.timeline import Days

MAX_CALENDAR_DAYS = 36_600
FLAG_PREFIX = "snap_"

DATE_FEATURES = {
    "dayofweek": "weekday(date)",
    "dayofmonth": "dayofmonth(date)",
    "dayofyear": "dayofyear(date)",
    "weekofmonth": "int((dayofmonth(date) - 1) div 7 + 1)",
    "weekofyear": "weekofyear(date)",
    "month": "month(date)",
    "year": "year(date)",
}
CALENDAR_COLUMNS = ("date", "wm_yr_wk", "event_name_1", "event_type_1", *DATE_FEATURES)


def calendar_features(raw_calendar: DataFrame) -> DataFrame:
    """Add an integer day index and date features to each calendar row. Monday is weekday 0."""
    flag_columns = [
        quoted(name) for name in raw_calendar.columns if name.startswith(FLAG_PREFIX)
    ]
    return raw_calendar.withColumn("date", F.expr("date(date)")).selectExpr(
        f"{day_index('d')} AS d",
        "date",
        "int(wm_yr_wk) AS wm_yr_wk",
        "event_name_1",
        "event_type_1",
        *alias_expressions(DATE_FEATURES),
        *flag_columns,
    )


class Week(NamedTuple):
    """A price week. Keys increase over time but have gaps between years, so only their order is meaningful."""

    key: int
    days: Days


@dataclass(frozen=True)
class Calendar:
    """A prepared calendar, validated to be small enough to broadcast.

    Collecting the weeks up front lets day ranges be pushed down as filters on the price scan, and
    lets weekly values be stored in arrays indexed by `week_no`, the zero-based week index.
    """

    table: DataFrame
    weeks: tuple[Week, ...]
    monthdays: Mapping[int, int]

    @classmethod
    def of(cls, raw_calendar: DataFrame) -> Calendar:
        """Build a `Calendar` from a raw or already prepared calendar table."""
        table = calendar_features(raw_calendar)
        rows = sorted(
            table.selectExpr("wm_yr_wk", "d", "dayofmonth").take(MAX_CALENDAR_DAYS + 1)
        )
        if not 0 < len(rows) <= MAX_CALENDAR_DAYS:
            raise ValueError(
                f"A calendar must have between 1 and {MAX_CALENDAR_DAYS} days"
            )
        monthdays = {row.d: row.dayofmonth for row in rows}
        if len(monthdays) < len(rows):
            raise ValueError("The calendar lists a day more than once")
        weeks = []
        for key, group in groupby(rows, key=lambda row: row.wm_yr_wk):
            days = [row.d for row in group]
            weeks.append(Week(key, Days(days[0], days[-1])))
        return cls(table, tuple(weeks), monthdays)

    @property
    def days(self) -> Days:
        """The first and last day of the calendar."""
        return Days(self.weeks[0].days.first, self.weeks[-1].days.last)

    def through_week_of(self, day: int) -> Calendar:
        """Return the calendar truncated after the week that contains `day`."""
        weeks = tuple(week for week in self.weeks if week.days.first <= day)
        return replace(
            self, table=self.table.where(f"wm_yr_wk <= {weeks[-1].key}"), weeks=weeks
        )

    def in_weeks_of(self, days: Days) -> str:
        """Return a SQL predicate that is true when the week `wm_yr_wk` overlaps `days`."""
        keys = [
            key
            for key, week_days in self.weeks
            if week_days.first <= days.last and week_days.last >= days.first
        ]
        return is_in("wm_yr_wk", keys)

    def since_year(self, year: int) -> str:
        """Return a SQL predicate for rows in `year` or later. The rows must be joined to the calendar."""
        return f"(year >= {year} OR d > {self.days.last})"

    @property
    def week_keys(self) -> str:
        """SQL expression for the array of all week keys, indexed by `week_no`."""
        return array_of(week.key for week in self.weeks)

    @property
    def week_no(self) -> str:
        """SQL expression for the zero-based index of the week `wm_yr_wk`; -1 outside the calendar."""
        return f"int(array_position({self.week_keys}, wm_yr_wk) - 1)"

    @cached_property
    def state_flags(self) -> dict[str, str]:
        """The SNAP flag column name for each state that has one."""
        flag_columns = [
            name for name in self.table.columns if name.startswith(FLAG_PREFIX)
        ]
        return {flag.removeprefix(FLAG_PREFIX).upper(): flag for flag in flag_columns}

    @property
    def snap(self) -> str:
        """SQL expression for the SNAP flag of each row's state. The query fails if a state has no flag."""
        cases = [
            f"WHEN {text(state)} THEN {quoted(flag)}"
            for state, flag in self.state_flags.items()
        ]
        error_expr = "raise_error(concat('The calendar has no benefit-day flag for state ', state_id))"
        return (
            f"CASE state_id {' '.join(cases)} ELSE {error_expr} END"
            if cases
            else error_expr
        )

    def attach(self, rows: DataFrame, **derived: str) -> DataFrame:
        """Left join the calendar columns, and any columns `derived` from them, to `rows` on day `d`."""
        calendar_table = (
            self.table.selectExpr("*", *alias_expressions(derived))
            if derived
            else self.table
        )
        return rows.join(F.broadcast(calendar_table), "d", "left")
