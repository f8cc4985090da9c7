"""Lagged rolling means of sales.

Means are computed over each series' history array, which avoids sorting or shuffling daily rows.
Days before the release are excluded. Windows are defined by day, so a null value still occupies
its position and the window is not extended to replace it.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.scalars import count_true, alias_expressions, null_safe_sum
from shelfcast.kernels.windows import WindowRanges, window_means
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.frames import derive, summarize
from shelfcast.operators.series import SeriesTable
from shelfcast.timeline import HORIZON, DAYS_PER_WEEK, Days


@dataclass(frozen=True)
class LaggedMean:
    """Mean over the given `lags`, in days. Null if fewer than `min_values` values are non-null."""

    lags: range
    min_values: int

    def spans(self, days: Days) -> tuple[np.ndarray, np.ndarray]:
        """Return inclusive start and end days, with one row per window segment and one column per day."""
        target_days = np.arange(days.first, days.last + 1)[None]
        if self.lags.step == 1:
            return target_days - self.lags[-1], target_days - self.lags[0]
        lagged_days = target_days - np.array(self.lags)[:, None]
        return lagged_days, lagged_days

    def sql(self, past: str, max_lag: int) -> str:
        """Build SQL for the mean by indexing into the array `past`, which starts `max_lag` days back."""
        terms = [f"get({past}, {max_lag - lag})" for lag in self.lags]
        if self.min_values == len(terms):
            return f"({' + '.join(terms)}) / {len(terms)}"
        count = count_true(f"{term} IS NOT NULL" for term in terms)
        return (
            f"if({count} >= {self.min_values}, {null_safe_sum(terms)} / {count}, NULL)"
        )


@dataclass(frozen=True)
class MonthdayMean:
    """Mean over the previous `n_days` occurrences of the same day of the month."""

    calendar: Calendar
    n_days: int = 4
    min_values: int = 1

    def spans(self, days: Days) -> tuple[np.ndarray, np.ndarray]:
        """See `LaggedMean.spans`. Incomplete windows are padded with day 0, which has no sales."""
        previous_occurrence = np.zeros(
            max(days.last, self.calendar.days.last) + 1, dtype=int
        )
        latest_by_monthday: dict[int, int] = {}
        for day, monthday in sorted(self.calendar.monthdays.items()):
            previous_occurrence[day] = latest_by_monthday.get(monthday, 0)
            latest_by_monthday[monthday] = day
        lagged_days = [previous_occurrence[days.first : days.last + 1]]
        while len(lagged_days) < self.n_days:
            lagged_days.append(previous_occurrence[lagged_days[-1]])
        return np.array(lagged_days), np.array(lagged_days)


Means = Mapping[str, LaggedMean | MonthdayMean]

WEEKDAY_MEAN = "rolling_mean_dayofweek"
MONTHDAY_MEAN = "rolling_mean_dayofmonth"

# These have a minimum lag of one week, so they must be recomputed for each forecast week.
RECENT_MEANS = {
    WEEKDAY_MEAN: LaggedMean(range(7, 43, 7), min_values=4),
    "rolling_mean_7_28": LaggedMean(range(7, 35), min_values=28),
}
RECENT_LOOKBACK_DAYS = max(mean.lags[-1] for mean in RECENT_MEANS.values())


def get_long_mean_specs(horizon: int = HORIZON) -> dict[str, LaggedMean]:
    """Return specs for means lagged by `horizon` days, which are available for the entire forecast."""
    return {
        f"rolling_mean_{horizon}_{length}": LaggedMean(
            range(horizon, horizon + length), 28
        )
        for length in (28, 90, 180, 365)
    }


def get_horizon_mean_specs(calendar: Calendar, horizon: int = HORIZON) -> Means:
    """Return specs for the long-window means and the day-of-month mean."""
    return {**get_long_mean_specs(horizon), MONTHDAY_MEAN: MonthdayMean(calendar)}


def get_all_mean_specs(calendar: Calendar) -> Means:
    """Return specs for all seven rolling means in the feature table."""
    return {**RECENT_MEANS, **get_horizon_mean_specs(calendar)}


MEAN_NAMES = (*RECENT_MEANS, *get_long_mean_specs(), MONTHDAY_MEAN)
MAX_LOOKBACK_DAYS = max(mean.lags[-1] for mean in get_long_mean_specs().values())


def get_window_offsets(
    means: Means, days: Days, start_day: int
) -> dict[str, WindowRanges]:
    """Return the window bounds of `means` on `days` as offsets into a history starting at `start_day`."""
    spans = {name: mean.spans(days) for name, mean in means.items()}
    return {
        name: WindowRanges(
            starts=np.maximum(first_days - start_day, 0),
            stops=np.maximum(last_days + 1 - start_day, 0),
            min_values=means[name].min_values,
        )
        for name, (first_days, last_days) in spans.items()
    }


def compute_rolling_means(
    series: SeriesTable, means: Means, days: Days | None = None, since: str = "release"
) -> DataFrame:
    """Return the rows of `SeriesTable.daily` with a column added for each of `means`.

    `days` defaults to the full history plus the forecast horizon.
    """
    days = days or series.days.with_future()
    start_day = max(
        min(int(mean.spans(days)[0].min()) for mean in means.values()),
        series.days.first,
    )
    windows = get_window_offsets(means, days, start_day)

    @F.arrow_udf(", ".join(f"{name} array<double>" for name in means))
    def rolling_means(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for histories, release_offsets in batches:
            yield from window_means(histories, release_offsets, windows)

    history_expr = (
        f"slice(history, {start_day - series.days.first + 1}, {len(series.days)})"
    )
    mean_arrays = rolling_means(F.expr(history_expr), F.expr(f"release - {start_day}"))
    per_series_df = series.frame.withColumn("means", mean_arrays).selectExpr(
        "* EXCEPT (means)", "means.*"
    )
    daily_df = series.with_frame(per_series_df).daily(days, since)
    return derive(daily_df, {name: f"get({name}, day_no)" for name in means})


def impute_rolling_means(series: SeriesTable, days: Days | None = None) -> DataFrame:
    """Compute the recent and long-window means, imputing nulls with each mean's per-series average.

    The weekday mean is imputed per weekday. The averages cover all of `days`, including holdout
    days, so the feature table does not use them, to avoid data leakage. `n_filled` counts the
    imputed values in each row.
    """
    series = series.stored()
    means = {**RECENT_MEANS, **get_long_mean_specs()}
    averages_df = _average_means(
        compute_rolling_means(series, means, days), list(means)
    )
    fill_exprs = {name: f"fill_{name}" for name in means}
    fill_exprs[WEEKDAY_MEAN] += f"[pmod(d, {DAYS_PER_WEEK})]"
    imputed_exprs = {
        name: f"coalesce({name}, {fill})" for name, fill in fill_exprs.items()
    }
    n_filled = count_true(
        f"{name} IS NULL AND {fill} IS NOT NULL" for name, fill in fill_exprs.items()
    )
    daily_df = compute_rolling_means(series.join(averages_df), means, days)
    return daily_df.selectExpr(
        "id", "d", *alias_expressions(imputed_exprs), f"{n_filled} AS n_filled"
    )


def _average_means(rows: DataFrame, names: list[str]) -> DataFrame:
    means_df = rows.selectExpr("id", f"pmod(d, {DAYS_PER_WEEK}) AS weekday", *names)
    partial_aggs = {
        f"{func}_{name}": f"{func}({name})"
        for name in names
        for func in ("sum", "count")
    }
    final_aggs = {
        f"fill_{name}": f"try_divide(sum(sum_{name}), sum(count_{name}))"
        for name in names
    }
    weekday_avg = f"try_divide(sum_{WEEKDAY_MEAN}, count_{WEEKDAY_MEAN})"
    final_aggs[f"fill_{WEEKDAY_MEAN}"] = (
        f"map_from_entries(collect_list((weekday, {weekday_avg})))"
    )
    return summarize(
        summarize(means_df, ["id", "weekday"], partial_aggs), ["id"], final_aggs
    )
