"""Submissions: wide-format forecasts with one row per series and window, and one column per day."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_of
from shelfcast.functions.scalars import matching_labels, stack_rows, submission_id, text
from shelfcast.operators.forecasts import pack_forecast
from shelfcast.operators.frames import max_row_per_key, summarize, union_all
from shelfcast.timeline import FUTURE, HORIZON, VALIDATION, Days

# Maps each submission ID suffix to the days that its forecast columns cover.
WINDOWS = {"validation": VALIDATION, "evaluation": FUTURE}
FILE_SUFFIX = ".csv"


def step_columns(horizon: int = HORIZON) -> list[str]:
    """Return the column name for each forecast day: `F1`, `F2` and so on."""
    return [f"F{step + 1}" for step in range(horizon)]


def filter_forecast_lines(submission_df: DataFrame) -> DataFrame:
    """Filter to rows from `.csv` files, excluding backups and other unrelated files."""
    return submission_df.where(f"endswith(file_name, {text(FILE_SUFFIX)})")


def submission_lines(
    forecast_df: DataFrame,
    products_df: DataFrame,
    windows: Mapping[str, Days] = WINDOWS,
) -> DataFrame:
    """Build one submission row for each known series and window that has forecast data.

    Each row has a suffixed `id`, a `store_id` and the `file_name` for its store and window. Days
    without a prediction are null, and conflicting predictions for the same day fail the job.
    """
    wide_df = union_all(
        pack_forecast(forecast_df, days).selectExpr(
            "id",
            f"{text(window)} AS window",
            *(
                f"get(predictions, {step}) AS {name}"
                for step, name in enumerate(step_columns(len(days)))
            ),
        )
        for window, days in windows.items()
    )
    return wide_df.join(
        products_df.selectExpr("id", "store_id").hint("merge"), "id"
    ).selectExpr(
        f"{submission_id('id', 'window')} AS id",
        "store_id",
        f"concat(store_id, '_', window, {text(FILE_SUFFIX)}) AS file_name",
        *wide_df.columns[2:],
    )


def lines_to_forecast(
    submission_df: DataFrame, window: str = "validation"
) -> DataFrame:
    """Unpivot one window into a daily forecast, deduplicating IDs by keeping the greatest `file_name`."""
    suffix, days = f"_{window}", WINDOWS[window]
    window_df = filter_forecast_lines(submission_df).where(
        f"endswith(id, {text(suffix)})"
    )
    day_columns = ((str(day), name) for day, name in zip(days, step_columns(len(days))))
    return max_row_per_key(window_df, ["id"], ["file_name"]).selectExpr(
        f"left(id, length(id) - {len(suffix)}) AS id",
        stack_rows(day_columns, ["d", "predictions"]),
    )


def find_submission_problems(
    submission_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Check for exactly one complete row per series and window, and return one row per violation."""
    predictions_df = submission_df.selectExpr(
        "id", f"{array_of(step_columns())} AS cells"
    )
    id_stats_df = summarize(
        predictions_df,
        ["id"],
        {
            "n_lines": "count(*)",
            "differs": "min(cells) != max(cells)",
            "has_gap": "bool_or(exists(cells, cell -> cell IS NULL))",
        },
    )
    ids_expr = array_of(submission_id("id", text(window)) for window in WINDOWS)
    expected_df = products_df.selectExpr(
        f"explode({ids_expr}) AS id", "true AS is_expected"
    )
    problems_expr = matching_labels(
        {
            "missing": "n_lines IS NULL",
            "unexpected": "is_expected IS NULL",
            "repeated": "n_lines > 1",
            "conflicting": "differs",
            "empty_cell": "has_gap",
        }
    )
    return expected_df.join(id_stats_df, "id", "full").selectExpr(
        "id", f"explode({problems_expr}) AS problem", "coalesce(n_lines, 0L) AS n_lines"
    )
