"""Weighted root mean squared scaled error (WRMSSE) of a forecast across the hierarchy.

Each node's error is scaled by the day-over-day variation in its history and weighted by its
share of recent revenue. Errors are measured on the aggregated series, and missing sales,
prices and predictions are treated as 0.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfcast.functions.scalars import alias_expressions
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.forecasts import cross_join_forecasters, pack_forecast
from shelfcast.operators.frames import derive, summarize
from shelfcast.operators.hierarchy import (
    ALL_LEVELS,
    LEVELS,
    NODE_KEY,
    SERIES_LEVEL,
    node_histories,
    rollup,
    units,
)
from shelfcast.operators.prices import daily_sales_with_prices
from shelfcast.operators.series import ID_COLUMNS, SeriesTable
from shelfcast.timeline import VALIDATION, Days

WEIGHT_DAYS = 28
RANKING_DECIMALS = 4
# Scores equal to this precision are ties; any difference comes from floating-point summation order.
TIE_DECIMALS = 12

# For a constant history (scale = 0), RMSSE is infinite if there is any error and null otherwise.
RMSSE = "CASE WHEN scale > 0 THEN sqrt(mse / scale) WHEN scale = 0 AND mse > 0 THEN double('inf') END"
# A null RMSSE defaults to 1, which is equivalent to the naive forecast.
CONTRIBUTION = "if(weight = 0, 0D, weight * coalesce(rmsse, 1D))"


def compute_history_scales(
    histories_df: DataFrame, series: SeriesTable, cutoff: int
) -> DataFrame:
    """Compute `first_day`, `n_steps` and `scale` from the node histories of `series` before `cutoff`.

    The scale is the mean squared first difference, starting at the first nonzero day, or null if
    there are no such differences. Only nonzero differences need to be aggregated. The earliest
    one is the transition from the leading zeros, so it is subtracted from the total.
    """
    n_days = len(Days(series.days.first, cutoff - 1))
    diff_expr = f"{units('sales', series)} - {units('get(shifted, day_no)', series)}"
    diffs_df = (
        histories_df.selectExpr(
            *NODE_KEY, "history", "concat(array(0D), history) AS shifted"
        )
        .selectExpr("*", f"posexplode(slice(history, 1, {n_days})) AS (day_no, sales)")
        .selectExpr(*NODE_KEY, "day_no", f"{diff_expr} AS step")
        .where("step != 0 OR day_no = 0")
    )
    change_offset = "if(step != 0, day_no, NULL)"
    diff_aggs = {
        "start": f"coalesce(min({change_offset}), 0)",
        "squares": f"sum(step * step) - coalesce(min_by(step * step, {change_offset}), 0)",
    }
    return summarize(diffs_df, NODE_KEY, diff_aggs).selectExpr(
        *NODE_KEY,
        f"start + {series.days.first} AS first_day",
        f"{n_days - 1} - start AS n_steps",
        "try_divide(squares, n_steps) AS scale",
    )


def compute_node_scales(
    series: SeriesTable,
    cutoff: int = VALIDATION.first,
    levels: Collection[int] = ALL_LEVELS,
) -> DataFrame:
    """Compute each node's error scale from its aggregated sales before day `cutoff`."""
    return compute_history_scales(node_histories(series, levels), series, cutoff)


def compute_node_weights(
    series: SeriesTable,
    calendar: Calendar,
    prices_df: DataFrame,
    cutoff: int = VALIDATION.first,
    levels: Collection[int] = ALL_LEVELS,
) -> DataFrame:
    """Compute each node's `revenue` in the 28 days before `cutoff` and its `weight` within its level."""
    days = Days.before(cutoff, WEIGHT_DAYS)
    aggs = {"revenue": "coalesce(sum(revenue), 0D)"}
    per_series_df = summarize(
        daily_sales_with_prices(series.during(days), calendar, prices_df, days),
        ID_COLUMNS,
        aggs,
    )
    nodes_df = rollup(per_series_df, aggs, levels=levels)
    level_totals_df = summarize(nodes_df, ["level"], {"total": "sum(revenue)"}).hint(
        "broadcast"
    )
    return nodes_df.join(level_totals_df, "level").selectExpr(
        *NODE_KEY, "revenue", "try_divide(revenue, total) AS weight"
    )


def compute_node_mse(
    series: SeriesTable,
    forecast_df: DataFrame,
    days: Days = VALIDATION,
    levels: Collection[int] = ALL_LEVELS,
) -> DataFrame:
    """Compute each node's mean squared error (`mse`) over `days`.

    If the forecast has a `forecaster` column, every forecaster is scored on every node.
    """
    group_cols = _forecaster_key(forecast_df)
    series = series.during(days)
    if group_cols:
        series = series.with_frame(cross_join_forecasters(series.frame, forecast_df))
    joined = series.join(
        pack_forecast(forecast_df, days, ["id", *group_cols]), on=["id", *group_cols]
    )
    error_exprs = {
        f"error_{step}": f"coalesce({series.sales_on(str(day))}, 0) - coalesce(get(predictions, {step}), 0)"
        for step, day in enumerate(days)
    }
    per_series_df = joined.frame.selectExpr(
        *ID_COLUMNS, *group_cols, *alias_expressions(error_exprs)
    )
    sum_squared_errors = " + ".join(
        f"pow(sum({error_col}), 2)" for error_col in error_exprs
    )
    return rollup(
        per_series_df,
        {"mse": f"({sum_squared_errors}) / {len(days)}"},
        group_cols,
        levels,
    )


def _forecaster_key(df: DataFrame) -> list[str]:
    return ["forecaster"] if "forecaster" in df.columns else []


def join_nodes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Sort-merge join two node tables. Both grow with the number of series, so neither is broadcast."""
    return left_df.join(right_df.hint("merge"), list(NODE_KEY))


def compute_rmsse(errors_df: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Join errors with scales and add the root mean squared scaled error (`rmsse`)."""
    return derive(join_nodes(errors_df, scales_df), {"rmsse": RMSSE})


def build_score_report(
    scores_df: DataFrame, by: Sequence[str] = (), n_levels: int = len(LEVELS)
) -> DataFrame:
    """Report `wrmsse` for `Overall` (the unweighted mean across levels), then `Level 1` to `Level 12`."""
    exploded_df = scores_df.selectExpr(
        *by, "contribution", "explode(array(0, level)) AS line"
    )
    report_exprs = {
        "label": "if(line = 0, 'Overall', concat('Level ', line))",
        "wrmsse": f"sum(contribution) / if(line = 0, {n_levels}, 1)",
    }
    return (
        summarize(exploded_df, [*by, "line"], report_exprs)
        .orderBy(*by, "line")
        .drop("line")
    )


@dataclass(frozen=True)
class Evaluator:
    """Scores forecasts for `days` against the actual sales in `series`.

    `benchmarks` holds the `scale` and `weight` of every node. These do not depend on the forecast,
    so they can be materialized once and reused across forecasts.
    """

    series: SeriesTable
    benchmarks: DataFrame
    days: Days = VALIDATION
    levels: Collection[int] = ALL_LEVELS

    @classmethod
    def prepare(
        cls,
        series: SeriesTable,
        calendar: Calendar,
        prices_df: DataFrame,
        days: Days = VALIDATION,
        levels: Collection[int] = ALL_LEVELS,
    ) -> Evaluator:
        """Create an evaluator, computing scales and weights for `levels` from the history before `days`."""
        series = series.stored()
        scales_df = compute_node_scales(series, days.first, levels)
        weights_df = compute_node_weights(
            series, calendar, prices_df, days.first, levels
        )
        return cls(
            series,
            join_nodes(scales_df, weights_df).selectExpr(*NODE_KEY, "scale", "weight"),
            days,
            levels,
        )

    def node_scores(self, forecast_df: DataFrame) -> DataFrame:
        """Return each node's `mse`, `scale`, `weight`, `rmsse` and `contribution` to its level's score."""
        errors_df = compute_node_mse(self.series, forecast_df, self.days, self.levels)
        return derive(
            compute_rmsse(errors_df, self.benchmarks), {"contribution": CONTRIBUTION}
        )

    def score(self, forecast_df: DataFrame) -> DataFrame:
        """Return overall and per-level scores, grouped by `forecaster` if that column is present."""
        return build_score_report(
            self.node_scores(forecast_df),
            _forecaster_key(forecast_df),
            len(self.levels),
        )

    def leaderboard(self, forecasts_df: DataFrame) -> DataFrame:
        """Return each forecaster's score and rank (`place`) per label. Ties get the same rank."""
        rank_expr = f"rank() OVER (PARTITION BY label ORDER BY round(wrmsse, {RANKING_DECIMALS}))"
        return derive(
            self.score(forecasts_df),
            {"place": f"if(wrmsse IS NULL, NULL, {rank_expr})"},
        )

    def champions(self, forecasts_df: DataFrame) -> DataFrame:
        """Select each store's best `forecaster` by `store_score`, the sum of its series' contributions."""
        nodes_df = replace(self, levels=[SERIES_LEVEL]).node_scores(forecasts_df)
        aggs = {"store_score": "coalesce(sum(contribution), 0D)"}
        scores_df = summarize(
            nodes_df.withColumnRenamed("key2", "store_id"),
            ["store_id", "forecaster"],
            aggs,
        )
        best_expr = (
            f"min(struct(round(store_score, {TIE_DECIMALS}), forecaster, store_score))"
        )
        return summarize(scores_df, ["store_id"], {"best": best_expr}).selectExpr(
            "store_id", "best.forecaster", "best.store_score"
        )
