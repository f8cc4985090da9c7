"""Tables that back a forecast dashboard. Rendering is left to the user's visualization tool."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_of, array_sum
from shelfcast.functions.scalars import node_label, stack_rows, text
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.forecasts import pack_forecast
from shelfcast.operators.frames import derive
from shelfcast.operators.hierarchy import (
    LEVELS,
    NODE_KEY,
    node_daily_sales,
    node_histories,
    rollup,
    units,
    explode_hierarchy_nodes,
)
from shelfcast.operators.scoring import RMSSE, compute_history_scales, join_nodes
from shelfcast.operators.series import SeriesTable
from shelfcast.runtime import materialize
from shelfcast.timeline import VALIDATION, Days

SHOWN_HISTORY_DAYS = 84
MAX_FULLY_SHOWN_LEVEL = 6
MAX_NODES_SHOWN_PER_LEVEL = 9
MAX_NODE_COLUMNS = 10_000


def top_nodes_per_level(nodes: DataFrame, order_by: str, n: int) -> DataFrame:
    """Return the top `n` nodes per level by the SQL `order_by` clause, with their rank in `place`.

    Spark keeps only `n` rows per level in each task, so no task receives a whole level.
    """
    rank_expr = f"row_number() OVER (PARTITION BY level ORDER BY {order_by})"
    return derive(nodes, {"place": rank_expr}).where(f"place <= {n}")


def largest_contributions(node_scores: DataFrame, n: int) -> DataFrame:
    """Return the `n` nodes that contribute most to each level's score."""
    scored = node_scores.where("weight IS NOT NULL")
    return top_nodes_per_level(scored, "contribution DESC, key1, key2", n).selectExpr(
        *NODE_KEY, "place", "weight", "rmsse", "contribution"
    )


def forecast_curves(
    series: SeriesTable,
    calendar: Calendar,
    forecast: DataFrame,
    days: Days = VALIDATION,
    max_level: int = 5,
) -> DataFrame:
    """Return the `train`, `valid` and `pred` curves of the displayed nodes up to `max_level`.

    Coarse levels include every node. Finer levels are limited to the first few in key order.
    """
    levels = range(1, min(max_level, len(LEVELS)) + 1)
    series = series.stored().during(Days(series.days.first, days.last))
    train_days = Days(series.days.first, days.first - 1)
    recent_days = Days(
        max(train_days.first, days.first - SHOWN_HISTORY_DAYS), train_days.last
    )

    daily_sums = array_of(
        f"coalesce(sum(get(predictions, {step})), 0D)" for step in range(len(days))
    )
    series_forecasts = series.with_frame(series.products).join(
        pack_forecast(forecast, days)
    )
    node_forecasts = rollup(
        series_forecasts.frame, {"predicted": daily_sums}, levels=levels
    )
    is_fully_shown = f"level <= {MAX_FULLY_SHOWN_LEVEL}"
    top_nodes = top_nodes_per_level(
        node_forecasts.where(f"NOT {is_fully_shown}"),
        "key1, key2",
        MAX_NODES_SHOWN_PER_LEVEL,
    )
    shown_nodes = node_forecasts.where(is_fully_shown).unionByName(
        top_nodes.drop("place")
    )

    def sales_expr(day_range: Days) -> str:
        history_slice = f"slice(history, {day_range.first - train_days.first + 1}, {len(day_range)})"
        return f"transform({history_slice}, x -> {units('x', series)})"

    nodes = materialize(join_nodes(node_histories(series, levels), shown_nodes))
    nodes = join_nodes(nodes, compute_history_scales(nodes, series, days.first))
    errors = f"zip_with({sales_expr(days)}, predicted, (actual, expected) -> actual - expected)"
    nodes = derive(nodes, {"mse": f"{array_sum(errors, 'x * x')} / {len(days)}"})
    curves = [
        ("'train'", str(recent_days.first), sales_expr(recent_days)),
        ("'valid'", str(days.first), sales_expr(days)),
        ("'pred'", str(days.first), "predicted"),
    ]
    points = (
        nodes.selectExpr(
            *NODE_KEY,
            f"{RMSSE} AS rmsse",
            stack_rows(curves, ["kind", "since", "curve"]),
        )
        .selectExpr("*", "posexplode(curve) AS (step, value)")
        .selectExpr("*", "since + step AS d")
    )
    return calendar.attach(points).selectExpr(
        *NODE_KEY, f"{node_label()} AS node", "kind", "date", "value", "rmsse"
    )


def pivot_level_sales_by_date(
    series: SeriesTable,
    calendar: Calendar,
    level: int,
    node_labels: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot total sales into one row per date and one column per node label of `level`.

    `node_labels` defaults to all labels of the level. Raises `ValueError` if there are more
    than `MAX_NODE_COLUMNS` labels, as the table would be too wide.
    """
    if node_labels is None:
        distinct_labels = (
            explode_hierarchy_nodes(series.frame, [level])
            .selectExpr(node_label())
            .distinct()
        )
        node_labels = sorted(
            label for (label,) in distinct_labels.take(MAX_NODE_COLUMNS + 1)
        )
    if len(node_labels) > MAX_NODE_COLUMNS:
        raise ValueError(
            f"Level {level} has over {MAX_NODE_COLUMNS} nodes; name the ones to show"
        )
    position_expr = f"array_position({array_of(map(text, node_labels))}, {node_label()}) AS position"
    daily_sales = calendar.attach(node_daily_sales(series, [level])).selectExpr(
        "date", position_expr, "sales"
    )
    positions = list(range(1, len(node_labels) + 1))
    pivoted = (
        daily_sales.groupBy("date").pivot("position", positions).agg(F.sum("sales"))
    )
    return pivoted.fillna(0).toDF("date", *node_labels)
