"""Hierarchical forecast reconciliation across all twelve levels, using least squares with structural weights.

Let z be the series-level baseline, which aggregates to the upper-level base forecasts, and q the series
forecasts minus z. The optimal series values are z + e, where (P1 + ... + P12) e = q and each P
replaces a series with the mean of its node at that level.

The three item levels are nested, so their sum B has the inverse 1 - P11 / 2 - P10 / 6. The nine
upper levels depend only on the totals t of each cell (a store and department pair). This leaves a small
linear system for t, whose size is independent of the item count, and e is solved exactly without iteration.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.functions.scalars import null_safe_sum
from shelfcast.operators.forecasts import pack_forecast
from shelfcast.operators.frames import derive, summarize, union_all
from shelfcast.operators.hierarchy import (
    LEVELS,
    SERIES_LEVEL,
    UPPER_KEYS,
    UPPER_LEVELS,
    rollup,
)
from shelfcast.operators.series import ID_COLUMNS, SeriesTable
from shelfcast.runtime import materialize
from shelfcast.timeline import DAYS_PER_WEEK, Days

MAX_CELLS = 4096
BASELINE_WEEKS = 4
# Fraction of each item level's mean that is subtracted when applying the inverse of B.
_ITEM_SHARES = {10: 1 / 6, 11: 1 / 2}


def reconcile(series: SeriesTable, forecast: DataFrame, days: Days) -> DataFrame:
    """Return `n_series`, the `base` forecast and the reconciled `predictions` per node and day in `days`.

    A series' base is its forecast, or 0 if missing. An upper node's base is its mean sales on the same
    weekday over the last four weeks. Raises `ValueError` for more than `MAX_CELLS` store departments.
    """
    spark = forecast.sparkSession
    baseline_days = Days.before(days.first, BASELINE_WEEKS * DAYS_PER_WEEK)
    joined = series.during(baseline_days).join(pack_forecast(forecast, days)).stored()
    cells = summarize(joined.frame, UPPER_KEYS, {"n": "count(*)"}).take(MAX_CELLS + 1)
    if len(cells) > MAX_CELLS:
        raise ValueError(
            f"Reconciliation handles at most {MAX_CELLS} pairs of store and department"
        )
    cell_index_df = spark.createDataFrame(
        [(*cell[:-1], index) for index, cell in enumerate(cells)],
        ", ".join([*(f"{key} string" for key in UPPER_KEYS), "cell int"]),
    )
    joined = joined.with_frame(
        joined.frame.join(F.broadcast(cell_index_df), list(UPPER_KEYS))
    )
    weekday_sales_exprs = (
        joined.sales_on(f"{week_start} + pmod(day_no, {DAYS_PER_WEEK})")
        for week_start in range(baseline_days.first, days.first, DAYS_PER_WEEK)
    )
    daily_df = joined.daily(days).selectExpr(
        *ID_COLUMNS,
        "cell",
        "d",
        "day_no",
        f"{null_safe_sum(weekday_sales_exprs)} / {BASELINE_WEEKS} AS baseline",
        "coalesce(get(predictions, day_no), 0D) AS own",
    )

    deltas_df = derive(daily_df, {"change": _item_inverse_sql("own - baseline")})
    cell_totals = _to_dense_matrix(
        summarize(deltas_df, ["cell", "day_no"], {"total": "sum(change)"}),
        len(cells),
        len(days),
    )
    mean_matrix = _build_upper_mean_matrix(cells)
    coupling = np.diag([cell.n for cell in cells]) - _build_item_coupling_matrix(
        joined.frame, len(cells)
    )
    adjustments = mean_matrix @ np.linalg.solve(
        np.eye(len(cells)) + coupling @ mean_matrix, cell_totals
    )

    adjustments_df = spark.createDataFrame(
        list(enumerate(adjustments.tolist())), "cell int, pull array<double>"
    )
    solution_exprs = {
        "solved": f"baseline + {_item_inverse_sql('own - baseline - pull[day_no]')}"
    }
    reconciled_df = materialize(
        derive(daily_df.join(F.broadcast(adjustments_df), "cell"), solution_exprs).drop(
            "pull"
        )
    )
    agg_exprs = {
        "n_series": "count(*)",
        "base": f"sum(if(level = {SERIES_LEVEL}, own, baseline))",
        "predictions": "sum(solved)",
    }
    return rollup(reconciled_df, agg_exprs, by=["d"])


def _item_inverse_sql(value_expr: str) -> str:
    """Build SQL that applies the inverse of B to `value_expr`. Assumes at most one series per item and store."""
    mean_exprs = (
        f"{share!r}D * avg({value_expr}) OVER (PARTITION BY d, {', '.join(LEVELS[level])})"
        for level, share in _ITEM_SHARES.items()
    )
    return f"({' - '.join([value_expr, *mean_exprs])})"


def _build_upper_mean_matrix(cells: Sequence[Row]) -> np.ndarray:
    """Build the matrix that maps cell totals to the sum of each cell's nine upper-level node means."""
    cell_sizes = np.array([cell.n for cell in cells])
    matrix = np.zeros((len(cells), len(cells)))
    for level in UPPER_LEVELS:
        node_keys = np.array(
            [repr([cell[key] for key in LEVELS[level]]) for cell in cells]
        )
        same_node_mask = node_keys[:, None] == node_keys
        matrix += same_node_mask / (same_node_mask @ cell_sizes)
    return matrix


def _build_item_coupling_matrix(series_df: DataFrame, n_cells: int) -> np.ndarray:
    """Build the cell-to-cell coupling matrix induced by item means. Each task accumulates one partial matrix."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((n_cells, n_cells))
        for batch in batches:
            for cells, share in zip(
                batch["cells"].to_pylist(), batch["share"].to_pylist()
            ):
                np.add.at(matrix, np.ix_(cells, cells), share / len(cells))
        row, column = np.nonzero(matrix)
        yield pa.record_batch(
            {"row": row, "column": column, "value": matrix[row, column]}
        )

    nodes_df = union_all(
        summarize(
            series_df,
            LEVELS[level],
            {"cells": "collect_list(cell)", "share": f"{share!r}D"},
        )
        for level, share in _ITEM_SHARES.items()
    )
    entries_df = nodes_df.mapInArrow(
        aggregate_partition, "row long, column long, value double"
    )
    return _to_dense_matrix(
        summarize(entries_df, ["row", "column"], {"value": "sum(value)"}),
        n_cells,
        n_cells,
    )


def _to_dense_matrix(entries_df: DataFrame, n_rows: int, n_columns: int) -> np.ndarray:
    row, column, value = (values.to_numpy() for values in entries_df.toArrow().columns)
    matrix = np.zeros((n_rows, n_columns))
    matrix[row, column] = value
    return matrix
