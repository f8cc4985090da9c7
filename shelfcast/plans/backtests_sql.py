"""DuckDB SQL that states what the backtests return. The tests compare the two."""

from __future__ import annotations

from shelfcast.plans.features_sql import features
from shelfcast.plans.forecasting_sql import (
    SPLIT_VALUE,
    recursive_forecast_ctes,
    tree_predictions,
)
from shelfcast.plans.preparation_sql import LONG_SALES, Ctes, query
from shelfcast.plans.scoring_sql import scoring_ctes

_START_DAYS = (1858, 1886, 1914)
_VALIDATION_CTE = """known_days AS MATERIALIZED (
    FROM features WHERE d BETWEEN 1914 AND 1941 AND sales IS NOT NULL)"""


def _backtest_ctes(start: int) -> Ctes:
    return (
        *features(f"features_{start}", cutoff=start),
        *recursive_forecast_ctes(f"forecast_{start}", start, rows=f"features_{start}"),
        *scoring_ctes(f"from_{start}", f"forecast_{start}", start),
    )


NAIVE_SCORES_SQL = query(
    (
        *LONG_SALES,
        "repeated AS (SELECT id, d + 28 AS d, sales AS predictions FROM long_sales)",
        *scoring_ctes("naive", "repeated"),
    ),
    "SELECT label, wrmsse FROM naive_scores",
)
SAVED_MODEL_SCORES_SQL = query(
    _backtest_ctes(1914), "SELECT label, wrmsse FROM from_1914_scores"
)
ROLLING_ORIGIN_SCORES_SQL = query(
    tuple(step for start in _START_DAYS for step in _backtest_ctes(start)),
    " UNION ALL ".join(
        f"SELECT {start} AS start_day, label, wrmsse FROM from_{start}_scores"
        for start in _START_DAYS
    ),
)
ERROR_GROWTH_SQL = query(
    (
        *features(),
        _VALIDATION_CTE,
        *recursive_forecast_ctes("forecast"),
        *tree_predictions("fed", "known_days"),
    ),
    """SELECT store_id, (d - 1907) // 7 AS week, count(*) AS n_rows, sum(sales)::BIGINT AS actual_units,
        sum(forecast.predictions) AS forecast_units,
        sqrt(avg((sales - forecast.predictions) ** 2)) AS rmse_recursive,
        sqrt(avg((sales - fed.predictions) ** 2)) AS rmse_actual_fed
    FROM known_days JOIN forecast USING (id, d, store_id) JOIN fed USING (id, d, store_id) GROUP BY ALL""",
)
ABLATION_SQL = query(
    (
        *features(),
        _VALIDATION_CTE,
        """splits AS (
            SELECT store_id, feature AS blanked, count(*) AS n_splits FROM store_trees
            WHERE feature IS NOT NULL GROUP BY ALL)""",
        "variants AS MATERIALIZED (FROM known_days JOIN splits USING (store_id))",
        *tree_predictions("whole", "known_days"),
        *tree_predictions(
            "reduced",
            "variants",
            "id, d, blanked",
            f"if(node.feature = blanked, NULL, {SPLIT_VALUE})",
        ),
    ),
    """SELECT store_id, blanked AS feature, n_splits, count(*) AS n_rows,
        sqrt(avg((sales - whole.predictions) ** 2)) AS rmse_full,
        sqrt(avg((sales - reduced.predictions) ** 2)) AS rmse_without
    FROM variants JOIN whole USING (id, d, store_id) JOIN reduced USING (id, d, store_id, blanked)
    GROUP BY ALL""",
)
