"""DuckDB reference queries that the tests compare against the forecasting jobs' output."""

from __future__ import annotations

from collections.abc import Callable

from shelfcast.plans.features_sql import (
    PRICE_COLUMNS,
    PRICES,
    RECENT_MEAN_COLUMNS,
    RECENT_MEAN_EXPRS,
    SALES_COLUMNS,
    features,
)
from shelfcast.plans.preparation_sql import CALENDAR, LONG_SALES, Ctes, query
from shelfcast.plans.scoring_sql import FORECASTS, HIERARCHY_MEMBERS, scoring_ctes
from shelfcast.plans.updates_sql import winners

_SPLIT_FEATURES = [
    *SALES_COLUMNS,
    *PRICE_COLUMNS,
    "snap",
    "dayofweek",
    "dayofmonth",
    "month",
]
_SPLIT_CASES = " ".join(f"WHEN '{name}' THEN x.{name}" for name in _SPLIT_FEATURES)
SPLIT_VALUE = f"CASE node.feature {_SPLIT_CASES} END"


def tree_predictions(
    name: str, rows: str, keys: str = "id, d", value: str = SPLIT_VALUE
) -> Ctes:
    """Build the CTEs for `name`: for each row in `rows`, the sum of leaf values from its store's trees."""
    return (
        f"""{name}_walk AS (
            SELECT {keys}, store_id, tree_no, node_no FROM {rows} JOIN store_trees USING (store_id)
            WHERE node_no = 1
            UNION ALL
            SELECT {keys}, store_id, tree_no,
                2 * node_no + if(coalesce({value} <= threshold, missing_left), 0, 1)
            FROM {name}_walk JOIN store_trees AS node USING (store_id, tree_no, node_no)
            LEFT JOIN {rows} AS x USING ({keys}, store_id) WHERE node.feature IS NOT NULL)""",
        f"""{name} AS (
            SELECT {keys}, store_id, sum(node_value) AS predictions
            FROM {name}_walk JOIN store_trees USING (store_id, tree_no, node_no)
            WHERE feature IS NULL GROUP BY ALL)""",
    )


def _mean_prediction_ctes(name: str, rows: str) -> Ctes:
    return (
        f"{name} AS (SELECT id, d, store_id, rolling_mean_7_28 AS predictions FROM {rows})",
    )


def recursive_forecast_ctes(
    name: str,
    start: int = 1914,
    n_weeks: int = 4,
    rows: str = "features",
    history: str = "panel",
    model: Callable[[str, str], Ctes] = tree_predictions,
) -> Ctes:
    """Build the CTEs for `name`: a recursive forecast of `rows`, with one group of CTEs per week."""
    ctes = [f"{name}_known_0 AS (SELECT id, d, sales FROM {history} WHERE d < {start})"]
    for week in range(n_weeks):
        week_filter = f"d BETWEEN {start + 7 * week} AND {start + 7 * week + 6}"
        ctes += [
            f"""{name}_rows_{week} AS MATERIALIZED (
                SELECT * FROM (SELECT * EXCLUDE ({", ".join(RECENT_MEAN_COLUMNS)}) FROM {rows} WHERE {week_filter})
                JOIN (
                    SELECT id, d, {RECENT_MEAN_EXPRS}
                    FROM (FROM {name}_known_{week} UNION ALL SELECT id, d, NULL FROM {rows} WHERE {week_filter})
                ) USING (id, d))""",
            *model(f"{name}_week_{week}", f"{name}_rows_{week}"),
            f"""{name}_known_{week + 1} AS MATERIALIZED (
                FROM {name}_known_{week} UNION ALL SELECT id, d, predictions FROM {name}_week_{week})""",
        ]
    union_sql = " UNION ALL ".join(
        f"FROM {name}_week_{week}" for week in range(n_weeks)
    )
    return (*ctes, f"{name} AS ({union_sql})")


_REPORT_CUTOFF_FILTER = "epoch(reported_at) < (SELECT epoch(date) + 12 * 3600 FROM calendar WHERE calendar.d = 1949)"
REPORTED_PANEL = """reported_panel AS (
    SELECT id, d, if(report_id IS NULL, panel.sales, winners.sales) AS sales
    FROM panel LEFT JOIN winners USING (id, d))"""
_FUTURE_DAYS = (
    "future_days AS (SELECT *, unnest(range(1942, 1970))::INTEGER AS d FROM series)"
)

TREE_PREDICTIONS_SQL = query(
    (*features(), *tree_predictions("scored", "features")), "FROM scored"
)
RECURSIVE_FORECAST_SQL = query(
    (*features(), *recursive_forecast_ctes("forecast")), "FROM forecast"
)
LONG_FORECAST_SQL = query(
    (*features(hidden_from=1914), *recursive_forecast_ctes("forecast", n_weeks=8)),
    "FROM forecast",
)
MEAN_FORECAST_SQL = query(
    (*features(), *recursive_forecast_ctes("forecast", model=_mean_prediction_ctes)),
    "SELECT id, d, predictions FROM forecast",
)
REFORECAST_SQL = query(
    (
        *features(),
        *winners(f"d <= 1948 AND {_REPORT_CUTOFF_FILTER}"),
        REPORTED_PANEL,
        *recursive_forecast_ctes("forecast", 1949, 3, history="reported_panel"),
    ),
    "FROM forecast",
)
BLEND_SQL = query(
    (
        *LONG_SALES,
        *HIERARCHY_MEMBERS,
        *FORECASTS,
        _FUTURE_DAYS,
        """pairs AS (
            SELECT id, d, max(predictions) FILTER (forecaster = 'incumbent') AS a,
                max(predictions) FILTER (forecaster = 'challenger') AS b
            FROM forecasts GROUP BY ALL)""",
        """fitted AS (
            SELECT store_id, greatest(0, least(1, sum((sales - b) * (a - b)) / sum((a - b) ** 2))) AS share
            FROM long_sales JOIN pairs USING (id, d)
            WHERE d >= 1914 AND sales IS NOT NULL AND a != b GROUP BY ALL)""",
    ),
    """SELECT id, d, store_id, coalesce(share, 0.5) AS weight,
        CASE WHEN a IS NULL THEN b WHEN b IS NULL THEN a ELSE weight * a + (1 - weight) * b END AS predictions
    FROM future_days LEFT JOIN fitted USING (store_id) LEFT JOIN pairs USING (id, d)""",
)
CHAMPION_FORECAST_SQL = query(
    (
        *scoring_ctes("given", None),
        _FUTURE_DAYS,
        """champions AS (
            SELECT key2 AS store_id, forecaster, coalesce(sum(contribution ORDER BY key1), 0) AS store_score
            FROM given_nodes WHERE level = 12 GROUP BY key2, forecaster
            QUALIFY row_number() OVER (PARTITION BY key2 ORDER BY store_score, forecaster) = 1)""",
    ),
    """SELECT id, d, store_id, forecaster, store_score, predictions
    FROM future_days JOIN champions USING (store_id) LEFT JOIN forecasts USING (forecaster, id, d)""",
)
FORECAST_TOTALS_SQL = query(
    (*CALENDAR, *PRICES, *HIERARCHY_MEMBERS, *FORECASTS, _FUTURE_DAYS),
    """SELECT level, key1, key2, d, count(predictions) AS n_forecast, coalesce(sum(predictions), 0) AS units,
        coalesce(sum(predictions * sell_price), 0) AS revenue
    FROM future_days JOIN calendar USING (d) JOIN members USING (id) LEFT JOIN incumbent USING (id, d)
    LEFT JOIN prices USING (store_id, item_id, wm_yr_wk) GROUP BY ALL""",
)
