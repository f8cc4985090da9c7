"""DuckDB SQL that states what the scoring jobs return. The tests compare the two."""

from __future__ import annotations

from shelfcast.plans.features_sql import PRICES
from shelfcast.plans.preparation_sql import (
    CALENDAR,
    IDS,
    LONG_SALES,
    Ctes,
    known,
    query,
)
from shelfcast.plans.updates_sql import MERGED_SALES

HIERARCHY_MEMBERS = (
    f"series AS MATERIALIZED (SELECT {IDS} FROM sales_wide)",
    """members AS (
        SELECT id, unnest(range(1, 13))::INTEGER AS level,
            unnest(['all', state_id, store_id, cat_id, dept_id, state_id, state_id, store_id, store_id,
                item_id, item_id, item_id]) AS key1,
            unnest(['', '', '', '', '', cat_id, dept_id, cat_id, dept_id, '', state_id, store_id]) AS key2
        FROM series)""",
)
FORECASTS = (
    f"""forecasts AS (
        SELECT DISTINCT forecaster, id, d, {known("predictions")} AS predictions
        FROM forecast_rows)""",
    "incumbent AS (SELECT id, d, predictions FROM forecasts WHERE forecaster = 'incumbent')",
)


def scoring_ctes(
    name: str, forecast: str | None, start: int = 1914, sales: str = "long_sales"
) -> Ctes:
    """The steps `<name>_scales`, `_weights`, `_nodes` and `_scores` for 28 days from `start`.

    `forecast` names a step with `id`, `d` and `predictions`; None scores every forecaster.
    """
    forecasters = (
        "['']" if forecast else "(SELECT list(DISTINCT forecaster) FROM forecasts)"
    )
    predictions = (
        f"(SELECT *, '' AS forecaster FROM {forecast})" if forecast else "forecasts"
    )
    return (
        *LONG_SALES,
        *CALENDAR,
        *PRICES,
        *HIERARCHY_MEMBERS,
        *FORECASTS,
        f"""{name}_sales AS (
            SELECT id, store_id, item_id, d, coalesce(sales, 0) AS sales
            FROM (SELECT *, unnest(range(1, {start + 28}))::INTEGER AS d FROM series)
            LEFT JOIN (SELECT id, d, sales FROM {sales}) USING (id, d))""",
        f"""{name}_daily AS (
            SELECT level, key1, key2, d, sum(sales) AS sales
            FROM {name}_sales JOIN members USING (id) GROUP BY ALL)""",
        f"""{name}_scales AS (
            SELECT level, key1, key2, first_day, {start - 1} - first_day AS n_steps,
                avg(step * step) FILTER (d > first_day) AS scale
            FROM (
                SELECT *, sales - lag(sales) OVER (node ORDER BY d) AS step,
                    coalesce(min(if(sales != 0, d, NULL)) OVER node, 1) AS first_day
                FROM {name}_daily WHERE d < {start} WINDOW node AS (PARTITION BY level, key1, key2))
            GROUP BY level, key1, key2, first_day)""",
        f"""{name}_weights AS (
            SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY level), 0) AS weight
            FROM (
                SELECT level, key1, key2, coalesce(sum(sales * sell_price), 0) AS revenue
                FROM {name}_sales JOIN calendar USING (d) JOIN members USING (id)
                LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
                WHERE d BETWEEN {start - 28} AND {start - 1} GROUP BY ALL))""",
        f"""{name}_errors AS (
            SELECT forecaster, level, key1, key2, avg(error * error) AS mse
            FROM (
                SELECT forecaster, level, key1, key2, d, sum(sales) - coalesce(sum(predictions), 0) AS error
                FROM (
                    SELECT id, d, sales, unnest({forecasters}) AS forecaster
                    FROM {name}_sales WHERE d >= {start})
                LEFT JOIN {predictions} USING (forecaster, id, d) JOIN members USING (id) GROUP BY ALL)
            GROUP BY ALL)""",
        f"""{name}_nodes AS (
            SELECT *,
                CASE WHEN scale IS NULL OR (scale = 0 AND mse = 0) THEN NULL
                    WHEN scale = 0 THEN 'inf'::DOUBLE ELSE sqrt(mse / scale) END AS rmsse,
                CASE WHEN weight = 0 THEN 0 WHEN rmsse IS NULL THEN weight
                    ELSE weight * rmsse END AS contribution
            FROM {name}_errors JOIN {name}_scales USING (level, key1, key2)
            JOIN {name}_weights USING (level, key1, key2))""",
        f"""{name}_levels AS (
            SELECT forecaster, 'Level ' || level AS label, sum(contribution) AS wrmsse
            FROM {name}_nodes GROUP BY ALL)""",
        f"""{name}_scores AS (
            FROM {name}_levels
            UNION ALL SELECT forecaster, 'Overall', avg(wrmsse) FROM {name}_levels GROUP BY forecaster)""",
    )


INCUMBENT_SCORING = scoring_ctes("given", "incumbent")
_SCORES = "SELECT label, wrmsse FROM given_scores"
_SUBMITTED = (
    f"""submitted AS (
        SELECT id, d, {known("cell")} AS predictions
        FROM (
            SELECT id, unnest(range(1914, 1942)) AS d, unnest(cells) AS cell
            FROM (
                SELECT series.id, [{", ".join(f"f{step}" for step in range(1, 29))}] AS cells
                FROM partial_submissions AS line JOIN series ON line.id = series.id || '_validation'
                WHERE suffix(file_name, '.csv')
                QUALIFY row_number() OVER (PARTITION BY line.id ORDER BY file_name DESC) = 1)))""",
)

NODE_SALES_SQL = query(
    INCUMBENT_SCORING, "SELECT * REPLACE (sales::BIGINT AS sales) FROM given_daily"
)
DAILY_REVENUE_SQL = query(
    (*LONG_SALES, *CALENDAR, *PRICES),
    f"""SELECT {IDS}, d, sales, sell_price, sales * sell_price AS revenue
    FROM long_sales JOIN calendar USING (d) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
    WHERE d BETWEEN 1886 AND 1913""",
)
WEIGHTS_SQL = query(INCUMBENT_SCORING, "FROM given_weights")
SCALES_SQL = query(INCUMBENT_SCORING, "FROM given_scales")
ALIGNED_FORECAST_SQL = query(
    (*LONG_SALES, *FORECASTS),
    f"""SELECT {IDS}, d, sales, predictions, sales - predictions AS residual,
        incumbent.id IS NOT NULL AS has_row
    FROM long_sales LEFT JOIN incumbent USING (id, d) WHERE d >= 1914""",
)
NODE_ERRORS_SQL = query(
    INCUMBENT_SCORING, "SELECT level, key1, key2, mse, scale, rmsse FROM given_nodes"
)
SCORES_SQL = query(INCUMBENT_SCORING, _SCORES)
LEADERBOARD_SQL = query(
    scoring_ctes("given", None),
    """SELECT *,
        if(wrmsse IS NULL, NULL, rank() OVER (PARTITION BY label ORDER BY round(wrmsse, 4)))::INTEGER AS place
    FROM given_scores""",
)
SUBMISSION_SCORES_SQL = query(
    (*HIERARCHY_MEMBERS, *_SUBMITTED, *scoring_ctes("given", "submitted")), _SCORES
)
FUTURE_SCORES_SQL = query(
    (*MERGED_SALES, *scoring_ctes("given", "incumbent", 1942, "merged_sales")), _SCORES
)
