"""DuckDB reference queries that the tests compare against the planning jobs' output."""

from __future__ import annotations

from shelfcast.plans.preparation_sql import PRODUCTS, query
from shelfcast.plans.scoring_sql import scoring_ctes

_PERCENTILES = (5, 50, 95)
_ERROR_PERCENTILE_EXPRS = ", ".join(
    f"list(error ORDER BY error)[({p} * count(*) + 99) // 100] AS e{p}"
    for p in _PERCENTILES
)
_INTERVAL_BOUND_EXPRS = ", ".join(
    f"if(predictions + spread * e{p} < 0, 0, predictions + spread * e{p}) AS p{p}"
    for p in _PERCENTILES
)

INTERVALS_SQL = query(
    (
        *scoring_ctes("given", "incumbent"),
        """spreads AS (
            SELECT id, store_id, dept_id, nullif(sqrt(scale), 0) AS spread
            FROM series JOIN given_scales ON level = 12 AND key1 = item_id AND key2 = store_id)""",
        """errors AS (
            SELECT store_id, dept_id, (sales - predictions) / spread AS error
            FROM long_sales JOIN spreads USING (id, store_id, dept_id) JOIN incumbent USING (id, d)
            WHERE d >= 1914 AND error IS NOT NULL)""",
        f"pools AS (SELECT store_id, dept_id, count(*) AS n, {_ERROR_PERCENTILE_EXPRS} FROM errors GROUP BY store_id, dept_id)",
    ),
    f"""SELECT id, d, store_id, predictions, coalesce(n, 0) AS n_errors, {_INTERVAL_BOUND_EXPRS}
    FROM (SELECT *, unnest(range(1942, 1970))::INTEGER AS d FROM spreads)
    LEFT JOIN incumbent USING (id, d) LEFT JOIN pools USING (store_id, dept_id)""",
)
INTERMITTENT_DEMAND_SQL = query(
    (
        *PRODUCTS,
        """known_days AS (
            SELECT id, sales, row_number() OVER (PARTITION BY id ORDER BY d) AS place
            FROM long_sales WHERE sales IS NOT NULL)""",
        """demands AS (
            SELECT id, sales, coalesce(place - lag(place) OVER (PARTITION BY id ORDER BY place), 1) AS gap,
                if(place = min(place) OVER (PARTITION BY id), 1, 0.1)
                    * pow(0.9, row_number() OVER (PARTITION BY id ORDER BY place DESC) - 1) AS weight
            FROM known_days WHERE sales > 0)""",
    ),
    """SELECT id, store_id, count(sales)::INTEGER AS n_demands, avg(gap) AS mean_gap,
        var_pop(sales) / avg(sales) ** 2 AS size_cv2, sum(weight * sales) AS smoothed_size,
        sum(weight * gap) AS smoothed_gap, coalesce(smoothed_size / smoothed_gap, 0) AS predictions
    FROM products LEFT JOIN demands USING (id) GROUP BY id, store_id""",
)
