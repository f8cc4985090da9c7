"""DuckDB SQL that states what the dashboard jobs return. The tests compare the two."""

from shelfcast.plans.preparation_sql import CALENDAR, LONG_SALES, query
from shelfcast.plans.scoring_sql import INCUMBENT_SCORING

_LABEL = "if(level IN (6, 7, 8, 9, 11, 12), key1 || '_' || key2, key1) AS node"
_STATE_SUMS = ", ".join(
    f"coalesce(sum(sales) FILTER (state_id = '{state}'), 0)::BIGINT AS {state}"
    for state in ("CA", "TX", "WI")
)

DASHBOARD_SERIES_SQL = query(
    (
        *INCUMBENT_SCORING,
        """shown AS (
            FROM given_nodes
            QUALIFY level <= 6 OR row_number() OVER (PARTITION BY level ORDER BY key1, key2) <= 9)""",
        """points AS (
            SELECT level, key1, key2, if(d < 1914, 'train', 'valid') AS kind, d, sales AS value
            FROM given_daily WHERE d >= 1830
            UNION ALL
            SELECT level, key1, key2, 'pred', d, coalesce(sum(predictions), 0)
            FROM given_sales JOIN members USING (id) LEFT JOIN incumbent USING (id, d)
            WHERE d >= 1914 GROUP BY ALL)""",
    ),
    f"""SELECT level, key1, key2, {_LABEL}, kind, date, value, rmsse
    FROM shown JOIN points USING (level, key1, key2) JOIN calendar USING (d)""",
)
NODE_REPORT_SQL = query(
    INCUMBENT_SCORING,
    f"SELECT level, key1, key2, {_LABEL}, rmsse, weight FROM given_nodes WHERE level BETWEEN 2 AND 8",
)
WORST_NODES_SQL = query(
    INCUMBENT_SCORING,
    """SELECT level, key1, key2,
        row_number() OVER (PARTITION BY level ORDER BY contribution DESC, key1, key2)::INTEGER AS place,
        weight, rmsse, contribution
    FROM given_nodes WHERE weight IS NOT NULL QUALIFY place <= 10""",
)
STATES_BY_DATE_SQL = query(
    (*LONG_SALES, *CALENDAR),
    f"SELECT date, {_STATE_SUMS} FROM long_sales JOIN calendar USING (d) GROUP BY date",
)
