"""DuckDB SQL that states what the quality checks return. The tests compare the two."""

from shelfcast.plans.features_sql import PRICE_COLUMNS, PRICES, SALES_COLUMNS, features
from shelfcast.plans.preparation_sql import CALENDAR, LONG_SALES, PANEL, known, query
from shelfcast.plans.scoring_sql import HIERARCHY_MEMBERS
from shelfcast.plans.submissions_sql import LINES

_DOUBLE_CASTS = ", ".join(
    f"{name}::DOUBLE AS {name}" for name in SALES_COLUMNS + PRICE_COLUMNS
)
_FEATURE_VALUES = (
    *features(),
    f"""feature_values AS (
        FROM (SELECT store_id, d, {_DOUBLE_CASTS} FROM features)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (store_id, d)))))""",
)

INPUT_ISSUES_SQL = query(
    (
        *LONG_SALES,
        *PRICES,
        *HIERARCHY_MEMBERS,
        """flaws AS (
            SELECT store_id, 'null_sales' AS check_name FROM long_sales WHERE sales IS NULL
            UNION ALL SELECT store_id, 'negative_sales' FROM long_sales WHERE sales < 0
            UNION ALL SELECT store_id, 'never_sold' FROM series
                ANTI JOIN (FROM long_sales WHERE sales > 0) USING (id)
            UNION ALL SELECT store_id, 'never_priced' FROM series ANTI JOIN prices USING (store_id, item_id)
            UNION ALL SELECT store_id, 'repeated_price' FROM sell_prices
                QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk) > 1
            UNION ALL SELECT store_id, 'missing_price' FROM prices WHERE sell_price IS NULL
            UNION ALL SELECT store_id, 'nonpositive_price' FROM prices WHERE sell_price <= 0
            UNION ALL SELECT store_id, 'price_without_series' FROM prices
                ANTI JOIN series USING (store_id, item_id)
            UNION ALL SELECT store_id, 'price_outside_calendar' FROM prices
                ANTI JOIN retail_calendar USING (wm_yr_wk))""",
        """checks AS (
            SELECT store_id, unnest(['null_sales', 'negative_sales', 'never_sold', 'never_priced',
                'repeated_price', 'missing_price', 'nonpositive_price', 'price_without_series',
                'price_outside_calendar']) AS check_name
            FROM (SELECT store_id FROM series UNION SELECT store_id FROM prices))""",
    ),
    """SELECT store_id, check_name, count(flaws.store_id) AS n
    FROM checks LEFT JOIN flaws USING (store_id, check_name) GROUP BY ALL""",
)
UNPRICED_WEEKS_SQL = query(
    (*LONG_SALES, *CALENDAR, *PRICES),
    """SELECT id, store_id, wm_yr_wk, if(prices.store_id IS NULL, 'no_row', 'no_value') AS reason,
        count(*)::INTEGER AS n_days, sum(sales)::BIGINT AS units,
        sum(if(d BETWEEN 1886 AND 1913, sales, 0))::BIGINT AS weight_units
    FROM long_sales JOIN calendar USING (d) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
    WHERE sales > 0 AND sell_price IS NULL GROUP BY ALL""",
)
ZERO_RUNS_SQL = query(
    (*PANEL, *PRICES),
    """SELECT id, store_id, min(d) AS first_day, max(d) AS last_day, count(*)::INTEGER AS n_days,
        count(sell_price)::INTEGER AS n_priced_days, max(d) = 1941 AS is_open
    FROM (
        SELECT *, d - row_number() OVER (PARTITION BY id ORDER BY d) AS run
        FROM panel LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
        WHERE sales = 0 AND id IN (SELECT id FROM panel WHERE sales > 0))
    GROUP BY id, store_id, run HAVING count(*) >= 28""",
)
FEATURE_DRIFT_SQL = query(
    _FEATURE_VALUES,
    """SELECT store_id,
        CASE WHEN d < 1914 THEN 'train' WHEN d < 1942 THEN 'valid' ELSE 'future' END AS period,
        feature, count(*) AS n_rows, count(*) - count(value) AS n_null,
        avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
    FROM feature_values GROUP BY ALL""",
)
# The values whose deciles the job estimates.
TRAINING_VALUE_COUNTS_SQL = query(
    _FEATURE_VALUES,
    """SELECT store_id, feature, value, count(*) AS n FROM feature_values
    WHERE d < 1914 AND value IS NOT NULL GROUP BY ALL""",
)
FORECAST_PROBLEMS_SQL = query(
    (
        *HIERARCHY_MEMBERS,
        f"""given AS (
            SELECT forecaster, id, d, count(*) AS n_rows, bool_or({known("predictions")} IS NULL) AS is_blank
            FROM forecast_rows GROUP BY ALL)""",
        """expected AS (
            SELECT *, unnest(range(1914, 1970))::INTEGER AS d
            FROM (
                SELECT id, unnest((SELECT list(DISTINCT forecaster) FROM given)) AS forecaster
                FROM series))""",
    ),
    """SELECT forecaster, id, d, 'missing' AS problem, 0 AS n_rows
    FROM expected ANTI JOIN given USING (forecaster, id, d)
    UNION ALL SELECT forecaster, id, d, 'unknown_id', n_rows FROM given ANTI JOIN series USING (id)
    UNION ALL SELECT forecaster, id, d, 'outside_horizon', n_rows FROM given WHERE d < 1914 OR d > 1969
    UNION ALL SELECT forecaster, id, d, 'repeated', n_rows FROM given WHERE n_rows > 1
    UNION ALL SELECT forecaster, id, d, 'no_value', n_rows FROM given WHERE is_blank""",
)
SUBMISSION_PROBLEMS_SQL = query(
    (
        *LINES,
        "expected AS (SELECT id || unnest(['_validation', '_evaluation']) AS id FROM sales_wide)",
        "given AS (SELECT id, count(*) AS n_lines FROM lines GROUP BY id)",
        "versions AS (SELECT DISTINCT * EXCLUDE (file_name) FROM lines)",
    ),
    """SELECT id, 'missing' AS problem, 0 AS n_lines FROM expected ANTI JOIN given USING (id)
    UNION ALL SELECT id, 'unexpected', n_lines FROM given ANTI JOIN expected USING (id)
    UNION ALL SELECT id, 'repeated', n_lines FROM given WHERE n_lines > 1
    UNION ALL SELECT id, 'conflicting', n_lines FROM given
        WHERE id IN (SELECT id FROM versions GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT id, 'empty_cell', n_lines FROM given
        WHERE id IN (SELECT id FROM (FROM versions EXCEPT FROM versions WHERE COLUMNS(*) IS NOT NULL))""",
)
REPORT_STATUSES_SQL = query(
    (
        """reports AS (
            SELECT report_id, store_id, id, d, reported_at, count(*) AS n_copies
            FROM sales_feed GROUP BY ALL)""",
    ),
    """SELECT report_id, store_id, id, d,
        CASE WHEN id IS NULL THEN 'no_id'
            WHEN id NOT IN (SELECT id FROM sales_wide) THEN 'unknown_id'
            WHEN d IS NULL OR d < 1 OR d > 1969 THEN 'bad_day'
            WHEN row_number() OVER (PARTITION BY id, d ORDER BY reported_at DESC, report_id DESC) > 1
                THEN 'superseded'
            ELSE 'current' END AS status,
        n_copies
    FROM reports""",
)
