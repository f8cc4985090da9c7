"""DuckDB reference queries that fully recompute the expected table contents after an update."""

from __future__ import annotations

from shelfcast.plans.features_sql import (
    ALL_MEAN_EXPRS,
    SALES_COLUMNS,
    price_features,
    sales_features,
)
from shelfcast.plans.preparation_sql import CALENDAR, LONG_SALES, Ctes, query


def winners(condition: str = "true") -> Ctes:
    """Build the `winners` CTE: the latest report per series and day among those matching `condition`."""
    return (
        f"""winners AS (
            SELECT id, known.store_id, d, sales::DOUBLE AS sales, report_id, reported_at
            FROM sales_feed JOIN (SELECT id, store_id FROM sales_wide) AS known USING (id)
            WHERE d BETWEEN 1 AND 1969 AND {condition}
            QUALIFY row_number() OVER (PARTITION BY id, d ORDER BY reported_at DESC, report_id DESC) = 1)""",
    )


MERGED_SALES = (
    *LONG_SALES,
    *winners(),
    """merged_sales AS (
        SELECT id, store_id, d, sales, report_id FROM winners
        UNION ALL
        SELECT id, store_id, d, sales, NULL FROM long_sales ANTI JOIN winners USING (id, d))""",
)

MERGED_SALES_SQL = query(MERGED_SALES, "FROM merged_sales")
REBUILT_FEATURES_SQL = query(
    sales_features(cutoff="if(state_id = 'TX', 1942, 1914)"),
    f"SELECT id, store_id, d, sales, {', '.join(SALES_COLUMNS)} FROM sales_features",
)
REFRESHED_MEANS_SQL = query(
    (
        *MERGED_SALES,
        *CALENDAR,
        """releases AS (
            SELECT id, coalesce(min(d) FILTER (sales > 0), 1) AS release FROM merged_sales GROUP BY id)""",
    ),
    f"""SELECT id, d, release, sales, {ALL_MEAN_EXPRS}
    FROM (SELECT *, unnest(range(release, 1970))::INTEGER AS d FROM releases)
    LEFT JOIN merged_sales USING (id, d) JOIN calendar USING (d)""",
)
APPENDED_PRICES_SQL = query(
    (*price_features(), *price_features("earlier", last_day=1941)),
    """SELECT later.* EXCLUDE (state_id), earlier.id IS NULL AS is_new, earlier.price_mean AS old_price_mean
    FROM price_features AS later
    LEFT JOIN earlier ON later.id = earlier.id AND later.wm_yr_wk = earlier.wm_yr_wk""",
)
