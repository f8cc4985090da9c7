"""DuckDB reference queries that the tests compare with each streaming job's final output."""

from shelfcast.plans.demand_sql import WEEKS
from shelfcast.plans.features_sql import PRICES, RECENT_MEAN_EXPRS
from shelfcast.plans.forecasting_sql import REPORTED_PANEL
from shelfcast.plans.preparation_sql import CALENDAR, PANEL, query
from shelfcast.plans.scoring_sql import FORECASTS, HIERARCHY_MEMBERS
from shelfcast.plans.submissions_sql import LINES
from shelfcast.plans.updates_sql import winners

LATEST_SALES_SQL = query(winners(), "FROM winners")
REPORTED_TOTALS_SQL = query(
    (*winners(), *CALENDAR, *PRICES, *HIERARCHY_MEMBERS),
    """SELECT level, key1, key2, d, count(*) AS n_series, coalesce(sum(sales), 0)::BIGINT AS units,
        coalesce(sum(sales * sell_price), 0) AS revenue
    FROM winners JOIN series USING (id, store_id) JOIN members USING (id) JOIN calendar USING (d)
    LEFT JOIN prices USING (store_id, item_id, wm_yr_wk) GROUP BY ALL""",
)
FORECAST_ERRORS_SQL = query(
    (*winners(), *FORECASTS),
    """SELECT forecaster, store_id, d, count(*) AS n_series, sum(sales)::BIGINT AS actual_units,
        sum(predictions) AS forecast_units, sqrt(avg((sales - predictions) ** 2)) AS rmse
    FROM winners JOIN forecasts USING (id, d)
    WHERE d >= 1942 AND sales IS NOT NULL AND predictions IS NOT NULL GROUP BY ALL""",
)
LIVE_MEANS_SQL = query(
    (*PANEL, *winners(), REPORTED_PANEL),
    f"FROM (SELECT *, {RECENT_MEAN_EXPRS} FROM reported_panel) WHERE d >= 1942",
)
FEED_DELAYS_SQL = query(
    CALENDAR,
    """SELECT store_id, report_date, count(*) AS n_reports,
        count(*) FILTER (report_date - date > 1) AS n_late,
        max(report_date - date)::INTEGER AS max_delay_days
    FROM (
        SELECT DISTINCT report_id, store_id, d, make_timestamp(epoch_us(reported_at))::DATE AS report_date
        FROM sales_feed)
    LEFT JOIN calendar USING (d) GROUP BY ALL""",
)
PRICE_CHANGES_SQL = query(
    (*PRICES, WEEKS),
    """SELECT store_id, item_id, wm_yr_wk, previous_price, sell_price,
        if(previous_price = 0, 0, 1 - sell_price / previous_price) AS price_last_week
    FROM prices JOIN weeks USING (wm_yr_wk)
    JOIN (SELECT store_id, item_id, wm_yr_wk AS week_before, sell_price AS previous_price FROM prices)
        USING (store_id, item_id, week_before)
    WHERE sell_price != previous_price""",
)
CURRENT_LINES_SQL = query(
    LINES,
    """SELECT id, file_name, count(*) OVER (PARTITION BY id) AS n_lines, * EXCLUDE (id, file_name)
    FROM lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC) = 1""",
)
