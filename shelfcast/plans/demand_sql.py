"""DuckDB SQL that states what the demand reports return. The tests compare the two."""

from shelfcast.plans.features_sql import PRICES, price_features
from shelfcast.plans.preparation_sql import CALENDAR, LONG_SALES, PANEL, query
from shelfcast.plans.scoring_sql import HIERARCHY_MEMBERS

WEEKS = """weeks AS (
    SELECT wm_yr_wk, lag(wm_yr_wk) OVER (ORDER BY wm_yr_wk) AS week_before
    FROM (SELECT DISTINCT wm_yr_wk FROM retail_calendar))"""
_TRAINING = (
    *PANEL,
    "training AS (FROM panel WHERE year >= 2012 AND d < 1914 AND sales IS NOT NULL)",
)
_COMPLETE_WEEKS = (
    *price_features(),
    WEEKS,
    """complete AS (
        SELECT id, store_id, state_id, dept_id, wm_yr_wk, week_before, sell_price, price_last_week,
            sum(sales) AS units, max(d) AS last_day
        FROM panel JOIN price_features USING (id, state_id, wm_yr_wk) JOIN weeks USING (wm_yr_wk)
        WHERE sell_price > 0 GROUP BY ALL HAVING count(sales) = 7)""",
)

SNAP_UPLIFT_SQL = query(
    _TRAINING,
    """SELECT state_id, dept_id, count(*) FILTER (snap = 1) AS n_snap, count(*) FILTER (snap = 0) AS n_other,
        avg(sales) FILTER (snap = 1) AS avg_snap, avg(sales) FILTER (snap = 0) AS avg_other,
        avg_snap / nullif(avg_other, 0) AS lift
    FROM training GROUP BY state_id, dept_id""",
)
EVENT_UPLIFT_SQL = query(
    (
        *_TRAINING,
        """baselines AS (
            SELECT id, dayofweek, avg(sales) AS baseline
            FROM training WHERE event_name_1 IS NULL GROUP BY ALL)""",
    ),
    """SELECT store_id, cat_id, event_name_1, count(*) AS n_rows, avg(sales) AS avg_event,
        avg(baseline) AS avg_baseline, avg_event / nullif(avg_baseline, 0) AS lift
    FROM training JOIN baselines USING (id, dayofweek)
    WHERE event_name_1 IS NOT NULL GROUP BY store_id, cat_id, event_name_1""",
)
WEEKLY_REVENUE_SQL = query(
    (*LONG_SALES, *CALENDAR, *PRICES),
    """SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY store_id, wm_yr_wk), 0) AS store_share
    FROM (
        SELECT store_id, dept_id, wm_yr_wk, coalesce(sum(sales), 0)::BIGINT AS units,
            coalesce(sum(sales * sell_price), 0) AS revenue
        FROM long_sales JOIN calendar USING (d) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
        GROUP BY ALL)""",
)
PRICE_RESPONSE_SQL = query(
    _COMPLETE_WEEKS,
    """SELECT this.store_id, this.dept_id,
        ['cut', 'same', 'rise'][sign(this.sell_price - earlier.sell_price)::INTEGER + 2] AS direction,
        count(*) AS n_weeks, avg(this.price_last_week) AS avg_price_last_week,
        sum(this.units)::BIGINT AS units, sum(earlier.units)::BIGINT AS previous_units,
        sum(this.units) / nullif(sum(earlier.units), 0) AS lift
    FROM complete AS this
    JOIN complete AS earlier ON this.id = earlier.id AND this.week_before = earlier.wm_yr_wk
    GROUP BY ALL""",
)
ELASTICITY_SQL = query(
    _COMPLETE_WEEKS,
    """SELECT state_id, dept_id, count(DISTINCT id) AS n_series, count(*) AS n_weeks,
        if(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS elasticity
    FROM (
        SELECT *, ln(sell_price) - avg(ln(sell_price)) OVER own AS x,
            ln(1 + units) - avg(ln(1 + units)) OVER own AS y, sell_price > min(sell_price) OVER own AS varies
        FROM complete WHERE units >= 0 AND last_day < 1914 WINDOW own AS (PARTITION BY id))
    GROUP BY ALL""",
)
SALES_PERCENTILES_SQL = query(
    (*PANEL, *HIERARCHY_MEMBERS),
    """SELECT level, key1, key2, count(*) AS n_values, quantile_disc(sales, 0.5) AS p50,
        quantile_disc(sales, 0.9) AS p90, quantile_disc(sales, 0.99) AS p99
    FROM panel JOIN members USING (id) WHERE level <= 9 AND sales IS NOT NULL GROUP BY ALL""",
)
# The true counts that the job estimates.
EXACT_ITEMS_SOLD_SQL = query(
    (*LONG_SALES, *CALENDAR, *HIERARCHY_MEMBERS),
    """SELECT level, key1, key2, wm_yr_wk, count(*) AS n_selling_days, count(DISTINCT item_id) AS n_items_sold
    FROM long_sales JOIN calendar USING (d) JOIN members USING (id)
    WHERE level <= 9 AND sales > 0 GROUP BY ALL""",
)
