"""DuckDB reference queries that the tests compare against the feature jobs' output."""

from __future__ import annotations

from shelfcast.plans.preparation_sql import DATE_COLUMNS, IDS, PANEL, Ctes, known, query

RECENT_MEAN_COLUMNS = ["rolling_mean_dayofweek", "rolling_mean_7_28"]
LONG_MEAN_COLUMNS = [
    f"rolling_mean_28_{window_size}" for window_size in (28, 90, 180, 365)
]
MEAN_COLUMNS = [*RECENT_MEAN_COLUMNS, *LONG_MEAN_COLUMNS, "rolling_mean_dayofmonth"]
ENCODING_COLUMNS = [
    "avg_item_store",
    "std_item_store",
    "avg_item_state",
    "avg_dept_store",
    "avg_dept_state",
    "avg_snap",
    "avg_event",
    "avg_weekofmonth",
]
PRICE_COLUMNS = [
    "sell_price",
    "price_last_week",
    "price_next_week",
    "price_same_dept",
    "price_mean",
    "price_std",
]
SALES_COLUMNS = [*MEAN_COLUMNS, *ENCODING_COLUMNS, "n_items"]


def _rolling_mean_sql(
    partition_by: str, frame_type: str, max_lag: int, min_lag: int, min_periods: int
) -> str:
    window = f"(PARTITION BY {partition_by} ORDER BY d {frame_type} BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING)"
    return f"if(count(sales) OVER {window} >= {min_periods}, avg(sales) OVER {window}, NULL)"


RECENT_MEAN_EXPRS = f"""{_rolling_mean_sql("id, d % 7", "RANGE", 42, 7, 4)} AS rolling_mean_dayofweek,
    {_rolling_mean_sql("id", "RANGE", 34, 7, 28)} AS rolling_mean_7_28"""
ALL_MEAN_EXPRS = ",\n".join(
    [
        RECENT_MEAN_EXPRS,
        *(
            f"{_rolling_mean_sql('id', 'RANGE', 27 + n, 28, 28)} AS rolling_mean_28_{n}"
            for n in (28, 90, 180, 365)
        ),
        f"{_rolling_mean_sql('id, dayofmonth', 'ROWS', 4, 1, 1)} AS rolling_mean_dayofmonth",
    ]
)

PRICES = (
    f"""prices AS (
        SELECT DISTINCT store_id, item_id, wm_yr_wk, {known("sell_price")} AS sell_price
        FROM sell_prices)""",
)


def price_features(name: str = "price_features", last_day: int = 1969) -> Ctes:
    """The step `name`: price features of the weeks up to that of `last_day`."""
    return (
        *PANEL,
        *PRICES,
        f"""{name} AS (
            SELECT id, state_id, wm_yr_wk, sell_price,
                coalesce(1 - sell_price / nullif(lag(sell_price) OVER in_time, 0), 0) AS price_last_week,
                coalesce(1 - sell_price / nullif(lead(sell_price) OVER in_time, 0), 0) AS price_next_week,
                sell_price / nullif(avg(sell_price) OVER department, 0) AS price_same_dept,
                1 - sell_price / nullif(avg(sell_price) OVER (PARTITION BY id), 0) AS price_mean,
                stddev_samp(sell_price) OVER (PARTITION BY id) AS price_std
            FROM (SELECT DISTINCT {IDS}, wm_yr_wk FROM panel WHERE d <= {last_day})
            LEFT JOIN prices USING (store_id, item_id, wm_yr_wk)
            WINDOW in_time AS (PARTITION BY id ORDER BY wm_yr_wk),
                department AS (PARTITION BY store_id, dept_id, wm_yr_wk))""",
    )


def sales_features(
    name: str = "sales_features", cutoff: object = 1914, hidden_from: int = 1970
) -> Ctes:
    """The step `name`: panel rows from 2012 on with the sales features."""
    train_sales = f"if(d < {cutoff}, sales, NULL)"
    return (
        *PANEL,
        f"""{name} AS (
            SELECT *,
                avg({train_sales}) OVER (PARTITION BY id) AS avg_item_store,
                stddev_samp({train_sales}) OVER (PARTITION BY id) AS std_item_store,
                avg({train_sales}) OVER (PARTITION BY item_id, state_id) AS avg_item_state,
                avg({train_sales}) OVER (PARTITION BY dept_id, store_id) AS avg_dept_store,
                avg({train_sales}) OVER (PARTITION BY dept_id, state_id) AS avg_dept_state,
                avg({train_sales}) OVER (PARTITION BY id, snap) AS avg_snap,
                if(event_name_1 IS NULL, NULL, avg({train_sales}) OVER (PARTITION BY id, event_name_1)) AS avg_event,
                avg({train_sales}) OVER (PARTITION BY id, weekofmonth) AS avg_weekofmonth,
                count(*) OVER (PARTITION BY d, store_id, dept_id) AS n_items
            FROM (
                SELECT *, {ALL_MEAN_EXPRS}
                FROM (SELECT * REPLACE (if(d < {hidden_from}, sales, NULL) AS sales) FROM panel))
            WHERE year >= 2012)""",
    )


def features(
    name: str = "features", cutoff: int = 1914, hidden_from: int = 1970
) -> Ctes:
    """Build the CTEs for `name`: the full feature table."""
    return (
        *price_features(),
        *sales_features(f"{name}_of_sales", cutoff, hidden_from),
        f"""{name} AS MATERIALIZED (
            SELECT {IDS}, d, sales, release, {DATE_COLUMNS}, snap, {", ".join(PRICE_COLUMNS + SALES_COLUMNS)}
            FROM {name}_of_sales LEFT JOIN price_features USING (id, state_id, wm_yr_wk))""",
    )


_MEANS = (*PANEL, f"means AS (SELECT id, d, {ALL_MEAN_EXPRS} FROM panel)")
_IMPUTED_EXPRS = {
    name: f"coalesce({name}, avg({name}) OVER (PARTITION BY id{', d % 7' if 'week' in name else ''}))"
    for name in RECENT_MEAN_COLUMNS + LONG_MEAN_COLUMNS
}
_N_IMPUTED_EXPR = " + ".join(
    f"({name} IS NULL AND {expr} IS NOT NULL)::INTEGER"
    for name, expr in _IMPUTED_EXPRS.items()
)
_FLOAT_CASTS = ", ".join(
    f"{name}::FLOAT AS {name}"
    for name in PRICE_COLUMNS + MEAN_COLUMNS + ENCODING_COLUMNS
)

RECENT_MEANS_SQL = query(
    _MEANS, f"SELECT id, d, {', '.join(RECENT_MEAN_COLUMNS)} FROM means"
)
HORIZON_MEANS_SQL = query(
    _MEANS, f"SELECT * EXCLUDE ({', '.join(RECENT_MEAN_COLUMNS)}) FROM means"
)
IMPUTED_MEANS_SQL = query(
    _MEANS,
    f"""SELECT id, d, {", ".join(f"{expr} AS {name}" for name, expr in _IMPUTED_EXPRS.items())},
        {_N_IMPUTED_EXPR} AS n_filled FROM means""",
)
ENCODINGS_SQL = query(
    sales_features(), f"SELECT id, d, {', '.join(ENCODING_COLUMNS)} FROM sales_features"
)
ASSORTMENT_SQL = query(
    PANEL, "SELECT d, store_id, dept_id, count(*) AS n_items FROM panel GROUP BY ALL"
)
PRICE_FEATURES_SQL = query(price_features(), "FROM price_features")
SALES_FEATURES_SQL = query(
    sales_features(),
    f"SELECT id, store_id, d, sales, {', '.join(SALES_COLUMNS)} FROM sales_features",
)
FEATURE_TABLE_SQL = query(features(), "FROM features")
ONE_STORE_FEATURES_SQL = query(features(), "FROM features WHERE store_id = 'CA_1'")
COMPACT_FEATURES_SQL = query(
    features(),
    f"""SELECT id, store_id, d, if(d < 1914, sales, NULL)::FLOAT AS sales, snap, n_items, {_FLOAT_CASTS}
    FROM features""",
)
