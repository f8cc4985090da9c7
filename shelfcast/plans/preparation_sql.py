"""DuckDB reference queries that the tests compare against the preparation jobs' output.

Like the other reference modules, this one uses plain daily rows and shares no logic with the Spark code.
Constants ending in `_SQL` are complete queries; tuples hold the CTEs they are built from.
"""

from __future__ import annotations

Ctes = tuple[str, ...]

IDS = "id, item_id, dept_id, cat_id, store_id, state_id"
DATE_COLUMNS = """date, wm_yr_wk, event_name_1, event_type_1,
    dayofweek, dayofmonth, dayofyear, weekofmonth, weekofyear, month, year"""


def query(ctes: Ctes, select_sql: str) -> str:
    """Prefix `select_sql` with a WITH clause containing the deduplicated `ctes`, in order."""
    return "WITH RECURSIVE " + ",\n".join(dict.fromkeys(ctes)) + f"\n{select_sql}"


def known(column: str) -> str:
    """Return a SQL expression that replaces NaN in `column` with null.

    Avoids `isnan` because DuckDB can evaluate it from file statistics, which omit NaN.
    """
    return f"if(contains({column}::VARCHAR, 'nan'), NULL, {column})"


LONG_SALES = (
    f"""long_sales AS MATERIALIZED (
        SELECT {IDS}, substr(day_label, 3)::INTEGER AS d, units::DOUBLE AS sales
        FROM sales_wide UNPIVOT INCLUDE NULLS (units FOR day_label IN (COLUMNS('^d_[0-9]+$'))))""",
)
CALENDAR = (
    """calendar AS (
        SELECT substr(d, 3)::INTEGER AS d, date, wm_yr_wk, event_name_1, event_type_1,
            (isodow(date) - 1)::INTEGER AS dayofweek, day(date)::INTEGER AS dayofmonth,
            dayofyear(date)::INTEGER AS dayofyear, ceil(day(date) / 7)::INTEGER AS weekofmonth,
            week(date)::INTEGER AS weekofyear, month(date)::INTEGER AS month,
            year(date)::INTEGER AS year, snap_ca, snap_tx, snap_wi
        FROM retail_calendar)""",
)
PRODUCTS = (
    *LONG_SALES,
    f"""products AS (
        SELECT {IDS}, coalesce(min(d) FILTER (sales > 0), 1) AS release FROM long_sales GROUP BY ALL)""",
)
PANEL = (
    *PRODUCTS,
    *CALENDAR,
    f"""panel AS MATERIALIZED (
        SELECT {IDS}, d, sales, release, {DATE_COLUMNS},
            CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi END AS snap
        FROM (SELECT *, unnest(range(release, 1970))::INTEGER AS d FROM products)
        LEFT JOIN (SELECT id, d, sales FROM long_sales) USING (id, d)
        JOIN calendar USING (d))""",
)


def _column_profile_sql(
    table: str, string_cols: str, other_non_numeric_cols: str = "''"
) -> str:
    return f"""SELECT '{table}' AS table_name, column_name, count(*) AS n_rows,
            count(*) - count(cell) AS n_null,
            sum(length(cell)) FILTER (column_name IN ({string_cols}))::BIGINT AS n_chars,
            sum(try_cast(cell AS DOUBLE)) FILTER (column_name NOT IN ({string_cols}, {other_non_numeric_cols})) AS total
        FROM (
            SELECT column_name, if(column_name IN ({string_cols}), cell, nullif(cell, 'nan')) AS cell
            FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
                UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
        GROUP BY ALL"""


STAGED_COLUMNS_SQL = " UNION ALL ".join(
    [
        _column_profile_sql(
            "sales_wide", "'id', 'item_id', 'dept_id', 'cat_id', 'store_id', 'state_id'"
        ),
        _column_profile_sql(
            "retail_calendar", "'d', 'event_name_1', 'event_type_1'", "'date'"
        ),
        _column_profile_sql("sell_prices", "'store_id', 'item_id'"),
    ]
)
CALENDAR_SQL = query(CALENDAR, "FROM calendar")
LONG_SALES_SQL = query(LONG_SALES, "FROM long_sales")
PRODUCTS_SQL = query(PRODUCTS, "FROM products")
PANEL_SQL = query(PANEL, "FROM panel")
