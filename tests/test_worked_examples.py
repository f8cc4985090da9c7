"""End-to-end job tests on a synthetic store simple enough to compute the results by hand.

Tea sells 2 units a day at a price of 1, then 5 a day at 0.5 from day 1905. Jam has no price and sells
only 1 unit on day 1912 and 3 on day 1941. Day 1905 starts a week and has a calendar event, and days
1905 to 1913 are SNAP days. The store's model predicts 4 when the day-of-week mean is above 2 and 1
otherwise. The incumbent forecasts 4 units of tea and 0 of jam per day; the challenger forecasts 8 of tea.
"""

import datetime as dt
import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.operators.submission import step_columns
from shelfcast.plans import features, preparation, scoring
from shelfcast.sources import schemas
from tests.awkward_chain import make_calendar_table
from tests.builders import rows_to_dict

SALE_DAY, SALE_WEEK = 1905, 273
# Day 303 is 2012-01-01. Tea sells 2 units on every training day from then until the discount starts.
N_REGULAR_DAYS = SALE_DAY - 303
# RMSSE scales: tea sales rise by 3 once. Jam also moves the store total up and down by 1 near the end.
TEA_SCALE, TOTAL_SCALE = 9 / 1912, 11 / 1912


def build_retail_tables(n_days=1941):
    days = range(1, n_days + 29)
    calendar = make_calendar_table(len(days)).sort_by("date").select(
        ["d", "date"]
    ).to_pydict() | {
        "wm_yr_wk": [(day - 1) // 7 + 1 for day in days],
        "event_name_1": ["Sale" if day == SALE_DAY else None for day in days],
        "event_type_1": pa.nulls(len(days), pa.string()),
        "snap_ca": [int(SALE_DAY <= day <= 1913) for day in days],
    }
    ids = {
        "id": ["tea", "jam"],
        "item_id": ["tea", "jam"],
        "dept_id": ["D"] * 2,
        "cat_id": ["C"] * 2,
    }
    daily_sales = {
        f"d_{d}": [2 if d < SALE_DAY else 5, {1912: 1, 1941: 3}.get(d, 0)]
        for d in days[:n_days]
    }
    forecasts = [
        ("tea", "incumbent", 4.0),
        ("jam", "incumbent", 0.0),
        ("tea", "challenger", 8.0),
    ]
    nodes = [(1, "rolling_mean_dayofweek", 0.0), (2, None, 1.0), (3, None, 4.0)]
    issued_at = dt.datetime(2016, 1, 1, tzinfo=dt.UTC)

    def make_table(columns, rows):
        return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows])

    return {
        "retail_calendar": pa.table(calendar),
        "sales_wide": pa.table(
            ids | {"store_id": ["CA_1"] * 2, "state_id": ["CA"] * 2} | daily_sales
        ),
        "sell_prices": make_table(
            schemas.PRICES,
            [
                ("CA_1", "tea", week, 1 - (week >= SALE_WEEK) / 2)
                for week in range(1, 283)
            ],
        ),
        "forecast_rows": make_table(
            schemas.FORECASTS,
            [
                (*keys, d, units)
                for *keys, units in forecasts
                for d in range(1914, 1970)
            ],
        ),
        "partial_submissions": make_table(
            schemas.SUBMISSION_LINES,
            [
                (file_name, "tea_validation", *[units] * len(step_columns()))
                for file_name, units in (("a.csv", 9.0), ("b.csv", 3.0))
            ],
        ),
        "store_trees": make_table(
            schemas.TREES,
            [
                ("CA_1", 0, node_id, feature, 2.0, True, value)
                for node_id, feature, value in nodes
            ],
        ),
        "sales_feed": make_table(
            schemas.FEED, [(1, "tea", "CA_1", 1942, -30, issued_at, "")]
        ),
    }


def write(tables, output_dir):
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write(build_retail_tables(), tmp_path_factory.mktemp("shop"))


def test_score_forecast_with_custom_start_day(spark, shop_dir):
    scores = rows_to_dict(
        scoring.score_forecast(spark, shop_dir, start=1910), "label", "wrmsse"
    )
    assert scores["Level 12"] == pytest.approx(
        math.sqrt((4 * 25 + 24) / 28 / (9 / 1908))
    )


def test_features_cover_every_day_of_longer_history(spark, tmp_path):
    data_dir = write(build_retail_tables(n_days=2050), tmp_path)
    for job in (
        preparation.build_sales_panel,
        features.recent_rolling_means,
        features.assortment_size,
    ):
        assert {day for (day,) in job(spark, data_dir).select("d").collect()} == set(
            range(1, 2079)
        )
    extra_days_df = features.feature_table(spark, data_dir).where(
        "id = 'tea' AND d > 1969"
    )
    assert rows_to_dict(
        extra_days_df, "d", "rolling_mean_28_28 n_items"
    ) == dict.fromkeys(range(1970, 2079), (5, 2))
