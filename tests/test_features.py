"""Rolling means, price features and encodings on cases worked by hand or by brute force."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.kernels.windows import WindowRanges, window_means
from shelfcast.operators import frames
from shelfcast.operators.encodings import assortment, target_encode
from shelfcast.operators.features import feature_rows
from shelfcast.operators.prices import (
    PRICE_FEATURES,
    price_histories,
    price_profiles,
    weekly_price_features,
)
from shelfcast.operators.rolling import (
    MEAN_NAMES,
    LaggedMean,
    get_all_mean_specs,
    compute_rolling_means,
    get_long_mean_specs,
)
from shelfcast.plans.features_sql import FEATURE_TABLE_SQL
from shelfcast.sources.tables import RetailTables
from shelfcast.timeline import Days
from tests.builders import make_calendar, frame, rows_to_dict, make_prices, make_series
from tests.compare import assert_same_rows, run_sql


def test_rolling_means_of_linear_series(spark):
    means_df = compute_rolling_means(
        make_series(spark, A=range(1, 401)),
        get_all_mean_specs(make_calendar(spark, 400)),
        Days(1, 400),
    )
    actual = rows_to_dict(means_df.select("d", *MEAN_NAMES), "d", " ".join(MEAN_NAMES))
    expected = {
        28: (None, None, None, None, None, None, None),
        29: (11.5, None, None, None, None, None, None),
        34: (16.5, None, None, None, None, None, 3),
        35: (17.5, 14.5, None, None, None, None, 4),
        55: (30.5, 34.5, None, None, None, None, 24),
        56: (31.5, 35.5, 14.5, 14.5, 14.5, 14.5, 25),
        118: (93.5, 97.5, 76.5, 45.5, 45.5, 45.5, 170 / 3),
        400: (375.5, 379.5, 358.5, 327.5, 282.5, 190, 323.5),
    }
    assert {day: actual[day] for day in expected} == expected


def test_horizon_sets_lag_and_column_name_of_long_means(spark):
    means_df = compute_rolling_means(
        make_series(spark, A=range(1, 101)),
        get_long_mean_specs(horizon=14),
        Days(100, 100),
    )
    assert rows_to_dict(means_df, "d", "rolling_mean_14_28") == {100: 72.5}


@settings(deadline=None, database=None)
@given(
    histories=st.lists(
        st.lists(st.none() | st.integers(-5, 10**9), max_size=30),
        min_size=1,
        max_size=70,
    ),
    release=st.integers(1, 10),
    lags=st.builds(
        lambda shift, n, step: range(shift, shift + n * step, step),
        *[st.integers(1, 6)] * 3,
    ),
    min_values=st.integers(1, 4),
)
def test_window_kernel_matches_brute_force(histories, release, lags, min_values):
    days = Days(1, 35)
    start_days, end_days = LaggedMean(lags, min_values).spans(days)
    windows = {
        "mean": WindowRanges(
            np.maximum(start_days - 1, 0), np.maximum(end_days, 0), min_values
        )
    }
    first_offsets = pa.array([release - 1] * len(histories))
    batches = window_means(
        pa.array(histories, pa.list_(pa.int32())), first_offsets, windows
    )

    def compute_expected_mean(history, day):
        window_values = [
            history[day - lag - 1]
            for lag in lags
            if release <= day - lag <= len(history)
        ]
        non_null_values = [value for value in window_values if value is not None]
        return (
            sum(non_null_values) / len(non_null_values)
            if len(non_null_values) >= min_values
            else None
        )

    actual = [row["mean"] for batch in batches for row in batch.to_pylist()]
    assert actual == [
        [compute_expected_mean(history, day) for day in days] for history in histories
    ]


def test_price_features_of_two_items(spark):
    series = make_series(spark, A=[1] * 28, B=[1] * 28)
    calendar = make_calendar(spark, 28)
    profiles = price_profiles(
        series, calendar, make_prices(spark, A=[2, 2.5, None, 2], B=[4, 4, 4, 6])
    )
    actual = rows_to_dict(
        weekly_price_features(series, calendar, profiles),
        "id wm_yr_wk",
        " ".join(PRICE_FEATURES),
    )
    price_stddev = 12**-0.5
    assert actual["A", 1] == pytest.approx((2, 0, 0.2, 2 / 3, 1 / 13, price_stddev))
    assert actual["A", 2] == pytest.approx(
        (2.5, -0.25, 0, 10 / 13, -2 / 13, price_stddev)
    )
    assert actual["A", 3] == pytest.approx((None, 0, 0, None, None, price_stddev))
    assert actual["A", 4] == pytest.approx((2, 0, 0, 0.5, 1 / 13, price_stddev))


def test_conflicting_weekly_prices_raise(spark):
    prices_df = make_prices(spark, A=[2.0]).union(make_prices(spark, A=[3.0]))
    with pytest.raises(Exception, match="Conflicting prices for .*CA_1"):
        price_histories(prices_df, make_calendar(spark, 7)).collect()


def test_target_encodings_apply_to_holdout_days_without_leakage(spark):
    series = make_series(spark, A=[2, 4, 6, 100], B=[0, 0, 8, 50])
    calendar = make_calendar(
        spark, 4, snap_ca=[1, 1, 0, 0], event_name_1=[None, "X", None, "X"]
    )
    encoded_df = target_encode(series, calendar, Days(1, 4), cutoff=4, first_year=1996)
    assert rows_to_dict(
        encoded_df,
        "id d",
        "avg_item_store std_item_store avg_dept_store avg_snap avg_event",
    ) == {
        ("A", 1): (4, 2, 5, 3, None),
        ("A", 2): (4, 2, 5, 3, 4),
        ("A", 3): (4, 2, 5, 6, None),
        ("A", 4): (4, 2, 5, 6, 4),
        ("B", 3): (8, None, 5, 8, None),
        ("B", 4): (8, None, 5, 8, None),
    }
    assert rows_to_dict(assortment(series.products, Days(1, 4)), "d", "n_items") == {
        1: 1,
        2: 1,
        3: 2,
        4: 2,
    }


def test_target_encoding_supports_custom_calendar_column_and_first_year(spark):
    series = make_series(spark, A=[9] * 172 + [1] * 365 + [3] * 3)
    calendar = make_calendar(spark, 540)
    encoded_df = target_encode(
        series, calendar, Days(1, 540), 540, 1997, by_calendar={"avg_year": "year"}
    )
    assert rows_to_dict(encoded_df, "d", "avg_year") == {
        day: 1 if day < 538 else 3 for day in range(173, 541)
    }


def test_features_for_day_range_match_sql_with_broadcast_disabled(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    features_df = feature_rows(
        *RetailTables(spark, awkward_dir).inputs, Days(1900, 1945)
    )
    assert_same_rows(
        features_df,
        run_sql(awkward_dir, f"{FEATURE_TABLE_SQL} WHERE d BETWEEN 1900 AND 1945"),
    )


def test_selects_columns_by_name_or_prefix_and_casts_by_type(spark):
    df = frame(
        spark, "avg_a double, id string, other double, avg_n int", [(0.1, "A", 2.0, 3)]
    )
    result_df = frames.cast_by_type(
        frames.select_columns(df, ["id"], ["avg_"]), "double", "float"
    )
    assert result_df.dtypes == [("id", "string"), ("avg_a", "float"), ("avg_n", "int")]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    first_df = frame(spark, "id string, F1 int", [("A", 1)])
    second_df = frame(spark, "F2 int, id string", [(2, "B")])
    union_df = frames.union_all([first_df, first_df, second_df])
    assert [tuple(row) for row in union_df.sort("id").collect()] == [
        ("A", 1, None)
    ] * 2 + [("B", None, 2)]
