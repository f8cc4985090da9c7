"""Tests for reconciliation, explanations, price scenarios, prediction intervals and intermittent demand."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.operators.boosting import TreeNode
from shelfcast.operators.models import StoreTrees
from shelfcast.operators.planning import intermittent_demand, prediction_intervals
from shelfcast.operators.recursion import explain_by_week
from shelfcast.plans import forecasting, planning
from shelfcast.plans.features_sql import features
from shelfcast.plans.forecasting_sql import (
    RECURSIVE_FORECAST_SQL,
    recursive_forecast_ctes,
)
from shelfcast.plans.preparation_sql import LONG_SALES, query
from shelfcast.plans.scoring_sql import FORECASTS, HIERARCHY_MEMBERS
from shelfcast.sources.model_store import build_tree_node_table
from shelfcast.timeline import Days
from tests.builders import forecast_of, frame, rows_to_dict, make_series
from tests.compare import assert_same_rows, connect, run_sql


def test_reconciliation_matches_weighted_least_squares_solution(spark, awkward_dir):
    node_keys = ["level", "key1", "key2"]
    actual = planning.reconcile_hierarchy_forecast(spark, awkward_dir).toArrow()
    weekday_means_cte = """means AS (
        SELECT id, future::INTEGER AS d, avg(coalesce(sales, 0)) AS mean
        FROM long_sales, range(1942, 1970) AS days(future)
        WHERE long_sales.d >= 1914 AND (future - long_sales.d) % 7 = 0 GROUP BY id, future)"""
    base_forecasts_sql = """SELECT level, key1, key2, d, count(*) AS n_series,
            sum(if(level = 12, coalesce(predictions, 0), mean)) AS base
        FROM means JOIN members USING (id) LEFT JOIN incumbent USING (id, d) GROUP BY ALL"""
    expected = run_sql(
        awkward_dir,
        query(
            (*LONG_SALES, *HIERARCHY_MEMBERS, *FORECASTS, weekday_means_cte),
            base_forecasts_sql,
        ),
    )
    assert_same_rows(actual.drop_columns("predictions"), expected)

    members_pdf = run_sql(
        awkward_dir, query(HIERARCHY_MEMBERS, "FROM members")
    ).to_pandas()
    summing_matrix = (
        members_pdf.groupby([*node_keys, "id"]).size().unstack(fill_value=0)
    )
    by_day_pdf = (
        actual.to_pandas().pivot(index=node_keys, columns="d").loc[summing_matrix.index]
    )
    weights = summing_matrix.sum(axis=1).to_numpy()[:, None] ** -0.5
    solution, *_ = np.linalg.lstsq(
        weights * summing_matrix, weights * by_day_pdf["base"]
    )
    np.testing.assert_allclose(
        by_day_pdf["predictions"], summing_matrix @ solution, atol=1e-9
    )


@pytest.mark.parametrize("max_broadcast_nodes", [0, 100])
def test_contributions_are_attributed_to_split_features(spark, max_broadcast_nodes):
    splits = [
        TreeNode(0, node_no, name, 0.0, True, 99.0)
        for node_no, name in ((1, "x"), (2, "y"), (3, "x"))
    ]
    leaves = [
        TreeNode(0, node_no, None, 0.0, True, value)
        for node_no, value in enumerate((2.0, 10.0, 20.0, 40.0), 4)
    ]
    trees = StoreTrees(
        build_tree_node_table(spark, {"S": splits + leaves}), ["S"], max_broadcast_nodes
    )
    training_df = frame(
        spark,
        "store_id string, x double, y double",
        [("S", 0, 0)] * 3 + [("S", None, 1)],
    )
    schema = "id string, store_id string, d int, sales double, x double, y double"
    input_df = frame(
        spark, schema, [("A", "S", 50, None, 0, 1), ("A", "S", 51, None, 1, 1)]
    )

    # The root and its left child have an expected value of 4. No training row reaches the right
    # child, so it falls back to the mean of its leaves, 30.
    contributions = rows_to_dict(
        explain_by_week(input_df, trees.with_expectations(training_df), 50),
        "d feature",
        "contribution",
    )
    assert contributions == {
        (50, "base"): 4,
        (50, "x"): 0,
        (50, "y"): 6,
        (51, "base"): 4,
        (51, "x"): 36,
    }


def test_contributions_sum_to_recursive_forecast(spark, awkward_dir):
    contributions_df = forecasting.explain_forecast(spark, awkward_dir)
    totals_df = contributions_df.groupBy("id", "d", "store_id").sum("contribution")
    assert_same_rows(
        totals_df.toDF("id", "d", "store_id", "predictions"),
        run_sql(awkward_dir, RECURSIVE_FORECAST_SQL),
    )


def test_price_scenario_matches_forecast_with_adjusted_prices(spark, awkward_dir):
    scenarios_df = planning.price_scenario_forecast(
        spark, awkward_dir, changes_pct=[-40, 0]
    )
    totals_sql = """SELECT id, store_id, dept_id, sum(predictions) AS units,
            coalesce(sum(predictions * sell_price), 0) AS revenue
        FROM forecast JOIN features USING (id, d, store_id) GROUP BY ALL"""
    for change_pct in (-40, 0):
        with connect(awkward_dir) as conn:
            is_future_week = (
                "wm_yr_wk > (SELECT wm_yr_wk FROM retail_calendar WHERE d = 'd_1941')"
            )
            adjusted_price_expr = f"sell_price * if({is_future_week}, 1 + {change_pct} / 100, 1) AS sell_price"
            prices = conn.sql(
                f"SELECT * REPLACE ({adjusted_price_expr}) FROM '{awkward_dir}/sell_prices.parquet'"
            )
            prices.create_view("sell_prices")
            expected = pa.table(
                conn.sql(
                    query(
                        (*features(), *recursive_forecast_ctes("forecast", 1942)),
                        totals_sql,
                    )
                )
            )
        assert_same_rows(
            scenarios_df.where(f"change_pct = {change_pct}").drop("change_pct"),
            expected,
        )


def test_intervals_scale_pooled_errors_by_series_spread(spark):
    series = make_series(
        spark, A=[1, 2, 1, 4, 0], B=[10, 20, 10, 10, 30], flat=[5, 5, 5, 5, 5]
    )
    forecast_df = forecast_of(spark, 4, A=[3, 3, 2], B=[10, 10, 50], flat=[1, 1, 1])
    intervals_df = prediction_intervals(
        series, forecast_df, Days(4, 5), Days(6, 6), [5, 50, 95]
    )
    # The spreads are 1 and 10, so the pooled scaled errors are -3, 0, 1 and 2.
    expected = {"A": (4, 0, 2, 4), "B": (4, 20, 50, 70), "flat": (4, None, None, None)}
    assert rows_to_dict(intervals_df, "id", "n_errors p5 p50 p95") == expected


def test_inter_demand_intervals_exclude_days_with_unknown_sales(spark):
    rates_df = intermittent_demand(
        make_series(spark, A=[0, 2, 0, None, -1, 6, 0], never=[0] * 7), smoothing=0.5
    )
    assert rows_to_dict(
        rates_df,
        "id",
        "n_demands mean_gap size_cv2 smoothed_size smoothed_gap predictions",
    ) == {
        "A": (2, 2, 0.25, 4, 2, 2),
        "never": (0, None, None, None, None, 0),
    }
