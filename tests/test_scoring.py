"""Tests for hierarchical WRMSSE scoring: hand-computed examples, edge cases and invariants."""

import math

import pytest

from shelfcast.operators.dashboard import (
    forecast_curves,
    largest_contributions,
    pivot_level_sales_by_date,
)
from shelfcast.operators.forecasts import forecast_coverage
from shelfcast.operators.scoring import Evaluator
from shelfcast.timeline import Days
from tests.builders import (
    make_calendar,
    forecast_of,
    rows_to_dict,
    make_prices,
    make_series,
)

HOLDOUT_DAYS = Days(5, 6)
SALES = {"A": [0, 1, 3, 2, 2, 4], "B": [2, 0, 2, 4, 1, 3]}
PREDICTIONS = {"A": [3, 3], "B": [1, 1]}


def create_evaluator(spark, sales=SALES, price_factor=1.0):
    prices_df = make_prices(spark, A=[2 * price_factor], B=[price_factor])
    return Evaluator.prepare(
        make_series(spark, **sales), make_calendar(spark, 7), prices_df, HOLDOUT_DAYS
    )


@pytest.mark.parametrize(("sales_factor", "price_factor"), [(1, 1.0), (0.3, 17.0)])
def test_score_is_invariant_to_sales_and_price_scaling(
    spark, sales_factor, price_factor
):
    def scale_sales(values):
        return {
            item: [value * sales_factor for value in values[item]] for item in values
        }

    evaluator = create_evaluator(spark, scale_sales(SALES), price_factor)
    scores = rows_to_dict(
        evaluator.score(forecast_of(spark, 5, **scale_sales(PREDICTIONS))),
        "label",
        "wrmsse",
    )
    level_scores = {
        f"Level {level}": 0.912871 if level < 10 else 0.662316 for level in range(1, 13)
    }
    assert scores == pytest.approx({"Overall": 0.850232, **level_scores}, abs=1e-6)


@pytest.mark.parametrize(
    ("history", "predicted", "expected"),
    [
        pytest.param(
            [0, 0, 0, 0, 1, 1], [5, 5], (0, math.inf, 0), id="no weight adds nothing"
        ),
        pytest.param(
            [0, 0, 0, 4, 1, 1], [5, 5], (None, None, 0.5), id="no scale adds the weight"
        ),
        pytest.param(
            [3, 3, 3, 3, 3, 3],
            [3, 3],
            (0, None, 0.75),
            id="flat and exact adds the weight",
        ),
        pytest.param(
            [3, 3, 3, 3, 3, 3],
            [3, 4],
            (0, math.inf, math.inf),
            id="flat and wrong is infinite",
        ),
    ],
)
def test_node_scores_with_zero_or_null_scale(spark, history, predicted, expected):
    nodes_df = create_evaluator(spark, {**SALES, "A": history}).node_scores(
        forecast_of(spark, 5, A=predicted)
    )
    assert (
        rows_to_dict(nodes_df.where("level = 12"), "key1", "scale rmsse contribution")[
            "A"
        ]
        == expected
    )


def test_perfect_forecast_scores_zero(spark):
    scores_df = create_evaluator(spark).score(forecast_of(spark, 1, **SALES))
    assert set(rows_to_dict(scores_df, "label", "wrmsse").values()) == {0}


def test_zero_revenue_yields_no_score_rank_or_worst_node(spark):
    evaluator = create_evaluator(spark, price_factor=0.0)
    forecast_df = forecast_of(spark, 5, **PREDICTIONS)
    candidates_df = forecast_df.selectExpr(
        "*", "explode(array('b', 'a')) AS forecaster"
    )
    leaderboard = rows_to_dict(
        evaluator.leaderboard(candidates_df), "forecaster label", "wrmsse place"
    )
    assert set(leaderboard.values()) == {(None, None)}
    assert rows_to_dict(
        evaluator.champions(candidates_df), "store_id", "forecaster store_score"
    ) == {"CA_1": ("a", 0)}
    assert largest_contributions(evaluator.node_scores(forecast_df), 10).isEmpty()


def test_coverage_counts_missing_duplicate_and_unknown_keys(spark):
    forecast_df = forecast_of(spark, 5, A=[1, 1, 1], a=[1, 1]).union(
        forecast_of(spark, 6, A=[1], B=[1])
    )
    counts = forecast_coverage(
        forecast_df, make_series(spark, **SALES).products, HOLDOUT_DAYS
    ).first()
    assert counts.asDict() == {"missing": 1, "repeated": 1, "unknown": 2}


def test_pivot_column_names_include_both_level_keys(spark):
    series = make_series(spark, **{"A.`1": [1, None], "B": [2, 3]})
    pivoted_df = pivot_level_sales_by_date(series, make_calendar(spark, 7), level=12)
    assert pivoted_df.columns == ["date", "A.`1_CA_1", "B_CA_1"]
    assert [tuple(row)[1:] for row in pivoted_df.sort("date").collect()] == [
        (1, 2),
        (0, 3),
    ]


@pytest.mark.parametrize(("limit", "n_levels"), [({}, 5), ({"max_level": 99}, 12)])
def test_forecast_curves_default_to_five_levels_and_cap_at_twelve(
    spark, limit, n_levels
):
    forecast_df = forecast_of(spark, 5, **PREDICTIONS)
    curves_df = forecast_curves(
        make_series(spark, **SALES),
        make_calendar(spark, 7),
        forecast_df,
        HOLDOUT_DAYS,
        **limit,
    )
    assert {row.level for row in curves_df.collect()} == set(range(1, n_levels + 1))
