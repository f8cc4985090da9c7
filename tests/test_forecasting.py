"""Tests for tree scoring and recursive weekly forecasting."""

from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shelfcast.kernels.trees import flatten_trees, predict_rows
from shelfcast.operators.boosting import TreeNode
from shelfcast.operators import models
from shelfcast.operators.features import feature_rows
from shelfcast.operators.models import ExpressionModel, StoreTrees, get_store_ids
from shelfcast.operators.recursion import get_required_days, forecast_by_week
from shelfcast.plans.forecasting import (
    long_horizon_forecast,
    load_scorable_features,
    recursive_forecast,
)
from shelfcast.plans.forecasting_sql import (
    LONG_FORECAST_SQL,
    RECURSIVE_FORECAST_SQL,
    TREE_PREDICTIONS_SQL,
)
from shelfcast.sources.model_store import build_tree_node_table
from shelfcast.sources.tables import RetailTables
from tests.awkward_chain import STORE_WITHOUT_TREES, write_edge_case_tables
from tests.builders import frame, inflate_validation_sales, rows_to_dict, make_series
from tests.compare import assert_same_rows, run_sql

LAGGED_MEAN_MODEL = ExpressionModel("rolling_mean_7_28", ["rolling_mean_7_28"])
FEATURES = ["x", "y"]

small_numbers = st.integers(-2, 2).map(float)
nested_trees = st.recursive(
    small_numbers,
    lambda tree: st.tuples(
        st.sampled_from(FEATURES), small_numbers, st.booleans(), tree, tree
    ),
)
small_forests = st.lists(nested_trees, min_size=1, max_size=3)


def nodes_of(tree, tree_no, node_no=1):
    if isinstance(tree, float):
        return [TreeNode(tree_no, node_no, None, 0.0, False, tree)]
    *split, left, right = tree
    children = nodes_of(left, tree_no, 2 * node_no) + nodes_of(
        right, tree_no, 2 * node_no + 1
    )
    return [TreeNode(tree_no, node_no, *split, 99.0), *children]


def build_arrow_node_table(nodes_by_store):
    rows = [
        {"store_id": store, **node._asdict()}
        for store, nodes in nodes_by_store.items()
        for node in nodes
    ]
    table = pa.Table.from_pylist(rows)
    return table.set_column(3, "feature", table["feature"].cast(pa.string()))


def predict_with_tree(tree, row):
    while not isinstance(tree, float):
        feature, threshold, missing_left, left, right = tree
        value = row[FEATURES.index(feature)]
        tree = (
            left if (missing_left if value is None else value <= threshold) else right
        )
    return tree


@settings(deadline=None, database=None)
@given(
    forests=st.dictionaries(st.sampled_from("ABC"), small_forests, min_size=1),
    rows=st.lists(
        st.tuples(st.sampled_from("ABC"), st.tuples(*[st.none() | small_numbers] * 2))
    ),
)
def test_tree_kernel_matches_naive_traversal(forests, rows):
    nodes = {
        store: sum(map(nodes_of, trees, range(3)), [])
        for store, trees in forests.items()
    }
    stores = pa.array([store for store, _ in rows], pa.string())
    inputs = pa.array([values for _, values in rows], pa.list_(pa.float64()))
    batch = pa.record_batch({"store_id": stores, "inputs": inputs})
    assert predict_rows(flatten_trees(build_arrow_node_table(nodes), FEATURES), batch)[
        "predictions"
    ].to_pylist() == [
        (
            sum(predict_with_tree(tree, values) for tree in forests[store])
            if store in forests
            else None
        )
        for store, values in rows
    ]


@pytest.mark.parametrize("lost", [1, 2, 3])
def test_tree_with_missing_node_raises(lost):
    nodes = [
        node for node in nodes_of(("x", 0.0, True, 1.0, 2.0), 0) if node.node_no != lost
    ]
    with pytest.raises(ValueError, match="lacks its root or a child"):
        flatten_trees(build_arrow_node_table({"A": nodes}), FEATURES)


@pytest.mark.parametrize(
    ("saved", "expected"), [({}, None), ({"A": nodes_of(2.0, 0)}, 2)]
)
def test_predict_handles_models_without_trees_or_splits(spark, saved, expected):
    trees = StoreTrees(build_tree_node_table(spark, saved), ["A"])
    scored_df = trees.predict(
        frame(spark, "store_id string", [("A",)]), keep=["store_id"]
    )
    assert rows_to_dict(scored_df, "store_id", "predictions") == {"A": expected}


def test_predict_handles_empty_shards_caused_by_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_SHARD", 1)
    trees = StoreTrees(
        build_tree_node_table(spark, {"A": nodes_of(2.0, 0)}),
        ["A"],
        max_broadcast_nodes=0,
    )
    scored_df = trees.predict(frame(spark, "store_id string", [("A",)] * 3), keep=[])
    assert [row.predictions for row in scored_df.collect()] == [2, 2, 2]


def test_models_too_large_to_broadcast_give_the_same_predictions(
    spark, awkward_dir, monkeypatch, caplog
):
    monkeypatch.setattr(models, "ROWS_PER_SHARD", 500)
    tables = RetailTables(spark, awkward_dir)
    trees = StoreTrees(
        tables.tree_nodes, get_store_ids(tables.products), max_broadcast_nodes=0
    )
    features_df = feature_rows(*tables.inputs)
    scored_df = trees.predict(features_df, keep=["id", "d", "store_id"])
    forecast_df = forecast_by_week(features_df.where(trees.has_model), trees).drop(
        "sales"
    )
    assert_same_rows(forecast_df, run_sql(awkward_dir, RECURSIVE_FORECAST_SQL))
    assert_same_rows(
        scored_df.where("predictions IS NOT NULL"),
        run_sql(awkward_dir, TREE_PREDICTIONS_SQL),
    )
    assert trees.stores_without_model == [STORE_WITHOUT_TREES]
    assert STORE_WITHOUT_TREES in caplog.text


def test_generic_model_loop_gives_the_same_tree_forecast(spark, awkward_dir):
    features_df, trees = load_scorable_features(
        RetailTables(spark, awkward_dir), get_required_days(1914)
    )
    generic_model = SimpleNamespace(features=trees.features, predict=trees.predict)
    forecast_df = forecast_by_week(features_df, generic_model).drop("sales")
    assert_same_rows(forecast_df, run_sql(awkward_dir, RECURSIVE_FORECAST_SQL))


def test_each_week_uses_prior_predictions_instead_of_actual_sales(spark):
    daily_df = make_series(spark, A=range(1, 401)).daily()
    forecast = rows_to_dict(
        forecast_by_week(daily_df, LAGGED_MEAN_MODEL, start=101), "d", "predictions"
    )
    expected = {
        101: 80.5,
        107: 86.5,
        108: 86.767857,
        115: 88.616709,
        122: 89.575597,
        128: 89.301020,
    }
    assert sorted(forecast) == list(range(101, 129))
    assert {day: forecast[day] for day in expected} == pytest.approx(expected)


def test_forecasts_series_with_missing_weeks(spark):
    daily_df = (
        make_series(spark, A=[2] * 120).daily().where("d NOT BETWEEN 108 AND 114")
    )
    model = ExpressionModel("rolling_mean_dayofweek", ["rolling_mean_dayofweek"])
    forecast = rows_to_dict(
        forecast_by_week(daily_df, model, start=101), "d", "predictions"
    )
    assert forecast == dict.fromkeys([*range(101, 108), *range(115, 121)], 2)


def test_long_forecast_rejects_features_with_target_leakage(spark):
    daily_df = make_series(spark, A=range(1, 401)).daily()
    with pytest.raises(PySparkException, match="Hide sales from day 101"):
        forecast_by_week(daily_df, LAGGED_MEAN_MODEL, start=101, n_weeks=5).collect()


def test_sales_within_horizon_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    inflated_dir = write_edge_case_tables(tmp_path, inflate_validation_sales)
    assert_same_rows(
        long_horizon_forecast(spark, inflated_dir),
        run_sql(awkward_dir, LONG_FORECAST_SQL),
    )


def test_short_forecast_is_prefix_of_long_forecast(spark, awkward_dir):
    two_week_forecast_df = recursive_forecast(spark, awkward_dir, n_weeks=2)
    assert_same_rows(
        two_week_forecast_df,
        run_sql(awkward_dir, f"{LONG_FORECAST_SQL} WHERE d < 1928"),
    )


@pytest.mark.parametrize("max_broadcast_nodes", [100, 0], ids=["broadcast", "sharded"])
def test_series_are_forecast_in_small_batches(spark, monkeypatch, max_broadcast_nodes):
    original_predict = models.predict_with_feedback

    def report_batch_size(trees, series, **options):
        rows = original_predict(trees, series, **options)
        return rows.drop_columns("sales").append_column(
            "sales", pa.repeat(float(len(series)), len(rows))
        )

    monkeypatch.setattr(models, "predict_with_feedback", report_batch_size)
    split = TreeNode(0, 1, "x", 0.5, True, 0.0)
    nodes = {
        "A": [
            split,
            TreeNode(0, 2, None, 0.0, True, 0.0),
            TreeNode(0, 3, None, 0.0, True, 1.0),
        ]
    }
    input_df = spark.range(0, 28 * 3000, 1, 1).selectExpr(
        "string(id div 28) AS id",
        "int(id % 28 + 100) AS d",
        "'A' AS store_id",
        "0D AS sales",
        "id div 28 % 2 AS x",
    )
    forecast_df = forecast_by_week(
        input_df,
        StoreTrees(build_tree_node_table(spark, nodes), nodes, max_broadcast_nodes),
        100,
    )
    n_correct, max_batch_size = forecast_df.selectExpr(
        "count_if(predictions = int(id) % 2)", "max(sales)"
    ).first()
    assert n_correct == 28 * 3000
    assert max_batch_size < 500
