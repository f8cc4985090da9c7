"""Tests for model training: holdout accuracy, saving and resuming, and no look-ahead leakage."""

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shelfcast.operators.boosting import BoostingSettings, fit_store_trees
from shelfcast.operators.counts import COUNT_MODEL_FEATURES, fit_count_model
from shelfcast.operators.models import StoreTrees
from shelfcast.plans.backtests_sql import NAIVE_SCORES_SQL
from shelfcast.plans.preparation_sql import PANEL, query
from shelfcast.plans.submissions_sql import SAVED_MODEL_SUBMISSION_SQL
from shelfcast.plans.updates_sql import MERGED_SALES
from shelfcast.sources.model_store import build_tree_node_table
from tests.builders import rows_to_dict
from tests.compare import connect, run_sql

TINY_BOOSTING_SETTINGS = BoostingSettings(
    n_trees=1, max_depth=2, step_size=1, depth_by_store={"WI_1": 1}
)
# In the edge-case dataset, all of this store's series are released during the validation period.
NEW_STORE = "TX_2"


def compute_forecast_and_baseline_rmse(
    data_dir, forecast_df, actuals_table="long_sales"
):
    """Return the RMSE of `forecast_df` and of a seasonal naive baseline with a 28-day lag."""
    with connect(data_dir) as conn:
        conn.register(
            "predicted", forecast_df.select("id", "d", "predictions").toArrow()
        )
        select_sql = f"""SELECT sqrt(avg((sales - predictions) ** 2)),
                sqrt(avg((sales - coalesce(naive, 0)) ** 2))
            FROM predicted JOIN {actuals_table} USING (id, d)
            JOIN (SELECT id, d + 28 AS d, sales AS naive FROM long_sales) USING (id, d)"""
        return conn.sql(query(MERGED_SALES, select_sql)).fetchall()[0]


def query_validation_rows(data_dir, extra_columns=""):
    select_sql = (
        f"SELECT id, d, store_id, sales {extra_columns} FROM panel WHERE year >= 2012"
    )
    return run_sql(
        data_dir, query(PANEL, f"FROM ({select_sql}) WHERE d BETWEEN 1914 AND 1941")
    )


def predict_with_exhaustive_tree(features, residuals, depth, min_rows):
    """Return the predictions of a regression tree fitted by exhaustive split search, trying NaNs on both sides."""
    thresholds = [
        (x, threshold)
        for x in features.T
        for threshold in (-np.inf, *np.unique(x[~np.isnan(x)]))
    ]
    splits = [
        (x <= threshold) | (np.isnan(x) & missing_left)
        for x, threshold in thresholds
        for missing_left in (True, False)
    ]
    splits = [left for left in splits if min(left.sum(), (~left).sum()) >= min_rows]
    predictions = np.full(len(residuals), residuals.mean())
    if depth and splits:
        best_split = min(
            splits,
            key=lambda left: sum(
                residuals[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (best_split, ~best_split):
            predictions[mask] = predict_with_exhaustive_tree(
                features[mask], residuals[mask], depth - 1, min_rows
            )
    return predictions


def test_boosted_trees_match_exhaustive_search_for_all_stores_and_candidates(spark):
    train_df = spark.range(0, 600, 1, 3).selectExpr(
        "id",
        "if(id % 11 < 4, 'A', 'B') AS store_id",
        "nullif(id % 7, 3) / 1e5 AS x",
        "nullif(id % 5, 0) - 2D AS y",
        "100 * sin(id % 35) + id % 13 AS sales",
    )
    candidates = [
        BoostingSettings(
            ["x", "y"],
            n_trees=6,
            max_depth=2,
            min_rows_per_leaf=20,
            depth_by_store={"A": 3},
        ),
        BoostingSettings(["y"], n_trees=2, max_depth=1, min_rows_per_leaf=1),
    ]
    train_pdf = train_df.toArrow().to_pandas()
    for settings, nodes in zip(candidates, fit_store_trees(train_df, candidates)):
        predictions = rows_to_dict(
            StoreTrees(build_tree_node_table(spark, nodes), nodes).predict(
                train_df, ["id"]
            ),
            "id",
            "predictions",
        )
        for store_id, store_pdf in train_pdf.groupby("store_id"):
            features = store_pdf[settings.features].to_numpy()
            expected = store_pdf["sales"].mean()
            tree_params = (
                settings.for_store(store_id).max_depth,
                settings.min_rows_per_leaf,
            )
            for step_size in [settings.step_size] * settings.n_trees:
                expected += step_size * predict_with_exhaustive_tree(
                    features, store_pdf["sales"].to_numpy() - expected, *tree_params
                )
            np.testing.assert_allclose(
                store_pdf["id"].map(predictions), expected, atol=1e-3
            )


def test_pooled_count_model_does_not_downweight_outliers(spark):
    feature_exprs = (
        f"id % 50 / {i + 1} AS {name}" for i, name in enumerate(COUNT_MODEL_FEATURES)
    )
    train_df = spark.range(2000).selectExpr(
        "if(id = 77, 2e9, id % 50 - 3) AS sales", *feature_exprs
    )
    predictions_df = fit_count_model(train_df).predict(train_df, ["sales"])
    predicted_total, actual_total = predictions_df.selectExpr(
        "sum(predictions)", "sum(greatest(sales, 0))"
    ).first()
    assert predicted_total == pytest.approx(actual_total, rel=1e-6)
