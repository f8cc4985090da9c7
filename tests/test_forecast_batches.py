"""Tests that forecast batches sent to Python workers stay bounded regardless of the number of series."""

import pyarrow as pa
import pytest

from shelfcast.kernels.blocks import as_lists
from shelfcast.operators import models, rolling
from shelfcast.operators.boosting import TreeNode
from shelfcast.operators.recursion import (
    get_required_days,
    explain_by_week,
    forecast_by_week,
)
from shelfcast.operators.series import SeriesTable
from shelfcast.sources.model_store import build_tree_node_table
from shelfcast.timeline import Days

N_SERIES = 8000
MAX_RETAINED_BYTES = 2 << 20


@pytest.fixture
def trees(spark, monkeypatch):
    """Return a decision stump on `x`, with prediction patched to fail if a batch's buffers are too large."""
    original_predict = models.predict_with_feedback
    max_bytes = MAX_RETAINED_BYTES

    def predict_with_size_check(trees, series, **options):
        if series.get_total_buffer_size() > max_bytes:
            raise MemoryError(f"A batch holds {series.get_total_buffer_size()} bytes")
        return original_predict(trees, series, **options)

    monkeypatch.setattr(models, "predict_with_feedback", predict_with_size_check)
    leaves = [TreeNode(0, 2 + side, None, 0.0, True, float(side)) for side in (0, 1)]
    nodes = {"A": [TreeNode(0, 1, "x", 0.5, True, 0.0), *leaves]}
    return models.StoreTrees(build_tree_node_table(spark, nodes), nodes)


def create_forecast_input_df(spark, n_weeks):
    days = get_required_days(100, n_weeks)
    return spark.range(0, N_SERIES, 1, 1).selectExpr(
        "string(id) AS id",
        f"explode(sequence({days.first}, {days.last})) AS d",
        "'A' AS store_id",
        "double(NULL) AS sales",
        "id % 2 AS x",
    )


def count_correct_predictions(forecast_df):
    return forecast_df.where("predictions = int(id) % 2").count()


@pytest.mark.parametrize("batch_size", [1, 2, 3, 10])
def test_groups_are_not_split_at_batch_boundaries(batch_size):
    table = pa.table(
        {
            "id": [None, None, "a", "a", "a", "a", "b"],
            "store": list("XXXXXYY"),
            "days": range(7),
        }
    )
    groups = pa.Table.from_batches(
        as_lists(iter(table.to_batches(batch_size)), ["id", "store"], "days")
    )
    assert groups.to_pydict() == {
        "id": [None, "a", "a", "b"],
        "store": list("XXYY"),
        "days": [[0, 1], [2, 3, 4], [5], [6]],
    }


def test_batch_size_is_bounded_when_forecasting_many_series(spark, trees):
    assert (
        count_correct_predictions(
            forecast_by_week(create_forecast_input_df(spark, 4), trees, 100)
        )
        == 28 * N_SERIES
    )


def test_batch_size_is_bounded_for_interleaved_series(spark, trees):
    interleaved_df = create_forecast_input_df(spark, 4).sortWithinPartitions("d")
    assert (
        count_correct_predictions(forecast_by_week(interleaved_df, trees, 100))
        == 28 * N_SERIES
    )


def test_batch_size_is_bounded_for_longer_horizon(spark, trees):
    assert (
        count_correct_predictions(
            forecast_by_week(create_forecast_input_df(spark, 8), trees, 100, 8)
        )
        == 56 * N_SERIES
    )


def test_batch_size_is_bounded_when_explaining_many_series(spark, trees):
    contributions_df = explain_by_week(
        create_forecast_input_df(spark, 4), trees, 100
    ).where("feature = 'x'")
    assert (
        count_correct_predictions(
            contributions_df.withColumnRenamed("contribution", "predictions")
        )
        == 28 * N_SERIES
    )


def test_batch_size_is_bounded_for_expectations_over_long_histories(
    spark, trees, monkeypatch
):
    original_window_means = rolling.window_means
    max_bytes = 5 << 20

    def window_means_with_size_check(histories, *args):
        if histories.get_total_buffer_size() > max_bytes:
            raise MemoryError(
                f"A batch holds {histories.get_total_buffer_size()} bytes"
            )
        return original_window_means(histories, *args)

    monkeypatch.setattr(rolling, "window_means", window_means_with_size_check)
    histories_df = spark.range(0, 4000, 1, 1).selectExpr(
        "'A' AS store_id",
        "array_repeat(int(id % 4 = 0), 2000) AS history",
        "1 AS release",
    )
    series = SeriesTable(histories_df, Days(1, 2000), 1)
    full_history_mean = rolling.LaggedMean(range(1, 2000), 1)
    trees_with_expectations = trees.with_expectations(
        rolling.compute_rolling_means(
            series, {"x": full_history_mean}, Days(2000, 2000)
        )
    )
    assert trees_with_expectations.nodes.where("node_no = 1").first().node_value == 0.25
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
