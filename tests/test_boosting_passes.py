"""Tests that value packing and residual checkpointing do not change boosting results."""

import numpy as np
import pytest
from shelfcast.kernels.blocks import pack, unpack
from shelfcast.operators import boosting
from shelfcast.operators.boosting import BoostingSettings, fit_store_trees


@pytest.mark.parametrize("n_levels", [1, 252, 253, 254, 70_000])
def test_pack_unpack_round_trip_is_lossless(n_levels):
    values = np.tile([*np.arange(n_levels) / 7, np.nan, np.inf, -1e300], 2)
    levels, codes = unpack(pack(values))
    np.testing.assert_array_equal(levels[codes], values)


def test_checkpointing_residuals_does_not_change_trees(spark, monkeypatch):
    training_df = spark.range(0, 600, 1, 2).selectExpr(
        "string(id % 2) AS store_id",
        "nullif(id % 7, 3) AS x",
        "id % 5 AS y",
        "100 * sin(id % 35) AS sales",
    )
    candidates = [
        BoostingSettings(["y"], n_trees=1, max_depth=2),
        BoostingSettings(["x", "y"], n_trees=3, max_depth=1, depth_by_store={"0": 2}),
    ]
    expected = fit_store_trees(training_df, candidates)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    assert fit_store_trees(training_df, candidates) == expected
