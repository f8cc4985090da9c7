"""Tests for the physical plan properties that jobs need in order to scale."""

import contextlib
import io
import re

import pytest

from shelfcast.operators import prices, series
from shelfcast.operators.features import feature_rows
from shelfcast.plans import dashboard, demand, features, preparation, scoring
from shelfcast.sources.tables import RetailTables


@pytest.fixture
def large_data(spark):
    """Disable auto-broadcast to simulate large tables, and AQE to expose whole-stage codegen IDs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "300",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def plan_of(frame):
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue()


def get_operators_after_explode(plan):
    """Return the operators from the plan root down to and including the final posexplode into daily rows."""
    lines = plan.splitlines()[1:]
    return lines[
        : next(i for i, line in enumerate(lines) if "Generate posexplode" in line) + 1
    ]


@pytest.mark.parametrize(
    "job",
    [
        preparation.unpivot_sales,
        preparation.build_sales_panel,
        features.horizon_rolling_means,
        features.imputed_rolling_means,
        features.target_encodings,
        features.feature_table,
    ],
    ids=lambda job: job.__name__,
)
def test_daily_rows_stay_in_one_codegen_stage(spark, awkward_dir, large_data, job):
    operators = get_operators_after_explode(plan_of(job(spark, awkward_dir)))
    assert len({re.search(r"\*\(\d+\)", op)[0] for op in operators}) == 1
    assert not [op for op in operators if re.search(r"Exchange|Sort|Window", op)]


def test_staged_daily_rows_are_shuffled_once(spark, awkward_dir, large_data):
    plan = plan_of(features.load_store_features(spark, awkward_dir))
    plan_above_first_scan = plan[: plan.index("FileScan")]
    assert plan_above_first_scan.count("Exchange") == 1
    assert len(set(re.findall(r"\*\(\d+\)", plan[: plan.index("SortMergeJoin")]))) == 1


def test_unused_means_are_not_computed(spark, awkward_dir, large_data):
    prices_df = feature_rows(*RetailTables(spark, awkward_dir).inputs).select(
        "id", "d", "price_mean"
    )
    assert "Python" not in plan_of(prices_df)


def test_revenue_prunes_day_columns_and_pushes_down_week_filter(
    spark, awkward_dir, large_data
):
    plan = plan_of(scoring.daily_revenue(spark, awkward_dir))
    assert set(re.findall(r"d_(\d+):int", plan)) == set(map(str, range(1886, 1914)))
    assert re.search(r"PushedFilters: \[[^\]]*In\(wm_yr_wk, \[(\d+,){4}\d+\]", plan)


def test_prices_are_deduplicated_before_first_shuffle(spark, awkward_dir, large_data):
    plan = plan_of(demand.weekly_revenue(spark, awkward_dir))
    first_stage = plan[: plan.index("sell_prices.parquet")].rpartition("Exchange")[2]
    assert "partial_collect_set" in first_stage


def test_price_features_push_down_state_filter_and_do_not_materialize_history(
    spark, awkward_dir, large_data, monkeypatch
):
    materialized, materialize = [], series.materialize
    for module in (series, prices):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda frame: materialized.append(frame) or materialize(frame),
        )
    features.price_features(spark, awkward_dir, state="TX")
    plans = "".join(map(plan_of, materialized))
    assert "EqualTo(state_id,TX)" in plans and "StringStartsWith(store_id,TX)" in plans
    assert not [frame for frame in materialized if "history" in frame.columns]


def test_worst_nodes_uses_partial_window_group_limit(spark, awkward_dir, large_data):
    assert re.search(
        r"WindowGroupLimit .*10, Partial",
        plan_of(dashboard.worst_nodes(spark, awkward_dir)),
    )
