"""Tests that partitioned tables are written without a sort."""

import pytest

from shelfcast.runtime import default_setting
from shelfcast.sources.stored import OPEN_FILES_SETTING, PartitionedTable


def get_last_physical_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


@pytest.mark.parametrize("n_parts", [3, 40])
def test_replace_and_swap_have_no_sort_in_physical_plan(spark, tmp_path, n_parts):
    table = PartitionedTable(spark, str(tmp_path / "table"), "part")
    for write in (table.replace, table.swap):
        write(spark.range(0, 200, 1, 1).selectExpr("id", f"id % {n_parts} AS part"))
        assert "WriteFiles" in get_last_physical_plan(
            spark
        ) and "Sort" not in get_last_physical_plan(spark)
        assert sorted(map(tuple, table.read().collect())) == [
            (n, n % n_parts) for n in range(200)
        ]
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None


def test_default_setting_lasts_until_outermost_exit_and_respects_user_config(spark):
    with default_setting(spark, OPEN_FILES_SETTING, "5"):
        with default_setting(spark, OPEN_FILES_SETTING, "5"):
            pass
        assert spark.conf.get(OPEN_FILES_SETTING) == "5"
    assert spark.conf.get(OPEN_FILES_SETTING, None) is None
    with default_setting(spark, "spark.sql.shuffle.partitions", "99"):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
