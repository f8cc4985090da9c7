"""Tests that merges shuffle only potentially affected rows, even if the changes are too large to broadcast."""

import pytest

from shelfcast.operators import frames
from shelfcast.sources import stored
from shelfcast.sources.stored import PartitionedTable


def get_shuffle_write_bytes(spark):
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("is_small", [True, False])
def test_merge_does_not_shuffle_unchanged_rows(spark, tmp_path, monkeypatch, is_small):
    monkeypatch.setattr(
        frames, "MAX_BROADCAST_BYTES", frames.MAX_BROADCAST_BYTES * is_small
    )
    table = PartitionedTable(spark, str(tmp_path / "table"), "part")
    n_rows = 300_000
    table.replace(
        spark.range(n_rows).selectExpr(
            "id % 2 AS part", "id", "1 AS version", "xxhash64(id) AS x"
        )
    )
    changes_df = spark.range(0, n_rows, 3001).selectExpr(
        "id % 2 AS part", "id", "2 AS version", "0L AS x"
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    table.merge(
        changes_df, ["id"], lambda df: frames.max_row_per_key(df, ["id"], ["version"])
    )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < n_rows
    counts = (
        table.read()
        .selectExpr("count(*)", "count(DISTINCT id)", "count_if(version = 2)")
        .first()
    )
    assert tuple(counts) == (n_rows, n_rows, 100)


def test_bloom_filter_has_no_false_negatives_across_int_and_long_keys(spark):
    keys_df = spark.range(0, 10_000, 100).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = frames.split_by_bloom_filter(
        spark.range(10_000), keys_df, ["id"]
    )
    assert unmatched_df.where("id % 100 = 0").isEmpty()
    assert candidates_df.count() == 10_000 - unmatched_df.count() < 300
