"""Tests for joins and cumulative sums on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import skew
from tests.builders import frame, rows_to_dict


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_skew_left_join_handles_hot_rare_null_and_unmatched_keys(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    keys = ["hot"] * 50 + ["unknown"] * 9 + [None] * 3 + ["rare", "lone"]
    lookup = {
        "hot": 1,
        None: 2,
        "rare": 3,
    }
    left_df = frame(spark, "key string", [(key,) for key in keys])
    lookup_df = frame(spark, "key string, n int", [*lookup.items()])
    joined_rows = skew.skew_left_join(left_df, lookup_df, "key").collect()
    assert Counter(map(tuple, joined_rows)) == Counter(
        (key, lookup.get(key)) for key in keys
    )


def test_exclusive_cumsum_spans_range_partitions_of_large_group(spark, many_partitions):
    df = spark.range(400).selectExpr("id", "nullif(greatest(id % 9, 5), 5) AS team")
    cumsum_df = skew.with_exclusive_cumsum(
        df, "before", F.col("id"), F.col("team"), [F.desc("id")]
    )
    assert rows_to_dict(cumsum_df, "id", "before") == {
        i: sum(j for j in range(i + 1, 400) if max(j % 9, 5) == max(i % 9, 5))
        for i in range(400)
    }
