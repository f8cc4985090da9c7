"""Join and cumulative sum operators that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.runtime import materialize

HOT_KEYS = 2000


def skew_left_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join `table`, which must be unique on `key`, using null-safe equality.

    The `HOT_KEYS` most frequent keys use a broadcast join. The rest use a shuffle join, where no
    key can match more than 1 / `HOT_KEYS` of the rows. Both inputs are read more than once.
    """
    counts_df = rows.groupBy(F.xxhash64(key).alias("_hot")).count().where("count > 1")
    hot_keys_df = F.broadcast(
        materialize(counts_df.orderBy(F.desc("count")).limit(HOT_KEYS).select("_hot"))
    )
    table = table.withColumnRenamed(key, "_key")

    def filter_keys(df: DataFrame, key_col: str, how: str) -> DataFrame:
        return df.join(hot_keys_df, F.xxhash64(key_col) == F.col("_hot"), how)

    join_cond = F.col(key).eqNullSafe(F.col("_key"))
    hot_df = filter_keys(rows, key, "semi").join(
        F.broadcast(filter_keys(table, "_key", "semi")), join_cond, "left"
    )
    non_hot_df = filter_keys(rows, key, "anti").join(table, join_cond, "left")
    return hot_df.unionByName(non_hot_df).drop("_key")


def with_exclusive_cumsum(
    rows: DataFrame,
    name: str,
    value: Column,
    group_key: Column,
    order: Sequence[Column],
) -> DataFrame:
    """Add column `name` with the sum of `value` over preceding rows per `group_key`, sorted by `order`.

    Rows are range-partitioned, so a large group spans many tasks. Only a group that continues from
    an earlier partition needs an offset, so at most one row per partition is broadcast.
    """
    partitioned_df = rows.withColumn("_group", group_key).repartitionByRange(
        "_group", *order
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )

    def preceding_rows(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    subtotals_df = partitioned_df.groupBy("_group", "_range").agg(
        F.sum(value).alias("subtotal")
    )
    offsets_df = subtotals_df.select(
        F.struct("_group", "_range").alias("_into"),
        F.sum("subtotal")
        .over(preceding_rows(Window.partitionBy("_group").orderBy("_range")))
        .alias("_carry"),
    ).where("_carry IS NOT NULL")
    partition_cumsum = F.sum(value).over(
        preceding_rows(Window.partitionBy("_group", "_range").orderBy(*order))
    )
    return (
        partitioned_df.join(
            F.broadcast(offsets_df),
            F.struct("_group", "_range") == F.col("_into"),
            "left",
        )
        .withColumn(
            name,
            F.coalesce("_carry", F.lit(0)) + F.coalesce(partition_cumsum, F.lit(0)),
        )
        .drop("_group", "_range", "_into", "_carry")
    )
