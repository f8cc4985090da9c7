"""Tests for output file sizes and shuffle counts when staging features."""

import re

import pytest

from shelfcast.operators import encodings
from shelfcast.plans.features import sales_features
from shelfcast.sources.staging import StagedFeatures
from shelfcast.sources.stored import PartitionedTable
from tests.builders import list_data_files


def test_high_cardinality_means_compress_well_in_large_file(spark, tmp_path):
    table = StagedFeatures(spark, str(tmp_path)).sales_features
    n_rows = 2_000_000
    mean_expr = "sqrt(pmod(xxhash64(id), 1000 + id div 10)) AS mean"
    df = spark.range(0, n_rows, 1, 1).selectExpr(
        "'A' AS store_id", "int(id % 1600) AS d", mean_expr
    )
    table.replace(df)
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 3.2 * n_rows
    checksum_exprs = "count(*)", "bit_xor(xxhash64(store_id, d, mean))"
    assert (
        table.read().selectExpr(*checksum_exprs).first()
        == df.selectExpr(*checksum_exprs).first()
    )


def test_partition_overwrite_compresses_well_and_preserves_other_stores(
    spark, tmp_path
):
    table = StagedFeatures(spark, str(tmp_path)).sales_features
    table.replace(
        spark.range(1).selectExpr("explode(array('A', 'B')) AS store_id", "0 AS d")
    )
    unaffected_files = list_data_files(tmp_path / "sales_features" / "store_id=A")
    table.replace(
        spark.range(0, 800_000, 1, 1).selectExpr(
            "'B' AS store_id", "int(id % 1600) AS d"
        )
    )
    assert (
        unaffected_files < list_data_files(tmp_path) and table.read().count() == 800_001
    )
    assert (
        sum(
            path.stat().st_size for path in list_data_files(tmp_path) - unaffected_files
        )
        < 60_000
    )


def test_weekly_price_features_compress_well_in_large_file(spark, tmp_path):
    table = StagedFeatures(spark, str(tmp_path)).price_features
    n_rows = 2_000_000
    price_mean_expr = "sqrt(pmod(xxhash64(id), 1000 + id div 10)) AS price_mean"
    table.replace(
        spark.range(0, n_rows, 1, 1).selectExpr("'CA' AS state_id", price_mean_expr)
    )
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 3.2 * n_rows


@pytest.mark.parametrize(("job", "n_writes"), [(sales_features, 1)])
def test_materialized_histories_are_shuffled_once_per_write(
    spark, awkward_dir, monkeypatch, capsys, job, n_writes
):
    def with_explain(func):
        def wrapper(*args):
            args[-1].explain("formatted")
            return func(*args)

        return wrapper

    monkeypatch.setattr(encodings, "materialize", with_explain(encodings.materialize))
    monkeypatch.setattr(
        PartitionedTable, "replace", with_explain(PartitionedTable.replace)
    )
    job(spark, awkward_dir)
    shuffles = re.findall(
        r"\) Exchange\nInput .*history#.*\nArguments: (\w+)", capsys.readouterr().out
    )
    assert shuffles == ["rangepartitioning"] * n_writes
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
