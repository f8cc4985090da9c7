"""Tests for partitioned tables: reruns, recovery from interrupted updates and single-store loads."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pytest

from shelfcast.operators.frames import max_row_per_key, union_all
from shelfcast.plans import features, features_sql, preparation, preparation_sql
from shelfcast.sources import files
from shelfcast.sources.staging import StagedFeatures
from shelfcast.sources.stored import PartitionedTable
from tests.awkward_chain import write_edge_case_tables
from tests.builders import list_data_files, frame, rows_to_dict
from tests.compare import assert_same_rows, run_sql

SCHEMA = "part string, key int, version int"


def newest(rows):
    return max_row_per_key(rows, ["key"], ["version"])


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path / "table"), "part")
    partitioned_table.replace(
        frame(spark, SCHEMA, [("01", 1, 1), ("01", 2, 5), ("a/b", 3, 1)])
    )
    return partitioned_table


def test_merge_upserts_and_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = list_data_files(tmp_path / "table" / "part=a%2Fb")
    changes_df = frame(spark, SCHEMA, [("01", 1, 2), ("01", 2, 2), ("02", 4, 2)])
    assert table.merge(changes_df, ["key"], newest) == [("01",), ("02",)]
    merged = rows_to_dict(table.read(), "key", "part version")
    assert merged == {1: ("01", 2), 2: ("01", 5), 3: ("a/b", 1), 4: ("02", 2)}
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_interrupted_partition_swap_fails_reads_and_recovers_on_retry(
    spark, table, monkeypatch
):
    move_folders = files.move_folders

    def fail_after_first_move(*args):
        move_folders(*args)
        raise OSError("stopped")

    changes_df = frame(spark, SCHEMA, [("01", 1, 2)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move_folders", fail_after_first_move)
        table.merge(changes_df, ["key"], newest)
    assert not list_data_files(Path(table.path) / "part=01")
    with pytest.raises(RuntimeError, match="unfinished"):
        table.read()
    table.merge(changes_df, ["key"], newest)
    assert rows_to_dict(table.read(), "key", "version") == {1: 2, 2: 5, 3: 1}


def test_partitions_can_be_cleared_and_empty_table_is_readable(spark, table, tmp_path):
    table.swap(frame(spark, SCHEMA, []), covering=[("a/b",), ("absent",)])
    assert rows_to_dict(table.read(), "key", "part") == {1: "01", 2: "01"}
    empty_table = PartitionedTable(spark, str(tmp_path / "empty"), "part")
    empty_table.replace(frame(spark, SCHEMA, []))
    assert_same_rows(empty_table.read(), frame(spark, SCHEMA, []))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (preparation.products_by_state, preparation_sql.PRODUCTS_SQL),
        (features.price_features, features_sql.PRICE_FEATURES_SQL),
        (features.sales_features, features_sql.SALES_FEATURES_SQL),
    ],
    ids=["products", "price features", "sales features"],
)
def test_single_state_rerun_overwrites_only_that_state(
    spark, awkward_dir, tmp_path, job, sql
):
    job(spark, awkward_dir, work_dir=str(tmp_path))
    files_before = list_data_files(tmp_path)
    assert_same_rows(
        job(spark, awkward_dir, state="TX", work_dir=str(tmp_path)),
        run_sql(awkward_dir, sql),
    )
    assert files_before & list_data_files(tmp_path) == {
        path for path in files_before if "=TX" not in path.parent.name
    }


def write_feed_half(base_dir, parity):
    def keep_alternate_feed_rows(tables):
        tables["sales_feed"] = tables["sales_feed"][parity::2]

    return write_edge_case_tables(base_dir / f"half_{parity}", keep_alternate_feed_rows)


def test_store_loads_prune_partitions_and_union_matches_feature_table(
    spark, awkward_dir, tmp_path
):
    features.load_store_features(spark, awkward_dir, work_dir=str(tmp_path))
    staged = StagedFeatures(spark, str(tmp_path))
    expected = run_sql(awkward_dir, features_sql.FEATURE_TABLE_SQL)
    assert_same_rows(
        union_all(map(staged.load, set(expected["store_id"].to_pylist()))), expected
    )
    with pytest.raises(LookupError, match="Store CA_7 has no staged sales features"):
        staged.load("CA_7")

    # Corrupt the files this store does not need, so the load fails if it reads any of them.
    for path in list_data_files(tmp_path):
        if path.parent.name not in ("calendar", "state_id=CA", "store_id=CA_1"):
            path.write_bytes(b"not Parquet")
    assert_same_rows(
        staged.load("CA_1"), run_sql(awkward_dir, features_sql.ONE_STORE_FEATURES_SQL)
    )


def test_loading_from_unstaged_tables_fails(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="staged calendar is missing"):
        StagedFeatures(spark, str(tmp_path)).load("CA_1")
    preparation.prepare_calendar(spark, awkward_dir, work_dir=str(tmp_path))
    with pytest.raises(FileNotFoundError, match="sales_features is missing"):
        StagedFeatures(spark, str(tmp_path)).load("CA_1")
