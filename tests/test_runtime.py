"""Tests for the shared directory, concurrent actions and the CLI."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfcast import cli
from shelfcast.runtime import (
    run_concurrently,
    materialize,
    materialize_and_clean_shuffle,
    get_shared_dir,
    shared_property,
    resolve_work_dir,
)
from tests.builders import rows_to_dict


def test_work_dirs_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_work_dir(spark).startswith(checkpoint_dir)
    assert resolve_work_dir(spark) != resolve_work_dir(spark)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shuffle_files_are_cleaned_up_after_materialization(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*")
        }

    existing_files = list_shuffle_files()
    materialized_df = materialize_and_clean_shuffle(spark.range(100).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - existing_files
        and len(materialized_df.collect()) == 100
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_shared_property_is_computed_once_across_threads(spark):
    class SlowResource:
        @shared_property
        def value(self):
            time.sleep(0.1)
            return object()

    resource = SlowResource()
    assert len(set(run_concurrently(spark, [lambda: resource.value] * 4))) == 1


def test_cli_runs_job_and_writes_output(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "products_by_state",
            awkward_dir,
            "state=WI",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert rows_to_dict(
        spark.read.parquet(str(tmp_path / "result")), "id", "release"
    ) == {"tea_WI_1": 50}
