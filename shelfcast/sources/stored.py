"""Parquet tables with partition-level overwrites and upserts for rerunnable jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.functions.scalars import is_in_tuples, quoted
from shelfcast.operators.frames import is_small, split_by_bloom_filter, union_all
from shelfcast.runtime import default_setting, materialize
from shelfcast.sources import files

# Partition column values, outermost first.
Partition = tuple[str | int, ...]

CODEC_SETTING = "spark.sql.parquet.compression.codec"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 32


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the unpartitioned Parquet table at `path` and read it back."""
    files.write_over(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class PartitionedTable:
    """A plain partitioned Parquet table that assumes a single writer.

    The schema is saved alongside the data after the first successful write. It marks the table as
    existing, preserves partition column types, and allows an empty table to be read.
    Partitions superseded by an update are retained under `_updates`, which readers ignore.
    `options` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *partition_by: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._options = options or {}
        self._schema_file = f"{path}/_schema.json"
        self._pending_file = f"{path}/_pending_swap"

    def exists(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return bool(files.read_text(self.spark, self._schema_file))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read `partitions`, or the full table if None. Raise RuntimeError if a swap is pending."""
        schema_json = files.read_text(self.spark, self._schema_file)
        if not schema_json:
            raise FileNotFoundError(
                f"The table at {self.path} is missing or was never completed"
            )
        if files.read_text(self.spark, self._pending_file):
            raise RuntimeError(
                f"An update of {self.path} is unfinished; run the job that writes it again"
            )
        schema = StructType.fromJson(json.loads(schema_json))
        rows = (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .selectExpr(*map(quoted, schema.names))
        )
        return (
            rows
            if partitions is None
            else rows.where(is_in_tuples(self.partition_by, partitions))
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self.recover()
        self._write(rows, "overwrite")

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self.recover()
        self._swap(rows, set(map(unquote, self._folders_in(self.path))))

    def append(self, rows: DataFrame) -> None:
        """Append `rows`. A rerun appends them again, so readers must deduplicate."""
        self._write(self.compacted(rows), "append")

    def compacted(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` by the partition columns to avoid small files. Spark splits large partitions."""
        return rows.hint("rebalance", *self.partition_by)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions present in `rows`, sorted."""
        return sorted(map(tuple, rows.select(*self.partition_by).distinct().collect()))

    def merge(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> list[Partition]:
        """Upsert `changes_df`, which is evaluated several times, and return the partitions it targets.

        `resolve` receives the changes unioned with the existing rows that match on `keys`, and returns
        one row per key. Only partitions with new or changed rows are rewritten.
        """
        self.recover()
        target_partitions = self.partitions_of(changes_df)
        keys = list(keys)
        if not self.exists():
            self.replace(self.compacted(resolve(changes_df)))
        elif target_partitions:
            existing_df = self.read(target_partitions)
            matched_df = materialize(
                self.join_in_place(existing_df, changes_df.select(keys), keys, "semi")
            )
            resolved_df = resolve(
                matched_df.unionByName(changes_df, allowMissingColumns=True)
            )
            upserts_df = materialize(
                resolved_df.select(matched_df.columns).exceptAll(matched_df)
            )
            if changed_partitions := self.partitions_of(upserts_df):
                affected_df = existing_df.where(
                    is_in_tuples(self.partition_by, changed_partitions)
                )
                unchanged_df = self.join_in_place(
                    affected_df, upserts_df.select(keys), keys, "anti"
                )
                self.swap(
                    self.compacted(upserts_df)
                    .unionByName(unchanged_df)
                    .select(existing_df.columns)
                )
        return target_partitions

    def join_in_place(
        self, existing_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Semi, anti or left join `existing_df` so that the result can be written back without a shuffle.

        A small `right_df` is broadcast. A large one is sort-merge joined with only the rows that pass
        a Bloom filter on the join keys.
        """
        if is_small(right_df):
            return existing_df.join(right_df.hint("broadcast"), list(keys), how)
        candidates_df, unmatched_df = split_by_bloom_filter(existing_df, right_df, keys)
        joined_df = candidates_df.join(right_df.hint("merge"), list(keys), how)
        return (
            joined_df
            if how == "semi"
            else union_all([self.compacted(joined_df), unmatched_df])
        )

    def swap(self, rows: DataFrame, covering: Collection[Partition] = ()) -> None:
        """Replace the partitions present in `rows`, and drop any other partitions listed in `covering`.

        `rows` may be derived from the table itself. The new partitions are staged, recorded as pending
        and then renamed into place, so an interrupted swap can be recovered.
        """
        self.recover()
        partition_specs = (zip(self.partition_by, values) for values in covering)
        self._swap(
            rows,
            {
                "/".join(f"{name}={value}" for name, value in spec)
                for spec in partition_specs
            },
        )

    def recover(self) -> None:
        """Complete an interrupted swap, if any. Called before every replace, merge and swap."""
        if pending_json := files.read_text(self.spark, self._pending_file):
            update_dir, superseded_dirs, new_dirs = json.loads(pending_json)
            files.move_folders(
                self.spark,
                self.path,
                f"{self.path}/{update_dir}/superseded",
                superseded_dirs,
            )
            files.move_folders(
                self.spark, f"{self.path}/{update_dir}/new", self.path, new_dirs
            )
            files.write_text(self.spark, self._pending_file, "")

    def _swap(self, rows: DataFrame, dirs_to_replace: set[str]) -> None:
        if not self.exists() and not self._folders_in(self.path):
            self.replace(rows)
            return
        update_dir = f"_updates/{uuid.uuid4().hex}"
        self._write_files(rows, f"{self.path}/{update_dir}/new", "error")
        new_dirs = self._folders_in(f"{self.path}/{update_dir}/new")
        superseded_dirs = self._folders_in(
            self.path, among=dirs_to_replace.union(map(unquote, new_dirs))
        )
        files.write_text(
            self.spark,
            self._pending_file,
            json.dumps([update_dir, superseded_dirs, new_dirs]),
        )
        if files.read_text(self.spark, self._schema_file) != (
            schema_json := rows.schema.toNullable().json()
        ):
            files.write_text(self.spark, self._schema_file, schema_json)
        self.recover()

    def _folders_in(self, root: str, among: Collection[str] | None = None) -> list[str]:
        """List partition directories under `root`, optionally limited to the unescaped paths in `among`."""
        folders = [""]
        for depth, column in enumerate(self.partition_by):
            listings = (
                (folder, files.list_names(self.spark, root + folder))
                for folder in folders
            )
            folders = [
                f"{parent}/{name}"
                for parent, names in listings
                for name in names
                if name.startswith(f"{column}=")
            ]
            if among is not None:
                inner_cols = self.partition_by[depth + 1 :]
                prefixes = {
                    name.partition(f"/{inner_cols[0]}=")[0] if inner_cols else name
                    for name in among
                }
                folders = [
                    folder for folder in folders if unquote(folder[1:]) in prefixes
                ]
        return [folder[1:] for folder in folders]

    def _write(self, rows: DataFrame, mode: str) -> None:
        self._write_files(rows, self.path, mode, partitionOverwriteMode="dynamic")
        if not self.exists():
            files.write_text(
                self.spark, self._schema_file, rows.schema.toNullable().json()
            )

    def _write_files(
        self, rows: DataFrame, path: str, mode: str, **options: str
    ) -> None:
        """Write `rows` with one concurrent writer per partition to avoid Spark's default sort and spill."""
        with (
            default_setting(rows.sparkSession, OPEN_FILES_SETTING, str(MAX_OPEN_FILES)),
            default_setting(rows.sparkSession, CODEC_SETTING, "zstd"),
        ):
            rows.write.options(**self._options, **options).parquet(
                path, mode, list(self.partition_by)
            )
