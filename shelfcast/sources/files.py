"""File system utilities built on Spark's Hadoop FileSystem client."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return `path` if it exists, otherwise raise FileNotFoundError reporting `what` as missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} is missing: there is nothing at {path}")
    return path


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_paths(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Return a metadata hash that changes when a file under `paths` is added, removed or rewritten."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder` that Spark does not hide, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_over(
    rows: DataFrame, path: str, file_format: str = "parquet", **options: Any
) -> None:
    """Overwrite `path` with `rows`. Raise FileExistsError if it holds anything but earlier Spark output."""
    if unexpected := [
        name
        for name in list_names(rows.sparkSession, path)
        if not name.startswith("part-")
    ]:
        raise FileExistsError(
            f"{path} is not the output of an earlier run: it holds {unexpected[0]}"
        )
    rows.write.save(path, file_format, mode="overwrite", **options)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot rename {source} to {target}")


def move_folders(
    spark: SparkSession, source: str, target: str, folders: Sequence[str]
) -> None:
    """Move the `folders` that exist in `source` but not in `target`, preserving their relative paths.

    This is idempotent: a retry after an interruption moves only the remaining directories.
    """
    fs, _ = _get_fs_and_path(spark, source)
    path_class = getattr(spark._jvm, _HADOOP_PATH_CLASS)
    for parent in {folder.rpartition("/")[0] for folder in folders}:
        fs.mkdirs(path_class(f"{target}/{parent}"))
    for folder in folders:
        source_path = path_class(f"{source}/{folder}")
        target_path = path_class(f"{target}/{folder}")
        if (
            fs.exists(source_path)
            and not fs.exists(target_path)
            and not fs.rename(source_path, target_path)
        ):
            raise OSError(f"Cannot move {folder} from {source} to {target}")


@contextmanager
def scratch_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a scratch directory next to `path`, and delete it if the block exits without error."""
    scratch_dir = f"{path.rstrip('/')}.scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    yield scratch_dir
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file, such as a marker or metadata file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
