"""Read and write directories of submission CSV files with headers.

Each logical file is either a single CSV or a `file_name=<name>` partition directory of part files,
ordered by name and each with a header. Part files let multiple tasks write a large store in parallel.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.scalars import alias_expressions, nan_to_null
from shelfcast.operators.submission import FILE_SUFFIX, WINDOWS, step_columns
from shelfcast.runtime import materialize
from shelfcast.sources import files
from shelfcast.sources.raw_csv import CSV_FORMAT, STRICT_CSV
from shelfcast.sources.schemas import to_ddl
from shelfcast.timeline import HORIZON

_PARTS_PREFIX = "file_name="


def _schema(horizon: int) -> str:
    return to_ddl({"id": "string", **dict.fromkeys(step_columns(horizon), "double")})


def _percent_decoded(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def load_lines(
    reader: DataFrameReader | DataStreamReader, input_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Load all `.csv` files in `input_dir`, adding a `file_name` column and converting NaN to null."""
    lines = (
        reader.options(**STRICT_CSV)
        .schema(_schema(horizon))
        .csv(f"{input_dir}/*{FILE_SUFFIX}")
    )
    path_expr = _percent_decoded("_metadata.file_path")
    partition_expr = _percent_decoded(
        f"regexp_extract({path_expr}, '/{_PARTS_PREFIX}([^/]+)/[^/]+$')"
    )
    file_name_expr = (
        f"coalesce(nullif({partition_expr}, ''), substring_index({path_expr}, '/', -1))"
    )
    step_exprs = alias_expressions(
        {step: nan_to_null(step) for step in step_columns(horizon)}
    )
    return lines.selectExpr("id", *step_exprs, f"{file_name_expr} AS file_name")


def read_lines(
    spark: SparkSession, input_dir: str, horizon: int = HORIZON
) -> DataFrame:
    """Batch-read forecast files with `load_lines`, returning an empty DataFrame if there are none."""
    names = files.list_names(
        spark, files.require_path(spark, input_dir, "The folder of forecast files")
    )
    if any(name.endswith(FILE_SUFFIX) for name in names):
        return load_lines(spark.read, input_dir, horizon)
    return spark.createDataFrame([], f"{_schema(horizon)}, file_name string")


def write_store_files(lines: DataFrame, output_dir: str) -> None:
    """Overwrite the files of the stores in `lines`, partitioned by `file_name` and sorted by id.

    If one of these stores no longer has rows for a window, that file is truncated to its header.
    """
    lines = materialize(lines)
    partitioned_df = lines.drop("store_id").repartitionByRange("file_name", "id")
    writer = partitioned_df.sortWithinPartitions("file_name", "id").write.mode(
        "overwrite"
    )
    writer.options(**CSV_FORMAT, partitionOverwriteMode="dynamic").partitionBy(
        "file_name"
    ).csv(output_dir)

    store_by_file = dict(lines.select("file_name", "store_id").distinct().collect())
    expected = {
        f"{store}_{window}{FILE_SUFFIX}"
        for store in store_by_file.values()
        for window in WINDOWS
    }
    stale_files = expected - store_by_file.keys()
    for entry in files.list_names(lines.sparkSession, output_dir):
        if unquote(entry.removeprefix(_PARTS_PREFIX)) in stale_files:
            files.write_over(
                lines.drop("store_id", "file_name").limit(0),
                f"{output_dir}/{entry}",
                "csv",
                **CSV_FORMAT,
            )


def merge_files(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    horizon: int = HORIZON,
    single_part: bool = False,
) -> None:
    """Merge the forecast files in `input_dir` and overwrite the CSV at `output_path`.

    The output is a directory of part files with headers. `single_part` writes all rows in one task,
    so use it only for submissions small enough to deliver as a single file.
    """
    lines = read_lines(spark, input_dir, horizon).drop("file_name")
    files.write_over(
        lines.repartition(1) if single_part else lines, output_path, "csv", **CSV_FORMAT
    )


def read_submission(
    spark: SparkSession, path: str, horizon: int = HORIZON
) -> DataFrame:
    """Read a final submission CSV."""
    return spark.read.options(**STRICT_CSV).schema(_schema(horizon)).csv(path)


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Restore archived lines to a new `output_dir`, with one file per `file_name`.

    Output is staged and renamed into place once complete. Files too large for a single task
    remain directories of part files.
    """
    spark = lines.sparkSession
    with files.scratch_beside(spark, output_dir) as temp_dir:
        parts_dir = f"{temp_dir}/written"
        staging_dir = f"{temp_dir}/gathered"
        writer = lines.hint("rebalance", "file_name").write.options(**CSV_FORMAT)
        writer.partitionBy("file_name").csv(parts_dir)
        files.write_text(spark, f"{staging_dir}/_SUCCESS", "")
        for entry in files.list_names(spark, parts_dir):
            part_files = files.list_names(spark, f"{parts_dir}/{entry}")
            if len(part_files) == 1:
                file_name = unquote(entry.removeprefix(_PARTS_PREFIX))
                files.rename(
                    spark,
                    f"{parts_dir}/{entry}/{part_files[0]}",
                    f"{staging_dir}/{file_name}",
                )
            else:
                files.rename(spark, f"{parts_dir}/{entry}", f"{staging_dir}/{entry}")
        files.rename(spark, staging_dir, output_dir)
