"""Helpers to run DuckDB SQL over a directory of tables and compare tables regardless of row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` against the tables in `data_dir` and return the result."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _normalize_type(field: pa.Field) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(field.type)
        else str(field.type).removeprefix("large_")
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance; null and NaN are distinct."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, _normalize_type(f)) for f in actual.schema] == [
        (f.name, _normalize_type(f)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"Nulls differ in {field.name}"
            tolerance = 2e-7 if field.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, 1e-12, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"Values differ in {field.name}"
