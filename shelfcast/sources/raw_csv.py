"""Raw CSV sources for sales, calendar and prices, each a single file or a directory of part files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scalars import nan_to_null, quoted
from shelfcast.operators.calendar import FLAG_PREFIX, MAX_CALENDAR_DAYS
from shelfcast.operators.frames import derive
from shelfcast.operators.series import ID_COLUMNS, parse_day_columns
from shelfcast.runtime import run_concurrently
from shelfcast.sources import files, schemas
from shelfcast.sources.tables import CALENDAR, PRICES, SALES, RetailTables

FILE_NAMES = {table: f"{table}.csv" for table in (SALES, CALENDAR, PRICES)}

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxColumns": len(ID_COLUMNS) + MAX_CALENDAR_DAYS,
}
# Fail on headers that do not match the schema and on malformed records.
STRICT_CSV = {**CSV_FORMAT, "enforceSchema": False, "mode": "FAILFAST"}
# Free text may span lines, which makes the file non-splittable. `""` is an empty string, not null.
_FREE_TEXT_OPTIONS = {"multiLine": True, "nullValue": "\0"}


def has_csv_sources(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the inputs in `data_dir` are CSV sources rather than Parquet tables."""
    return any(
        files.exists(spark, f"{data_dir}/{name}") for name in FILE_NAMES.values()
    )


def _declared_types(table: str, header: Sequence[str]) -> dict[str, str]:
    """Return the SQL types of the required columns of `table` and any optional columns in `header`."""
    if table == SALES:
        day_columns = parse_day_columns(header).values()
        return {
            **dict.fromkeys(ID_COLUMNS, "string"),
            **dict.fromkeys(day_columns, "int"),
        }
    if table == CALENDAR:
        header_types = {
            name: "int" if name.startswith(FLAG_PREFIX) else "string" for name in header
        }
        return {**header_types, **schemas.CALENDAR}
    return schemas.PRICES


def read_source(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a CSV source with an explicit schema. Only column names and order come from its header."""
    files.require_path(spark, path, f"The CSV source of {table}")
    header = spark.read.options(**CSV_FORMAT).csv(path).columns
    types = _declared_types(table, header)
    if mismatched := sorted(set(types) ^ set(header)):
        raise ValueError(
            f"The header of {path} does not match {table} in the columns {mismatched}"
        )
    schema = schemas.to_ddl({name: types[name] for name in header})
    options = STRICT_CSV | _FREE_TEXT_OPTIONS if table == CALENDAR else STRICT_CSV
    df = spark.read.options(**options).schema(schema).csv(path)
    double_exprs = {
        name: nan_to_null(quoted(name))
        for name, dtype in types.items()
        if dtype == "double"
    }
    return derive(df, double_exprs) if double_exprs else df


def stage_sources(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    file_names: Mapping[str, str] = FILE_NAMES,
) -> RetailTables:
    """Overwrite the three Parquet tables in `table_dir` with the CSV sources in `source_dir`.

    All headers are validated before any table is overwritten.
    """
    reads = [
        partial(read_source, spark, table, f"{source_dir}/{file_names[table]}")
        for table in FILE_NAMES
    ]
    writes = [
        partial(files.write_over, df, f"{table_dir}/{table}.parquet")
        for table, df in zip(FILE_NAMES, run_concurrently(spark, reads))
    ]
    run_concurrently(spark, writes)
    return RetailTables(spark, table_dir)


def export_sources(tables: RetailTables, source_dir: str) -> None:
    """Write sales, calendar and prices as the CSV sources that `stage_sources` reads."""

    def export_table(table: str) -> None:
        files.write_over(
            tables.raw(table), f"{source_dir}/{FILE_NAMES[table]}", "csv", **CSV_FORMAT
        )

    run_concurrently(
        tables.spark, [partial(export_table, table) for table in FILE_NAMES]
    )
