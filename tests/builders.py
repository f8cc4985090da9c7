"""Helpers that build small inputs for hand-computed test cases and collect the results."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.calendar import Calendar
from shelfcast.operators.series import ID_COLUMNS, SeriesTable
from shelfcast.sources import schemas
from shelfcast.timeline import Days
from tests.awkward_chain import Tables, make_calendar_table

IDS_SCHEMA = ", ".join(f"{name} string" for name in ID_COLUMNS)
# A Saturday.
FIRST_DATE = dt.date(1996, 7, 13)


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows."""
    names = [field.split()[0].strip("`") for field in schema.split(", ")]
    columns = {
        name: [row[position] for row in rows] for position, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def make_ids(item: str, store: str = "CA_1") -> tuple[str, ...]:
    """Return the six ID values of a series, using `item` as the series ID and a fixed department."""
    return item, item, "DEPT", "CAT", store, store[:2]


def make_series(
    spark: SparkSession, store: str = "CA_1", **histories: Sequence[float | None]
) -> SeriesTable:
    """Build one series per keyword argument, with the given sales starting on day 1."""
    is_fractional = any(
        isinstance(value, float) for history in histories.values() for value in history
    )
    schema = f"{IDS_SCHEMA}, history array<{'double' if is_fractional else 'int'}>"
    rows = [
        (*make_ids(item, store), list(history)) for item, history in histories.items()
    ]
    return SeriesTable.from_histories(
        frame(spark, schema, rows), Days(1, len(rows[0][-1])), partitions=2
    )


def make_calendar(spark: SparkSession, n_days: int, **overrides: Sequence) -> Calendar:
    """Build a calendar of `n_days` with weeks numbered from 1 and optional column overrides."""
    table = make_calendar_table(n_days, FIRST_DATE).sort_by("date")
    for name, values in {
        "wm_yr_wk": [day // 7 + 1 for day in range(n_days)],
        **overrides,
    }.items():
        table = table.set_column(
            table.schema.get_field_index(name), name, pa.array(values, table[name].type)
        )
    return Calendar.of(spark.createDataFrame(table))


def make_prices(
    spark: SparkSession, **weekly_prices: Sequence[float | None]
) -> DataFrame:
    """Build the weekly prices of each item in store CA_1, starting in week 1."""
    rows = [
        ("CA_1", item, week + 1, price)
        for item in weekly_prices
        for week, price in enumerate(weekly_prices[item])
    ]
    return frame(spark, schemas.to_ddl(schemas.PRICES), rows)


def forecast_of(
    spark: SparkSession, start: int, **predictions: Sequence[float | None]
) -> DataFrame:
    """Build a forecast DataFrame with the predictions of each series, beginning on day `start`."""
    rows = [
        (item, start + n, value)
        for item in predictions
        for n, value in enumerate(predictions[item])
    ]
    return frame(spark, "id string, d int, predictions double", rows)


def rows_to_dict(df: DataFrame, keys: str, values: str) -> dict:
    """Collect `df` into a dict. `keys` and `values` are space-separated columns; multiple columns form a tuple."""

    def get_values(row: Mapping, names: Sequence[str]) -> object:
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    rows = df.collect()
    result = {
        get_values(row, keys.split()): get_values(row, values.split()) for row in rows
    }
    assert len(result) == len(rows), f"The key {keys} is repeated"
    return result


def list_data_files(directory: Path) -> set[Path]:
    """List the Parquet and CSV part files under `directory`. Every write generates new file names."""
    return set(directory.rglob("part-*"))


def inflate_validation_sales(tables: Tables) -> None:
    """Multiply all sales from day 1914 onward by 50, leaving release days unchanged."""
    sales = tables["sales_wide"]
    for name in (f"d_{day}" for day in range(1914, 1942)):
        inflated = pc.multiply(sales[name], 50).cast(pa.int32())
        sales = sales.set_column(sales.schema.get_field_index(name), name, inflated)
    tables["sales_wide"] = sales
