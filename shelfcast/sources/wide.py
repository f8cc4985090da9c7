"""Read the wide sales table (one Parquet column per day) as a series table."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.frames import summarize, union_all
from shelfcast.operators.series import (
    ID_COLUMNS,
    SeriesTable,
    parse_day_columns,
    history_array_sql,
)
from shelfcast.sources import files
from shelfcast.sources.schemas import to_ddl
from shelfcast.timeline import Days

# Compressed input size per task: about 5,000 series, which explode to 10 million daily rows.
BYTES_PER_TASK = 8 << 20
DAYS_PER_BAND = 250


class WideSales:
    """A Parquet table with the six ID columns and one column per day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = files.require_path(spark, path, "The sales table")
        self._n_bytes = files.size_in_bytes(spark, path)
        self._types = dict(spark.read.parquet(path).dtypes)
        self.day_labels = parse_day_columns(self._types)
        if missing_columns := [name for name in ID_COLUMNS if name not in self._types]:
            raise ValueError(
                f"The sales table at {path} lacks the columns {missing_columns}"
            )

    @property
    def days(self) -> Days:
        """The range spanned by the day columns."""
        return Days(min(self.day_labels), max(self.day_labels))

    def products(self) -> DataFrame:
        """Read the six ID columns of each series, pruning all day columns."""
        return self._scan({})

    def series(self, days: Days | None = None) -> SeriesTable:
        """Return each series with its history over `days` (all days by default)."""
        days = days or self.days
        n_partitions = self.partitions(days)
        histories_df = self._join_bands(days, n_partitions)
        missing_days = (day for day in days if day not in self.day_labels)
        return SeriesTable.from_histories(
            histories_df, days, n_partitions, missing_days
        )

    def partitions(self, days: Days) -> int:
        """Return the partition count for `days` of history, rounded up to a multiple of the core count."""
        n_cores = self._spark.sparkContext.defaultParallelism
        return n_cores * math.ceil(
            self._n_bytes / BYTES_PER_TASK * len(days) / len(self.days) / n_cores
        )

    def _scan(self, day_columns: Mapping[int, str]) -> DataFrame:
        read_schema = {
            name: self._types[name] for name in (*ID_COLUMNS, *day_columns.values())
        }
        return self._spark.read.schema(to_ddl(read_schema)).parquet(self._path)

    def _band(self, days: Days, *extra_exprs: str) -> DataFrame:
        day_columns = {
            day: self.day_labels[day] for day in days if day in self.day_labels
        }
        history_expr = f"{history_array_sql(day_columns, days)} AS history"
        return self._scan(day_columns).selectExpr(
            *ID_COLUMNS, history_expr, *extra_exprs
        )

    def _join_bands(self, days: Days, n_partitions: int) -> DataFrame:
        """Read chunks of day columns (bands) in parallel and reassemble each history after the shuffle.

        Otherwise, a table with few file splits would leave most cores idle while a few decode thousands
        of columns. Chunks also reuse the same small block of generated code, which is JIT-compiled early.
        """
        width = math.ceil(len(days) / math.ceil(len(days) / DAYS_PER_BAND))
        row_id = "xxhash64(_metadata.file_path, _metadata.row_index) AS origin"
        chunks_df = union_all(
            self._band(
                Days(start, min(start + width - 1, days.last)),
                f"{start} AS first_day",
                row_id,
            )
            for start in range(days.first, days.last + 1, width)
        )
        sorted_chunks = "sort_array(collect_list(struct(first_day, history)))"
        agg_exprs = {"history": f"flatten({sorted_chunks}.history)"}
        merged_df = summarize(
            chunks_df.repartition(n_partitions, "id"),
            [*ID_COLUMNS, "origin"],
            agg_exprs,
        )
        return merged_df.drop("origin")
