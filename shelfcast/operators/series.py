"""The series table: one row per item and store, with its full sales history in an array column.

History length is bounded by the calendar regardless of data volume, so each row is a few kilobytes.
Joins and shuffles run at this grain. Daily rows, about 2,000 per series, are exploded only in the
last step of a job and look up other days by array index, so they need no sort or shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from shelfcast.functions.arrays import array_of, first_match_offset
from shelfcast.functions.scalars import nan_to_null, add_offset, quoted, text
from shelfcast.operators.frames import (
    SUMMARY_ROW_BYTES,
    derive,
    join_summary,
    pack_rows,
)
from shelfcast.runtime import materialize, materialize_partitioned, shared_property
from shelfcast.timeline import Days

ID_COLUMNS = ("id", "item_id", "dept_id", "cat_id", "store_id", "state_id")
DEPARTMENT_KEYS = ("store_id", "dept_id")

_DAY_COLUMN_PATTERN = re.compile(r"(?:d_)?([0-9]+)")


def parse_day_columns(names: Iterable[str]) -> dict[int, str]:
    """Map day numbers to the day columns in `names`, which have the form `d_17` or `17`."""
    day_columns = [
        (int(match[1]), name)
        for name in names
        if (match := _DAY_COLUMN_PATTERN.fullmatch(name))
    ]
    columns_by_day = dict(sorted(day_columns))
    if not columns_by_day:
        raise ValueError("The sales table has no day columns such as d_1")
    if len(columns_by_day) < len(day_columns):
        raise ValueError("The sales table has two columns for one day")
    return columns_by_day


def history_array_sql(columns: Mapping[int, str], days: Iterable[int]) -> str:
    """Build SQL that packs the day columns into an array, using null for days with no column."""
    return array_of(
        quoted(columns[day]) if day in columns else "int(NULL)" for day in days
    )


def default_partitions(spark: SparkSession) -> int:
    """Return the default partition count for a series table of unknown size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class SeriesTable:
    """Sales series with the six ID columns, a `history` array over `days`, and a `release` day.

    `release` is the first day with positive sales, or the first of `days` if there is none.
    `partitions` sets the partition count before series are exploded into daily rows, because Spark
    cannot anticipate the fan-out and would coalesce the small input partitions. `gaps` lists
    the days with no input column, and `origin` is a source table with the same products.
    """

    frame: DataFrame
    days: Days
    partitions: int
    gaps: tuple[int, ...] = ()
    is_stored: bool = False
    origin: SeriesTable | None = None

    @classmethod
    def from_histories(
        cls, frame: DataFrame, days: Days, partitions: int, gaps: Iterable[int] = ()
    ) -> SeriesTable:
        """Build from a DataFrame with the ID columns and a `history` array over `days`."""
        series = cls(frame, days, partitions, tuple(gaps))
        if not series.has_whole_units:
            series = series.derive(
                history=f"transform(history, x -> {nan_to_null('x')})"
            )
        return series.with_release()

    @classmethod
    def from_wide(
        cls, wide_df: DataFrame, days: Days | None = None, partitions: int | None = None
    ) -> SeriesTable:
        """Build from a wide table with one column per day, reading only the columns for `days`."""
        columns = parse_day_columns(wide_df.columns)
        days = days or Days(min(columns), max(columns))
        partitions = partitions or default_partitions(wide_df.sparkSession)
        histories_df = wide_df.selectExpr(
            *ID_COLUMNS, f"{history_array_sql(columns, days)} AS history"
        )
        gaps = (day for day in days if day not in columns)
        return cls.from_histories(
            histories_df.repartition(partitions, "id"), days, partitions, gaps
        )

    @classmethod
    def from_long(
        cls, long_df: DataFrame, days: Days, target_col: str = "sales"
    ) -> SeriesTable:
        """Build from a long table with the ID columns, `d` and `target_col`. Missing days are null."""
        filtered_df = long_df.where(days.covers())
        histories_df = pack_rows(
            filtered_df, ID_COLUMNS, f"d - {days.first}", quoted(target_col), "history"
        )
        partitions = default_partitions(long_df.sparkSession)
        return cls.from_histories(
            histories_df.repartition(partitions, "id"), days, partitions
        )

    @property
    def has_whole_units(self) -> bool:
        """Whether sales have an integer type, in which case their sums must also be integers."""
        return isinstance(
            self.frame.schema["history"].dataType.elementType, IntegralType
        )

    @property
    def products(self) -> DataFrame:
        """The six ID columns and the release day of each series."""
        return self.frame.selectExpr(*ID_COLUMNS, "release")

    @shared_property
    def stored_products(self) -> DataFrame:
        """`products`, checkpointed once so that downstream reads avoid decoding the history arrays."""
        return (
            materialize(self.products)
            if self.origin is None
            else self.origin.stored_products
        )

    def sales_on(self, day: str) -> str:
        """Build SQL for the sales on `day`, which are null outside the history range."""
        return f"double(get(history, {day} - {self.days.first}))"

    def with_frame(self, frame: DataFrame) -> SeriesTable:
        """Return a copy backed by `frame`, with the same day range and partition count."""
        return replace(self, frame=frame, is_stored=False, origin=None)

    def derive(self, **expressions: str) -> SeriesTable:
        """Add or replace columns that are computed once per series."""
        return self.with_frame(derive(self.frame, expressions))

    def with_release(self) -> SeriesTable:
        """Compute the release day from the current history."""
        return self.derive(
            release=f"{self.days.first} + {first_match_offset('history', 'x > 0')}"
        )

    def where(self, condition: str) -> SeriesTable:
        """Filter the series by a SQL condition."""
        return replace(self, frame=self.frame.where(condition), origin=None)

    def in_state(self, state: str | None) -> SeriesTable:
        """Filter to one state, or return all series if `state` is None."""
        return self if state is None else self.where(f"state_id = {text(state)}")

    def during(self, days: Days) -> SeriesTable:
        """Slice the history to `days` to reduce downstream shuffle size. Release days are unchanged."""
        sliced_days = Days(min(max(days.first, self.days.first), days.last), days.last)
        length = len(sliced_days) if sliced_days.first >= self.days.first else 0
        history_expr = f"slice(history, {max(sliced_days.first - self.days.first, 0) + 1}, {length})"
        return replace(
            self, frame=derive(self.frame, {"history": history_expr}), days=sliced_days
        )

    def hidden_from(self, cutoff: int) -> SeriesTable:
        """Mask sales on and after day `cutoff`. Release days are unchanged."""
        history_expr = f"slice(history, 1, {max(cutoff - self.days.first, 0)})"
        return replace(
            self, frame=derive(self.frame, {"history": history_expr}), origin=self
        )

    def stored(self) -> SeriesTable:
        """Checkpoint the table for repeated reads, unless it is already checkpointed."""
        return (
            self
            if self.is_stored
            else replace(self, frame=materialize(self.frame), is_stored=True)
        )

    def stored_by_id(self) -> SeriesTable:
        """Like `stored`, but preserve a newly loaded table's `id` partitioning to avoid another shuffle."""
        if self.is_stored:
            return self
        return replace(self, frame=materialize_partitioned(self.frame), is_stored=True)

    def join(self, *tables: DataFrame, on: Sequence[str] = ("id",)) -> SeriesTable:
        """Left-join tables that have at most one row per series.

        All inputs grow with the data and Spark underestimates array sizes, so sort-merge joins
        are forced to prevent either side from being broadcast.
        """
        joined_df = self.frame.repartition(self.partitions, *on)
        for table in tables:
            joined_df = joined_df.join(
                table.repartition(self.partitions, *on).hint("merge"), list(on), "left"
            )
        return self.with_frame(joined_df)

    def join_departments(
        self, rows: DataFrame, summary_df: DataFrame, n_values: int
    ) -> DataFrame:
        """Join `rows` to a summary with `n_values` numeric values per store and department."""
        summary_bytes = self._n_departments * (SUMMARY_ROW_BYTES + 8 * n_values)
        return join_summary(rows, summary_df, DEPARTMENT_KEYS, summary_bytes)

    @shared_property
    def _n_departments(self) -> int:
        return self.stored_products.selectExpr(*DEPARTMENT_KEYS).distinct().count()

    def clustered_by(self, column: str) -> SeriesTable:
        """Range-partition and sort so that a write partitioned by `column` produces a few large files.

        The range key includes `id`, so a large store or state can span multiple partitions.
        """
        partitioned_df = self.frame.repartitionByRange(self.partitions, column, "id")
        return self.with_frame(partitioned_df.sortWithinPartitions(column, "id"))

    def daily(self, days: Days | None = None, since: str | None = None) -> DataFrame:
        """Explode to one row per series and day `d`, with `sales` and `day_no` (the offset in `days`).

        `since` is a SQL expression for each series' first day, usually `release`. Array columns
        remain available to the next projection, which must drop them before any shuffle.
        """
        days = days or self.days
        sales_expr = f"double(get(history, {add_offset('day_no', days.first - self.days.first)}))"
        df = self.frame.selectExpr(
            "*", f"posexplode(sequence({days.first}, {days.last})) AS (day_no, d)"
        )
        return df.where(f"d >= {since}" if since else "true").selectExpr(
            "*", f"{sales_expr} AS sales"
        )
