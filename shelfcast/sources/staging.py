"""Staged feature tables, partitioned so that one store can be loaded without scanning the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scalars import store_state_id, text
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.features import join_feature_tables, sales_feature_rows
from shelfcast.operators.prices import price_profiles, weekly_price_features
from shelfcast.operators.series import SeriesTable
from shelfcast.runtime import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.stored import PartitionedTable, write_table
from shelfcast.timeline import FIRST_YEAR, VALIDATION, Days

# Feature values repeat across series, but compression only exploits that within a page. In large files,
# dictionaries exceed Parquet's default size and would fall back to plain encoding at eight bytes per value.
FEATURE_FILE_OPTIONS = {
    "parquet.page.row.count.limit": str(1 << 18),
    "parquet.dictionary.page.size": str(8 << 20),
}


class StagedFeatures:
    """The calendar, products and price features by state, and sales features by store.

    Each `stage_` method replaces only the states or stores of the series that it is given, and
    returns the whole table as read back.
    """

    def __init__(self, spark: SparkSession, staging_dir: str) -> None:
        self._spark = spark
        self._calendar_path = f"{staging_dir}/calendar"
        self.products = PartitionedTable(spark, f"{staging_dir}/products", "state_id")
        self.price_features = PartitionedTable(
            spark,
            f"{staging_dir}/price_features",
            "state_id",
            options=FEATURE_FILE_OPTIONS,
        )
        self.sales_features = PartitionedTable(
            spark,
            f"{staging_dir}/sales_features",
            "store_id",
            options=FEATURE_FILE_OPTIONS,
        )

    def stage_calendar(self, calendar_df: DataFrame) -> DataFrame:
        """Write the prepared calendar."""
        return write_table(calendar_df, self._calendar_path)

    def stage_products(self, series: SeriesTable) -> DataFrame:
        """Write the ID columns and release day of each series."""
        self.products.replace(self.products.compacted(series.stored_products))
        return self.products.read()

    def stage_price_features(
        self, series: SeriesTable, calendar: Calendar, prices: DataFrame
    ) -> DataFrame:
        """Compute and write the weekly price features."""
        profiles = price_profiles(series, calendar, prices)
        self.price_features.replace(weekly_price_features(series, calendar, profiles))
        return self.price_features.read()

    def stage_sales_features(
        self,
        series: SeriesTable,
        calendar: Calendar,
        cutoff: int = VALIDATION.first,
        first_year: int = FIRST_YEAR,
    ) -> DataFrame:
        """Compute and write the daily sales features."""
        self.sales_features.replace(
            sales_feature_rows(series, calendar, None, cutoff, first_year)
        )
        return self.sales_features.read()

    def stage_all(
        self,
        series: SeriesTable,
        calendar: Calendar,
        prices: DataFrame,
        cutoff: int = VALIDATION.first,
    ) -> None:
        """Write all four tables concurrently."""
        stages = [
            lambda: self.stage_calendar(calendar.table),
            lambda: self.stage_products(series),
            lambda: self.stage_price_features(series, calendar, prices),
            lambda: self.stage_sales_features(series, calendar, cutoff),
        ]
        run_concurrently(self._spark, stages)

    def load(self, store: str | None = None, days: Days | None = None) -> DataFrame:
        """Join the staged tables into the model input, optionally filtered by `store` and `days`."""
        path = files.require_path(
            self._spark, self._calendar_path, "The staged calendar"
        )
        calendar = Calendar.of(self._spark.read.parquet(path))
        sales = self.sales_features.read()
        products = self.products.read()
        prices = self.price_features.read().where(
            calendar.in_weeks_of(days or calendar.days)
        )
        if store is not None:
            store_filter = f"store_id = {text(store)}"
            state_filter = f"state_id = {store_state_id(text(store))}"
            sales = sales.where(store_filter)
            prices = prices.where(state_filter)
            products = products.where(f"{state_filter} AND {store_filter}")
            tables = {
                "sales features": sales,
                "products": products,
                "price features": prices,
            }
            if missing := [name for name, df in tables.items() if df.isEmpty()]:
                raise LookupError(f"Store {store} has no staged {' or '.join(missing)}")
        return join_feature_tables(
            sales.where(days.covers()) if days else sales, products, calendar, prices
        )
