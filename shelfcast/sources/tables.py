"""Load a retail chain's input tables, stored as `<name>.parquet` in a single directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scalars import (
    STATE_PREFIX_LENGTH,
    alias_expressions,
    nan_to_null,
    text,
)
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.models import StoreTrees, get_store_ids
from shelfcast.operators.prices import price_profiles, filter_prices_by_state
from shelfcast.operators.series import SeriesTable
from shelfcast.runtime import run_concurrently, shared_property
from shelfcast.sources import files, schemas
from shelfcast.sources.model_store import ModelStore
from shelfcast.sources.wide import WideSales

SALES = "sales_wide"
CALENDAR = "retail_calendar"
PRICES = "sell_prices"
FORECASTS = "forecast_rows"
SUBMISSION_LINES = "partial_submissions"
TREES = "store_trees"
FEED = "sales_feed"

DEFAULT_FORECASTER = "incumbent"


class ForecastInputs(NamedTuple):
    """Inputs for feature engineering and scoring, in the argument order that operators expect."""

    series: SeriesTable
    calendar: Calendar
    prices: DataFrame


class RetailTables:
    """Lazily load input tables, casting columns to their declared types and converting NaN to null.

    If `model_dir` is set, trees are loaded from the trained models saved there. If `store` is set,
    `trees` is limited to that store's model and `inputs` to its state, since its features depend
    on the other stores in that state.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        store: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.store = store
        self.in_store = "true" if store is None else f"store_id = {text(store)}"
        self._state = store and store[:STATE_PREFIX_LENGTH]
        self._model_dir = model_dir
        if store is not None and self.products.where(self.in_store).isEmpty():
            raise LookupError(f"Store {store} has no series in {self.folder}")

    def path(self, name: str) -> str:
        """Return the path of table `name`, raising an error if it does not exist."""
        return files.require_path(
            self.spark, f"{self.folder}/{name}.parquet", f"The table {name}"
        )

    def raw(self, name: str) -> DataFrame:
        """Read table `name` without any transformations."""
        return self.spark.read.parquet(self.path(name))

    def size_in_bytes(self, name: str) -> int:
        """Return the on-disk size of table `name`."""
        return files.size_in_bytes(self.spark, self.path(name))

    def typed(self, name: str, schema: Mapping[str, str]) -> DataFrame:
        """Read the columns in `schema` from table `name` and cast them to their SQL types."""
        cast_exprs = {
            column: (
                nan_to_null(column)
                if dtype == "double"
                else f"CAST({column} AS {dtype})"
            )
            for column, dtype in schema.items()
        }
        return self.raw(name).selectExpr(*alias_expressions(cast_exprs))

    @shared_property
    def sales(self) -> WideSales:
        """The sales history in wide format, with one column per day."""
        return WideSales(self.spark, self.path(SALES))

    @property
    def days(self) -> Days:
        """The day range covering the sales history and the forecast horizon."""
        return self.sales.days.with_future()

    @shared_property
    def series(self) -> SeriesTable:
        """The full sales history, packed into arrays and checkpointed for repeated reads."""
        return self.sales.series().in_state(self._state).stored()

    @shared_property
    def products(self) -> DataFrame:
        """The six ID columns of each series."""
        return self.sales.products()

    @shared_property
    def calendar(self) -> Calendar:
        """The preprocessed calendar."""
        return Calendar.of(self.raw(CALENDAR))

    @shared_property
    def prices(self) -> DataFrame:
        """Shelf prices by store, item and week."""
        return filter_prices_by_state(self.typed(PRICES, schemas.PRICES), self._state)

    @shared_property
    def inputs(self) -> ForecastInputs:
        """The series, calendar and prices, loaded concurrently."""
        loaders = [lambda: self.series, lambda: self.calendar, lambda: self.prices]
        return ForecastInputs(*run_concurrently(self.spark, loaders))

    @shared_property
    def price_profiles(self) -> DataFrame:
        """The price profile of each series, shared across all forecasts."""
        return price_profiles(*self.inputs)

    @shared_property
    def forecasts(self) -> DataFrame:
        """Externally generated daily forecasts, by forecaster."""
        return self.typed(FORECASTS, schemas.FORECASTS)

    def forecast_of(self, forecaster: str) -> DataFrame:
        """Return `id`, `d` and `predictions` for the given forecaster."""
        return self.forecasts.where(f"forecaster = {text(forecaster)}").drop(
            "forecaster"
        )

    @shared_property
    def submission_lines(self) -> DataFrame:
        """Lines from the per-store forecast files, each with its source file name."""
        return self.typed(SUBMISSION_LINES, schemas.SUBMISSION_LINES)

    @shared_property
    def tree_nodes(self) -> DataFrame:
        """The saved boosted trees for all stores, one row per node."""
        if self._model_dir is None:
            return self.typed(TREES, schemas.TREES)
        model_store = ModelStore.open(self.spark, self._model_dir)
        return model_store.nodes(model_store.stores())

    @shared_property
    def trees(self) -> StoreTrees:
        """The saved models for stores that have series. Stores with no model are logged."""
        return StoreTrees(
            self.tree_nodes, get_store_ids(self.products.where(self.in_store))
        )

    @shared_property
    def feed(self) -> DataFrame:
        """Daily unit sales reports and corrections sent by the stores."""
        return self.typed(FEED, schemas.FEED)
