"""Incrementally maintain tables from the stream of daily sales reports.

`LatestSales` upserts the latest valid report per series and day. Tables are partitioned by
period and store, and each batch writes only the affected partitions. A correction overwrites the
previous value, and reprocessing a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scalars import is_in, period_start
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.feed import (
    REPORT_EPOCH_DAY,
    REPORT_KEY,
    changes_in_totals,
    errors_against_reports,
    keep_latest,
    rejected_reports,
    reporting_delays,
    revise_series,
    winning_reports,
)
from shelfcast.operators.frames import broadcast_if_small, summarize
from shelfcast.operators.hierarchy import NODE_KEY, SERIES_LEVEL
from shelfcast.operators.rolling import (
    RECENT_MEANS,
    RECENT_LOOKBACK_DAYS,
    compute_rolling_means,
)
from shelfcast.operators.series import SeriesTable
from shelfcast.runtime import run_concurrently, materialize, resolve_work_dir
from shelfcast.sources.stored import Partition, PartitionedTable
from shelfcast.sources.tables import FEED, RetailTables
from shelfcast.streaming.runner import (
    BatchHandler,
    idempotent_sum_sql,
    run_available_now,
    replay,
)
from shelfcast.timeline import Days

# Shorter periods would rewrite fewer rows per report, but create too many small files.
PERIOD_DAYS = 28
_PERIOD = f"{period_start(PERIOD_DAYS)} AS period"


class LatestSales:
    """Batch handler that upserts the latest reports into `table` and writes invalid ones to `quarantine`.

    Reports outside `days` are invalid. The known series are loaded once, so the stream must be
    restarted to pick up new ones.
    """

    def __init__(self, products: DataFrame, days: Days, output_dir: str) -> None:
        spark = products.sparkSession
        self._days = days
        self.products = materialize(products)
        self.table = PartitionedTable(
            spark, f"{output_dir}/latest_sales", "period", "store_id"
        )
        self.quarantine = PartitionedTable(
            spark, f"{output_dir}/quarantine", "batch_id"
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> list[Partition]:
        """Process a micro-batch and return the affected (period start day, store) partitions."""
        return self.apply(batch_df, batch_id, self.winners_of(batch_df))

    def winners_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's latest valid report per series and day, with the schema of `table`."""
        return materialize(
            winning_reports(batch_df, self.products, self._days).selectExpr(
                "*", _PERIOD
            )
        )

    def apply(
        self, batch_df: DataFrame, batch_id: int, latest_df: DataFrame
    ) -> list[Partition]:
        """Upsert the precomputed `latest_df` and quarantine the batch's invalid reports."""

        def write_quarantine() -> None:
            rejected_df = rejected_reports(batch_df, self.products, self._days)
            self.quarantine.replace(
                rejected_df.selectExpr("*", f"{batch_id}L AS batch_id")
            )

        tasks = [
            lambda: self.table.merge(latest_df, REPORT_KEY, keep_latest),
            write_quarantine,
        ]
        partitions, _ = run_concurrently(batch_df.sparkSession, tasks)
        return partitions


class WeeklySummaryHandler:
    """Batch handler that maintains a summary of the latest sales by store and day in `table`.

    `agg_func` receives all latest reports in the affected (period, store) partitions and the day
    range those partitions span.
    """

    def __init__(
        self,
        latest_sales: LatestSales,
        agg_func: Callable[[DataFrame, Days], DataFrame],
        path: str,
    ) -> None:
        self._latest = latest_sales
        self._summarize = agg_func
        self.table = PartitionedTable(
            latest_sales.table.spark, path, *latest_sales.table.partition_by
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, clearing any affected partition whose summary is now empty."""
        partitions = self._latest(batch_df, batch_id)
        periods = [period for period, _ in partitions] or [1]
        summary_df = self._summarize(
            self._latest.table.read(partitions),
            Days(periods[0], periods[-1] + PERIOD_DAYS - 1),
        )
        self.table.swap(
            self.table.compacted(summary_df.selectExpr("*", _PERIOD)),
            covering=partitions,
        )


class HierarchyTotalsHandler:
    """Batch handler that applies each batch's deltas to the daily totals per hierarchy node in `table`.

    Totals are updated before the latest sales to keep retries idempotent: a replayed batch produces
    either the same deltas, which are counted only once, or no deltas.
    """

    _AMOUNTS = ("n_series", "units", "revenue")

    def __init__(
        self,
        latest_sales: LatestSales,
        calendar: Calendar,
        prices: DataFrame,
        path: str,
    ) -> None:
        self._latest = latest_sales
        self._calendar = calendar
        self._prices = prices
        self.table = PartitionedTable(latest_sales.table.spark, path, "period", "scope")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's deltas to the totals, then upsert the latest sales."""
        sales_table = self._latest.table
        updates = self._latest.winners_of(batch_df)
        sales_table.recover()
        partitions = sales_table.partitions_of(updates)
        existing = (
            sales_table.read(partitions) if sales_table.exists() else updates.limit(0)
        )
        existing = existing.join(
            broadcast_if_small(updates.select(*REPORT_KEY)), list(REPORT_KEY), "semi"
        )
        periods = [period for period, _ in partitions] or [1]
        prices = self._prices.where(
            self._calendar.in_weeks_of(Days(periods[0], periods[-1] + PERIOD_DAYS - 1))
        )
        prices = prices.where(
            is_in("store_id", sorted({store for _, store in partitions}))
        )

        deltas = changes_in_totals(
            existing, updates, self._latest.products, self._calendar, prices
        )
        scope_expr = f"if(level = {SERIES_LEVEL}, key2, 'chain') AS scope"
        deltas = materialize(
            deltas.selectExpr(
                "*", f"{batch_id}L AS batch_id", _PERIOD, scope_expr, "true AS is_new"
            )
        )
        self.table.merge(deltas, [*NODE_KEY, "d"], self._add)
        self._latest.apply(batch_df, batch_id, updates)

    def totals(self) -> DataFrame:
        """Return the current totals for each node and day with at least one report."""
        return self.table.read().selectExpr(
            *NODE_KEY, "d", "n_series", "units", "double(revenue) AS revenue"
        )

    def _add(self, combined_df: DataFrame) -> DataFrame:
        sum_exprs = {name: idempotent_sum_sql(name) for name in self._AMOUNTS}
        return summarize(
            combined_df,
            [*NODE_KEY, "d", "period", "scope"],
            {**sum_exprs, "batch_id": "max(batch_id)"},
        )


class LiveMeansHandler:
    """Batch handler that maintains sales and rolling means for the 28 days after `series` in `table`.

    It is initialized from the history of `series` and retains only the last six weeks of it.
    """

    def __init__(self, series: SeriesTable, output_dir: str) -> None:
        self._days = days = series.days.following()
        self._series = series.during(
            Days(days.first - RECENT_LOOKBACK_DAYS, days.last)
        ).stored()
        self._latest = LatestSales(
            self._series.products, series.days.with_future(), output_dir
        )
        self.table = PartitionedTable(
            self._latest.table.spark,
            f"{output_dir}/rolling_means",
            "period",
            "store_id",
        )
        if not self.table.exists():
            self._write(self._series, days)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, recomputing its stores' means from the earliest affected period onward."""
        retained_days = self._series.days
        if partitions := [
            (period, store)
            for period, store in self._latest(batch_df, batch_id)
            if period > retained_days.first - PERIOD_DAYS
        ]:
            store_filter = is_in("store_id", sorted({store for _, store in partitions}))
            latest_df = self._latest.table.read().where(
                f"period > {retained_days.first - PERIOD_DAYS} AND {store_filter}"
            )
            stale_days = Days(max(partitions[0][0], self._days.first), self._days.last)
            self._write(
                revise_series(
                    self._series.where(store_filter), latest_df, retained_days.last
                ),
                stale_days,
            )

    def _write(self, series: SeriesTable, days: Days) -> None:
        means_df = compute_rolling_means(series, RECENT_MEANS, days).selectExpr(
            "id", "d", "sales", *RECENT_MEANS, _PERIOD, "store_id"
        )
        self.table.replace(self.table.compacted(means_df))


class FeedDelaysHandler:
    """Batch handler that maintains daily report counts and delay metrics per store in `table`.

    Duplicate reports have the same `reported_at`, so they land in the same partition of the report
    log no matter how far apart they arrive.
    """

    def __init__(self, calendar: Calendar, output_dir: str) -> None:
        spark = calendar.table.sparkSession
        self._calendar = calendar
        self._log = PartitionedTable(spark, f"{output_dir}/report_log", "period")
        self.table = PartitionedTable(spark, f"{output_dir}/feed_delays", "period")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the report log and recompute delays for the affected partitions."""
        log_period_expr = f"{period_start(PERIOD_DAYS, REPORT_EPOCH_DAY)} AS period"
        reports_df = batch_df.selectExpr(
            "report_id", "store_id", "d", "reported_at", log_period_expr
        )
        self._log.append(reports_df)
        log_df = self._log.read(self._log.partitions_of(reports_df))
        period_expr = f"{period_start(PERIOD_DAYS, 'unix_date(report_date)')} AS period"
        delays_df = reporting_delays(log_df, self._calendar).selectExpr(
            "*", period_expr
        )
        self.table.replace(self.table.compacted(delays_df))


def _replay_feed(tables: RetailTables, handler: BatchHandler, job_dir: str) -> None:
    stream = replay(
        tables.feed, tables.size_in_bytes(FEED), "reported_at", f"{job_dir}/arrivals"
    )
    run_available_now(stream, handler, f"{job_dir}/checkpoint")


def stream_latest_sales(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest reported sales per series and day, and quarantine invalid reports."""
    tables = RetailTables(spark, data_dir)
    job_dir = f"{resolve_work_dir(spark, work_dir)}/sales_stream"
    handler = LatestSales(tables.products, tables.days, job_dir)
    _replay_feed(tables, handler, job_dir)
    return handler.table.read().drop("period")


def stream_hierarchy_totals(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update daily units and revenue for each hierarchy node as reports and corrections arrive."""
    tables = RetailTables(spark, data_dir)
    job_dir = f"{resolve_work_dir(spark, work_dir)}/totals_stream"
    latest_sales = LatestSales(tables.products, tables.days, job_dir)
    handler = HierarchyTotalsHandler(
        latest_sales, tables.calendar, tables.prices, f"{job_dir}/hierarchy_totals"
    )
    _replay_feed(tables, handler, job_dir)
    return handler.totals()


def stream_forecast_error(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Track each forecaster's error by store and future day as actual sales arrive."""
    tables = RetailTables(spark, data_dir)
    job_dir = f"{resolve_work_dir(spark, work_dir)}/error_stream"
    forecasts_df = tables.forecasts.where(tables.sales.days.following().covers())

    def compute_errors(latest_df: DataFrame, days: Days) -> DataFrame:
        return errors_against_reports(latest_df, forecasts_df.where(days.covers()))

    latest_sales = LatestSales(tables.products, tables.days, job_dir)
    handler = WeeklySummaryHandler(
        latest_sales, compute_errors, f"{job_dir}/forecast_errors"
    )
    _replay_feed(tables, handler, job_dir)
    return handler.table.read().drop("period")


def stream_rolling_means(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Update the two short-window rolling means over the forecast horizon as reports arrive."""
    tables = RetailTables(spark, data_dir)
    job_dir = f"{resolve_work_dir(spark, work_dir)}/means_stream"
    handler = LiveMeansHandler(tables.sales.series(), job_dir)
    _replay_feed(tables, handler, job_dir)
    return handler.table.read().drop("period", "store_id")


def stream_feed_delay(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Monitor daily report counts and reporting delays for each store."""
    tables = RetailTables(spark, data_dir)
    job_dir = f"{resolve_work_dir(spark, work_dir)}/delay_stream"
    handler = FeedDelaysHandler(tables.calendar, job_dir)
    _replay_feed(tables, handler, job_dir)
    return handler.table.read().drop("period")
