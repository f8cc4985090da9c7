"""Detect price changes in a stream of weekly prices that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.scalars import is_in, nan_to_null, relative_change, stack_rows
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.frames import summarize
from shelfcast.operators.prices import PRICE_KEY
from shelfcast.runtime import resolve_work_dir
from shelfcast.sources import schemas
from shelfcast.sources.stored import PartitionedTable
from shelfcast.sources.tables import PRICES, RetailTables
from shelfcast.streaming.runner import run_available_now, replay

WEEKS_PER_PARTITION = 26
PRICES_PER_TASK = 500_000


class PriceChangesHandler:
    """Batch handler that writes each week-over-week price change to `table` exactly once.

    Prices are logged with their batch ID. A change is assigned to the first batch in which both
    of its prices are available, so duplicates and replayed batches cannot write it again.
    """

    def __init__(self, calendar: Calendar, output_dir: str) -> None:
        spark = calendar.table.sparkSession
        self._calendar = calendar
        self._log = PartitionedTable(spark, f"{output_dir}/price_log", "period")
        self.table = PartitionedTable(spark, f"{output_dir}/price_changes", "batch_id")

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, reading only its own and adjacent weeks from the price log."""
        in_range_df = batch_df.where(self._calendar.in_weeks_of(self._calendar.days))
        incoming_df = (
            in_range_df.where(f"{nan_to_null('sell_price')} IS NOT NULL")
            .selectExpr(
                *PRICE_KEY,
                f"{self._calendar.week_no} AS week_no",
                "sell_price AS price",
            )
            .selectExpr(
                "*",
                f"{batch_id}L AS batch_id",
                f"week_no div {WEEKS_PER_PARTITION} AS period",
            )
        )
        self._log.append(incoming_df)
        weeks = (
            in_range_df.selectExpr("wm_yr_wk")
            .distinct()
            .selectExpr(self._calendar.week_no)
            .collect()
        )
        weeks_to_read = sorted(
            {week + offset for (week,) in weeks for offset in (-1, 0, 1)}
        )
        periods = sorted({week // WEEKS_PER_PARTITION for week in weeks_to_read})
        log_df = self._log.read().where(
            f"{is_in('period', periods)} AND {is_in('week_no', weeks_to_read)}"
        )
        self.table.replace(self._changes(log_df).where(f"batch_id = {batch_id}"))

    def _changes(self, log_df: DataFrame) -> DataFrame:
        """Find price changes between consecutive weeks by emitting each price twice and aggregating once.

        There is roughly one group per price, so first repartition by price key, sized by the row count.
        """
        n_cores = log_df.sparkSession.sparkContext.defaultParallelism
        log_df = log_df.repartition(
            max(log_df.count() // PRICES_PER_TASK + 1, n_cores), *PRICE_KEY
        )
        stack_expr = stack_rows(
            [("week_no", "true"), ("week_no + 1", "false")], ["pair_week", "is_later"]
        )
        agg_exprs = {
            "previous_price": "max(price) FILTER (WHERE NOT is_later)",
            "sell_price": "max(price) FILTER (WHERE is_later)",
            "batch_id": """greatest(
                min(batch_id) FILTER (WHERE is_later), min(batch_id) FILTER (WHERE NOT is_later))""",
        }
        pairs_df = summarize(
            log_df.selectExpr("*", stack_expr), [*PRICE_KEY, "pair_week"], agg_exprs
        )
        return pairs_df.where("sell_price != previous_price").selectExpr(
            *PRICE_KEY,
            f"get({self._calendar.week_keys}, pair_week) AS wm_yr_wk",
            "previous_price",
            "sell_price",
            f"{relative_change('sell_price', 'previous_price', default=0)} AS price_last_week",
            "batch_id",
        )


def stream_price_changes(
    spark: SparkSession, data_dir: str, *, work_dir: str | None = None
) -> DataFrame:
    """Detect week-over-week price changes as price rows arrive, possibly out of order."""
    tables = RetailTables(spark, data_dir)
    job_dir = f"{resolve_work_dir(spark, work_dir)}/price_stream"
    handler = PriceChangesHandler(tables.calendar, job_dir)
    prices_df = tables.typed(PRICES, schemas.PRICES)
    stream = replay(
        prices_df, tables.size_in_bytes(PRICES), "wm_yr_wk", f"{job_dir}/arrivals"
    )
    run_available_now(stream, handler, f"{job_dir}/checkpoint")
    return handler.table.read().drop("batch_id")
