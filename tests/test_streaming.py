"""Streams end in the same tables whatever the order of arrival, and across a restart."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.sources import schemas
from shelfcast.streaming import prices, reports, results_sql, runner, submissions
from shelfcast.timeline import Days
from tests.builders import (
    make_calendar,
    list_data_files,
    forecast_of,
    frame,
    rows_to_dict,
    make_prices,
    make_series,
)
from tests.compare import assert_same_rows, run_sql

EXPECTED_SQL_BY_STREAM = {
    reports.stream_latest_sales: results_sql.LATEST_SALES_SQL,
    reports.stream_hierarchy_totals: results_sql.REPORTED_TOTALS_SQL,
    reports.stream_forecast_error: results_sql.FORECAST_ERRORS_SQL,
    reports.stream_rolling_means: results_sql.LIVE_MEANS_SQL,
    reports.stream_feed_delay: results_sql.FEED_DELAYS_SQL,
    prices.stream_price_changes: results_sql.PRICE_CHANGES_SQL,
    submissions.stream_submission_files: results_sql.CURRENT_LINES_SQL,
}


def replay_shuffled(table, n_bytes, time_column, folder):
    """Deal rows out at random, so that copies and corrections land in any of the batches."""
    table.repartition(runner.REPLAY_BATCHES).write.mode("ignore").parquet(folder)
    Path(folder, "_complete").touch()
    return runner.replay(table, n_bytes, time_column, folder)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_disorder_and_a_batch_applied_twice_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    applied, start = [], runner.start

    def start_and_stop_once(stream, handler, checkpoint_dir):
        def apply(batch, batch_id):
            handler(batch, batch_id)
            applied.append(batch_id)
            if applied == [0, 1]:
                raise OSError("stopped before the batch was committed")

        return start(stream, apply, checkpoint_dir)

    monkeypatch.setattr(runner, "start", start_and_stop_once)
    monkeypatch.setattr(reports, "replay", replay_shuffled)
    monkeypatch.setattr(prices, "replay", replay_shuffled)
    with pytest.raises(StreamingQueryException, match="stopped before"):
        job(spark, awkward_dir, work_dir=str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, work_dir=str(tmp_path)),
        run_sql(awkward_dir, EXPECTED_SQL_BY_STREAM[job]),
    )
    assert applied == [0, 1, 1, 2]


def create_feed_record_df(spark, number, series, day, sales):
    row = (
        number,
        series,
        "HQ",
        day,
        sales,
        dt.datetime(2020, 1, number, tzinfo=dt.UTC),
        None,
    )
    return frame(spark, schemas.to_ddl(schemas.FEED), [row])


def test_a_correction_leaves_no_rounding_in_the_totals_and_other_stores_alone(
    spark, tmp_path
):
    products = make_series(spark, A=[1]).products.union(
        make_series(spark, "TX_1", B=[1]).products
    )
    latest = reports.LatestSales(products, Days(1, 9), str(tmp_path))
    totals = reports.HierarchyTotalsHandler(
        latest,
        make_calendar(spark, 9),
        make_prices(spark, A=[0.1]),
        f"{tmp_path}/totals",
    )
    totals(
        create_feed_record_df(spark, 1, "A", 3, 2_000_000_001).union(
            create_feed_record_df(spark, 2, "B", 3, 4)
        ),
        0,
    )
    untouched = {
        part for part in list_data_files(tmp_path) if part.parent.name.endswith("TX_1")
    }
    totals(create_feed_record_df(spark, 3, "A", 3, 3), 1)
    assert rows_to_dict(
        totals.totals().where("level = 1"), "d", "n_series units revenue"
    ) == {3: (2, 7, 0.3)}
    assert len(untouched) == 2 and untouched < list_data_files(tmp_path)


def test_prices_are_paired_in_as_many_tasks_as_their_number_needs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(prices, "PRICES_PER_TASK", 20)
    changes = prices.PriceChangesHandler(make_calendar(spark, 14), str(tmp_path))
    items = {f"item_{n}": [1.0, n + 2.0] for n in range(300)}
    changes(make_prices(spark, **items), 0)
    assert rows_to_dict(changes.table.read(), "item_id", "sell_price") == {
        item: items[item][1] for item in items
    }
    assert len(list_data_files(tmp_path / "price_changes")) >= 30
