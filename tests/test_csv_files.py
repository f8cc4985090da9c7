"""Tests for raw CSV sources, per-store forecast files and the final submission."""

import csv

import pyarrow.csv
import pytest

from shelfcast import cli
from shelfcast.operators.boosting import TreeNode
from shelfcast.operators.calendar import Calendar
from shelfcast.operators.panel import sales_panel
from shelfcast.operators.submission import step_columns, submission_lines
from shelfcast.plans import submissions
from shelfcast.plans.submissions_sql import SAVED_MODEL_SUBMISSION_SQL
from shelfcast.sources.model_store import ModelStore
from shelfcast.sources.raw_csv import export_sources, read_source, stage_sources
from shelfcast.sources.submission_files import (
    merge_files,
    read_lines,
    read_submission,
    write_store_files,
)
from shelfcast.sources.tables import CALENDAR, PRICES, SALES, RetailTables
from shelfcast.timeline import Days
from tests.awkward_chain import KNOWN_DAYS, make_calendar_table
from tests.builders import list_data_files, forecast_of, rows_to_dict, make_series
from tests.compare import assert_same_rows, run_sql

HEADER = ",".join(["id", *step_columns()])
LINE = ",".join(["A_validation", *map(str, range(1, 29))])


def test_csv_round_trip_preserves_tables_and_rerun_overwrites(
    spark, awkward_dir, tmp_path
):
    original = RetailTables(spark, awkward_dir)
    export_sources(original, str(tmp_path / "csv"))
    for _ in range(2):
        staged = stage_sources(spark, str(tmp_path / "csv"), str(tmp_path / "tables"))
    assert_same_rows(staged.raw(SALES), original.raw(SALES))
    assert_same_rows(staged.raw(CALENDAR), original.raw(CALENDAR))
    assert_same_rows(staged.raw(PRICES), original.prices)


def test_day_columns_are_inferred_from_header(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "id,item_id,dept_id,cat_id,store_id,state_id,d_1,2\na,b,c,d,e,f,,7\n"
    )
    (row,) = read_source(spark, SALES, str(tmp_path / "sales.csv")).collect()
    assert (row["d_1"], row["2"]) == (None, 7)


def test_calendar_accepts_extra_columns_and_uppercase_flags(spark, tmp_path):
    header = "date,wm_yr_wk,weekday,month,d,event_name_1,event_type_1,snap_NY"
    (tmp_path / "days.csv").write_text(
        f"{header}\n2011-01-29,11101,Saturday,1,d_1,,,1\n"
    )
    calendar = Calendar.of(read_source(spark, CALENDAR, str(tmp_path / "days.csv")))
    panel_df = sales_panel(make_series(spark, "NY_1", A=[1]), calendar, added=None)
    assert rows_to_dict(panel_df, "d", "dayofweek month snap") == {1: (5, 1, 1)}


def test_missing_source_or_invalid_header_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="CSV source of sales_wide is missing"):
        stage_sources(spark, str(tmp_path), str(tmp_path / "tables"))
    (tmp_path / "prices.csv").write_text(
        "store_id,item_id,week,sell_price\nCA_1,A,1,2.5\n"
    )
    with pytest.raises(ValueError, match="does not match sell_prices.*week"):
        read_source(spark, PRICES, str(tmp_path / "prices.csv"))


def test_missing_forecast_day_yields_null(spark):
    forecast_df = forecast_of(spark, 11, A=[1, 2, 3, 4], stranger=[9]).where("d != 12")
    products_df = make_series(spark, A=[1]).products
    lines_df = submission_lines(
        forecast_df.union(forecast_df), products_df, {"trial": Days(11, 13)}
    )
    assert [tuple(row) for row in lines_df.collect()] == [
        ("A_trial", "CA_1", "CA_1_trial.csv", 1, None, 3)
    ]


def test_export_rejects_conflicting_predictions(spark):
    forecast_df = forecast_of(spark, 1914, A=[1]).union(forecast_of(spark, 1914, A=[2]))
    with pytest.raises(Exception, match="Conflicting predictions"):
        submission_lines(forecast_df, make_series(spark, A=[1]).products).collect()


def test_store_files_have_headers_are_sorted_and_overwrite_per_store(spark, tmp_path):
    def export_store(store, **predictions):
        products_df = make_series(spark, store, **predictions).products
        write_store_files(
            submission_lines(forecast_of(spark, 1914, **predictions), products_df),
            str(tmp_path),
        )

    items = ["b", "Z", "é", "～", "🍋", "a ", "a,"]
    export_store("CA_1", **dict.fromkeys(items, [1]))
    export_store("TX_1", old=[1])
    export_store("TX_1", new=[2])

    ids = []
    for part_file in sorted(
        list_data_files(tmp_path / "file_name=CA_1_validation.csv")
    ):
        header, *lines = csv.reader(part_file.read_text(encoding="utf-8").splitlines())
        assert ",".join(header) == HEADER
        ids += [line[0] for line in lines]
    assert ids == sorted(f"{item}_validation" for item in items)
    actual = rows_to_dict(read_lines(spark, str(tmp_path)), "id", "F1")
    assert actual == {**dict.fromkeys(ids, 1), "new_validation": 2}


def test_merge_keeps_duplicates_ignores_unrelated_files_and_overwrites_output(
    spark, tmp_path
):
    input_dir = tmp_path / "parts"
    output_dir = tmp_path / "final"
    input_dir.mkdir()
    for name in ("one.csv", "one (copy).csv", "notes.txt", "old.CSV", "one.csv.bak"):
        (input_dir / name).write_text(f"{HEADER}\n{LINE}\n")
    for _ in range(2):
        merge_files(spark, str(input_dir), str(output_dir), single_part=True)
    assert [
        tuple(row) for row in read_submission(spark, str(output_dir)).collect()
    ] == [("A_validation", *range(1, 29))] * 2
    assert len(list_data_files(output_dir)) == 1


def test_merge_refuses_to_overwrite_files_it_did_not_write(spark, tmp_path):
    (tmp_path / "one.csv").write_text(f"{HEADER}\n{LINE}\n")
    for target in (tmp_path, tmp_path / "one.csv"):
        with pytest.raises(FileExistsError, match="one.csv"):
            merge_files(spark, str(tmp_path), str(target))


def test_merge_rejects_reordered_columns(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text(
        f"{HEADER.replace('F1,F2', 'F2,F1')}\n{LINE}\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        merge_files(spark, str(tmp_path), str(tmp_path / "final"))


def test_interrupted_run_resumes_and_skips_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise OSError("stopped")

    completed_files = set()
    for stage in ("forecast_by_week", "merge_files"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(submissions, stage, fail_stage)
            submissions.raw_files_to_submission(
                spark, awkward_dir, work_dir=str(tmp_path)
            )
        assert completed_files < list_data_files(tmp_path)
        completed_files = list_data_files(tmp_path)
    resumed_df = submissions.raw_files_to_submission(
        spark, awkward_dir, work_dir=str(tmp_path)
    )
    assert_same_rows(resumed_df, run_sql(awkward_dir, SAVED_MODEL_SUBMISSION_SQL))
    assert completed_files < list_data_files(tmp_path)


def test_single_window_rerun_removes_stale_rows_of_rewritten_stores(spark, tmp_path):
    for store, item, n_days in (
        ("CA_1", "A", 56),
        ("TX_1", "B", 56),
        ("CA_1", "A", 28),
    ):
        forecast_df = forecast_of(spark, 1914, **{item: [1] * n_days})
        series = make_series(spark, store, **{item: [1]})
        write_store_files(submission_lines(forecast_df, series.products), str(tmp_path))
    assert rows_to_dict(read_lines(spark, str(tmp_path)), "id", "F1").keys() == {
        "A_validation",
        "B_validation",
        "B_evaluation",
    }


def run_job_and_read_output(spark, base_dir, job, *options):
    cli.main([job, str(base_dir / "given"), *options, "--output", str(base_dir / job)])
    return spark.read.parquet(str(base_dir / job))


def test_cli_merges_handwritten_files_and_reads_nan_as_null(spark, tmp_path):
    (tmp_path / "given").mkdir()
    (tmp_path / "given" / "one.csv").write_text(
        f"{HEADER}\n{LINE.replace(',1,', ',NaN,')}\n"
    )
    merged_df = run_job_and_read_output(spark, tmp_path, "merge_final_submission")
    assert rows_to_dict(merged_df, "id", "F1 F2") == {"A_validation": (None, 2)}


def test_cli_ingests_handwritten_sources_and_builds_submission(spark, tmp_path):
    (input_dir := tmp_path / "given").mkdir()
    day_columns = "".join(f",d_{day + 1}" for day in range(KNOWN_DAYS))
    (input_dir / "sales_wide.csv").write_text(
        f"id,item_id,dept_id,cat_id,store_id,state_id{day_columns}\ntea_CA_1,tea,D,C,CA_1,CA{',2' * KNOWN_DAYS}\n"
    )
    (input_dir / "sell_prices.csv").write_text(
        "store_id,item_id,wm_yr_wk,sell_price\nCA_1,tea,201110,NaN\n"
    )
    calendar = make_calendar_table()
    events = [""] + [None] * (len(calendar) - 1)
    pyarrow.csv.write_csv(
        calendar.set_column(3, "event_name_1", [events]),
        input_dir / "retail_calendar.csv",
    )

    null_counts = rows_to_dict(
        run_job_and_read_output(spark, tmp_path, "ingest_raw_files"),
        "table_name column_name",
        "n_null",
    )
    assert (
        null_counts[CALENDAR, "event_name_1"],
        null_counts[PRICES, "sell_price"],
    ) == (len(calendar) - 1, 1)
    ModelStore(spark, str(tmp_path / "trees")).save(
        "CA_1", [TreeNode(0, 1, None, 0.0, True, 1.5)], {"features": []}
    )
    submission_df = run_job_and_read_output(
        spark, tmp_path, "raw_files_to_submission", f"model_dir={tmp_path}/trees"
    )
    assert rows_to_dict(submission_df, "id", "F28") == {
        "tea_CA_1_validation": 1.5,
        "tea_CA_1_evaluation": 1.5,
    }
