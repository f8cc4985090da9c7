"""Synthetic test data for a small retail chain, in which nearly every row is an edge case."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.operators.features import NUMERIC_FEATURES

FIRST_DATE = dt.date(2011, 3, 5)
KNOWN_DAYS, ALL_DAYS = 1941, 1969
SPECIAL_CHARS_ITEM = ' tea, "green" \\ crème 抹茶 🍋 '
STORE_WITHOUT_TREES = "WI_1"

Tables = dict[str, pa.Table]


def _week_key(day: int) -> int:
    year, week = divmod((day - 1) // 7 + 9, 52)
    return 201100 + 100 * year + week + 1


def make_calendar_table(
    n_days: int = ALL_DAYS, first_date: dt.date = FIRST_DATE
) -> pa.Table:
    """Build a raw calendar table whose weeks start on day 1."""
    rows = []
    for day in range(1, n_days + 1):
        date = first_date + dt.timedelta(days=day - 1)
        event = {(6, 10): "Masks, Drums & Bells", (7, 4): "Fête d'été"}.get(
            (date.month, date.day)
        )
        event = "OnlyOnce" if day == 1930 else event
        flags = {
            f"snap_{state}": int(n < date.day <= n + 10)
            for state, n in dict(ca=0, tx=3, wi=5).items()
        }
        labels = {"event_name_1": event, "event_type_1": event and "Folk"}
        rows.append(
            {
                "d": f"d_{day}",
                "date": date,
                "wm_yr_wk": _week_key(day),
                **labels,
                **flags,
            }
        )
    event_fields = [("event_name_1", pa.string()), ("event_type_1", pa.string())]
    fields = [
        ("d", pa.string()),
        ("date", pa.date32()),
        ("wm_yr_wk", pa.int32()),
        *event_fields,
    ]
    return pa.Table.from_pylist(
        rows[::-1], pa.schema([*fields, *((flag, pa.int32()) for flag in flags)])
    )


def _make_histories(rng: np.random.Generator) -> dict[tuple[str, str], np.ndarray]:
    def make_random_sales(rate: float, release_day: int = 1) -> np.ndarray:
        sales = rng.poisson(rate, KNOWN_DAYS).astype(float)
        sales[rng.random(KNOWN_DAYS) < 0.01] = np.nan
        sales[rng.random(KNOWN_DAYS) < 0.01] = -1
        sales[: release_day - 1] = np.minimum(sales[: release_day - 1], 0)
        sales[release_day - 1] = 1
        return sales

    def make_single_sale(day: int) -> np.ndarray:
        return np.where(np.arange(1, KNOWN_DAYS + 1) == day, 4.0, 0.0)

    high_volume = make_random_sales(30)
    high_volume[700], high_volume[1000:1100] = 2_000_000_000, 0
    return {
        ("tea", "CA_1"): make_random_sales(4),
        ("TEA", "CA_1"): make_random_sales(0.05, release_day=400),
        (SPECIAL_CHARS_ITEM, "CA_1"): make_random_sales(2, release_day=1870),
        ("soap", "CA_1"): high_volume,
        ("soap", "CA_10"): high_volume,
        ("tea", "CA_10"): np.zeros(KNOWN_DAYS),
        ("mop", "CA_10"): np.full(KNOWN_DAYS, np.nan),
        ("tea", "TX_1"): make_random_sales(1, release_day=200),
        ("mop", "TX_1"): np.full(KNOWN_DAYS, 3.0),
        ("soap", "TX_1"): make_single_sale(1913),
        (SPECIAL_CHARS_ITEM, "TX_2"): make_random_sales(3, release_day=1924),
        ("tea", "TX_2"): make_single_sale(1941),
        ("mop", "TX_3"): np.zeros(KNOWN_DAYS),
        ("tea", STORE_WITHOUT_TREES): make_random_sales(6, release_day=50),
    }


def _sales(histories: dict[tuple[str, str], np.ndarray]) -> pa.Table:
    departments = [
        {"soap": "HOME_1", "mop": "HOME_2"}.get(item, "FOOD_1") for item, _ in histories
    ]
    id_columns = {
        "id": [f"{item}_{store}" for item, store in histories],
        "item_id": [item for item, _ in histories],
        "dept_id": departments,
        "cat_id": [department[:4] for department in departments],
        "store_id": [store for _, store in histories],
        "state_id": [store[:2] for _, store in histories],
    }
    sales_by_day = [
        pa.array(sales, from_pandas=True)
        for sales in np.array(list(histories.values())).T
    ]
    day_columns = {
        f"d_{n + 1}": sales.cast(pa.int32()) for n, sales in enumerate(sales_by_day)
    }
    return pa.table({**id_columns, **day_columns})


def _maybe_corrupt(rng: np.random.Generator, value: float) -> float | None:
    return [value, None, float("nan"), 0.0][rng.choice(4, p=[0.91, 0.03, 0.03, 0.03])]


def _make_table_with_duplicates(
    rng: np.random.Generator, rows: list[tuple], schema: dict[str, pa.DataType]
) -> pa.Table:
    rows = rows + rows[::11] + rows[:1] * (len(rows) // 2)
    shuffled = [dict(zip(schema, rows[n])) for n in rng.permutation(len(rows))]
    return pa.Table.from_pylist(shuffled, pa.schema(schema))


def _prices(rng: np.random.Generator, series: list[tuple[str, str]]) -> pa.Table:
    weeks = [
        *sorted({_week_key(day) for day in range(1, ALL_DAYS + 1)}),
        201199,
        209901,
    ]
    priced_series = [pair for pair in series if pair[0] != "mop"] + [
        ("ghost", "CA_1"),
        ("tea", "WI_9"),
    ]
    rows = [("CA_10", "mop", weeks[100], 1.5)] + [
        (store, item, week, _maybe_corrupt(rng, rng.choice([2.5, 2.5, 2.5, 1.99, 3.1])))
        for item, store in priced_series
        for week in weeks
        if rng.random() > 0.05
    ]
    key_fields = {
        "store_id": pa.string(),
        "item_id": pa.string(),
        "wm_yr_wk": pa.int32(),
    }
    return _make_table_with_duplicates(
        rng, rows, {**key_fields, "sell_price": pa.float64()}
    )


def _make_forecasts(rng: np.random.Generator, ids: list[str]) -> pa.Table:
    rows = [
        (series_id, forecaster, day, _maybe_corrupt(rng, rng.normal(2, 2)))
        for forecaster in ("incumbent", "challenger", "Incumbent")
        for series_id in [*ids, "tea_ca_1", "tea_CA_1 "]
        for day in range(1913, 1971)
        if rng.random() > 0.1 and not series_id.endswith(STORE_WITHOUT_TREES)
    ]
    rows.append(("nothing", "o'idle", 5, 1.0))
    schema = {
        "id": pa.string(),
        "forecaster": pa.string(),
        "d": pa.int32(),
        "predictions": pa.float64(),
    }
    return _make_table_with_duplicates(rng, rows, schema)


def _make_submission_lines(
    rng: np.random.Generator, series: list[tuple[str, str]]
) -> pa.Table:
    def make_line(line_id: str, file_name: str, corrupt: bool = False) -> tuple:
        values = rng.normal(2, 2, 28) * 10.0 ** rng.integers(-8, 2, 28)
        return (
            line_id,
            file_name,
            *(_maybe_corrupt(rng, value) if corrupt else value for value in values),
        )

    rows = [
        make_line(
            f"{item}_{store}_{window}", f"{store}_{window}.csv", corrupt=item == "tea"
        )
        for item, store in series[:-1]
        for window in ("validation", "evaluation")
    ]
    rows.append((rows[2][0], "CA_1_validation (copy).csv", *rows[2][2:]))
    suffixes = ("_rerun.csv", ".csv.bak", "_z.CSV", "_z.txt")
    rows += [
        make_line("tea_CA_1_validation", f"CA_1_validation{suffix}", corrupt=True)
        for suffix in suffixes
    ]
    unmatched_ids = ("tea_CA_1", "ghost_CA_1_validation", "id", "#1")
    rows += [make_line(line_id, "extra lines.csv") for line_id in unmatched_ids]
    forecast_fields = {f"f{step}": pa.float64() for step in range(1, 29)}
    return _make_table_with_duplicates(
        rng, rows, {"id": pa.string(), "file_name": pa.string(), **forecast_fields}
    )


def _make_trees(rng: np.random.Generator) -> pa.Table:
    features = [
        *NUMERIC_FEATURES,
        "snap",
        "dayofweek",
        "dayofmonth",
        "month",
        *NUMERIC_FEATURES[:2] * 8,
    ]
    rows = []
    for n_trees, store in enumerate(
        ["TX_3", "TX_2", "TX_1", "CA_10", "CA_1", "CA_99"], start=1
    ):
        for tree_no in range(n_trees):
            pending = [1]
            while pending:
                node_no = pending.pop()
                is_split = tree_no != 2 and (
                    node_no < 4 or node_no < 200 and rng.random() < 0.6
                )
                pending += [2 * node_no, 2 * node_no + 1] if is_split else []
                rows.append(
                    {
                        "store_id": store,
                        "tree_no": 10**12 * tree_no,
                        "node_no": node_no,
                        "feature": str(rng.choice(features)) if is_split else None,
                        "threshold": rng.exponential(2),
                        "missing_left": bool(rng.integers(2)),
                        "node_value": rng.normal(0.7, 1),
                    }
                )
    return pa.Table.from_pylist(rows)


def _make_feed(rng: np.random.Generator, ids: list[str]) -> pa.Table:
    def make_timestamp(day: int, hours: float) -> dt.datetime:
        midnight = dt.datetime.combine(FIRST_DATE, dt.time(), dt.timezone.utc)
        return midnight + dt.timedelta(days=day, hours=hours)

    units = [0, 1, 5, -1, None]
    delays = [0, 3, 12, 23.99, 99]
    reports = [
        (
            series_id,
            day,
            units[rng.integers(5)],
            make_timestamp(day, rng.choice(delays)),
        )
        for series_id in [*ids, None, "Tea_CA_1"]
        for day in range(1942, 1970)
        for _ in range(rng.integers(3))
    ]
    corrections = [
        ("TEA_CA_1", 30, 2),
        ("soap_TX_1", 1913, 0),
        ("tea_TX_1", 200, None),
        ("tea_CA_1", 1935, 40),
        (f"{SPECIAL_CHARS_ITEM}_TX_2", 1920, 7),
        ("tea_CA_1", None, 1),
        ("tea_CA_1", 0, 1),
        ("tea_CA_1", 2**31 - 1, 1),
    ]
    reports += [
        (*correction, make_timestamp(1943 + 2 * n % 9, 5))
        for n, correction in enumerate(corrections)
    ]
    rows = [
        (
            int(report_id),
            series_id,
            ["CA_1", "HQ"][report_id % 2],
            day,
            sales,
            reported_at,
            "late,\nagain" if sales else None,
        )
        for report_id, (series_id, day, sales, reported_at) in zip(
            rng.permutation(len(reports)), reports
        )
    ]
    schema = {
        "report_id": pa.int64(),
        "id": pa.string(),
        "store_id": pa.string(),
        "d": pa.int32(),
        "sales": pa.int32(),
        "reported_at": pa.timestamp("us", "UTC"),
        "note": pa.string(),
    }
    return _make_table_with_duplicates(rng, rows, schema)


def write_edge_case_tables(
    output_dir: Path, mutate: Callable[[Tables], None] | None = None
) -> str:
    """Write the seven input tables to `output_dir`. If given, `mutate` modifies them in place first."""
    rng = np.random.default_rng(7)
    histories = _make_histories(rng)
    ids = [f"{item}_{store}" for item, store in histories]
    tables = {
        "sales_wide": _sales(histories),
        "retail_calendar": make_calendar_table(),
        "sell_prices": _prices(rng, list(histories)),
        "forecast_rows": _make_forecasts(rng, ids),
        "partial_submissions": _make_submission_lines(rng, list(histories)),
        "store_trees": _make_trees(rng),
        "sales_feed": _make_feed(rng, ids),
    }
    if mutate:
        mutate(tables)
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
