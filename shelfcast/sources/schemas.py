"""Column names and SQL types for each input table."""

from __future__ import annotations

from collections.abc import Mapping

from shelfcast.functions.scalars import quoted
from shelfcast.timeline import HORIZON

CALENDAR = {
    "d": "string",
    "date": "date",
    "wm_yr_wk": "int",
    "event_name_1": "string",
    "event_type_1": "string",
}
PRICES = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "int",
    "sell_price": "double",
}
FORECASTS = {
    "id": "string",
    "forecaster": "string",
    "d": "int",
    "predictions": "double",
}
SUBMISSION = {"id": "string", **{f"F{step + 1}": "double" for step in range(HORIZON)}}
SUBMISSION_LINES = {"file_name": "string", **SUBMISSION}
TREES = {
    "store_id": "string",
    "tree_no": "bigint",
    "node_no": "bigint",
    "feature": "string",
    "threshold": "double",
    "missing_left": "boolean",
    "node_value": "double",
}
FEED = {
    "report_id": "bigint",
    "id": "string",
    "store_id": "string",
    "d": "int",
    "sales": "int",
    "reported_at": "timestamp",
    "note": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
