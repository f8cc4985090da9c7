"""The twelve aggregation levels of the product and store hierarchy.

A node is one aggregated series, identified by a `level` and up to two keys. `key1` is `all` at
level 1 and `key2` is empty at levels with one key.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_of, pad_with_zeros
from shelfcast.operators.frames import summarize, union_all
from shelfcast.operators.series import SeriesTable

# The grouping keys of each level.
LEVELS = {
    1: (),
    2: ("state_id",),
    3: ("store_id",),
    4: ("cat_id",),
    5: ("dept_id",),
    6: ("state_id", "cat_id"),
    7: ("state_id", "dept_id"),
    8: ("store_id", "cat_id"),
    9: ("store_id", "dept_id"),
    10: ("item_id",),
    11: ("item_id", "state_id"),
    12: ("item_id", "store_id"),
}
ALL_LEVELS = tuple(LEVELS)
UPPER_LEVELS = tuple(level for level, keys in LEVELS.items() if "item_id" not in keys)
SERIES_LEVEL = 12
NODE_KEY = ("level", "key1", "key2")
# The finest grain above items; all upper levels can be rolled up from it.
UPPER_KEYS = ("state_id", "store_id", "cat_id", "dept_id")


def explode_hierarchy_nodes(
    rows: DataFrame, levels: Collection[int] = ALL_LEVELS
) -> DataFrame:
    """Explode each row into one row per level in `levels`, adding its node key at that level."""
    if not levels or not set(levels) <= set(LEVELS):
        raise ValueError(f"Levels must be among 1 to {len(LEVELS)}, not {list(levels)}")
    node_structs = []
    for level in levels:
        keys = [f"coalesce({key}, '')" for key in LEVELS[level]] or ["'all'"]
        key1, key2, *_ = *keys, "''"
        node_structs.append(
            f"named_struct('level', {level}, 'key1', {key1}, 'key2', {key2})"
        )
    return rows.selectExpr("*", f"inline({array_of(node_structs)})")


def rollup(
    rows: DataFrame,
    aggregates: Mapping[str, str],
    by: Sequence[str] = (),
    levels: Collection[int] = ALL_LEVELS,
) -> DataFrame:
    """Aggregate rows for every node of `levels` and value of `by`, in one shuffle.

    With map-side partial aggregation, the few large nodes receive only one row per task.
    """
    return summarize(
        explode_hierarchy_nodes(rows, levels), [*NODE_KEY, *by], aggregates
    )


def rollup_sums(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum the `measures` columns at all levels, like `rollup`. Scans `rows` twice.

    The nine upper levels are rolled up from store-department totals, so input rows are
    exploded only for the three item levels.
    """
    sums = {name: f"sum({name})" for name in measures}
    exploded = [
        explode_hierarchy_nodes(
            summarize(rows, [*UPPER_KEYS, *by], sums), UPPER_LEVELS
        ),
        explode_hierarchy_nodes(
            rows, [level for level in ALL_LEVELS if level not in UPPER_LEVELS]
        ),
    ]
    return summarize(
        union_all(frame.select(*NODE_KEY, *by, *measures) for frame in exploded),
        [*NODE_KEY, *by],
        sums,
    )


def _sum_histories(vectors: DataFrame, keys: Sequence[str]) -> DataFrame:
    return vectors.groupBy(*keys).agg(Summarizer.sum(F.col("history")).alias("history"))


def node_histories(
    series: SeriesTable, levels: Collection[int] = ALL_LEVELS
) -> DataFrame:
    """Return a `history` array of daily sales totals per node. Read its elements with `units`.

    Histories are summed as vectors with partial aggregation, so a node uses one vector of memory
    regardless of its series count. Series-level nodes need no aggregation or shuffle.
    """
    vectors = series.frame.withColumn(
        "history", array_to_vector(F.expr(pad_with_zeros("history", len(series.days))))
    )
    exploded = []
    if upper_levels := [level for level in levels if level in UPPER_LEVELS]:
        exploded.append(
            explode_hierarchy_nodes(_sum_histories(vectors, UPPER_KEYS), upper_levels)
        )
    if item_levels := [
        level for level in levels if level not in (*UPPER_LEVELS, SERIES_LEVEL)
    ]:
        exploded.append(explode_hierarchy_nodes(vectors, item_levels))

    nodes = []
    if exploded:
        summed = _sum_histories(
            union_all(frame.selectExpr(*NODE_KEY, "history") for frame in exploded),
            NODE_KEY,
        )
        nodes.append(summed.withColumn("history", vector_to_array(F.col("history"))))
    if SERIES_LEVEL in levels:
        padded = (
            f"concat(history, array_repeat(0D, {len(series.days)} - size(history)))"
        )
        nodes.append(
            explode_hierarchy_nodes(series.frame, [SERIES_LEVEL]).selectExpr(
                *NODE_KEY, f"{padded} AS history"
            )
        )
    return union_all(nodes)


def units(value: str, series: SeriesTable) -> str:
    """Return SQL for a node history element, replacing null with 0 and rounding integer units.

    Spark derives a vector sum from a running mean, which adds floating-point error to integers.
    """
    return (
        f"rint(coalesce({value}, 0D))"
        if series.has_whole_units
        else f"coalesce({value}, 0D)"
    )


def node_daily_sales(
    series: SeriesTable, levels: Collection[int] = ALL_LEVELS
) -> DataFrame:
    """Return total `sales` per node and day `d`, treating null as 0."""
    daily_rows = node_histories(series, levels).selectExpr(
        *NODE_KEY, "posexplode_outer(history) AS (day_no, sales)"
    )
    sales_expr = f"CAST({units('sales', series)} AS {'bigint' if series.has_whole_units else 'double'})"
    return daily_rows.selectExpr(
        *NODE_KEY, f"day_no + {series.days.first} AS d", f"{sales_expr} AS sales"
    )
