"""DataFrame transformation and join helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.scalars import quoted, text
from shelfcast.runtime import materialize

MAX_BROADCAST_BYTES = 64 << 20
SUMMARY_ROW_BYTES = 256
_SALT_BUCKETS = 64
_MAX_BLOOM_FILTER_WORDS = MAX_BROADCAST_BYTES // 32


def derive(frame: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace one column for each named SQL expression."""
    return frame.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def add_codegen_barrier(frame: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen barrier, leaving the rows unchanged.

    Spark fuses adjacent projections into one generated method. With forty columns, the JVM takes
    longer to compile that method than the task takes to run. A single-row generator splits the
    method while still allowing column pruning and predicate pushdown.
    """
    return frame.selectExpr("*", "stack(1, true) AS step_end").drop("step_end")


def summarize(
    frame: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute one column for each named SQL aggregate."""
    columns = (F.expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    return frame.groupBy(*keys).agg(*columns)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def select_columns(
    frame: DataFrame, names: Sequence[str], prefixes: Sequence[str]
) -> DataFrame:
    """Select the columns in `names`, followed by those that start with one of `prefixes`."""
    matching_columns = [
        name for name in frame.columns if name.startswith(tuple(prefixes))
    ]
    return frame.selectExpr(*map(quoted, dict.fromkeys([*names, *matching_columns])))


def cast_by_type(frame: DataFrame, from_type: str, to_type: str) -> DataFrame:
    """Cast every column of one SQL type to another."""
    matching_columns = [name for name, dtype in frame.dtypes if dtype == from_type]
    return derive(
        frame, {name: f"CAST({quoted(name)} AS {to_type})" for name in matching_columns}
    )


def max_row_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values for each key. Nulls sort lowest.

    Implemented as an aggregate, so partial aggregation reduces hot keys before the shuffle.
    """
    fields = [*order, *(name for name in frame.columns if name not in (*keys, *order))]
    max_rows = summarize(
        frame, keys, {"best": f"max(struct({', '.join(map(quoted, fields))}))"}
    )
    return max_rows.selectExpr(
        *(
            quoted(name) if name in keys else f"best.{quoted(name)}"
            for name in frame.columns
        )
    )


def pack_rows(
    frame: DataFrame, keys: Sequence[str], offset: str, value: str, name: str
) -> DataFrame:
    """Collect each key's rows into the array column `name`, with `value` at zero-based `offset`.

    Missing offsets are null, and the array ends at the largest offset. Rows are deduplicated
    before the shuffle, so a group is never larger than the range of offsets, which callers
    bound by the calendar. Conflicting values at the same offset fail the job.
    """
    entry_expr = f"named_struct('at', int({offset}), 'value', {value})"
    rows = frame.selectExpr(*keys, f"{entry_expr} AS entry")
    entries = summarize(rows, keys, {"entries": "sort_array(collect_set(entry))"})
    conflict_message = f"concat({text(f'Conflicting {name} for ')}, to_json(struct({', '.join(keys)})))"
    array_expr = f"""flatten(transform(entries, (entry, i) -> CASE
        WHEN entry.at = get(entries, i - 1).at + 1 THEN array(entry.value)
        WHEN i = 0 OR entry.at > entries[i - 1].at THEN concat(
            array_repeat(NULL, entry.at - if(i = 0, 0, entries[i - 1].at + 1)), array(entry.value))
        WHEN entry.value <=> entries[i - 1].value THEN array()
        ELSE raise_error({conflict_message}) END))"""
    return entries.selectExpr(*keys, f"{array_expr} AS {name}")


def is_small(frame: DataFrame) -> bool:
    """Scan `frame` and return whether its estimated size is at most `MAX_BROADCAST_BYTES`."""
    row_bytes = f"octet_length(to_json(struct(*))) + {8 * len(frame.columns)}"
    return (
        frame.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame `is_small`, and a sort-merge join otherwise."""
    return frame.hint("broadcast" if is_small(frame) else "merge")


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches in `build_side` and non-matches.

    Each key sets three bits in one word of a broadcast Bloom filter. Its size is capped, so the
    false positive rate rises beyond about ten million keys. There are no false negatives.
    """
    n_words = min(build_side.count() // 2 + 1, _MAX_BLOOM_FILTER_WORDS)
    key_types = dict(build_side.select(*keys).union(rows.select(*keys)).dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({quoted(key)} AS {key_types[key]})' for key in keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {n_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    key_masks = build_side.selectExpr(
        f"{word_index} AS filter_word", f"{bitmask} AS bits"
    )
    bloom_filter = materialize(
        summarize(key_masks, ["filter_word"], {"filter_bits": "bit_or(bits)"})
    )
    probed = rows.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = filter_word"), "left"
    )
    may_match = f"(({bitmask}) & ~coalesce(filter_bits, 0L)) = 0"
    return probed.where(may_match).select(rows.columns), probed.where(
        f"NOT {may_match}"
    ).select(rows.columns)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], summary_bytes: int
) -> DataFrame:
    """Left-join a summary on low-cardinality or skewed keys, such as the store.

    A summary of at most `MAX_BROADCAST_BYTES` is broadcast. A larger one is replicated across
    salt buckets, so the rows of a hot key are still spread over many tasks.
    """
    if summary_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(summary), list(keys), "left")
    hash_columns = ", ".join(
        quoted(name)
        for name, dtype in rows.dtypes
        if dtype in ("string", "int", "bigint")
    )
    salted_rows = rows.selectExpr(
        "*", f"int(pmod(xxhash64({hash_columns}), {_SALT_BUCKETS})) AS salt"
    )
    replicated_summary = summary.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS salt"
    )
    return salted_rows.join(
        replicated_summary.hint("merge"), [*keys, "salt"], "left"
    ).drop("salt")


def join_by_store(rows: DataFrame, store_summary: DataFrame) -> DataFrame:
    """Left-join a narrow per-store summary, using its row count to choose the join strategy."""
    store_summary = materialize(store_summary)
    return join_summary(
        rows, store_summary, ["store_id"], store_summary.count() * SUMMARY_ROW_BYTES
    )
