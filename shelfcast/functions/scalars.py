"""Scalar SQL expressions for the retail domain."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

STATE_PREFIX_LENGTH = 2


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as `expression AS name` for use in `selectExpr`."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Build an `IN` predicate over the given strings or integers, or `false` if there are none."""
    literals = [
        text(choice) if isinstance(choice, str) else str(choice) for choice in choices
    ]
    return f"({value} IN ({', '.join(literals)}))" if literals else "false"


def is_in_tuples(columns: Sequence[str], rows: Iterable[Sequence[str | int]]) -> str:
    """Build a predicate that checks whether the values of `columns` match one of `rows`."""
    composite_key = f"concat_ws('/', {', '.join(map(quoted, columns))})"
    return is_in(composite_key, ("/".join(map(str, row)) for row in rows))


def nan_to_null(value: str) -> str:
    """Cast `value` to double and replace NaN with null so that aggregates skip it."""
    return f"nanvl(double({value}), double(NULL))"


def add_offset(value: str, offset: int) -> str:
    """Return `value + offset`. A zero offset is omitted, since Spark would still check for overflow."""
    return f"({value} + {offset})" if offset else value


def null_safe_sum(terms: Iterable[str]) -> str:
    """Sum the given expressions, treating null as 0."""
    return "(" + " + ".join(f"coalesce({term}, 0)" for term in terms) + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true."""
    return "(" + " + ".join(f"if({condition}, 1, 0)" for condition in conditions) + ")"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true."""
    labels = (
        f"if({condition}, {text(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(labels)}))"


def stack_rows(rows: Iterable[Sequence[str]], columns: Sequence[str]) -> str:
    """Build a generator that explodes one row into `rows`, each a list of SQL expressions for `columns`."""
    structs = (
        f"struct({', '.join(alias_expressions(dict(zip(columns, row))))})"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def day_index(label: str) -> str:
    """Parse the day number from a label, e.g. 17 from `d_17` or `17`."""
    return f"int(regexp_replace(string({label}), '^d_', ''))"


def period_start(length: int, day: str = "d") -> str:
    """Return the first day of the period containing `day`, for `length`-day periods starting on day 1."""
    return f"int({day} - pmod({day} - 1, {length}))"


def relative_change(value: str, base: str, default: float | None = None) -> str:
    """Return `1 - value / base`, or `default` when either is null or `base` is 0."""
    change = f"1 - try_divide({value}, {base})"
    return (
        f"({change})" if default is None else f"coalesce({change}, double({default}))"
    )


def rmse(predictions: str = "predictions") -> str:
    """Build an aggregate for the root mean squared error between `sales` and `predictions`."""
    return f"sqrt(avg(pow(sales - {predictions}, 2)))"


def node_label(key1: str = "key1", key2: str = "key2") -> str:
    """Build the display name of a hierarchy node. It is not unique, so never use it as a join key."""
    return f"concat_ws('_', {key1}, nullif({key2}, ''))"


def submission_id(series_id: str, window: str) -> str:
    """Build a submission row id from the series id and window name, separated by an underscore."""
    return f"concat({series_id}, '_', {window})"


def store_state_id(store_id: str) -> str:
    """Extract the state id from the prefix of a store id."""
    return f"substring({store_id}, 1, {STATE_PREFIX_LENGTH})"


def one_hot_column_name(feature: str, value: str) -> str:
    """Return the name of the one-hot column that is 1 where the categorical `feature` equals `value`."""
    return f"{feature}={value}"


def feature_of(name: str) -> str:
    """Return the source column of the model input `name`."""
    return name.partition("=")[0]


def model_input(name: str) -> str:
    """Return a model input as a double. `name` is a numeric column or a `one_hot_column_name`."""
    feature, is_categorical, value = name.partition("=")
    return (
        f"double({quoted(feature)} <=> {text(value)})"
        if is_categorical
        else f"double({quoted(name)})"
    )
