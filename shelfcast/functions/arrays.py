"""Per-row statistics over array columns. Null elements are treated as missing and skipped."""

from __future__ import annotations

from collections.abc import Iterable


def array_of(items: Iterable[object]) -> str:
    """Build an array from the given numbers or expressions."""
    return f"array({', '.join(map(str, items))})"


def array_sum(values: str, element_expr: str = "x") -> str:
    """Sum `element_expr` over each element `x`, returning 0 if there are no values."""
    return f"aggregate({values}, 0D, (total, x) -> total + coalesce({element_expr}, 0))"


def array_count(values: str, condition: str = "x IS NOT NULL") -> str:
    """Count the elements `x` that satisfy `condition`."""
    return f"array_size(filter({values}, x -> {condition}))"


def array_mean(values: str) -> str:
    """Compute the mean, or null if there are no values."""
    return f"try_divide({array_sum(values)}, {array_count(values)})"


def array_stddev(values: str, mean: str) -> str:
    """Compute the sample standard deviation around the `mean` column, or null for fewer than two values."""
    sum_of_squares = array_sum(values, f"(x - {mean}) * (x - {mean})")
    return f"sqrt(try_divide({sum_of_squares}, greatest({array_count(values)} - 1, 0)))"


def first_match_offset(values: str, condition: str) -> str:
    """Return the zero-based offset of the first element `x` that satisfies `condition`, or 0 if none does."""
    return f"int(greatest(array_position(transform({values}, x -> {condition}), true) - 1, 0))"


def pad_with_zeros(values: str, length: int, element_expr: str = "x") -> str:
    """Apply `element_expr` to each element `x`, fill nulls with 0 and zero-pad to `length` doubles."""
    filled = f"transform({values}, x -> coalesce({element_expr}, 0))"
    return f"concat({filled}, array_repeat(0D, {length} - size({values})))"
