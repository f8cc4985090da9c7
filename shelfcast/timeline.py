"""Day ranges and the default split into training, validation and future periods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

DAYS_PER_WEEK = 7
HORIZON = 28
FIRST_YEAR = 2012


@dataclass(frozen=True)
class Days:
    """An inclusive range of day numbers from `first` to `last`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"There are no days from {self.first} to {self.last}")

    @classmethod
    def starting(cls, day: int, length: int = HORIZON) -> Days:
        """Return the range of `length` days starting on `day`."""
        return cls(day, day + length - 1)

    @classmethod
    def before(cls, day: int, length: int = HORIZON) -> Days:
        """Return the range of `length` days immediately before `day`."""
        return cls(day - length, day - 1)

    def following(self, length: int = HORIZON) -> Days:
        """Return the range of `length` days immediately after this range."""
        return Days.starting(self.last + 1, length)

    def with_future(self) -> Days:
        """Return this range extended by the forecast horizon."""
        return Days(self.first, self.following().last)

    def __len__(self) -> int:
        return self.last - self.first + 1

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __contains__(self, day: int) -> bool:
        return self.first <= day <= self.last

    def covers(self, day_expr: str = "d") -> str:
        """Return a SQL predicate that checks whether `day_expr` is within this range."""
        return f"({day_expr} BETWEEN {self.first} AND {self.last})"


VALIDATION = Days(1914, 1941)
FUTURE = Days(1942, 1969)
FORECAST_DAYS = Days(VALIDATION.first, FUTURE.last)
