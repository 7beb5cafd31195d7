"""Date ranges used to load, validate and read the lake."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

DateLike = date | str


class Period(NamedTuple):
    """An inclusive date range from ``start`` to ``end``. The range is empty if ``end`` is before ``start``."""

    start: date
    end: date

    @classmethod
    def of(cls, start: DateLike, end: DateLike) -> Period:
        """Build a period from dates or ``yyyy-MM-dd`` strings."""
        return cls(date.fromisoformat(str(start)), date.fromisoformat(str(end)))

    def bounds(self) -> tuple[Column, Column]:
        """Return ``start`` and ``end`` as SQL literals. ``F.lit`` would fail on an open start such as 0001-01-01."""
        return expr(_date_literal(self.start)), expr(_date_literal(self.end))

    def covers(self, column: str = "review_date") -> Column:
        return col(column).between(*self.bounds())

    def days(self) -> list[date]:
        return [
            date.fromordinal(ordinal)
            for ordinal in range(self.start.toordinal(), self.end.toordinal() + 1)
        ]


ALL_TIME = Period(date.min, date.max)
HISTORY = Period.of("1998-07-15", "2015-12-31")


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` predicate for ``dates``. Uses a single SQL string because there may be thousands of dates."""
    literals = ", ".join(map(_date_literal, dates))
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def _date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"
