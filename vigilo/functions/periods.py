"""Report periods as half-open UTC windows with literal bounds.

A period filter compares the raw timestamp column with two literals, so the
predicate reaches the Parquet scan (row-group skipping) instead of wrapping
the column in a date function that Catalyst cannot push down.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column

from vigilo.functions.columns import col_of, ts_lit

__all__ = ["Period", "month_period", "months_back", "trailing_year", "business_month", "in_period", "month_starts"]


@dataclass(frozen=True)
class Period:
    """``[start, end)`` in UTC, as ``YYYY-MM-DD HH:MM:SS`` text."""

    start: str
    end: str

    def contains(self, c) -> Column:
        return (col_of(c) >= ts_lit(self.start)) & (col_of(c) < ts_lit(self.end))

    @property
    def start_dt(self) -> dt.datetime:
        return dt.datetime.fromisoformat(self.start)

    @property
    def end_dt(self) -> dt.datetime:
        return dt.datetime.fromisoformat(self.end)


def _fmt(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%d %H:%M:%S")


def _add_months(day: dt.date, n: int) -> dt.date:
    m = day.year * 12 + (day.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


def month_period(month: str, offset_hours: int = 0) -> Period:
    """Calendar month ``YYYY-MM`` of a business clock ``offset_hours`` behind UTC."""
    first = dt.date.fromisoformat(month + "-01")
    start = dt.datetime.combine(first, dt.time()) + dt.timedelta(hours=offset_hours)
    end = dt.datetime.combine(_add_months(first, 1), dt.time()) + dt.timedelta(hours=offset_hours)
    return Period(_fmt(start), _fmt(end))


def business_month(month: str, offset_hours: int = 8) -> Period:
    return month_period(month, offset_hours)


def months_back(month: str, n: int, offset_hours: int = 0) -> Period:
    """The ``n`` whole months ending with ``month`` (``n = 12`` is the trailing year)."""
    first = dt.date.fromisoformat(month + "-01")
    start = dt.datetime.combine(_add_months(first, -(n - 1)), dt.time()) + dt.timedelta(hours=offset_hours)
    end = dt.datetime.combine(_add_months(first, 1), dt.time()) + dt.timedelta(hours=offset_hours)
    return Period(_fmt(start), _fmt(end))


def trailing_year(month: str, offset_hours: int = 8) -> Period:
    return months_back(month, 12, offset_hours)


def in_period(c, period: Period) -> Column:
    return period.contains(c)


def month_starts(first: str, last: str) -> list[dt.date]:
    """First days of the months from ``first`` to ``last`` (``YYYY-MM``), inclusive."""
    out, cur = [], dt.date.fromisoformat(first + "-01")
    stop = dt.date.fromisoformat(last + "-01")
    while cur <= stop:
        out.append(cur)
        cur = _add_months(cur, 1)
    return out
