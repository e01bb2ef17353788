"""Calendar periods: a grain (daily, monthly, yearly) and a key.

A period is resolved on the driver to a half-open date range ``[start, end)``
before any job runs, so a bad grain or key fails fast, and every filter the
operators emit is a plain range on the ``date`` column.  Range predicates on a
date column reach the Parquet reader as pushed filters (row-group skipping)
and prune date-partitioned layouts; ``year(date) = ...`` or
``date_format(date, ...) = ...`` would not.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("daily", "monthly", "yearly")

_KEY_PATTERN = {"daily": r"\d{4}-\d{2}-\d{2}", "monthly": r"\d{4}-\d{2}", "yearly": r"\d{4}"}
#: Spark datetime patterns that print a period's key.
LABEL_FORMAT = {"daily": "yyyy-MM-dd", "monthly": "yyyy-MM", "yearly": "yyyy"}
#: ``trunc`` units giving a date's period start (a day needs none).
_TRUNC_UNIT = {"monthly": "month", "yearly": "year"}


@dataclass(frozen=True)
class Period:
    """One calendar day, month or year as ``[start, end)``; the last one of the calendar has no ``end``."""

    grain: str
    key: str
    start: dt.date
    end: dt.date | None


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def shift(start: dt.date, grain: str, n: int) -> dt.date:
    """The start of the period ``n`` periods after the one starting at ``start``."""
    if grain == "daily":
        return start + dt.timedelta(days=n)
    if grain == "monthly":
        months = start.year * 12 + start.month - 1 + n
        return dt.date(months // 12, months % 12 + 1, 1)
    if grain == "yearly":
        return dt.date(start.year + n, 1, 1)
    raise ValueError(f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}")


def _end(start: dt.date, grain: str) -> dt.date | None:
    try:
        return shift(start, grain, 1)
    except (OverflowError, ValueError):
        return None


def period_key(day: dt.date, grain: str) -> str:
    """The key naming the period of ``grain`` that contains ``day``."""
    if grain == "daily":
        return day.isoformat()
    if grain == "monthly":
        return f"{day.year:04d}-{day.month:02d}"
    if grain == "yearly":
        return f"{day.year:04d}"
    raise ValueError(f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}")


def resolve_period(grain: str | None = "daily", key: str | None = None,
                   today: dt.date | None = None) -> Period:
    """Resolve a (grain, key) pair; raises ``ValueError`` for a bad grain or key.

    The grain defaults to daily and an empty key to the period containing
    ``today`` (the UTC date unless given).
    """
    grain = grain or "daily"
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}")
    if not key:
        key = period_key(today or utc_today(), grain)
    if not re.fullmatch(_KEY_PATTERN[grain], key):
        raise ValueError(f"key {key!r} does not name a {grain} period")
    parts = [int(p) for p in key.split("-")] + [1, 1]
    try:
        start = dt.date(parts[0], parts[1], parts[2])
    except ValueError as exc:
        raise ValueError(f"key {key!r} does not name a {grain} period") from exc
    return Period(grain, key, start, _end(start, grain))


def trend_periods(period: Period, points: int = 7) -> list[Period]:
    """The ``points`` consecutive periods ending with ``period``, ascending."""
    out = []
    for back in range(points - 1, -1, -1):
        start = shift(period.start, period.grain, -back)
        out.append(Period(period.grain, period_key(start, period.grain), start, _end(start, period.grain)))
    return out


def in_range(col: Column | str, start: dt.date, end: dt.date | None) -> Column:
    """``start <= col < end`` as two literal comparisons (pushable to the scan); without ``end``, the first only."""
    c = F.col(col) if isinstance(col, str) else col
    if end is None:
        return c >= F.lit(start)
    return (c >= F.lit(start)) & (c < F.lit(end))


def in_period(col: Column | str, period: Period) -> Column:
    return in_range(col, period.start, period.end)


def period_start(col: Column | str, grain: str) -> Column:
    """First day of the period of ``grain`` containing the date ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    if grain == "daily":
        return c
    if grain not in _TRUNC_UNIT:
        raise ValueError(f"unknown grain {grain!r}; expected one of {', '.join(GRAINS)}")
    return F.trunc(c, _TRUNC_UNIT[grain])


def period_label(col: Column | str, grain: str) -> Column:
    """The period key of a date, e.g. ``2026-06`` at monthly grain."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, LABEL_FORMAT[grain])
