"""Event-level column expressions."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def all_present(columns: list[str]) -> Column:
    """True when none of ``columns`` is null (a "complete" row)."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def event_date(ts: str | Column = "event_time") -> Column:
    """Calendar date of a UTC ``timestamp_ntz``; independent of the session time zone."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def hour_start(ts: str | Column = "event_time") -> Column:
    """``ts`` truncated to the hour, built from its fields so no time zone is involved."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def event_weekday(ts: str | Column = "event_time") -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts)


def category_level(code: str | Column, level: int) -> Column:
    """The ``level``-th (0-based) dot-separated part of a category path, null if absent."""
    col = F.col(code) if isinstance(code, str) else code
    return F.get(F.split(col, "[.]"), level)


def category_depth(code: str | Column) -> Column:
    col = F.col(code) if isinstance(code, str) else code
    return F.size(F.split(col, "[.]"))


def timestamp_literal(value: dt.datetime | str | Column) -> Column:
    """A ``timestamp_ntz`` constant, parsed from text so no time zone is applied. Columns stay as they are."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_before(ts: str | Column, as_of: dt.datetime | str | Column) -> Column:
    """Fractional days from ``ts`` to ``as_of`` (microsecond difference / one day), whatever the session's time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = (timestamp_literal(as_of) - col).cast("interval second").cast("decimal(18,6)")
    return (seconds * F.lit(1_000_000)).cast("bigint") / F.lit(MICROS_PER_DAY)


def exact_money(price: str | Column = "price") -> Column:
    """Prices as decimals, so sums do not depend on addition order."""
    col = F.col(price) if isinstance(price, str) else price
    return col.cast("decimal(18,2)")


def percent(part: Column, whole: Column) -> Column:
    """100 x part / whole as double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
