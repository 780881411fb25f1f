"""Date and wall-clock timestamp helpers.

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hour,
    last_day,
    lit,
    minute,
    to_date,
    trunc,
    unix_date,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
MINUTES_PER_DAY = 24 * 60


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def in_date_range(
    timestamp: Column | str, start: Column | date, end: Column | date
) -> Column:
    """Check whether a date or timestamp falls on a date from ``start`` to ``end``, inclusive."""
    return to_date(timestamp).between(start, end)


def in_months(timestamp: str, months: Iterable[date]) -> Column:
    """Check whether a date or timestamp is in any of ``months``, using ranges for pushdown."""
    month_starts = sorted({day.replace(day=1) for day in months})
    ranges = (
        in_date_range(timestamp, start, last_day(lit(start))) for start in month_starts
    )
    return reduce(or_, ranges, lit(False))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start``, truncated to whole seconds."""
    return (end - start).cast("bigint")


def interval_since_epoch(timestamp: str) -> Column:
    """Return the interval from the Unix epoch to a timestamp."""
    return col(timestamp) - expr(_EPOCH)


def slot_number(timestamp: str, minutes: int | Column) -> Column:
    """Return the index of the time slot of length ``minutes`` that contains a timestamp."""
    day_start_minutes = unix_date(to_date(timestamp)).cast("bigint") * MINUTES_PER_DAY
    return floor(
        (day_start_minutes + hour(timestamp) * 60 + minute(timestamp)) / minutes
    )


def slot_start(timestamp: str, minutes: int) -> Column:
    """Return the start of the time slot of length ``minutes`` that contains a timestamp."""
    return expr(_EPOCH) + slot_number(timestamp, minutes) * duration(minutes=minutes)


def duration(**units: float) -> Column:
    """Build an interval literal from ``timedelta`` keyword arguments."""
    return lit(timedelta(**units))
