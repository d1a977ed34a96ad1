"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from datetime import date
from itertools import batched, chain, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthwatt.functions import ColumnLike, column

MINUTE_MS = 60_000
HALF_HOUR_MS = 30 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default reference date for job functions. The CLI defaults to today instead.
DEFAULT_BILLING_DAY = date(2024, 2, 15)
BILLING_PERIOD_DAYS = 30

# (start, end) timestamps, both inclusive.
Interval = tuple[int, int]


def epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - date(1970, 1, 1)).days


def epoch_ms(day: date) -> int:
    """Return the start of ``day`` (midnight UTC) in epoch milliseconds."""
    return epoch_day(day) * DAY_MS


def floor_div(value: ColumnLike, divisor: int) -> Column:
    """Return ``value / divisor`` rounded down. Exact for every 64-bit integer."""
    value = column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to_multiple(value: ColumnLike, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return column(value) - F.pmod(column(value), F.lit(step))


def is_valid_epoch_ms(ms: ColumnLike) -> Column:
    """Check whether a device timestamp falls within the years 1970 to 9999."""
    return column(ms).between(0, epoch_ms(date.max) + DAY_MS - 1)


def utc_epoch_day(ms: ColumnLike) -> Column:
    """Convert epoch milliseconds to UTC days since 1970-01-01."""
    return floor_div(ms, DAY_MS)


def utc_date(ms: ColumnLike) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(utc_epoch_day(ms).try_cast("int"))


def utc_month(ms: ColumnLike) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(ms), "month")


def hour_of_day(ms: ColumnLike) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return F.pmod(floor_div(ms, HOUR_MS), F.lit(24)).cast("int")


def billing_period_start(day: ColumnLike, billing_day: date) -> Column:
    """Return the start date of the 30-day period containing ``day``. One period ends on ``billing_day`` (exclusive)."""
    offset_days = F.pmod(
        F.datediff(day, F.lit(billing_day)), F.lit(BILLING_PERIOD_DAYS)
    )
    return F.date_sub(day, offset_days)


def coalesce_intervals(intervals: Iterable[Interval], most: int = 8) -> list[Interval]:
    """Merge disjoint intervals into up to ``most`` ranges to keep filters short, preserving the largest gaps."""
    intervals = sorted(intervals)
    if not intervals:
        return []
    gaps = ((previous[1], current[0]) for previous, current in pairwise(intervals))
    largest_gaps = sorted(
        heapq.nlargest(most - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    return list(
        batched(
            [intervals[0][0], *chain.from_iterable(largest_gaps), intervals[-1][1]], 2
        )
    )


def ms_bounds_around(timestamp: ColumnLike, tolerance_ms: int) -> tuple[Column, Column]:
    """Return the first and last epoch millisecond within ``tolerance_ms`` of a microsecond timestamp."""
    ceil_ms = floor_div(F.unix_micros(timestamp) + 999, 1000)
    return ceil_ms - tolerance_ms, F.unix_millis(timestamp) + tolerance_ms
