"""Date and time expressions. All use UTC, regardless of the session time zone.

Producer timestamps are unreliable: ``event_ts`` may hold seconds, microseconds or the maximum
bigint. Values outside the years 1 to 9999 yield a null event time instead of an overflow error.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.integers import floor_div

EPOCH_DAY = date(1970, 1, 1)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default for how far an event may lag before it is considered late.
WATERMARK_DELAY_MINUTES = 60

# The first and last millisecond of the years 1 to 9999.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999

# Above this many OR-ed ranges, planning and evaluation cost more than pushdown saves.
_MAX_PUSHDOWN_RANGES = 32


def has_event_time() -> Column:
    """Return whether ``event_ts`` is in the valid range. Supports predicate pushdown."""
    return F.col("event_ts").between(MIN_EVENT_MS, MAX_EVENT_MS)


def event_ms() -> Column:
    """Return ``event_ts``, or null if it is out of range."""
    return F.when(has_event_time(), F.col("event_ts"))


def event_time() -> Column:
    """Return ``event_ts`` as a timestamp, or null if it is out of range."""
    return F.timestamp_millis(event_ms())


def watermark_time() -> Column:
    """Return the event time to use for watermarking.

    Spark's watermark starts at the epoch and would drop timestamps of 0 or less even in the
    first batch, so these are clamped to 1 ms after the epoch.
    """
    return F.timestamp_millis(F.when(event_ms() < 1, 1).otherwise(event_ms()))


def event_date() -> Column:
    """Return the date of ``event_ts``, or null if it is out of range."""
    return epoch_ms_to_date(event_ms())


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_ms_to_date(F.unix_millis(timestamp))


def hour_start(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the hour."""
    return F.timestamp_millis(epoch_ms - F.pmod(epoch_ms, F.lit(HOUR_MS)))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week")


def is_in_dates(date_col: Column, dates: Collection[date | None]) -> Column:
    """Return whether ``date_col`` is in ``dates``, where None matches a null date. Never null."""
    # Compare epoch days, because date literals before 1582 would be read in the Julian calendar.
    epoch_days = [(day - EPOCH_DAY).days for day in dates if day is not None]
    return F.when(date_col.isNull(), None in dates).otherwise(
        F.unix_date(date_col).isin(epoch_days)
    )


def event_date_filter(dates: Collection[date | None]) -> Column:
    """Build a filter for events on ``dates``, using ``event_ts`` ranges for predicate pushdown."""
    epoch_days = {(day - EPOCH_DAY).days for day in dates if day is not None}
    starts = sorted(
        epoch_day for epoch_day in epoch_days if epoch_day - 1 not in epoch_days
    )
    ends = sorted(
        epoch_day + 1 for epoch_day in epoch_days if epoch_day + 1 not in epoch_days
    )
    if len(starts) > _MAX_PUSHDOWN_RANGES:
        return is_in_dates(event_date(), dates)
    event_ts = F.col("event_ts")
    ranges = [
        (event_ts >= start * DAY_MS) & (event_ts < end * DAY_MS)
        for start, end in zip(starts, ends)
    ]
    return reduce(
        or_, ranges, (event_ts.isNull() | ~has_event_time()) & F.lit(None in dates)
    )
