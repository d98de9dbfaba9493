"""UTC time arithmetic.

All operations use epoch microseconds, so results are independent of the session time zone.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)
ONE_MINUTE = timedelta(minutes=1)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    return floor_div(value + (divisor - 1), divisor)


def to_interval_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-length interval containing ``timestamp``, counted from the epoch."""
    return floor_div(unix_micros(timestamp), interval // ONE_MICROSECOND)


def from_interval_index(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the interval at ``index``."""
    return timestamp_micros(index.cast("bigint") * (interval // ONE_MICROSECOND))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, interval // ONE_MICROSECOND))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset // ONE_MICROSECOND)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(to_interval_index(timestamp, ONE_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / 1e6


def local_to_utc(column: str, utc_offset: timedelta = timedelta(0)) -> Column:
    """Convert a ``timestamp_ntz`` column to UTC, treating it as local time ``utc_offset`` ahead of UTC."""
    since_epoch = col(column) - timestamp_ntz_literal(datetime(1970, 1, 1))
    return shift_timestamp(
        timestamp_seconds(since_epoch.cast("decimal(18,6)")), -utc_offset
    )


def timestamp_ntz_literal(local_time: datetime) -> Column:
    return lit(local_time.isoformat()).cast("timestamp_ntz")


def floor_datetime(dt: datetime, interval: timedelta) -> datetime:
    """Floor a Python datetime like ``floor_timestamp``. ``dt`` must be timezone-aware; the result is in UTC."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt.isoformat()} has no time zone")
    return EPOCH + (dt - EPOCH) // interval * interval


def utc_dates_between(start: datetime, end: datetime) -> set[str]:
    """Return the UTC dates from ``start`` to ``end``, inclusive, as ISO strings."""
    epoch_days = range((start - EPOCH) // ONE_DAY, (end - EPOCH) // ONE_DAY + 1)
    return {(EPOCH + day * ONE_DAY).date().isoformat() for day in epoch_days}
