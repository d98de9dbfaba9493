"""ISO 8601 timestamp parsing.

Spark's built-in cast also accepts year-only and time-only strings, and defaults to the session time
zone. These patterns ensure that only ISO formats reach the cast, always with an explicit time zone.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    when,
)

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = r"[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"

_FULL_TIMESTAMP_PATTERN = rf"^{_DATE}{_MINUTE}{_SECONDS}(?:{_ZONE})\z"
_TIMESTAMP_PARTS_PATTERN = rf"^({_DATE})(?:({_MINUTE})({_SECONDS})?({_ZONE})?)?\z"
_PART_DEFAULTS = ("", "T00:00", ":00", "Z")
_ZONED_MINUTE_PATTERN = rf"^{_DATE}{_MINUTE}(?::00(?:\.0+)?)?(?:Z|[+-]\d\d:\d\d)\z"


def _fill_timestamp_defaults(text: Column) -> Column:
    """Fill in defaults for a missing time, seconds or time zone; null if ``text`` is not in ISO format."""
    parts = [
        coalesce(
            nullif(regexp_extract(text, _TIMESTAMP_PARTS_PATTERN, group), lit("")),
            lit(default),
        )
        for group, default in enumerate(_PART_DEFAULTS, start=1)
    ]
    return when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_TIMESTAMP_PARTS_PATTERN), concat(*parts)
    )


@cache
def instant(column: str) -> Column:
    """Parse ``column`` as a timestamp; null if invalid. The time zone defaults to UTC and the time to midnight."""
    return _fill_timestamp_defaults(col(column)).try_cast("timestamp")


@cache
def wall_time(column: str) -> Column:
    """Parse ``column`` as a ``timestamp_ntz``, discarding any time zone; null if invalid."""
    return _fill_timestamp_defaults(col(column)).try_cast("timestamp_ntz")


def parse_zoned_minute(column: str) -> Column:
    """Parse ``column`` as a timestamp; null unless it has an explicit time zone and is minute-aligned."""
    return when(col(column).rlike(_ZONED_MINUTE_PATTERN), instant(column))
