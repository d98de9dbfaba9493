"""Read request parameters, validated before any query plan is built."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillbook.functions.clock import ONE_MINUTE, floor_datetime, utc_dates_between
from tillbook.operators.minutes import DIMENSIONS, OVERALL

# Defaults and limits for a single read request.
DEFAULT_PERIOD = timedelta(hours=24)
MAX_PERIOD = timedelta(days=31)
MAX_LIMIT = 500
MAX_OFFSET = 100_000
MAX_VALUE_LENGTH = 200


class BadRequest(ValueError):
    """Raised for an invalid read request. ``problem`` is the same error code that bulk validation reports."""

    def __init__(self, problem: str, message: str):
        super().__init__(message)
        self.problem = problem


def _to_utc_minute(dt: datetime) -> datetime:
    if dt.utcoffset() is None:
        raise BadRequest("bad_time", f"{dt.isoformat()} has no time zone")
    utc_dt = dt.astimezone(timezone.utc)
    if floor_datetime(utc_dt, ONE_MINUTE) != utc_dt:
        raise BadRequest("bad_time", f"{dt.isoformat()} is not a whole minute")
    return utc_dt


@dataclass(frozen=True)
class Period:
    """A minute-aligned time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if (
            not timedelta(0)
            < _to_utc_minute(self.end) - _to_utc_minute(self.start)
            <= MAX_PERIOD
        ):
            raise BadRequest(
                "bad_range", f"a period lasts from one minute to {MAX_PERIOD.days} days"
            )

    @classmethod
    def resolve(
        cls,
        start: datetime | None = None,
        end: datetime | None = None,
        *,
        now: datetime | None = None,
    ) -> "Period":
        """Build a period. ``end`` defaults to the end of the current minute, ``start`` to 24 hours before ``end``."""
        end = _to_utc_minute(
            end
            or floor_datetime(now or datetime.now(timezone.utc), ONE_MINUTE)
            + ONE_MINUTE
        )
        return cls(_to_utc_minute(start or end - DEFAULT_PERIOD), end)

    @property
    def days(self) -> set[str]:
        return utc_dates_between(self.start, self.end - ONE_MINUTE)

    def covers(self) -> Column:
        return (col("window_start") >= self.start) & (col("window_start") < self.end)


@dataclass(frozen=True)
class Page:
    limit: int = 100
    offset: int = 0

    def __post_init__(self):
        if not (1 <= self.limit <= MAX_LIMIT and 0 <= self.offset <= MAX_OFFSET):
            raise BadRequest(
                "bad_page", f"limit is 1 to {MAX_LIMIT} and offset 0 to {MAX_OFFSET}"
            )


def validate_choice(name: str, value: str, choices: Collection[str]) -> None:
    if value not in choices:
        raise BadRequest(
            f"bad_{name}", f"{name} is one of {', '.join(choices)}, not {value!r}"
        )


def series_filter(dimension: str, value: str | None = None) -> Column:
    """Return a filter on a dimension and, optionally, one of its values. The value is matched literally."""
    validate_choice("dimension", dimension, DIMENSIONS)
    if value is None:
        return col("dimension") == dimension
    if dimension == OVERALL:
        raise BadRequest(
            "bad_value", f"dimension {OVERALL} has no values to choose from"
        )
    if len(value) > MAX_VALUE_LENGTH:
        raise BadRequest(
            "bad_value", f"a value has at most {MAX_VALUE_LENGTH} characters"
        )
    return (col("dimension") == dimension) & (col("dimension_value") == value)
