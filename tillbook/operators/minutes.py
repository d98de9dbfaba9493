"""Per-minute aggregates: the four totals for each event-time minute, overall, by category and by product.

The three dimensions cover the same events and must never be summed together. The minute table is
stored as append-only deltas, so a late event updates its minute by appending a row.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillbook.functions.clock import ONE_MINUTE, floor_timestamp
from tillbook.functions.totals import TOTALS, event_totals, summed_totals

OVERALL, CATEGORY, PRODUCT = DIMENSIONS = ("all", "category", "product")
SERIES_KEY = ("dimension", "dimension_value")
MINUTE_KEY = ("window_start", *SERIES_KEY)


def filter_by_dimension(deltas: DataFrame, *dimensions: str) -> DataFrame:
    return deltas.filter(col("dimension").isin(*dimensions))


def aggregate_by_minute(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events by minute for each dimension, with a single shuffle of partial sums."""
    unpivoted_df = events.select(
        floor_timestamp("event_timestamp", ONE_MINUTE).alias("window_start"),
        lit("").alias(OVERALL),
        CATEGORY,
        PRODUCT,
        "status",
        "total_amount",
    ).unpivot(["window_start", "status", "total_amount"], list(DIMENSIONS), *SERIES_KEY)
    return unpivoted_df.groupBy(*MINUTE_KEY).agg(*event_totals())


def to_deltas(minutes_df: DataFrame, batch_id: int, updated_at: datetime) -> DataFrame:
    return minutes_df.withColumns(
        {"batch_id": lit(batch_id), "updated_at": lit(updated_at)}
    )


def negated(minutes_df: DataFrame) -> DataFrame:
    """Negate the totals to produce rows that retract the given minute aggregates."""
    return minutes_df.withColumns({name: -col(name) for name in TOTALS})


def drop_empty_minutes(minutes_df: DataFrame) -> DataFrame:
    return minutes_df.filter(greatest(*map(F.abs, TOTALS)) > 0)


def sum_deltas(deltas: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the four totals by ``keys``, keeping the latest ``batch_id`` and ``updated_at``."""
    latest_metadata = [F.max(name).alias(name) for name in ("batch_id", "updated_at")]
    return deltas.groupBy(*keys).agg(*summed_totals(), *latest_metadata)


def get_current_minutes(deltas: DataFrame) -> DataFrame:
    """Return the current totals for each minute, dimension and dimension value."""
    return sum_deltas(deltas, *MINUTE_KEY)


def get_overall_minutes(deltas: DataFrame) -> DataFrame:
    """Return the current shop-wide totals for each minute."""
    return sum_deltas(filter_by_dimension(deltas, OVERALL), "window_start")
