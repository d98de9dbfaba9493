"""Clean the raw orders table for analysis. Its rows are unvalidated and its timestamps are timezone-naive."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillbook.functions.clock import timestamp_ntz_literal, local_to_utc
from tillbook.functions.order_rules import STATUSES


def filter_countable_orders(raw_orders: DataFrame) -> DataFrame:
    """Keep the raw orders that have a timestamp and a known status."""
    return raw_orders.filter(
        col("event_timestamp").isNotNull() & col("status").isin(*STATUSES)
    )


def with_utc_timestamps(
    raw_orders: DataFrame, local_until: datetime, utc_offset: timedelta
) -> DataFrame:
    """Convert the timezone-naive ``event_timestamp`` to a UTC timestamp.

    Values before ``local_until`` are in local time, ``utc_offset`` ahead of UTC; the rest are already in UTC.
    """
    is_local = col("event_timestamp") < timestamp_ntz_literal(local_until)
    as_local = local_to_utc("event_timestamp", utc_offset)
    as_utc = local_to_utc("event_timestamp")
    return raw_orders.withColumn(
        "event_timestamp", when(is_local, as_local).otherwise(as_utc)
    )
