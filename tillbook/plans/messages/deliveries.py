"""Message delivery analysis: duplicates, late arrivals and top products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    sha2,
    unhex,
    when,
)

from tillbook.functions.clock import (
    ONE_MINUTE,
    floor_timestamp,
    seconds_between,
    shift_timestamp,
    utc_date,
)
from tillbook.functions.spike_rules import REVISION_HORIZON, SETTLING_TIME
from tillbook.functions.totals import (
    MONEY_TYPE,
    completed_amount,
    money_sum,
    coalesce_zero,
    safe_divide,
)
from tillbook.operators.decode import valid_orders
from tillbook.operators.identity import delivery_order, get_first_deliveries
from tillbook.sources.datasets import read_messages

# A product is dominant if it has at least 1% of a day's messages. The threshold leaves a margin of 0.25
# percentage points, far above the sketch's error, so none is missed. At most 133 products can reach it.
_DOMINANT_SHARE_THRESHOLD = 0.0075
_REPORTED_PRODUCTS = 150
_TRACKED_PRODUCTS = 3_000


def find_duplicate_events(messages: DataFrame) -> DataFrame:
    """Return one row per event id that has multiple valid messages.

    Payloads are compared by SHA-256 digest to avoid shuffling large strings.
    """
    revenue = coalesce_zero(completed_amount(), MONEY_TYPE)
    payload_stats = (
        valid_orders(messages)
        .groupBy("event_id", unhex(sha2("payload", 256)))
        .agg(
            count("*").alias("deliveries"),
            F.min(delivery_order().withField("revenue", revenue)).alias("first"),
            F.max("received_at").alias("last_received_at"),
            money_sum(revenue).alias("revenue"),
        )
    )
    return (
        payload_stats.groupBy("event_id")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            count("*").alias("distinct_payloads"),
            F.min("first")["received_at"].alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
            (F.sum("revenue") - F.min("first")["revenue"])
            .cast(MONEY_TYPE)
            .alias("repeated_revenue"),
        )
        .filter(col("delivery_count") > 1)
    )


def summarize_lateness_by_day(messages: DataFrame) -> DataFrame:
    """Summarize first deliveries per event date as early, on time, revisable or beyond the revision horizon."""
    events = get_first_deliveries(
        valid_orders(messages),
        "received_at",
        "event_timestamp",
        "status",
        "total_amount",
    )
    received_at = col("received_at")
    window_start = floor_timestamp("event_timestamp", ONE_MINUTE)
    lateness = (
        when(received_at < col("event_timestamp"), "early")
        .when(received_at <= shift_timestamp(window_start, SETTLING_TIME), "on_time")
        .when(
            received_at <= shift_timestamp(window_start, REVISION_HORIZON), "revisable"
        )
        .otherwise("beyond_horizon")
    )
    profile = events.groupBy(
        utc_date("event_timestamp").alias("event_date"), lateness.alias("lateness")
    ).agg(
        count("*").alias("event_count"),
        money_sum(completed_amount()).alias("completed_revenue"),
        F.max(seconds_between("event_timestamp", "received_at")).alias(
            "max_delay_seconds"
        ),
    )
    daily_event_count = F.sum("event_count").over(Window.partitionBy("event_date"))
    return profile.withColumn(
        "day_share", safe_divide(col("event_count"), daily_event_count)
    )


def find_dominant_products(messages: DataFrame) -> DataFrame:
    """Find products with at least 1% of a day's valid messages, using one frequent-items sketch per day."""
    sketch = call_function(
        "approx_top_k", col("product"), lit(_REPORTED_PRODUCTS), lit(_TRACKED_PRODUCTS)
    )
    return (
        valid_orders(messages)
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(count("*").alias("day_messages"), sketch.alias("top"))
        .select(
            "received_date",
            "day_messages",
            inline("top").alias("product", "estimated_messages"),
        )
        .filter(
            col("estimated_messages") >= col("day_messages") * _DOMINANT_SHARE_THRESHOLD
        )
        .select("received_date", "product", "day_messages", "estimated_messages")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events delivered more than once and the revenue that would be overcounted without deduplication."""
    return find_duplicate_events(read_messages(spark, data_dir))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts and revenue by when the detector saw them: immediately, on revision or never."""
    return summarize_lateness_by_day(read_messages(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top products by message volume, with estimated counts."""
    return find_dominant_products(read_messages(spark, data_dir))
