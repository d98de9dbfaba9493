"""Non-additive metrics, approximated with fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from tillbook.operators.quantiles import approx_percentiles
from tillbook.sources.datasets import read_events, read_table
from tillbook.sources.tables import RAW_ORDERS

# 2**14 HyperLogLog buckets give a standard error of 0.8% and are nearly exact at low cardinality.
_HLL_PRECISION = 14
_DAYS_PER_WEEK = 7


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 of completed order value per category."""
    quantiles = approx_percentiles(
        "total_amount", {"p50_amount": 50, "p95_amount": 95, "p99_amount": 99}
    )
    completed_events = read_events(spark, data_dir).filter(col("status") == "completed")
    return completed_events.groupBy("category").agg(
        count("*").alias("completed_order_count"), *quantiles
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct customers per category.

    Orders are scanned once to build daily sketches, which are merged for the seven-day counts.
    """
    daily_sketches = (
        read_table(spark, data_dir, RAW_ORDERS)
        .dropna(subset=["customer_id", "category", "event_timestamp"])
        .groupBy(col("event_timestamp").cast("date").alias("day"), "category")
        .agg(
            count("*").alias("orders"),
            # Hash the id first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION).alias("customers"),
        )
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(lit(list(range(_DAYS_PER_WEEK))))
        )
        .groupBy(date_add("day", "days_later").alias("order_date"), "category")
        .agg(
            F.max(when(is_same_day, col("orders"))).alias("order_count"),
            F.max(when(is_same_day, hll_sketch_estimate("customers"))).alias(
                "day_customers"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias("week_customers"),
        )
        .filter(col("order_count").isNotNull())
    )
