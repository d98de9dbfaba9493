"""Order-level state and settlement. Each event is a snapshot of an order, and an order may have several."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, max_by, min_by, struct

from tillbook.functions.totals import MONEY_TYPE, completed_amount, money_sum
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import RAW_ORDERS


def summarize_order_states(raw_orders: DataFrame) -> DataFrame:
    """Return each order's latest snapshot and history summary, using partial aggregation before the shuffle."""
    sort_key = struct("event_timestamp", "event_id")
    snapshot = struct("event_id", "status", "total_amount", "event_timestamp")
    return (
        raw_orders.filter(
            col("order_id").isNotNull() & col("event_timestamp").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            count("*").alias("snapshot_count"),
            count_if(col("status") == "failed").alias("failed_snapshots"),
            money_sum(completed_amount()).alias("snapshot_revenue"),
            min_by("status", sort_key).alias("first_status"),
            max_by(snapshot, sort_key).alias("last"),
        )
        .select(
            "order_id",
            "snapshot_count",
            "failed_snapshots",
            "snapshot_revenue",
            "first_status",
            "last.*",
        )
    )


def order_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first status and latest snapshot, to identify recovered and open orders."""
    return summarize_order_states(read_table(spark, data_dir, RAW_ORDERS)).drop(
        "snapshot_revenue"
    )


def order_settlement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by the date and status of their latest snapshot, with settled and overstated revenue.

    The minute metrics count snapshots, so a retried order is both a failure and a sale, and an order
    confirmed twice is two sales. Here each order is counted once, in its latest state.
    """
    status = col("status")
    settled_revenue = money_sum(completed_amount())
    snapshot_revenue = money_sum("snapshot_revenue")
    return (
        summarize_order_states(read_table(spark, data_dir, RAW_ORDERS))
        .groupBy(col("event_timestamp").cast("date").alias("order_date"))
        .agg(
            count("*").alias("orders"),
            count_if(status == "completed").alias("completed_orders"),
            count_if((status == "completed") & (col("failed_snapshots") > 0)).alias(
                "recovered_orders"
            ),
            count_if(status == "failed").alias("failed_orders"),
            count_if(status == "pending").alias("open_orders"),
            settled_revenue.alias("settled_revenue"),
            (snapshot_revenue - settled_revenue)
            .cast(MONEY_TYPE)
            .alias("overstated_revenue"),
        )
    )
