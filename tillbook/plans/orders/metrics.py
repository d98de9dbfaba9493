"""Exact metrics computed directly from events, grouped by any event columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, grouping, when

from tillbook.functions.clock import utc_date
from tillbook.functions.totals import TOTALS, event_totals, metrics, safe_divide
from tillbook.operators.decode import valid_orders
from tillbook.operators.identity import get_first_deliveries
from tillbook.operators.ranking import top_n_per_group
from tillbook.sources.datasets import read_events, read_messages, read_table
from tillbook.sources.tables import RAW_ORDERS


def compute_order_metrics(
    events: DataFrame, *dimensions: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Compute totals and ratios grouped by ``dimensions``, followed by the extra aggregates in ``also``."""
    grouped = events.groupBy(*dimensions).agg(*event_totals(), *also)
    return grouped.select(
        *dimensions, *metrics(), *grouped.columns[len(dimensions) + len(TOTALS) :]
    )


def find_best_sellers(events: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by revenue per day and category, with their revenue share.

    The category subtotal is computed in the same aggregation and ranked first, so it passes the
    top-N filter along with the products and no second scan or join is needed.
    """
    group_keys = ["event_date", "category"]
    sales = (
        events.withColumn("event_date", utc_date("event_timestamp"))
        .groupingSets([group_keys, [*group_keys, "product"]], *group_keys, "product")
        .agg(grouping("product").alias("is_total"), *event_totals())
    )
    sort_order = [desc("is_total"), desc("completed_revenue"), asc("product")]
    category_revenue = F.max(when(col("place") == 1, col("completed_revenue"))).over(
        Window.partitionBy(*group_keys)
    )
    return (
        top_n_per_group(sales, group_keys, sort_order, count + 1, "place")
        .select(
            *group_keys,
            (col("place") - 1).alias("revenue_rank"),
            "product",
            "order_count",
            "completed_revenue",
            safe_divide(col("completed_revenue"), category_revenue).alias(
                "revenue_share"
            ),
        )
        .filter(col("revenue_rank") > 0)
    )


def order_metrics_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of all-time metrics. With no events, the order count is 0 and all other columns are null."""
    overall = compute_order_metrics(read_events(spark, data_dir))
    has_events = col("order_count") > 0
    return overall.withColumns(
        {name: when(has_events, col(name)) for name in TOTALS[1:]}
    )


def order_metrics_by_city_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by city and payment method (message-only fields), keeping the first delivery of each id."""
    dimensions = ("city", "payment_method")
    orders = valid_orders(read_messages(spark, data_dir), *dimensions)
    return compute_order_metrics(
        get_first_deliveries(orders, *dimensions, "status", "total_amount"), *dimensions
    )


def order_metrics_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics and first and last order times per customer from the raw, unvalidated order table."""
    order_time_bounds = [
        F.min("event_timestamp").alias("first_order_at"),
        F.max("event_timestamp").alias("last_order_at"),
    ]
    return compute_order_metrics(
        read_table(spark, data_dir, RAW_ORDERS), "customer_id", also=order_time_bounds
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the best-selling products per day and category, a drill-down the minute table does not support."""
    return find_best_sellers(read_events(spark, data_dir), count)
