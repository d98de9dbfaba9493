"""Decode messages and validate them against the order rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size, when

from tillbook.functions.clock import utc_date
from tillbook.functions.order_rules import CHECKED_FIELDS, failed_rules, order_rules
from tillbook.functions.totals import coalesce_zero, safe_divide
from tillbook.operators.decode import decode_orders
from tillbook.sources.datasets import read_messages
from tillbook.sources.tables import ORDER_FIELDS


def with_failed_rules(messages: DataFrame) -> DataFrame:
    return decode_orders(messages, fields=CHECKED_FIELDS).withColumn(
        "failed_rules", failed_rules(order_rules())
    )


def count_rule_failures_by_day(messages: DataFrame) -> DataFrame:
    """Count the messages per day that fail each rule, and those that fail only that rule.

    Messages are pre-aggregated by combination of failed rules, which yields at most 256 rows per day.
    """
    combinations = (
        with_failed_rules(messages)
        .groupBy(utc_date("received_at").alias("received_date"), "failed_rules")
        .agg(count("*").alias("messages"))
        .withColumn(
            "day_messages", F.sum("messages").over(Window.partitionBy("received_date"))
        )
    )
    return (
        combinations.withColumn("rule_name", explode("failed_rules"))
        .groupBy("received_date", "rule_name")
        .agg(
            F.sum("messages").alias("failed_messages"),
            coalesce_zero(
                F.sum(when(size("failed_rules") == 1, col("messages")))
            ).alias("sole_cause_messages"),
            safe_divide(F.sum("messages"), F.max("day_messages")).alias("failed_share"),
        )
    )


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into a typed order. Malformed input yields nulls instead of raising an error."""
    orders = decode_orders(read_messages(spark, data_dir))
    return orders.select("message_id", *ORDER_FIELDS, "event_timestamp")


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each message is valid, with the names of all rules that it fails."""
    validated = with_failed_rules(read_messages(spark, data_dir))
    return validated.select(
        "message_id", (size("failed_rules") == 0).alias("is_valid"), "failed_rules"
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages per day and rule to help identify faulty producers."""
    return count_rule_failures_by_day(read_messages(spark, data_dir))
