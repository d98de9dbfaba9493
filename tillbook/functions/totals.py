"""The four additive totals and the metrics derived from them.

Only totals are stored and aggregated. Averages and rates are computed from the final sums, so they are
always weighted correctly. Monetary values stay decimal until a ratio is computed.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(24,2)"
TOTAL_TYPES = {
    "order_count": "bigint",
    "completed_order_count": "bigint",
    "completed_revenue": MONEY_TYPE,
    "failed_order_count": "bigint",
}
TOTALS = tuple(TOTAL_TYPES)


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    return coalesce(value, lit(0)).cast(data_type)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount), MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def completed_amount() -> Column:
    """Return an event's revenue contribution: its amount if completed, otherwise null."""
    return when(col("status") == "completed", col("total_amount"))


@cache
def event_totals() -> tuple[Column, ...]:
    """Aggregate events into the four totals. Pending events contribute only to ``order_count``."""
    return (
        count("*").alias("order_count"),
        count_if(col("status") == "completed").alias("completed_order_count"),
        money_sum(completed_amount()).alias("completed_revenue"),
        count_if(col("status") == "failed").alias("failed_order_count"),
    )


@cache
def summed_totals() -> tuple[Column, ...]:
    """Sum the four totals across pre-aggregated rows, returning zeros for empty input."""
    return tuple(
        coalesce_zero(F.sum(name), data_type).alias(name)
        for name, data_type in TOTAL_TYPES.items()
    )


@cache
def metrics() -> tuple[Column, ...]:
    """Return the four totals followed by average order value and failure rate."""
    return (
        *map(col, TOTALS),
        safe_divide(col("completed_revenue"), col("completed_order_count")).alias(
            "average_order_value"
        ),
        safe_divide(col("failed_order_count"), col("order_count")).alias(
            "failed_order_rate"
        ),
    )


def pending_orders() -> Column:
    pending_count = (
        col("order_count") - col("completed_order_count") - col("failed_order_count")
    )
    return greatest(pending_count, lit(0))
