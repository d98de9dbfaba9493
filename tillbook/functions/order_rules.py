"""Validation of decoded orders: analytics rules and raw order table constraints."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, col, length, when

# Event IDs are UUIDs in upper or lower case. Anchor with \z because $ would accept a trailing newline.
UUID_PATTERN = (
    r"^\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)

# Valid order statuses.
STATUSES = ("completed", "pending", "failed")

# Fields validated by the order rules, in addition to the timestamp.
CHECKED_FIELDS = (
    "event_id",
    "product",
    "category",
    "status",
    "quantity",
    "unit_price",
    "total_amount",
)

# Maximum string length, in code points, for each column of the raw order table.
RAW_TEXT_LIMITS = {
    "order_id": 30,
    "customer_id": 30,
    "customer_name": 150,
    "city": 100,
    "product": 150,
    "category": 100,
    "payment_method": 50,
    "status": 30,
}


def order_rules() -> dict[str, Column]:
    """Return the validation rules by name, in reporting order. A null result counts as a failure."""
    return {
        "event_id": col("event_id").rlike(UUID_PATTERN),
        "timestamp": col("event_timestamp").isNotNull(),
        "product": col("product").isNotNull(),
        "category": col("category").isNotNull(),
        "status": col("status").isin(*STATUSES),
        "quantity": col("quantity") > 0,
        "unit_price": col("unit_price") >= 0,
        "total_amount": col("total_amount") == col("quantity") * col("unit_price"),
    }


def storage_rules() -> dict[str, Column]:
    """Return the raw order table constraints by column: a valid key and length limits. Nulls pass length checks."""
    length_checks = {
        column: col(column).isNull() | (length(column) <= limit)
        for column, limit in RAW_TEXT_LIMITS.items()
    }
    return {"event_id": col("event_id").rlike(UUID_PATTERN), **length_checks}


def _failed_rule_names(rules: dict[str, Column]) -> list[Column]:
    return [when(condition, None).otherwise(name) for name, condition in rules.items()]


def failed_rules(rules: dict[str, Column]) -> Column:
    """Return the names of all rules that a row fails, in rule order."""
    return array_compact(array(*_failed_rule_names(rules)))


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first rule that a row fails, or null if all pass."""
    return coalesce(*_failed_rule_names(rules))


@cache
def rejection() -> Column:
    """Return the analytics rejection reason: the first failed order rule, or null for a valid order."""
    return first_failed_rule(order_rules())
