"""Data quality reports for producers: payload field profiles and rejected events that were never corrected."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    inline,
    left,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)

from tillbook.functions.clock import seconds_between, utc_date
from tillbook.operators.decode import (
    STRING_TAIL_PATTERN,
    checked_orders,
    is_valid,
    parsed_objects,
)
from tillbook.operators.identity import delivery_order
from tillbook.sources.datasets import read_events, read_messages
from tillbook.sources.tables import ORDER_FIELDS

# JSON value types by first character. Strings are prefixed with "s" before parsing; anything unlisted is a number.
_JSON_KINDS = {
    "s": "text",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_NEXT_STRING_PATTERN = rf'\G([^"]*+")({STRING_TAIL_PATTERN})'


def _field_and_kind(entry: Column) -> Column:
    prefix = left(coalesce(entry["value"], lit("null")), lit(1))
    json_type = coalesce(
        *(when(prefix == char, json_type) for char, json_type in _JSON_KINDS.items()),
        lit("number"),
    )
    return struct(substr(entry["key"], lit(2)).alias("field"), json_type.alias("kind"))


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count payloads per day, top-level field and JSON type, with the first and last received timestamps.

    A field repeated within a payload counts once per distinct type. The contents of nested values are ignored.
    """
    tagged = messages.withColumn(
        "payload", regexp_replace("payload", _NEXT_STRING_PATTERN, "$1s$2")
    )
    return (
        parsed_objects(tagged, "fields", "map<string,string>")
        .select(
            "received_at",
            inline(array_distinct(transform(map_entries("fields"), _field_and_kind))),
        )
        .groupBy(utc_date("received_at").alias("received_date"), "field", "kind")
        .agg(
            count("*").alias("message_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("in_schema", col("field").isin(*ORDER_FIELDS, "timestamp"))
    )


def summarize_rejected_events(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per valid event id with rejected messages, including the first rejection's time and reason.

    The outcome is ``known`` if the event is in ``events`` or an earlier valid message, ``corrected``
    if a valid message arrived later, and ``lost`` otherwise.
    """
    is_rejected = ~is_valid()
    deliveries = (
        checked_orders(messages)
        .filter(~col("rejection").eqNullSafe("event_id"))
        .groupBy("event_id")
        .agg(
            count("rejection").alias("rejected_messages"),
            F.min(
                when(is_rejected, struct(delivery_order().alias("place"), "rejection"))
            ).alias("first"),
            F.min(when(is_valid(), delivery_order())).alias("first_valid"),
        )
        .filter(col("rejected_messages") > 0)
    )
    outcome = (
        when(col("recorded") | (col("first_valid") < col("first.place")), "known")
        .when(col("first_valid").isNotNull(), "corrected")
        .otherwise("lost")
    )
    correction_delay = seconds_between(
        "first.place.received_at", "first_valid.received_at"
    )
    return deliveries.join(
        events.select("event_id", lit(True).alias("recorded")), "event_id", "left"
    ).select(
        "event_id",
        col("first.rejection").alias("reason"),
        col("first.place.received_at").alias("first_rejected_at"),
        "rejected_messages",
        outcome.alias("outcome"),
        when(outcome == "corrected", correction_delay).alias("corrected_after_seconds"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily payload fields for schema drift. Decoding silently drops new fields and nulls mistyped ones."""
    return profile_fields(read_messages(spark, data_dir))


def rejected_event_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each rejected event, so that producers can be asked to resend the lost ones."""
    return summarize_rejected_events(
        read_messages(spark, data_dir), read_events(spark, data_dir)
    )
