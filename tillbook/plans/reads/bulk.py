"""Validate and process a table of read requests in bulk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    when,
)

from tillbook.functions.clock import ONE_MINUTE, floor_timestamp, shift_timestamp
from tillbook.functions.iso_time import parse_zoned_minute
from tillbook.functions.order_rules import first_failed_rule
from tillbook.operators.decode import with_column_computed_once
from tillbook.operators.joins import salted_join
from tillbook.operators.minutes import DIMENSIONS, OVERALL
from tillbook.operators.periods import aggregate_over_periods
from tillbook.plans.reads.metrics import metric_columns
from tillbook.plans.reads.parameters import (
    DEFAULT_PERIOD,
    MAX_LIMIT,
    MAX_OFFSET,
    MAX_PERIOD,
    MAX_VALUE_LENGTH,
)
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import MINUTE_DELTAS, READ_REQUESTS


def _request_validation_rules() -> dict[str, Column]:
    start = col("period_start")
    end = col("period_end")
    value = col("dimension_value")
    limit = coalesce("page_limit", lit(1))
    offset = coalesce("page_offset", lit(0))
    return {
        "bad_time": start.isNotNull() & end.isNotNull(),
        "bad_range": (start < end) & (end <= shift_timestamp(start, MAX_PERIOD)),
        "bad_dimension": col("dimension").isin(*DIMENSIONS),
        "bad_value": value.isNull()
        | ((col("dimension") != OVERALL) & (length(value) <= MAX_VALUE_LENGTH)),
        "bad_page": limit.between(1, MAX_LIMIT) & offset.between(0, MAX_OFFSET),
    }


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults, set ``problem`` to the first failed rule, and add period timestamps to valid requests."""

    def parse_or_default(column: str, default: Column) -> Column:
        return when(col(column).isNull(), default).otherwise(parse_zoned_minute(column))

    next_minute = shift_timestamp(
        floor_timestamp("requested_at", ONE_MINUTE), ONE_MINUTE
    )
    with_period = with_column_computed_once(
        requests, "period_end", parse_or_default("end_text", next_minute)
    )
    with_period = with_column_computed_once(
        with_period,
        "period_start",
        parse_or_default("start_text", shift_timestamp("period_end", -DEFAULT_PERIOD)),
    )
    is_valid = col("problem").isNull()
    return (
        with_period.fillna({"dimension": OVERALL})
        .withColumn("problem", first_failed_rule(_request_validation_rules()))
        .withColumns(
            {name: when(is_valid, col(name)) for name in ("period_start", "period_end")}
        )
    )


def summarise_requests(requests: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute metrics for each valid request. A request with no dimension value covers the whole dimension.

    Duplicate queries are common, so each distinct query is computed once and joined back to its requests.
    """
    # Dimension names contain no colon, so the scope keys of a dimension and its values cannot collide.
    value_scope = concat("dimension", lit(":"), "dimension_value")
    valid_requests = (
        resolve_requests(requests)
        .filter(col("problem").isNull())
        .select(
            "request_id",
            coalesce(value_scope, "dimension").alias("scope"),
            "period_start",
            "period_end",
        )
    )
    scopes = when(col("dimension") == OVERALL, array("dimension")).otherwise(
        array("dimension", value_scope)
    )
    scoped_deltas = deltas.withColumn("scope", explode(scopes))
    queries = valid_requests.drop("request_id").distinct()
    query_totals = aggregate_over_periods(
        queries, scoped_deltas, "period_start", "period_end", on=["scope"]
    )
    request_totals = salted_join(
        valid_requests,
        query_totals,
        queries.columns,
        spread_by="request_id",
        salts=1,
        how="left",
    )
    return request_totals.select("request_id", *metric_columns())


def validate_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error or resolved UTC period for each logged read request."""
    resolved = resolve_requests(read_table(spark, data_dir, READ_REQUESTS))
    return resolved.select("request_id", "problem", "period_start", "period_end")


def period_summaries_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each valid read request, using its own period, dimension and value."""
    requests = read_table(spark, data_dir, READ_REQUESTS)
    return summarise_requests(requests, read_table(spark, data_dir, MINUTE_DELTAS))
