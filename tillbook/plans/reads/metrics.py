"""Summaries, minute series and rankings. Period and dimension filters are pushed down to the Parquet scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, lit

from tillbook.functions.spike_rules import CURRENCY
from tillbook.functions.totals import metrics, pending_orders, safe_divide
from tillbook.operators.minutes import (
    CATEGORY,
    MINUTE_KEY,
    OVERALL,
    PRODUCT,
    get_current_minutes,
    sum_deltas,
)
from tillbook.operators.ranking import paginate, with_global_rank
from tillbook.plans import defaults
from tillbook.plans.reads.parameters import (
    MAX_PERIOD,
    Page,
    Period,
    validate_choice,
    series_filter,
)
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import MINUTE_DELTAS

LAST_DAY = Period.resolve(now=defaults.STORED_UNTIL)
LAST_WEEK = Period(defaults.WEEK_START, defaults.STORED_UNTIL)
LAST_MONTH = Period(defaults.STORED_UNTIL - MAX_PERIOD, defaults.STORED_UNTIL)
SETTLED_WEEK = Period(defaults.WEEK_START, defaults.SUMMARY_END)
FIRST_PAGE = Page(limit=100)
SECOND_PAGE = Page(limit=100, offset=100)


def metric_columns() -> list[Column]:
    """Return the standard output columns for aggregated deltas."""
    return [*metrics(), col("updated_at").alias("last_updated")]


def revenue_sort_order() -> list[Column]:
    return [desc("completed_revenue"), asc("dimension_value")]


def summary(deltas: DataFrame, period: Period) -> DataFrame:
    """Return one row of overall metrics. A period without orders has zero totals and null ratios."""
    return sum_deltas(deltas.filter(period.covers() & series_filter(OVERALL))).select(
        lit(period.start).alias("period_start"),
        lit(period.end).alias("period_end"),
        lit(CURRENCY).alias("currency"),
        *metric_columns(),
    )


def get_minute_series(
    deltas: DataFrame,
    period: Period,
    dimension: str = OVERALL,
    value: str | None = None,
) -> DataFrame:
    """Return all minute rows for a dimension or one of its values. Minutes without orders are omitted."""
    minutes = get_current_minutes(
        deltas.filter(period.covers() & series_filter(dimension, value))
    )
    return minutes.select(*MINUTE_KEY, *metric_columns())


def paginate_minute_series(
    deltas: DataFrame,
    period: Period,
    dimension: str = OVERALL,
    value: str | None = None,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return one page of minute rows, newest first."""
    minutes = get_current_minutes(
        deltas.filter(period.covers() & series_filter(dimension, value))
    )
    newest_first = [desc("window_start"), asc("dimension_value")]
    page_rows = paginate(minutes, newest_first, page.limit, page.offset, "row_position")
    return page_rows.select(*MINUTE_KEY, "row_position", *metric_columns(), "has_more")


def _aggregate_by_dimension_value(
    deltas: DataFrame, period: Period, dimension: str
) -> DataFrame:
    validate_choice("dimension", dimension, (CATEGORY, PRODUCT))
    return sum_deltas(
        deltas.filter(period.covers() & series_filter(dimension)), "dimension_value"
    )


def paginate_breakdown(
    deltas: DataFrame,
    period: Period,
    dimension: str = CATEGORY,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return one page of categories or products, ranked by completed revenue."""
    totals = _aggregate_by_dimension_value(deltas, period, dimension)
    page_rows = paginate(
        totals, revenue_sort_order(), page.limit, page.offset, "revenue_rank"
    )
    return page_rows.select(
        "dimension_value", "revenue_rank", *metric_columns(), "has_more"
    )


def compute_outcome_shares(
    deltas: DataFrame, period: Period, dimension: str = CATEGORY
) -> DataFrame:
    """Rank all categories or products by revenue and compute their share of orders in each status."""
    ranked = with_global_rank(
        _aggregate_by_dimension_value(deltas, period, dimension),
        revenue_sort_order(),
        "revenue_rank",
    )
    return ranked.select(
        col("dimension_value").alias(dimension),
        "revenue_rank",
        *metrics(),
        pending_orders().alias("pending_order_count"),
        safe_divide(col("completed_order_count"), col("order_count")).alias(
            "completed_share"
        ),
        safe_divide(pending_orders(), col("order_count")).alias("pending_share"),
    )


def read_period_summary(
    spark: SparkSession, data_dir: str, *, period: Period = SETTLED_WEEK
) -> DataFrame:
    """Return order counts, revenue, weighted average order value and failure rate for a period."""
    return summary(read_table(spark, data_dir, MINUTE_DELTAS, period.days), period)


def minute_windows_page(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = LAST_DAY,
    dimension: str = PRODUCT,
    value: str | None = None,
    page: Page = SECOND_PAGE,
) -> DataFrame:
    """Return one page of a dimension's minute rows, newest first, with a ``has_more`` flag."""
    deltas = read_table(spark, data_dir, MINUTE_DELTAS, period.days)
    return paginate_minute_series(deltas, period, dimension, value, page)


def read_product_minute_series(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = LAST_MONTH,
    product: str = defaults.FEATURED_PRODUCT,
) -> DataFrame:
    """Return the complete minute series for one product over the period."""
    deltas = read_table(spark, data_dir, MINUTE_DELTAS, period.days)
    return get_minute_series(deltas, period, PRODUCT, product).drop(
        "dimension", "dimension_value"
    )


def product_breakdown_page(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = LAST_WEEK,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return one page of products ranked by completed revenue, with a ``has_more`` flag."""
    return paginate_breakdown(
        read_table(spark, data_dir, MINUTE_DELTAS, period.days), period, PRODUCT, page
    )


def category_outcome_mix(
    spark: SparkSession, data_dir: str, *, period: Period = LAST_WEEK
) -> DataFrame:
    """Return each category's revenue, rank and shares of completed, pending and failed orders."""
    return compute_outcome_shares(
        read_table(spark, data_dir, MINUTE_DELTAS, period.days), period, CATEGORY
    )
