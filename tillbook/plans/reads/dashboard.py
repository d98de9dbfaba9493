"""Metrics for the dashboard's views of the last 1, 6 and 24 hours."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillbook.functions.clock import (
    EPOCH,
    ONE_MINUTE,
    from_interval_index,
    seconds_between,
    to_interval_index,
)
from tillbook.functions.totals import (
    TOTAL_TYPES,
    metrics,
    money_sum,
    coalesce_zero,
    pending_orders,
)
from tillbook.operators.minutes import (
    OVERALL,
    PRODUCT,
    SERIES_KEY,
    filter_by_dimension,
    sum_deltas,
)
from tillbook.operators.ranking import top_n_per_group
from tillbook.plans import defaults
from tillbook.plans.reads.anomalies import (
    RUNNING,
    check_count_aggregates,
    filter_current_checks,
    detector_state,
)
from tillbook.plans.reads.metrics import revenue_sort_order
from tillbook.plans.reads.parameters import Period
from tillbook.sources.datasets import open_tables, read_table
from tillbook.sources.tables import CHECKS, HEARTBEAT, MINUTE_DELTAS

# Maps each view's length in hours to its chart bin width in minutes.
VIEW_BIN_MINUTES = {1: 1, 6: 5, 24: 15}

# Metrics are stale if their last update is older than this.
METRICS_STALE_AFTER_SECONDS = 120

TOP_PRODUCTS_LIMIT = 5


def _explode_views(df: DataFrame, period: Period) -> DataFrame:
    """Replicate each row per view, adding the view's ``hours``, ``first_minute`` and ``bin_minutes``."""
    end_minute = (period.end - EPOCH) // ONE_MINUTE
    views = (
        struct(
            lit(hours).alias("hours"),
            lit(end_minute - hours * 60).cast("bigint").alias("first_minute"),
            lit(bin_minutes).alias("bin_minutes"),
        )
        for hours, bin_minutes in VIEW_BIN_MINUTES.items()
    )
    return df.select("*", inline(array(*views)))


def _assign_to_views(df: DataFrame, period: Period) -> DataFrame:
    """Assign each row to every view covering its minute, adding ``elapsed`` minutes since the view's start."""
    elapsed = to_interval_index("window_start", ONE_MINUTE) - col("first_minute")
    return (
        _explode_views(df.filter(period.covers()), period)
        .withColumn("elapsed", elapsed)
        .filter("elapsed >= 0")
    )


def _freshness_status(age_seconds: Column) -> Column:
    return (
        when(age_seconds.isNull(), "none")
        .when(age_seconds > METRICS_STALE_AFTER_SECONDS, "stale")
        .otherwise("fresh")
    )


def build_dashboard_views(
    deltas: DataFrame, checks: DataFrame, heartbeat: DataFrame, now: datetime
) -> DataFrame:
    """Build one row per view with headline metrics, outcome mix, top products, alert counts and freshness."""
    period = Period.resolve(now=now)
    totals = sum_deltas(
        _assign_to_views(filter_by_dimension(deltas, OVERALL), period), "hours"
    )
    product_totals = sum_deltas(
        _assign_to_views(filter_by_dimension(deltas, PRODUCT), period),
        "hours",
        "dimension_value",
    )
    top_products = (
        top_n_per_group(
            product_totals, ["hours"], revenue_sort_order(), TOP_PRODUCTS_LIMIT, "rank"
        )
        .groupBy("hours")
        .agg(sort_array(collect_list(struct("rank", "dimension_value"))).alias("best"))
    )
    alert_counts = (
        _assign_to_views(filter_current_checks(checks, heartbeat, period), period)
        .groupBy("hours")
        .agg(*check_count_aggregates())
    )

    views = _explode_views(deltas.sparkSession.range(1, numPartitions=1), period)
    for view_summary in (totals, top_products, alert_counts):
        views = views.join(broadcast(view_summary), "hours", "left")
    return views.withColumns(
        {
            name: coalesce_zero(name, data_type)
            for name, data_type in TOTAL_TYPES.items()
        }
    ).select(
        "hours",
        *metrics(),
        pending_orders().alias("pending_order_count"),
        _freshness_status(seconds_between("updated_at", lit(now))).alias("freshness"),
        coalesce("best.dimension_value", array().cast("array<string>")).alias(
            "top_products"
        ),
        coalesce_zero("flagged_count").alias("flagged_count"),
        coalesce_zero("assessed_count").alias("assessed_count"),
        (detector_state(heartbeat, now) != RUNNING).alias("detector_stale"),
    )


def compute_revenue_bins(deltas: DataFrame, now: datetime) -> DataFrame:
    """Sum completed revenue per view and chart bin. Bins are aligned to the view's start."""
    period = Period.resolve(now=now)
    minute_offsets = explode(sequence(lit(0), col("hours") * 60 - 1))
    time_spine = _explode_views(
        deltas.sparkSession.range(1, numPartitions=1), period
    ).withColumn("elapsed", minute_offsets)
    bin_index = floor(col("elapsed") / col("bin_minutes")).cast("int")
    bin_start = from_interval_index(
        col("first_minute") + bin_index * col("bin_minutes"), ONE_MINUTE
    )
    return (
        _assign_to_views(filter_by_dimension(deltas, OVERALL), period)
        .unionByName(time_spine, allowMissingColumns=True)
        .groupBy("hours", bin_index.alias("bin_index"), bin_start.alias("bin_start"))
        .agg(money_sum("completed_revenue").alias("completed_revenue"))
    )


def dashboard_snapshot(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.STORED_UNTIL
) -> DataFrame:
    """Return the data for one dashboard refresh. Commerce metrics are available even if the detector never ran."""
    tables = open_tables(spark, data_dir, MINUTE_DELTAS, optional=[CHECKS, HEARTBEAT])
    days = Period.resolve(now=now).days
    deltas = tables.read(MINUTE_DELTAS, days)
    checks = tables.read(CHECKS, days)
    return build_dashboard_views(deltas, checks, tables.read(HEARTBEAT), now)


def revenue_chart_bins(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.STORED_UNTIL
) -> DataFrame:
    """Return the data points for the three revenue charts, with empty bins zero-filled."""
    return compute_revenue_bins(
        read_table(spark, data_dir, MINUTE_DELTAS, Period.resolve(now=now).days), now
    )


def freshness_status(
    spark: SparkSession, data_dir: str, *, now: datetime = defaults.STORED_UNTIL
) -> DataFrame:
    """Classify every known series as fresh, stale, or having no data in the last 24 hours."""
    recent_update = when(Period.resolve(now=now).covers(), col("updated_at"))
    return (
        read_table(spark, data_dir, MINUTE_DELTAS)
        .groupBy(*SERIES_KEY)
        .agg(F.max(recent_update).alias("last_updated"))
        .withColumn("age_seconds", seconds_between("last_updated", lit(now)))
        .withColumn("freshness", _freshness_status(col("age_seconds")))
    )
