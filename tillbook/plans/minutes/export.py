"""Daily metrics in the shop's local time, exported as Parquet partitioned by business date."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from tillbook.functions.clock import ONE_DAY, shift_timestamp, utc_date
from tillbook.functions.totals import MONEY_TYPE, TOTAL_TYPES, metrics
from tillbook.operators.minutes import SERIES_KEY, sum_deltas
from tillbook.plans import defaults
from tillbook.sources.datasets import read_table
from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import MINUTE_DELTAS, Table

DAILY_METRICS = Table(
    "daily_metrics",
    {
        "business_date": "date",
        "dimension": "string",
        "dimension_value": "string",
        **TOTAL_TYPES,
        "average_order_value": "double",
        "failed_order_rate": "double",
        "revenue_change": MONEY_TYPE,
    },
)

_PARTITION_PREFIX = "business_date="


def daily_metrics(deltas: DataFrame, utc_offset: timedelta) -> DataFrame:
    """Compute metrics per series and local date, with day-over-day revenue change if the previous day has rows."""
    daily = sum_deltas(
        deltas,
        utc_date(shift_timestamp("window_start", utc_offset)).alias("business_date"),
        *SERIES_KEY,
    )
    previous_day = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("business_date"))
        .rangeBetween(-1, -1)
    )
    change = col("completed_revenue") - F.max("completed_revenue").over(previous_day)
    return daily.select(
        "business_date",
        *SERIES_KEY,
        *metrics(),
        change.cast(MONEY_TYPE).alias("revenue_change"),
    )


def export_daily_metrics(
    deltas: DataFrame,
    location: str,
    utc_offset: timedelta,
    dates: Collection[date] = (),
) -> DataFrame:
    """Overwrite the partitions for ``dates``, or all partitions if none are given, and return the full export.

    Each date is written to ``business_date=DATE``, so any Parquet reader sees exactly one copy. Overwritten
    partitions are not deleted but moved under ``_replaced``, which readers skip.
    """
    if dates:
        local_midnight = time(tzinfo=timezone(utc_offset))
        start = datetime.combine(min(dates), local_midnight) - ONE_DAY
        end = datetime.combine(max(dates), local_midnight) + ONE_DAY
        daily = daily_metrics(
            deltas.filter(col("window_start").between(start, end)), utc_offset
        )
        daily = daily.filter(col("business_date").isin(*dates))
    else:
        daily = daily_metrics(deltas, utc_offset)
    export_dir = SharedPath(deltas.sparkSession, location)
    backup_dir = export_dir / f"_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    with (export_dir / "_staging").temporary_folder() as temp_dir:
        staging_dir = temp_dir / "dates"
        daily.hint("rebalance", "business_date").write.partitionBy(
            "business_date"
        ).parquet(str(staging_dir))
        old, new = (
            {name for name in path.names() if name.startswith(_PARTITION_PREFIX)}
            for path in (export_dir, staging_dir)
        )
        for name in sorted({f"{_PARTITION_PREFIX}{day}" for day in dates} or old | new):
            if name in old:
                backup_dir.make_folder()
                (export_dir / name).rename(backup_dir / name)
            if name in new:
                (staging_dir / name).rename(export_dir / name)
    return DAILY_METRICS.conform(
        deltas.sparkSession.read.schema(DAILY_METRICS.schema).parquet(location)
    )


def daily_metrics_export(
    spark: SparkSession,
    data_dir: str,
    *,
    utc_offset: timedelta = defaults.SHOP_UTC_OFFSET,
) -> DataFrame:
    """Export daily metrics for the full history and read them back."""
    deltas = read_table(spark, data_dir, MINUTE_DELTAS)
    return export_daily_metrics(
        deltas, new_scratch_path(spark, "daily-export"), utc_offset
    )
