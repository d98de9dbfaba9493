"""Unsupervised detection of anomalous minutes, without fixed thresholds.

Each minute has four signals: volume, failures, order value and category mix. Each signal is
standardized against an hour-of-day baseline using the median and quantile spread, which are robust
to outliers. The score is the Euclidean distance from the baseline across all four, so it also
detects drops and category mix shifts, which the spike rules miss.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asin,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    sqrt,
    struct,
)

from tillbook.functions.clock import ONE_DAY, ONE_HOUR, to_interval_index
from tillbook.functions.totals import TOTALS, safe_divide
from tillbook.operators.joins import salted_join
from tillbook.operators.minutes import (
    CATEGORY,
    OVERALL,
    filter_by_dimension,
    get_overall_minutes,
    sum_deltas,
)
from tillbook.operators.quantiles import SKETCH_ACCURACY
from tillbook.operators.ranking import with_global_rank
from tillbook.sources.datasets import read_table
from tillbook.sources.scratch import checkpoint_dataframe
from tillbook.sources.tables import MINUTE_DELTAS

SIGNALS = ("volume", "failures", "order_value", "category_mix")

# For normally distributed values, half the range between the outer quantiles is one standard deviation.
_QUANTILES = (0.16, 0.5, 0.84)


def _compute_category_mix_deviations(deltas: DataFrame) -> DataFrame:
    """Measure each minute's deviation from the overall category shares as the square root of the G-statistic."""
    category_deltas = filter_by_dimension(deltas, CATEGORY).filter(
        col("order_count") > 0
    )
    total_orders = category_deltas.select(F.sum("order_count")).scalar()
    shares = category_deltas.groupBy("dimension_value").agg(
        (F.sum("order_count") / total_orders).alias("share")
    )
    category_minutes = sum_deltas(category_deltas, "window_start", "dimension_value")
    observed = col("order_count")
    g_statistic = 2 * (
        F.sum(observed * log(observed / col("share")))
        - F.sum(observed) * log(F.sum(observed))
    )
    return (
        salted_join(
            category_minutes, shares, ["dimension_value"], spread_by="window_start"
        )
        .groupBy("window_start")
        .agg(sqrt(greatest(g_statistic, lit(0.0))).alias("category_mix"))
    )


def compute_minute_signals(deltas: DataFrame) -> DataFrame:
    """Compute per-minute ``SIGNALS``, variance-stabilized so that sampling noise is about 1 at any volume."""
    order_count = col("order_count")
    completed_count = col("completed_order_count")
    failure_rate = safe_divide(col("failed_order_count"), order_count)
    log_value = log1p(safe_divide(col("completed_revenue"), completed_count))
    baseline_rate = (
        sum_deltas(filter_by_dimension(deltas, OVERALL)).select(failure_rate).scalar()
    )
    minutes = get_overall_minutes(deltas)
    median_log_value = minutes.select(
        percentile_approx(log_value, 0.5, SKETCH_ACCURACY)
    ).scalar()
    return minutes.join(
        _compute_category_mix_deviations(deltas), "window_start", "left"
    ).select(
        "window_start",
        *TOTALS,
        (2 * sqrt(order_count)).alias("volume"),
        (
            2
            * sqrt(order_count)
            * (asin(sqrt(failure_rate)) - asin(sqrt(baseline_rate)))
        ).alias("failures"),
        (sqrt(completed_count) * (log_value - median_log_value)).alias("order_value"),
        "category_mix",
    )


def fit_hourly_baseline(signals: DataFrame) -> DataFrame:
    """Compute the lower quantile, median and upper quantile of each signal per ``hour_of_day``."""
    quantiles = (
        percentile_approx(name, _QUANTILES, SKETCH_ACCURACY).alias(name)
        for name in SIGNALS
    )
    return signals.groupBy(_hour_of_day()).agg(struct(*quantiles).alias("normal"))


def _hour_of_day() -> Column:
    return pmod(to_interval_index("window_start", ONE_HOUR), ONE_DAY // ONE_HOUR).alias(
        "hour_of_day"
    )


def score_minutes(signals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute each signal's signed deviation from the baseline, their Euclidean norm and the dominant signal."""

    def robust_z_score(signal: str) -> Column:
        lower, median, upper = (
            col("normal")[signal][index] for index in range(len(_QUANTILES))
        )
        spread = greatest((upper - lower) / 2, lit(1.0))
        return coalesce((col(signal) - median) / spread, lit(0.0)).alias(
            f"{signal}_deviation"
        )

    # The baseline has at most 24 rows, so it is safe to broadcast.
    with_baseline = signals.select("*", _hour_of_day()).join(
        broadcast(baseline), "hour_of_day", "left"
    )
    magnitudes = {signal: F.abs(f"{signal}_deviation") for signal in SIGNALS}
    largest = greatest(
        *(
            struct(size.alias("size"), lit(name).alias("name"))
            for name, size in magnitudes.items()
        )
    )
    return with_baseline.select(
        "window_start", *TOTALS, *map(robust_z_score, SIGNALS)
    ).withColumns(
        {
            "main_signal": largest["name"],
            "anomaly_score": sqrt(sum(size * size for size in magnitudes.values())),
        }
    )


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every minute of the overall series by its deviation from the baseline."""
    signals = checkpoint_dataframe(
        compute_minute_signals(read_table(spark, data_dir, MINUTE_DELTAS))
    )
    sort_order = [desc("anomaly_score"), asc("window_start")]
    return with_global_rank(
        score_minutes(signals, fit_hourly_baseline(signals)), sort_order, "anomaly_rank"
    )
