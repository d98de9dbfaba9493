"""Forecast hourly revenue with a linear trend plus daily seasonality, fitted to all series at once.

Least squares needs only each series' means and covariances. These are built-in aggregates, and the
three normal equations are solved with column expressions, so no series is ever collected.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    explode,
    lit,
    pmod,
    sequence,
    sin,
    try_divide,
)

from tillbook.functions.clock import (
    ONE_DAY,
    EPOCH,
    ONE_HOUR,
    floor_datetime,
    from_interval_index,
    shift_timestamp,
    to_interval_index,
)
from tillbook.functions.totals import safe_divide
from tillbook.operators.minutes import SERIES_KEY
from tillbook.plans import defaults
from tillbook.plans.detection.checks import aggregate_by_hour
from tillbook.plans.reads.parameters import Period
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import MINUTE_DELTAS

HOURS_PER_DAY = ONE_DAY // ONE_HOUR

# More than 24 hourly observations covering three distinct hours of the day guarantee a unique solution.
MIN_TRAINING_HOURS = 25
MIN_HOURS_OF_DAY = 3

_PREDICTOR_INDICES = range(3)


def _predictors(hour_offset: Column) -> list[Column]:
    """Return the trend, sine and cosine terms for an hour offset from the cutoff."""
    angle = pmod(hour_offset, HOURS_PER_DAY) * (2 * math.pi / HOURS_PER_DAY)
    return [hour_offset / HOURS_PER_DAY, sin(angle), cos(angle)]


def _determinant(columns: Sequence[Column]) -> Column:
    """Compute the determinant of a 3x3 matrix given as three array columns."""
    a, b, c = columns
    return sum(
        a[i] * (b[(i + 1) % 3] * c[(i + 2) % 3] - b[(i + 2) % 3] * c[(i + 1) % 3])
        for i in _PREDICTOR_INDICES
    )


def fit_series(training: DataFrame) -> DataFrame:
    """Fit revenue over ``hour`` for each series with enough data; return means and ``slopes`` (Cramer's rule)."""
    predictors = _predictors(col("hour"))
    revenue = col("completed_revenue").cast("double")
    hour_of_day_bit = F.pow(2, pmod("hour", HOURS_PER_DAY)).cast("int")
    moments = training.groupBy(*SERIES_KEY).agg(
        count("*").alias("training_hours"),
        bit_count(bit_or(hour_of_day_bit)).alias("hours_of_day"),
        avg(revenue).alias("mean_revenue"),
        array(*map(avg, predictors)).alias("means"),
        array(
            *(array(*(covar_pop(a, b) for b in predictors)) for a in predictors)
        ).alias("among"),
        array(*(covar_pop(predictor, revenue) for predictor in predictors)).alias(
            "with_revenue"
        ),
    )
    cov_matrix = [col("among")[i] for i in _PREDICTOR_INDICES]
    slopes = (
        try_divide(
            _determinant([*cov_matrix[:i], col("with_revenue"), *cov_matrix[i + 1 :]]),
            "determinant",
        )
        for i in _PREDICTOR_INDICES
    )
    return (
        moments.filter(col("training_hours") >= MIN_TRAINING_HOURS)
        .filter(col("hours_of_day") >= MIN_HOURS_OF_DAY)
        .withColumn("determinant", _determinant(cov_matrix))
        .select(
            *SERIES_KEY,
            "training_hours",
            "mean_revenue",
            "means",
            array(*slopes).alias("slopes"),
        )
    )


def forecast_day(deltas: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast 24 hours from ``cutoff`` (floored to the hour) using earlier data, and join the actual revenue."""
    cutoff = floor_datetime(cutoff, ONE_HOUR)
    cutoff_hour = (cutoff - EPOCH) // ONE_HOUR
    window_start = col("window_start")
    training = aggregate_by_hour(deltas.filter(window_start < cutoff))
    fitted = fit_series(
        training.withColumn(
            "hour", to_interval_index("hour_start", ONE_HOUR) - cutoff_hour
        )
    )

    effects = (
        col("slopes")[i] * (predictor - col("means")[i])
        for i, predictor in enumerate(_predictors(col("hour")))
    )
    actuals = aggregate_by_hour(
        deltas.filter((window_start >= cutoff) & (window_start < cutoff + ONE_DAY))
    )
    return (
        fitted.withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .withColumn(
            "hour_start", from_interval_index(col("hour") + cutoff_hour, ONE_HOUR)
        )
        .join(actuals, [*SERIES_KEY, "hour_start"], "left")
        .select(
            *SERIES_KEY,
            "hour_start",
            sum(effects, col("mean_revenue")).alias("forecast_revenue"),
            col("completed_revenue").alias("actual_revenue"),
            "training_hours",
        )
    )


def revenue_seasonal_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast the next day's hourly revenue as of ``cutoff``, overall and per category."""
    return forecast_day(read_table(spark, data_dir, MINUTE_DELTAS), cutoff)


def revenue_forecast_accuracy(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Compare each series' mean absolute error with that of a seasonal naive (previous-day) baseline.

    Only held-out hours present on both days are compared. ``skill`` is the relative error reduction
    over the baseline; a value of 0 or less means the model does not beat the baseline for that series.
    """
    deltas = read_table(spark, data_dir, MINUTE_DELTAS)
    cutoff = floor_datetime(cutoff, ONE_HOUR)
    naive_forecast = aggregate_by_hour(
        deltas.filter(Period(cutoff - ONE_DAY, cutoff).covers())
    ).select(
        *SERIES_KEY,
        shift_timestamp("hour_start", ONE_DAY).alias("hour_start"),
        col("completed_revenue").alias("repeated_revenue"),
    )

    def mean_absolute_error(prediction_column: str) -> Column:
        return avg(F.abs(col(prediction_column) - col("actual_revenue")).cast("double"))

    return (
        forecast_day(deltas, cutoff)
        .filter(col("actual_revenue").isNotNull())
        .join(naive_forecast, [*SERIES_KEY, "hour_start"])
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("compared_hours"),
            mean_absolute_error("forecast_revenue").alias("forecast_error"),
            mean_absolute_error("repeated_revenue").alias("day_before_error"),
        )
        .withColumn(
            "skill", 1 - safe_divide(col("forecast_error"), col("day_before_error"))
        )
    )
