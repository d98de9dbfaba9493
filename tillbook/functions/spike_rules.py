"""Failure-rate and revenue spike rules, as expressions over per-minute totals and baseline statistics.

The rules are explainable heuristics, not significance tests. Revenue is computed in integer paise and
divided only once, at the end. Doubles represent these integers exactly, so revenue that is exactly at
the threshold compares as equal, unaffected by floating-point error.
"""

from datetime import timedelta
from functools import cache

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillbook.functions.totals import coalesce_zero

# Detector version and the parameters that define it.
DETECTOR_VERSION = "statistical-v1"
BASELINE_MINUTES = 60
MIN_BASELINE_WINDOWS = 5
MIN_BASELINE_ORDERS = 100
MIN_CURRENT_ORDERS = 10
SIGMAS = 3
FAILURE_MARGIN = 0.15
REVENUE_FACTOR = 1.5

# A one-minute window is first evaluated two minutes after it ends, then re-evaluated until it is a day old.
SETTLING_TIME = timedelta(minutes=3)
REVISION_HORIZON = timedelta(hours=24)

# Persisted identifiers for detectors, units and verdicts.
FAILURE_DETECTOR = "failure_rate_spike"
REVENUE_DETECTOR = "revenue_spike"
DETECTORS = (FAILURE_DETECTOR, REVENUE_DETECTOR)
CURRENCY = "INR"
FLAGGED = "flagged"
NORMAL = "normal"
INSUFFICIENT = "insufficient_data"

PAISE_PER_RUPEE = 100

VERDICT_COLUMNS = ("status", "unit", "observed_value", "baseline_value", "threshold")
SAMPLE_COLUMNS = ("baseline_windows", "baseline_orders", "current_orders")
CHECK_COLUMNS = (*VERDICT_COLUMNS, *SAMPLE_COLUMNS)


@cache
def revenue_paise() -> Column:
    return (col("completed_revenue") * PAISE_PER_RUPEE).cast("double")


def baseline_summary(
    frame: WindowSpec | None = None, counted: Column | None = None
) -> list[Column]:
    """Return aggregate expressions for the baseline statistics that the rules require.

    They aggregate over the window ``frame`` if given, otherwise over the group. ``counted`` is an optional row filter.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if frame is None else aggregate.over(frame)

    def apply_filter(value: Column) -> Column:
        return value if counted is None else when(counted, value)

    order_count = apply_filter(col("order_count"))
    paise = apply_filter(revenue_paise())
    return [
        apply_window(count(order_count)).cast("int").alias("baseline_windows"),
        coalesce_zero(apply_window(F.sum(order_count))).alias("baseline_orders"),
        coalesce_zero(
            apply_window(F.sum(apply_filter(col("failed_order_count"))))
        ).alias("baseline_failures"),
        coalesce_zero(apply_window(F.sum(paise)), "double").alias("baseline_paise"),
        coalesce_zero(apply_window(var_pop(paise)), "double").alias(
            "baseline_variance"
        ),
    ]


def _rupees_per_window(paise: Column) -> Column:
    return coalesce_zero(
        try_divide(paise, col("baseline_windows") * PAISE_PER_RUPEE), "double"
    )


def _scaled_stddev() -> Column:
    """Return stddev times the window count. Its square is an integer, so ``rint`` removes floating-point error."""
    window_count = col("baseline_windows")
    return sqrt(rint(col("baseline_variance") * window_count * window_count))


def mean_revenue() -> Column:
    return _rupees_per_window(col("baseline_paise"))


def revenue_stddev() -> Column:
    return _rupees_per_window(_scaled_stddev())


def failure_rate() -> Column:
    return coalesce_zero(try_divide("failed_order_count", "order_count"), "double")


def smoothed_baseline_failure_rate() -> Column:
    """Return the baseline failure rate with Laplace (add-one) smoothing, so it is never 0 or 1."""
    return (col("baseline_failures") + 1) / (col("baseline_orders") + 2)


def failure_rate_standard_error() -> Column:
    """Return the binomial standard error of the baseline failure rate for the current minute's order count."""
    baseline_rate = smoothed_baseline_failure_rate()
    return sqrt(baseline_rate * (1 - baseline_rate) / greatest("order_count", lit(1)))


@cache
def enough_data() -> Column:
    return (
        (col("baseline_windows") >= MIN_BASELINE_WINDOWS)
        & (col("baseline_orders") >= MIN_BASELINE_ORDERS)
        & (col("order_count") >= MIN_CURRENT_ORDERS)
    )


def _sigmas_column(sigmas: float | str) -> Column:
    """Return the sigma multiplier as a Column, given a constant or the name of a column of per-row values."""
    return col(sigmas) if isinstance(sigmas, str) else lit(sigmas)


def _build_verdict(
    detector: str,
    unit: str,
    eligible: Column,
    observed: Column,
    baseline: Column,
    threshold: Column,
) -> Column:
    status = (
        when(~eligible, INSUFFICIENT)
        .when(observed > threshold, FLAGGED)
        .otherwise(NORMAL)
    )
    return struct(
        lit(detector).alias("detector"),
        status.alias("status"),
        lit(unit).alias("unit"),
        observed.alias("observed_value"),
        when(eligible, baseline).alias("baseline_value"),
        when(eligible, threshold).alias("threshold"),
    )


@cache
def failure_verdict(sigmas: float | str = SIGMAS) -> Column:
    """Return a struct of the detector name and ``VERDICT_COLUMNS`` for the failure-rate rule."""
    baseline_rate = smoothed_baseline_failure_rate()
    margin = greatest(
        lit(FAILURE_MARGIN), failure_rate_standard_error() * _sigmas_column(sigmas)
    )
    threshold = least(lit(1.0), baseline_rate + margin)
    return _build_verdict(
        FAILURE_DETECTOR,
        "fraction",
        enough_data(),
        failure_rate(),
        baseline_rate,
        threshold,
    )


@cache
def revenue_verdict(sigmas: float | str = SIGMAS) -> Column:
    """Return a struct of the detector name and ``VERDICT_COLUMNS`` for the revenue rule."""
    total = col("baseline_paise")
    threshold = _rupees_per_window(
        greatest(
            total * REVENUE_FACTOR, total + _scaled_stddev() * _sigmas_column(sigmas)
        )
    )
    observed = revenue_paise() / PAISE_PER_RUPEE
    eligible = enough_data() & (total > 0)
    return _build_verdict(
        REVENUE_DETECTOR, CURRENCY, eligible, observed, mean_revenue(), threshold
    )


def explanation() -> Column:
    """Return a message explaining why a check was skipped or which rule was applied. Requires ``CHECK_COLUMNS``."""
    return (
        when(
            col("baseline_windows") < MIN_BASELINE_WINDOWS,
            f"Not judged: fewer than {MIN_BASELINE_WINDOWS} minutes of the hour before had orders.",
        )
        .when(
            col("baseline_orders") < MIN_BASELINE_ORDERS,
            f"Not judged: the hour before had fewer than {MIN_BASELINE_ORDERS} orders.",
        )
        .when(
            col("current_orders") < MIN_CURRENT_ORDERS,
            f"Not judged: this minute had fewer than {MIN_CURRENT_ORDERS} orders.",
        )
        .when(
            col("status") == INSUFFICIENT, "Not judged: the hour before had no revenue."
        )
        .when(
            col("detector") == FAILURE_DETECTOR,
            f"The limit lies {SIGMAS} standard errors, and at least {FAILURE_MARGIN}, "
            "above the failure rate of the hour before.",
        )
        .otherwise(
            f"The limit lies {SIGMAS} standard deviations above the mean revenue of the hour before, "
            f"and at least at {REVENUE_FACTOR} times that mean."
        )
    )
