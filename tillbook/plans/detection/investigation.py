"""Analysis of flagged minutes: incident grouping, top contributing products and verdicts changed by late data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillbook.functions.clock import (
    ONE_MICROSECOND,
    ONE_MINUTE,
    from_interval_index,
    shift_timestamp,
    to_interval_index,
)
from tillbook.functions.spike_rules import (
    BASELINE_MINUTES,
    FAILURE_DETECTOR,
    FLAGGED,
    SETTLING_TIME,
    baseline_summary,
)
from tillbook.functions.totals import (
    MONEY_TYPE,
    TOTAL_TYPES,
    TOTALS,
    coalesce_zero,
    safe_divide,
)
from tillbook.operators.joins import prefilter_by_batch_keys, salted_join
from tillbook.operators.minutes import (
    OVERALL,
    PRODUCT,
    filter_by_dimension,
    get_overall_minutes,
    sum_deltas,
)
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.runs import find_consecutive_runs
from tillbook.operators.spikes import (
    check_minutes,
    apply_detectors,
    with_trailing_hour_columns,
)
from tillbook.sources.datasets import read_table
from tillbook.sources.scratch import checkpoint_dataframe
from tillbook.sources.tables import MINUTE_DELTAS


def get_flagged_checks(deltas: DataFrame) -> DataFrame:
    return check_minutes(get_overall_minutes(deltas)).filter(col("status") == FLAGGED)


def group_into_incidents(flagged: DataFrame) -> DataFrame:
    """Return one row per run of consecutive minutes flagged by the same detector."""
    minutes = flagged.select(
        "detector",
        "window_start",
        lit(1).alias("flagged_minutes"),
        col("current_orders").alias("affected_orders"),
        struct((-col("observed_value")).alias("negated"), "window_start").alias("peak"),
    )
    aggregates = [
        F.sum("flagged_minutes").alias("flagged_minutes"),
        F.sum("affected_orders").alias("affected_orders"),
        F.min("peak").alias("peak"),
    ]
    return find_consecutive_runs(minutes, ["detector"], aggregates).select(
        "detector",
        col("run_start").alias("incident_start"),
        col("run_end").alias("incident_end"),
        "flagged_minutes",
        "affected_orders",
        (-col("peak.negated")).alias("peak_value"),
        col("peak.window_start").alias("peak_minute"),
    )


def find_top_contributors(deltas: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products per flag, ranked by failures or revenue above their per-minute baseline."""
    flagged = checkpoint_dataframe(
        get_flagged_checks(deltas).select(
            "window_start", "detector", "baseline_windows"
        )
    )

    # Prefilter the product rows: flags are rare, and each needs only the current and previous clock hour.
    hour = to_interval_index("window_start", BASELINE_MINUTES * ONE_MINUTE)
    needed_hours = flagged.select(explode(array(hour - 1, hour)).alias("hour"))
    product_deltas = filter_by_dimension(deltas, PRODUCT).withColumn("hour", hour)
    filtered_deltas = prefilter_by_batch_keys(
        product_deltas, needed_hours, "hour", 2 * flagged.count()
    )

    measures = ("failed_order_count", "completed_revenue")
    products = with_trailing_hour_columns(
        sum_deltas(
            filtered_deltas, "window_start", col("dimension_value").alias("product")
        ),
        ["product"],
        lambda window: [
            F.sum(name).over(window).alias(f"earlier_{name}") for name in measures
        ],
    )

    def get_measure(prefix: str) -> Column:
        failures, revenue = (col(prefix + name) for name in measures)
        return coalesce_zero(
            when(col("detector") == FAILURE_DETECTOR, failures).otherwise(revenue),
            MONEY_TYPE,
        )

    # Scale the excess by the number of baseline minutes so it stays an exact decimal.
    excess = get_measure("") * col("baseline_windows") - get_measure("earlier_")
    candidates = salted_join(
        products, flagged, ["window_start"], spread_by="product"
    ).filter(excess > 0)
    sort_order = [excess.desc(), asc("product")]
    return top_n_per_group(
        candidates, ["window_start", "detector"], sort_order, count, "contributor_rank"
    ).select(
        "window_start",
        "detector",
        "contributor_rank",
        "product",
        get_measure("").cast("double").alias("product_value"),
        safe_divide(get_measure("earlier_"), col("baseline_windows")).alias(
            "usual_value"
        ),
    )


def replay_first_checks(deltas: DataFrame) -> DataFrame:
    """Evaluate each minute using only the deltas committed by the time its first check was due.

    Arriving deltas produce successive states of a minute. Each state is exploded to the target minutes
    whose first evaluation would have seen it, giving at most 61 rows per minute in total.
    """
    minute = col("minute")
    last_target = col("minute") + BASELINE_MINUTES
    first_target = to_interval_index(
        shift_timestamp("updated_at", ONE_MINUTE - ONE_MICROSECOND - SETTLING_TIME),
        ONE_MINUTE,
    )
    arrivals = sum_deltas(
        filter_by_dimension(deltas, OVERALL).withColumn(
            "minute", to_interval_index("window_start", ONE_MINUTE)
        ),
        "minute",
        least(greatest(first_target, minute), last_target + 1).alias("seen_from"),
    )
    cumulative_window = Window.partitionBy("minute").orderBy("seen_from")
    states = arrivals.select(
        "minute",
        "seen_from",
        coalesce(lead("seen_from").over(cumulative_window) - 1, last_target).alias(
            "seen_until"
        ),
        *(
            F.sum(name).over(cumulative_window).cast(dtype).alias(name)
            for name, dtype in TOTAL_TYPES.items()
        ),
    )
    is_target = minute == col("target")
    point_in_time_totals = (
        states.filter(col("seen_from") <= col("seen_until"))
        .withColumn("target", explode(sequence("seen_from", "seen_until")))
        .groupBy("target")
        .agg(
            *baseline_summary(counted=~is_target),
            *(F.max(when(is_target, col(name))).alias(name) for name in TOTALS),
        )
        .filter(col("order_count").isNotNull())
    )
    return apply_detectors(
        point_in_time_totals,
        from_interval_index(col("target"), ONE_MINUTE).alias("window_start"),
    )


def find_changed_verdicts(deltas: DataFrame) -> DataFrame:
    """Return the checks whose status differs between ``replay_first_checks`` and an evaluation with all deltas."""
    join_keys = ["window_start", "detector"]
    verdict = struct("status", "current_orders", "observed_value")
    first_checks = replay_first_checks(deltas).select(
        *join_keys, verdict.alias("first")
    )
    final_checks = check_minutes(get_overall_minutes(deltas)).select(
        *join_keys, verdict.alias("final")
    )
    return (
        final_checks.join(first_checks, join_keys, "left")
        .select(
            *join_keys,
            coalesce("first.status", lit("unchecked")).alias("first_status"),
            col("final.status").alias("final_status"),
            coalesce_zero("first.current_orders").alias("first_orders"),
            col("final.current_orders").alias("final_orders"),
            col("first.observed_value").alias("first_observed"),
            col("final.observed_value").alias("final_observed"),
        )
        .filter(col("first_status") != col("final_status"))
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged minutes into incidents, so each outage or surge is investigated once."""
    return group_into_incidents(
        get_flagged_checks(read_table(spark, data_dir, MINUTE_DELTAS))
    )


def spike_contributors(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the top contributing products per flagged minute, as a starting point for root cause analysis."""
    return find_top_contributors(read_table(spark, data_dir, MINUTE_DELTAS), count)


def late_data_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts changed by late-arriving data, to show how reliable initial verdicts are."""
    return find_changed_verdicts(read_table(spark, data_dir, MINUTE_DELTAS))
