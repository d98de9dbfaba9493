"""Evaluate the spike rules on labelled scenarios, using the same expressions as the detector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, struct, when

from tillbook.functions.clock import ONE_MINUTE, shift_timestamp, to_interval_index
from tillbook.functions.spike_rules import (
    BASELINE_MINUTES,
    DETECTOR_VERSION,
    DETECTORS,
    FAILURE_DETECTOR,
    FLAGGED,
    INSUFFICIENT,
    SIGMAS,
    baseline_summary,
)
from tillbook.functions.totals import safe_divide
from tillbook.operators.spikes import apply_detectors
from tillbook.sources.datasets import Workspace, read_scenarios
from tillbook.sources.reports import Report

_LOOKBACK = BASELINE_MINUTES * ONE_MINUTE


def with_scenario_baseline(cases: DataFrame, history: DataFrame) -> DataFrame:
    """Add baseline statistics to each case from the preceding hour of its scenario's history.

    Joining on scenario and clock hour distributes even a single long history across many tasks. An inner join
    lets adaptive query execution split skewed partitions; cases without history are unioned back in afterwards.
    """
    hour = to_interval_index("window_start", _LOOKBACK)
    case_structs = cases.select(
        struct(*cases.columns).alias("case"), array(hour - 1, hour).alias("hours")
    )
    join_condition = (
        (col("scenario_id") == col("case.scenario_id"))
        & (hour == col("hour"))
        & (col("window_start") >= shift_timestamp("case.window_start", -_LOOKBACK))
        & (col("window_start") < col("case.window_start"))
    )
    return (
        history.join(
            case_structs.select("case", explode("hours").alias("hour")), join_condition
        )
        .unionByName(case_structs.select("case"), allowMissingColumns=True)
        .groupBy(*(col("case")[name].alias(name) for name in cases.columns))
        .agg(*baseline_summary())
    )


def detector_label() -> Column:
    """Return the ground-truth spike label for the row's detector, or null if unlabelled."""
    is_failure_detector = col("detector") == FAILURE_DETECTOR
    return when(is_failure_detector, col("failure_label")).otherwise(
        col("revenue_label")
    )


def confusion_metrics(label: Column, prediction: Column) -> list[Column]:
    """Return aggregates for the confusion matrix, precision and recall, ignoring rows with a null label."""
    true_positives = count_if(label & prediction)
    return [
        true_positives.alias("tp"),
        count_if(~label & prediction).alias("fp"),
        count_if(label & ~prediction).alias("fn"),
        count_if(~label & ~prediction).alias("tn"),
        safe_divide(
            true_positives, true_positives + count_if(~label & prediction)
        ).alias("precision"),
        safe_divide(true_positives, count_if(label)).alias("recall"),
    ]


def score_rules(
    cases: DataFrame, history: DataFrame, multipliers: Sequence[int] = (SIGMAS,)
) -> DataFrame:
    """Return one row of metrics per detector and standard deviation multiplier, even with no labelled cases.

    Abstentions are counted both in ``abstained`` and as negative predictions.
    """
    exploded_multipliers = explode(lit(list(multipliers)))
    baselines = with_scenario_baseline(cases, history).withColumn(
        "multiplier", exploded_multipliers
    )
    checks = apply_detectors(
        baselines, "multiplier", "failure_label", "revenue_label", sigmas="multiplier"
    )
    placeholder_rows = (
        cases.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(list(DETECTORS))).alias("detector"))
        .withColumn("multiplier", exploded_multipliers)
    )
    label, status = detector_label(), col("status")
    return (
        checks.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("detector", "multiplier")
        .agg(
            *confusion_metrics(label, status == FLAGGED),
            count_if(label.isNotNull() & (status == INSUFFICIENT)).alias("abstained"),
        )
    )


def evaluate_rules(cases: DataFrame, history: DataFrame, reports: str) -> Report:
    """Write an evaluation report for the current rules on the labelled scenarios."""
    report = Report(cases.sparkSession, reports, "detector_evaluation")
    scores = score_rules(cases, history)
    report.save_rows(
        scores.select(
            "detector", "tp", "fp", "fn", "tn", "abstained", "precision", "recall"
        )
    )
    return report.finish(
        detector_version=DETECTOR_VERSION,
        scenarios=cases.count(),
        detectors=[row.asDict() for row in report.rows.take(len(DETECTORS))],
    )


def detector_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix, abstention count, precision and recall for both spike rules."""
    return evaluate_rules(
        *read_scenarios(spark, data_dir), Workspace(spark, "evaluation").reports
    ).rows


def detector_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    multipliers: Sequence[int] = (1, 2, 3, 4, 5, 6)
) -> DataFrame:
    """Score the rules at each threshold multiplier in a single pass over the scenarios."""
    return score_rules(*read_scenarios(spark, data_dir), multipliers).drop("abstained")
