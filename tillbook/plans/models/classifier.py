"""A logistic regression spike classifier, trained on labelled scenarios and compared with the fixed rules.

The rule's prediction enters the model as a log-odds offset, and training learns corrections to it for
weak spikes, low-volume minutes and missing history. With few labels, regularization keeps the
corrections small, and with none the model falls back to the rule. Each detector has its own
coefficients; they share one feature vector so that a single fit trains both.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    asinh,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    size,
    struct,
    try_divide,
    when,
)

from tillbook.functions import spike_rules
from tillbook.functions.spike_rules import (
    DETECTORS,
    FAILURE_DETECTOR,
    FLAGGED,
    INSUFFICIENT,
)
from tillbook.operators.spikes import apply_detectors
from tillbook.plans import defaults
from tillbook.plans.detection.evaluation import (
    confusion_metrics,
    detector_label,
    with_scenario_baseline,
)
from tillbook.sources.datasets import Workspace, read_scenarios
from tillbook.sources.files import SharedPath
from tillbook.sources.reports import Report
from tillbook.sources.scratch import cached, checkpoint_dataframe

_RULE_LOG_ODDS = 1.0
_REGULARIZATION = 10.0
_MAX_ITERATIONS = 10

# Fraction of mean revenue added to the standard deviation, so that a zero-variance history gives finite scores.
_DEVIATION_FLOOR = 0.05


def _log_ratio(
    value: Column, baseline: Column, lower_bound: float, upper_bound: float
) -> Column:
    clipped = least(
        greatest(log((value + 1) / (baseline + 1)), lit(lower_bound)), lit(upper_bound)
    )
    return when(baseline > 0, clipped).otherwise(0.0)


def _failure_features() -> Column:
    """Build four failure spike features, scaled to similar ranges because they share one regularization penalty."""
    rate = spike_rules.failure_rate()
    excess_rate = rate - spike_rules.smoothed_baseline_failure_rate()
    scaled_z_score = asinh(excess_rate / spike_rules.failure_rate_standard_error())
    return array(scaled_z_score, 5 * excess_rate, 5 * rate, log1p("failed_order_count"))


def _revenue_features() -> Column:
    """Build four revenue spike features, scaled to ranges similar to the failure features."""
    revenue = col("completed_revenue").cast("double")
    mean = spike_rules.mean_revenue()
    smoothed_stddev = spike_rules.revenue_stddev() + _DEVIATION_FLOOR * mean
    return array(
        coalesce(asinh(try_divide(revenue - mean, smoothed_stddev)), lit(0.0)),
        3 * _log_ratio(revenue, mean, -1.0, 2.0),
        _log_ratio(
            col("order_count"),
            try_divide("baseline_orders", "baseline_windows"),
            -2.0,
            2.0,
        ),
        (mean == 0).cast("double"),
    )


def build_scenario_examples(cases: DataFrame, history: DataFrame) -> DataFrame:
    """Build one example per case and detector, with features from only the case and the preceding hour."""
    detections = apply_detectors(
        with_scenario_baseline(cases, history),
        "scenario_id",
        "window_start",
        "failure_label",
        "revenue_label",
        _failure_features().alias("failure_evidence"),
        _revenue_features().alias("revenue_evidence"),
    )
    is_flagged = col("status") == FLAGGED
    has_insufficient_data = col("status") == INSUFFICIENT
    common_features = array(
        lit(1.0), is_flagged.cast("double"), has_insufficient_data.cast("double")
    )
    failure = concat(common_features, "failure_evidence")
    revenue = concat(common_features, "revenue_evidence")
    features = when(
        col("detector") == FAILURE_DETECTOR,
        concat(failure, array_repeat(lit(0.0), size(revenue))),
    ).otherwise(concat(array_repeat(lit(0.0), size(failure)), revenue))
    return detections.select(
        "scenario_id",
        "window_start",
        "detector",
        col("status").alias("rule_status"),
        when(is_flagged, _RULE_LOG_ODDS)
        .otherwise(-_RULE_LOG_ODDS)
        .alias("rule_log_odds"),
        array_to_vector(features).alias("features"),
        detector_label().cast("double").alias("label"),
    )


@dataclass(frozen=True)
class SpikeClassifier:
    """Logistic regression on top of the fixed rules. ``corrections`` is None if there were no labelled examples."""

    corrections: GeneralizedLinearRegressionModel | None

    @classmethod
    def train(cls, examples: DataFrame) -> "SpikeClassifier":
        labelled = examples.filter(col("label").isNotNull()).select(
            "features", "rule_log_odds", "label"
        )
        with cached(labelled):
            example_count = labelled.count()
            if not example_count:
                return cls(None)
            estimator = GeneralizedLinearRegression(
                family="binomial",
                offsetCol="rule_log_odds",
                predictionCol="score",
                fitIntercept=False,
                regParam=_REGULARIZATION / example_count,
                maxIter=_MAX_ITERATIONS,
                tol=0.01,
            )
            return cls(estimator.fit(labelled))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "SpikeClassifier":
        if SharedPath(spark, f"{location}/untrained").exists():
            return cls(None)
        return cls(GeneralizedLinearRegressionModel.load(location))

    def save(self, spark: SparkSession, location: str) -> None:
        if self.corrections is None:
            SharedPath(spark, f"{location}/untrained").create()
        else:
            self.corrections.save(location)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``score``, the probability of a real spike, and ``predicted``."""
        if self.corrections is None:
            scored = examples.withColumn("score", 1 / (1 + exp(-col("rule_log_odds"))))
        else:
            scored = self.corrections.transform(examples)
        return scored.withColumn("predicted", col("score") >= 0.5)


def train_and_compare(
    cases: DataFrame,
    history: DataFrame,
    split: datetime,
    model_location: str,
    reports_dir: str,
) -> Report:
    """Train on the cases before ``split``, save the model, and compare it with the rules on the held-out cases.

    The report's rows are the held-out predictions.
    """
    spark = cases.sparkSession
    examples = checkpoint_dataframe(build_scenario_examples(cases, history))
    classifier = SpikeClassifier.train(examples.filter(col("window_start") < split))
    classifier.save(spark, model_location)

    held_out = classifier.score(examples.filter(col("window_start") >= split))
    is_spike = col("label") == 1
    comparison = held_out.groupBy("detector").agg(
        struct(*confusion_metrics(is_spike, col("predicted"))).alias("model"),
        struct(*confusion_metrics(is_spike, col("rule_status") == FLAGGED)).alias(
            "rule"
        ),
    )
    report = Report(spark, reports_dir, "spike_classifier")
    report.rows = held_out.select(
        "scenario_id", "detector", "score", "predicted", "rule_status"
    )
    detector_metrics = [
        row.asDict(recursive=True)
        for row in comparison.orderBy("detector").take(len(DETECTORS))
    ]
    return report.finish(
        model=model_location,
        held_out_from=split.isoformat(),
        detectors=detector_metrics,
    )


def spike_classifier(
    spark: SparkSession, data_dir: str, *, split: datetime = defaults.CLASSIFIER_SPLIT
) -> DataFrame:
    """Return the trained model's score and the fixed rule's status for every held-out case and detector."""
    workspace = Workspace(spark, "spike-classifier")
    return train_and_compare(
        *read_scenarios(spark, data_dir),
        split,
        f"{workspace.root}/model",
        workspace.reports,
    ).rows
