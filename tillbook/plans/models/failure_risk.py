"""Predict an order's failure probability from its product, amounts, city and payment method.

An increase in failures may only reflect a riskier order mix. Per-order probabilities distinguish that
from a real failure spike. Feature hashing keeps the model size independent of the catalogue, needs no
vocabulary, and handles null and unseen values like any other.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    log2,
    signum,
    sqrt,
    when,
)

from tillbook.functions.clock import (
    ONE_MINUTE,
    floor_timestamp,
    timestamp_ntz_literal,
    local_to_utc,
)
from tillbook.functions.spike_rules import (
    FAILURE_MARGIN,
    FLAGGED,
    INSUFFICIENT,
    MIN_CURRENT_ORDERS,
    NORMAL,
    SIGMAS,
)
from tillbook.operators.raw_orders import filter_countable_orders
from tillbook.plans import defaults
from tillbook.sources.datasets import Workspace, read_table
from tillbook.sources.scratch import checkpoint_dataframe
from tillbook.sources.tables import RAW_ORDERS

_CATEGORICAL_COLUMNS = ("payment_method", "city", "product", "category")
_NUMERIC_COLUMNS = ("quantity", "unit_price", "total_amount")
_LEVEL_COLUMNS = [
    f"{name}_level" for name in (*_CATEGORICAL_COLUMNS, *_NUMERIC_COLUMNS)
]
_NUM_FEATURES = 2**15

# The L2 penalty has the weight of a fixed number of orders, which shrinks rare values toward the mean.
_REGULARIZATION = 30.0
_MAX_ITERATIONS = 25
_PROBABILITY_EPSILON = 1e-6


def _log2_bucket(name: str) -> Column:
    """Bucket a numeric column on a signed log2 scale to limit the effect of outliers."""
    value = col(name).cast("double")
    return signum(value) * ceil(log2(F.abs(value) + 1))


def _with_levels(orders: DataFrame) -> DataFrame:
    values = [*map(col, _CATEGORICAL_COLUMNS), *map(_log2_bucket, _NUMERIC_COLUMNS)]
    levels = (
        coalesce(concat(lit("is "), value.cast("string")), lit("missing"))
        for value in values
    )
    return orders.withColumns(dict(zip(_LEVEL_COLUMNS, levels)))


def _with_features(levels: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=_LEVEL_COLUMNS, outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(levels)


def label_orders(raw_orders: DataFrame) -> DataFrame:
    """Filter to raw orders with a timestamp and a known status, and add the ``failed`` label."""
    return filter_countable_orders(raw_orders).withColumn(
        "failed", col("status") == "failed"
    )


def train_failure_model(orders: DataFrame, model_path: str) -> LogisticRegressionModel:
    """Fit and save a regularized logistic regression on ``label_orders`` output; return the reloaded model.

    Orders are scanned once: those with identical features and label are aggregated into one weighted
    example, and training iterates only over the examples. As in the spike rule, smoothing adds one failure
    and one success, here with all features missing, so a model can be fitted even on single-class data.
    """
    smoothing_rows = orders.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("failed")
    )
    smoothed = _with_levels(
        orders.unionByName(smoothing_rows, allowMissingColumns=True)
    )
    weighted = smoothed.groupBy(
        *_LEVEL_COLUMNS, col("failed").cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    examples = checkpoint_dataframe(weighted)
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / examples.agg(F.sum("weight")).first()[0],
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    estimator.fit(_with_features(examples)).save(model_path)
    # Reload to drop the training summary: it references the session, which cannot always be serialized to executors.
    return LogisticRegressionModel.load(model_path)


def with_failure_probability(
    orders: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add ``failure_probability``, which lies strictly between 0 and 1."""
    probability = (
        _PROBABILITY_EPSILON
        + (1 - 2 * _PROBABILITY_EPSILON) * vector_to_array("probability")[1]
    )
    scored = model.transform(_with_features(_with_levels(orders)))
    return scored.select(*orders.columns, probability.alias("failure_probability"))


def check_failures_against_expected(scored_orders: DataFrame) -> DataFrame:
    """Compare each minute's failure count with the count expected from its orders' failure probabilities.

    Uses the failure rule's threshold, with the minute's mean probability in place of the trailing rate.
    """
    probability = col("failure_probability")
    order_count = col("order_count")
    window_start = floor_timestamp(local_to_utc("event_timestamp"), ONE_MINUTE).alias(
        "window_start"
    )
    margin = greatest(
        count("*") * FAILURE_MARGIN,
        sqrt(F.sum(probability * (1 - probability))) * SIGMAS,
    )
    minute_totals = scored_orders.groupBy(window_start).agg(
        count("*").alias("order_count"),
        count_if("failed").alias("failed_order_count"),
        F.sum(probability).alias("expected_failures"),
        (F.sum(probability) + margin).alias("failure_limit"),
    )
    exceeds_limit = col("failed_order_count") > col("failure_limit")
    status = (
        when(order_count < MIN_CURRENT_ORDERS, INSUFFICIENT)
        .when(exceeds_limit, FLAGGED)
        .otherwise(NORMAL)
    )
    return minute_totals.withColumn("status", status)


def _score_held_out_orders(
    spark: SparkSession, data_dir: str, split: datetime
) -> DataFrame:
    orders = label_orders(read_table(spark, data_dir, RAW_ORDERS))
    is_training = col("event_timestamp") < timestamp_ntz_literal(split)
    model = train_failure_model(
        orders.filter(is_training), f"{Workspace(spark, 'failure-model').root}/model"
    )
    return with_failure_probability(orders.filter(~is_training), model)


def order_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = defaults.FAILURE_MODEL_SPLIT,
) -> DataFrame:
    """Train on orders before ``split`` (local time) and predict the failure probability of the rest."""
    return _score_held_out_orders(spark, data_dir, split).select(
        "event_id", "failed", "failure_probability"
    )


def risk_adjusted_failure_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    split: datetime = defaults.FAILURE_MODEL_SPLIT,
) -> DataFrame:
    """Check each minute from ``split`` onward, flagging those with more failures than their order mix explains."""
    return check_failures_against_expected(
        _score_held_out_orders(spark, data_dir, split)
    )
