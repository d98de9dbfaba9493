"""A quality classifier that combines text features with site priors, using hierarchical empirical Bayes.

The proportion of good documents varies between hosts, and between the paths of a host. A text classifier predicts
each document's probability of being good, and these probabilities are aggregated by path and host. The variance
between sites is estimated from the same aggregates by the method of moments (Jewell's hierarchical credibility
model), and controls how far a sparse path is shrunk toward its host and a sparse host toward the corpus. The
path's leave-one-out estimate then replaces the classifier's own prior.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    tanh,
    try_divide,
    try_parse_url,
    var_pop,
    xxhash64,
)

from tillbook.llm import documents as docs
from tillbook.llm.shuffles import join_group_stats
from tillbook.llm.statistics import (
    FEATURES,
    MAX_EXAMPLES,
    compute_features,
    sample_labelled_examples,
    logistic,
    compute_text_counts,
)
from tillbook.sources.scratch import checkpoint_dataframe

# Bounds on prior strength, as a pseudo-count of documents. The maximum applies when sites show no differences.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e12

# Clip site priors away from 0 and 1 so that strong text evidence can still override them.
MIN_PRIOR = 0.01

_MAX_DEVIATIONS = 8
_NEWTON_STEPS = 50


class TextClassifier(NamedTuple):
    """Logistic regression on standardised text statistics. The last element of ``weights`` is the intercept."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    prior_log_odds: float

    def design(self, features: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (features - self.means) / self.scales, -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        return np.column_stack([z_scores, np.ones(len(features))])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.design(features) @ self.weights


class Site(NamedTuple):
    """Column expressions for the host and path that each row comes from."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> "Site":
        """Extract the host, without a ``www.`` or ``m.`` prefix, and the first directory of the path."""
        host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")
        return cls(
            host, regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)
        )


def fit_text_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    ridge: float = 1.0,
) -> TextClassifier:
    """Fit the classifier on at most ``max_examples`` labelled documents; see ``sample_labelled_examples``.

    If either class has no examples, return a constant classifier that predicts every text as good.
    """
    examples = sample_labelled_examples(documents, labels, max_examples)
    zeros = np.zeros(len(FEATURES))
    if not examples.has_both_kinds:
        default_log_odds = float(np.log((1 - MIN_PRIOR) / MIN_PRIOR))
        return TextClassifier(
            zeros, zeros + 1, np.append(zeros, default_log_odds), default_log_odds
        )
    scales = np.maximum(examples.features.std(axis=0), 0.01)
    classifier = TextClassifier(
        examples.features.mean(axis=0), scales, np.append(zeros, 0), examples.log_odds
    )
    design_matrix = classifier.design(examples.features)
    weights = classifier.weights
    for _ in range(_NEWTON_STEPS):
        probabilities = logistic(design_matrix @ weights)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (examples.is_good - probabilities) - ridge * weights,
        )
        weights = weights + step / max(1, np.abs(step).max())
    return classifier._replace(weights=weights)


def _classify_batch(batch: pa.RecordBatch, classifier: TextClassifier) -> dict:
    log_odds = classifier.log_odds(compute_features(compute_text_counts(batch["text"])))
    passthrough = {name: batch[name] for name in ("key", "host", "path")}
    return {
        **passthrough,
        "chance": logistic(log_odds),
        "evidence": log_odds - classifier.prior_log_odds,
    }


def _aggregate_by_parent(members: DataFrame, *parent_keys: str) -> DataFrame:
    """Compute each parent's total ``weight``, weighted ``mean`` and the sums for estimating between-member variance."""
    weight, mean = col("weight"), col("mean")
    weighted_sum = F.sum(weight * mean)
    return members.groupBy(*parent_keys).agg(
        count("*").alias("n_rows"),
        F.sum(weight).alias("weight"),
        (weighted_sum / F.sum(weight)).alias("mean"),
        (
            F.sum(weight * mean * mean) - weighted_sum * weighted_sum / F.sum(weight)
        ).alias("scatter"),
        (F.sum(weight) - F.sum(weight * weight) / F.sum(weight)).alias("spread_weight"),
    )


def _estimate_prior_strength(parents: DataFrame, noise_variance: float) -> float:
    """Estimate the prior strength in documents, as the noise variance divided by the true between-member variance."""
    excess_scatter, weight = (
        parents.filter(col("n_rows") > 1)
        .agg(
            F.sum(col("scatter") - noise_variance * (col("n_rows") - 1)),
            F.sum("spread_weight"),
        )
        .first()
    )
    if not excess_scatter or excess_scatter < 1e-9:
        return MAX_STRENGTH
    return min(
        max(noise_variance * weight / excess_scatter, MIN_STRENGTH), MAX_STRENGTH
    )


def with_site_priors(predictions: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to a materialized DataFrame with ``host``, ``path`` and ``chance`` columns.

    ``host_prior`` is the expected proportion of good documents given the host's other paths. ``path_prior`` also
    conditions on the path's other documents. This avoids double counting, and a site's only document gets the
    corpus mean.
    """
    paths = checkpoint_dataframe(
        predictions.groupBy("host", "path").agg(
            count("*").alias("n_rows"),
            avg("chance").alias("mean"),
            var_pop("chance").alias("variance"),
        )
    )
    n_rows, mean = col("n_rows"), col("mean")
    pooled_variance = try_divide(F.sum(n_rows * col("variance")), F.sum(n_rows - 1))
    noise_variance = paths.agg(
        coalesce(pooled_variance, var_pop("mean"), lit(0.0))
    ).first()[0]
    path_strength = _estimate_prior_strength(
        _aggregate_by_parent(paths.withColumn("weight", n_rows.cast("double")), "host"),
        noise_variance,
    )

    # A path's weight in its host's mean never exceeds ``path_strength`` documents, however large the path is.
    weighted_paths = paths.withColumn(
        "weight", n_rows * path_strength / (n_rows + path_strength)
    )
    hosts = checkpoint_dataframe(_aggregate_by_parent(weighted_paths, "host"))
    corpus = _aggregate_by_parent(hosts)
    host_strength = _estimate_prior_strength(corpus, noise_variance)
    corpus_mean = corpus.first()["mean"] or 0.0

    host_stats = hosts.select(
        "host", "n_rows", struct("weight", "mean").alias("of_host")
    )
    with_host_stats = join_group_stats(
        weighted_paths.withColumnRenamed("n_rows", "documents"), host_stats, ["host"]
    )
    other_paths_sum = col("of_host.weight") * col("of_host.mean") - col("weight") * mean
    other_paths_weight = col("of_host.weight") - col("weight")
    host_prior = (other_paths_sum + host_strength * corpus_mean) / (
        other_paths_weight + host_strength
    )
    path_stats = with_host_stats.select(
        "host",
        "path",
        col("documents").alias("n_rows"),
        "mean",
        host_prior.alias("host_prior"),
    )

    path_prior = (n_rows * mean - col("chance") + path_strength * col("host_prior")) / (
        n_rows - 1 + path_strength
    )
    with_path_stats = join_group_stats(
        predictions, checkpoint_dataframe(path_stats), ["host", "path"]
    )
    return with_path_stats.select(
        *predictions.columns, "host_prior", path_prior.alias("path_prior")
    )


def _compute_posteriors(
    documents: DataFrame, classifier: TextClassifier, site: Site
) -> DataFrame:
    site_hashes = [
        xxhash64(column.cast("string")).alias(name)
        for name, column in site._asdict().items()
    ]
    predictions = docs.map_texts(
        documents.select(docs.key(), docs.text(), *site_hashes),
        partial(_classify_batch, classifier=classifier),
        f"{docs.KEY_SCHEMA}, host bigint, path bigint, chance double, evidence double",
    )
    prior = least(greatest("path_prior", lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    log_odds = col("evidence") + log(prior / (1 - prior))
    return with_site_priors(checkpoint_dataframe(predictions)).withColumn(
        "quality", F.round((1 + tanh(log_odds / 2)) / 2, 6)
    )


def classify_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    site: Site,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_quality`` (from the text alone), both priors, ``quality`` and ``kept``.

    All rows count toward their sites, including duplicates and rows with a null id. Null counts as a separate host
    or path. A null or empty text is classified normally, with all its statistics zero. Probabilities are rounded
    to six decimal places, and a ``quality`` of exactly ``min_quality`` is kept. No text is shuffled.
    """
    return _compute_posteriors(documents, classifier, site).select(
        "key.doc_id",
        F.round("chance", 6).alias("text_quality"),
        *(F.round(prior, 6).alias(prior) for prior in ("host_prior", "path_prior")),
        "quality",
        (col("quality") >= min_quality).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame,
    classifier: TextClassifier,
    site: Site,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps. Rows with the same id and text are all dropped if any is rejected."""
    return docs.exclude_by_key(
        documents,
        _compute_posteriors(documents, classifier, site).filter(
            col("quality") < min_quality
        ),
    )
