"""Quality rules: two fixed thresholds, plus boosted trees trained on labelled documents."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.llm import documents as docs
from tillbook.llm.boosting import BoostingConfig, Forest, fit_forest
from tillbook.llm.statistics import (
    FEATURES,
    MAX_EXAMPLES,
    compute_features,
    sample_labelled_examples,
    logistic,
    compute_text_counts,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Increasing these features must never raise the score, regardless of what the labels suggest.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeat_share": -1,
    "stutter_share": -1,
}

_REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit boosted trees on at most ``max_examples`` labelled documents; see ``sample_labelled_examples``."""
    if unknown := set(monotone_constraints) - set(FEATURES):
        raise ValueError(f"no such features: {sorted(unknown)}")
    examples = sample_labelled_examples(documents, labels, max_examples)
    return fit_forest(
        examples,
        np.array([monotone_constraints.get(name, 0) for name in FEATURES]),
        config,
    )


def _scored(batch: pa.RecordBatch, forest: Forest) -> dict:
    counts = compute_text_counts(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        **counts,
        "score": logistic(forest.log_odds(compute_features(counts))),
    }


def apply_quality_rules(
    documents: DataFrame,
    forest: Forest,
    min_score: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Score each row independently in one scan without a shuffle, including duplicate rows and null ids.

    Words are delimited by ASCII whitespace. The result has ``doc_id`` and:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of ``#*$%&|<>`` characters;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated ones; null and empty texts fail;
    - ``kept``: whether it passes those thresholds and the model's ``score`` is at least ``min_score``.
    """
    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"{name} bigint" for name in _REPORTED_COUNTS),
            "score double",
        ]
    )
    scored = docs.map_texts(
        documents.select(docs.doc_id(), docs.text()),
        partial(_scored, forest=forest),
        schema,
    )
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (col("score") >= min_score)
    return scored.select(
        "doc_id",
        *_REPORTED_COUNTS,
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "score",
    )
