"""Compute text statistics, derive model features from them, and sample labelled training examples."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillbook.llm import documents as docs
from tillbook.llm.arrays import (
    mixed,
    bounds_to_sequence_ids,
    pattern_hashes,
    concat_ranges,
    matrix_to_list_array,
    segment_sums,
)
from tillbook.llm.texts import WHITESPACE, Spans, Texts
from tillbook.sources.scratch import checkpoint_dataframe

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3
MAX_EXAMPLES = 20_000

# Every feature except log_words is a ratio of two counts: (numerator, denominator).
_RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
}
FEATURES = ("log_words", *_RATIO_FEATURES)

_CHARACTER_CLASSES = {
    "word_chars": [
        byte for byte in range(256) if byte not in WHITESPACE and byte >> 6 != 0b10
    ],
    "n_symbols": list(SYMBOLS.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
    "n_punctuation": list(string.punctuation.encode()),
}


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within each text. A hash that occurs n times yields n - 1 pairs."""
    keys = mixed(hashes) + text_ids.view(np.uint64)
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]


def _count_lines(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.lines()
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_ids = bounds_to_sequence_ids(lines.bounds)[has_word]
    _, duplicates = _find_duplicate_pairs(texts.hashes(lines)[has_word], text_ids)
    return {
        "n_lines": segment_sums(has_word, lines.bounds),
        "n_dup_lines": np.bincount(text_ids[duplicates], minlength=len(words.counts)),
    }


def _count_repetitions(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    hashes = texts.hashes(words)
    text_ids = bounds_to_sequence_ids(words.bounds)
    ngram_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    pairs = _find_duplicate_pairs(
        pattern_hashes(hashes, range(REPEAT_WINDOW))[ngram_starts],
        text_ids[ngram_starts],
    )
    in_duplicate_ngram, repeats_previous = np.zeros((2, len(hashes)), bool)
    in_duplicate_ngram[
        ngram_starts[np.concatenate(pairs), None] + np.arange(REPEAT_WINDOW)
    ] = True
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    return {
        "n_repeat_words": segment_sums(in_duplicate_ngram, words.bounds),
        "n_stutters": segment_sums(repeats_previous, words.bounds),
    }


def compute_text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Return per-text counts, keyed by name. Words, lines and n-grams are compared by 64-bit hash."""
    texts = Texts.of(column)
    words = texts.words()
    bin_indices = (
        np.repeat(np.arange(len(column)) * 256, np.diff(texts.bounds)) + texts.codes
    )
    byte_counts = np.bincount(bin_indices, minlength=len(column) * 256).reshape(-1, 256)
    return {
        "n_words": words.counts,
        "n_short_words": segment_sums(
            words.ends - words.starts <= SHORT_WORD_BYTES, words.bounds
        ),
        **{
            name: byte_counts[:, byte_values].sum(axis=1)
            for name, byte_values in _CHARACTER_CLASSES.items()
        },
        **_count_lines(texts, words),
        **_count_repetitions(texts, words),
    }


def compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    ratios = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIO_FEATURES.values()
    ]
    return np.column_stack([np.log1p(counts["n_words"]), *ratios])


class LabelledExamples(NamedTuple):
    features: np.ndarray
    is_good: np.ndarray

    @property
    def has_both_kinds(self) -> bool:
        return 0 < self.is_good.sum() < len(self.is_good)

    @property
    def log_odds(self) -> float:
        return float(np.log(self.is_good.sum() / (~self.is_good).sum()))


def _featurize_batch(batch: pa.RecordBatch) -> dict:
    features = matrix_to_list_array(
        compute_features(compute_text_counts(batch["text"]))
    )
    return {
        "doc_id": batch["doc_id"],
        "is_good": batch["is_good"],
        "features": features,
    }


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LabelledExamples:
    """Sample up to ``max_examples`` labelled documents by id hash and return their features and labels.

    ``labels`` has ``doc_id`` and ``quality``, where quality above 0 marks a good document. Null and unmatched
    labels are ignored, ids with conflicting labels count as bad, and repeated ids are deduplicated.
    """
    valid_labels = labels.select(
        docs.doc_id(), (col("quality").cast("double") > 0).alias("is_good")
    ).dropna()
    matched_labels = checkpoint_dataframe(
        valid_labels.groupBy("doc_id")
        .agg(F.min("is_good").alias("is_good"))
        .join(documents.select(docs.doc_id()), "doc_id", "left_semi")
    )
    # Pre-filter to about twice the sample size so that each task does not emit its own top max_examples rows.
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = matched_labels.filter(
        sample_key <= (2 * max_examples + 100) / max(matched_labels.count(), 1)
    )
    sampled_labels = broadcast(
        candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    )
    labelled_docs = documents.select(docs.doc_id(), docs.text()).join(
        sampled_labels, "doc_id"
    )
    featurized = docs.map_texts(
        labelled_docs,
        _featurize_batch,
        "doc_id bigint, is_good boolean, features array<double>",
    )
    table = (
        featurized.groupBy("doc_id", "is_good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return LabelledExamples(features, table["is_good"].to_numpy().astype(bool))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
