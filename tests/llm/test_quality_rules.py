from collections import Counter

import numpy as np
import pytest

from tests.builders import records, values
from tests.llm.corpus import (
    documents,
    sort_rows,
    numbered,
    make_edge_case_rows,
    read_parquet_rows,
    collect_sorted_tuples,
    words_of,
)
from tillbook.llm.boosting import BoostingConfig, fit_forest
from tillbook.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tillbook.llm.queries import quality_verdicts, read_corpus_table
from tillbook.llm.statistics import LabelledExamples, sample_labelled_examples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id bigint, quality int"


def counted_by_hand(row: dict) -> tuple:
    text = row.get("text") or ""
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return (
        row.get("doc_id"),
        len(words),
        *counts,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


@pytest.fixture(scope="module")
def lenient(spark, no_documents):
    return fit_quality_rules(no_documents, spark.createDataFrame([], LABELS_SCHEMA))


def test_sample_corpus_counts_match_reference(spark, shop_dir):
    assert collect_sorted_tuples(
        quality_verdicts(spark, shop_dir), *BASE_COLUMNS
    ) == sort_rows(map(counted_by_hand, read_parquet_rows(shop_dir)))


def test_edge_case_counts_match_reference_and_only_base_rules_apply_without_labels(
    odd_documents, no_documents, lenient
):
    expected = [
        (*counts, not counts[-1])
        for counts in map(counted_by_hand, make_edge_case_rows())
    ]
    assert collect_sorted_tuples(
        apply_quality_rules(odd_documents, lenient), *BASE_COLUMNS, "kept"
    ) == sort_rows(expected)
    assert apply_quality_rules(no_documents, lenient).count() == 0


def test_word_count_and_repetition_thresholds_are_inclusive(spark, lenient):
    def make_text(n_distinct: int, n_repeated: int = 0) -> str:
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    rows = numbered(
        [
            make_text(49),
            make_text(50),
            make_text(25, 25),
            make_text(25, 26),
            "a\n\n\na\r\na\n \n a\na",
        ]
    )
    actual = values(
        apply_quality_rules(documents(spark, rows), lenient),
        "doc_id",
        "n_dup_lines",
        "kept",
    )
    assert actual == [
        (0, 0, False),
        (1, 0, True),
        (2, 0, True),
        (3, 0, False),
        (4, 2, False),
    ]


def test_held_out_predictions_match_labels(spark, large_shop_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, large_shop_dir, name)
        for name in ("documents", "labels")
    )
    predictions_df = apply_quality_rules(
        corpus_df, fit_quality_rules(corpus_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out = records(
        predictions_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
            "NOT base_failed"
        )
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row["kept"] == bool(quality)
                    for row in held_out
                    if row["quality"] == quality
                ]
            )
            > 0.98
        )


def test_sampling_respects_max_examples_and_handles_edge_case_labels(
    spark, odd_documents
):
    label_rows = [(None, 1), (1, None), (2, 1), (2, 0), (4, 1), (7, 1), (8, 1), (99, 1)]
    labels_df = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    assert sample_labelled_examples(odd_documents, labels_df).is_good.tolist() == [
        False,
        True,
        True,
        True,
    ]
    assert (
        len(sample_labelled_examples(odd_documents, labels_df, max_examples=2).features)
        == 2
    )


@pytest.fixture(scope="module")
def wavy():
    """Return synthetic examples whose quality trends up with the first feature and down with the second, non-monotonically."""
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = features[:, 0] - features[:, 1] + 0.3 * np.sin(14 * features).sum(axis=1)
    return LabelledExamples(features, signal + rng.normal(0, 0.1, 3000) > 0)


def test_monotonic_constraints_hold_on_non_monotonic_data(wavy):
    def compute_score_deltas(feature: int, constraints: list[int]) -> np.ndarray:
        grid = np.repeat(wavy.features[:50, None], 100, axis=1)
        grid[:, :, feature] = np.linspace(-1, 2, 100)
        return np.diff(
            fit_forest(wavy, np.array(constraints))
            .log_odds(grid.reshape(-1, 3))
            .reshape(50, 100)
        )

    assert compute_score_deltas(0, [0, 0, 0]).min() < -0.1
    assert compute_score_deltas(0, [1, -1, 0]).min() >= -1e-12
    assert compute_score_deltas(1, [1, -1, 0]).max() <= 1e-12


def test_vectorized_scoring_matches_tree_traversal(wavy):
    forest = fit_forest(wavy, np.array([0, 0, 0]), BoostingConfig(trees=30, depth=4))

    def traverse_tree(row: np.ndarray, node: int) -> float:
        while forest.left[node] != node:
            node = (
                forest.left[node]
                if row[forest.feature[node]] <= forest.threshold[node]
                else forest.right[node]
            )
        return forest.value[node]

    expected = [
        forest.base + sum(traverse_tree(row, root) for root in forest.roots)
        for row in wavy.features[:100]
    ]
    assert forest.log_odds(wavy.features[:100]) == pytest.approx(expected)
    assert np.mean((forest.log_odds(wavy.features) > 0) == wavy.is_good) > 0.9
