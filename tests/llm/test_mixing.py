import itertools
import math
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from tests.builders import records, values
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_tuples,
    words_of,
)
from tillbook.llm.mixing import (
    MixConfig,
    build_mixed_corpus,
    plan_mix,
    summarize_sampled_words,
)
from tillbook.llm.queries import assign_source_weights, source_mix
from tillbook.llm.splitting_tree import (
    assign_blocks_to_shards,
    multivariate_hypergeometric,
    permute_positions,
)


def count_words_by_source(rows: list[dict]) -> Counter:
    sizes = Counter()
    for row in rows:
        sizes[row.get("source")] += len(words_of(row.get("text")))
    return sizes


def compute_expected_targets(rows: list[dict]) -> dict:
    sizes = count_words_by_source(rows)
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle([5, 2, 1]),
        )
    )
    capped: dict = {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(capped.values()),
            sum(weights[name] for name in sizes.keys() - capped),
        )
        targets = {name: words_per_weight * weights[name] for name in sizes} | capped
        newly_capped = {
            name: 3 * sizes[name] for name in sizes if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def round_targets(targets: dict) -> Counter:
    return Counter(
        {name: math.floor(target + Fraction(1, 2)) for name, target in targets.items()}
    )


@pytest.fixture(scope="module")
def uneven() -> list[dict]:
    """Return a skewed corpus with a large source, a tiny one, and one capped only after the tiny one's excess is redistributed."""
    rng = Random(9)
    sources = ["a"] * 3 + ["b"] * 21 + ["c"] * 330 + ["d"] * 90 + [None] * 40
    return [
        {
            "doc_id": doc_id,
            "text": generate_text(rng, rng.randint(15, 25)),
            "source": name,
        }
        for doc_id, name in enumerate(sources)
    ]


def test_sample_corpus_sources_meet_exact_word_targets(spark, shop_dir):
    rows = read_parquet_rows(shop_dir)
    results_by_id = {row["doc_id"]: row for row in records(source_mix(spark, shop_dir))}
    sizes = count_words_by_source(rows)
    targets = compute_expected_targets(rows)
    sampled_words = Counter()
    for row in rows:
        result = results_by_id.pop(row["doc_id"])
        source = row["source"]
        assert (result["size"], result["source_size"]) == (
            len(words_of(row["text"])),
            sizes[source],
        )
        assert result["target"] == pytest.approx(float(targets[source]), rel=1e-12)
        assert result["taken"] <= 3 * result["size"]
        sampled_words[source] += result["taken"]
    assert (sampled_words, results_by_id) == (round_targets(targets), {})


def test_mix_matches_plan_regardless_of_partitioning(spark, uneven):
    def collect_mix(partitions: int, seed: int) -> list[dict]:
        corpus_df = documents(spark, uneven, partitions)
        plan = plan_mix(
            corpus_df,
            assign_source_weights(corpus_df),
            MixConfig(block_words=50, shard_blocks=20, seed=seed),
        )
        return records(build_mixed_corpus(corpus_df, plan))

    baseline = collect_mix(partitions=1, seed=0)
    assert count_words_by_source(baseline) == round_targets(
        compute_expected_targets(uneven)
    )
    assert max(Counter(row["doc_id"] for row in baseline).values()) == 3
    assert (
        sum(
            row["source"] != next_row["source"]
            for row, next_row in itertools.pairwise(baseline)
        )
        > len(baseline) / 2
    )
    assert (
        baseline
        == collect_mix(partitions=5, seed=0)
        != collect_mix(partitions=1, seed=1)
    )


def test_whole_document_sampling_is_within_half_a_document_of_targets(spark, uneven):
    corpus_df = documents(spark, uneven)
    mixed_rows = records(
        build_mixed_corpus(
            corpus_df,
            plan_mix(
                corpus_df,
                assign_source_weights(corpus_df),
                MixConfig(whole_documents=True),
            ),
        )
    )
    assert all(row["text"] == uneven[row["doc_id"]]["text"] for row in mixed_rows)
    assert all(
        abs(count_words_by_source(mixed_rows)[name] - target) <= 13
        for name, target in compute_expected_targets(uneven).items()
    )


def test_excludes_sources_without_positive_weight(spark, uneven):
    corpus_df = documents(spark, uneven)
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("b", -1.0), ("c", None), ("z", 9.0)],
        "source string, weight double",
    )
    assert values(
        build_mixed_corpus(corpus_df, plan_mix(corpus_df, weights_df)), "doc_id"
    ) == sorted([0, 1, 2] * 3)


def test_assigns_each_block_once_to_balanced_unbiased_shards(spark):
    quotas = {1: 6000, 2: 3000, 3: 1001, 4: 0}
    quotas_df = spark.createDataFrame(quotas.items(), "stream long, n_blocks long")
    assignments = values(
        assign_blocks_to_shards(quotas_df, shard_blocks=50, seed=0),
        "stream",
        "block",
        "shard",
    )
    assert [row[:2] for row in assignments] == [
        (stream, block) for stream in quotas for block in range(quotas[stream])
    ]
    assert Counter(Counter(row[2] for row in assignments).values()) == {50: 152, 49: 49}
    first_stream_counts = np.bincount([row[2] for row in assignments if row[0] == 1])
    assert first_stream_counts.var() == pytest.approx(50 * 0.6 * 0.4, rel=0.3)
    assert (
        abs(
            np.corrcoef([row[1:3] for row in assignments if row[0] == 1], rowvar=False)[
                0, 1
            ]
        )
        < 0.05
    )


def test_draws_follow_hypergeometric_distribution_at_any_size():
    rng = np.random.default_rng(0)
    counts = np.array([4, 0, 3, 2])
    observed = Counter(
        tuple(multivariate_hypergeometric(rng, counts, 4)) for _ in range(8000)
    )
    for draw, frequency in observed.items():
        assert frequency / 8000 == pytest.approx(
            math.prod(map(math.comb, counts, draw)) / math.comb(9, 4), abs=0.015
        )
    large_draw = multivariate_hypergeometric(rng, np.array([6, 2]) * 10**9, 4 * 10**9)
    assert large_draw.sum() == 4 * 10**9 and abs(large_draw[0] - 3 * 10**9) < 10**5


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_positions_returns_valid_permutation(size):
    assert sorted(
        permute_positions(np.arange(size), np.full(size, size), np.full(size, -5))
    ) == list(range(size))


def test_treats_each_edge_case_row_as_separate_document(odd_documents):
    plan = plan_mix(odd_documents, assign_source_weights(odd_documents))
    sizes = sort_rows(
        (row.get("doc_id"), len(words_of(row.get("text"))))
        for row in make_edge_case_rows()
    )
    assert (
        collect_sorted_tuples(summarize_sampled_words(plan), "doc_id", "size") == sizes
    )
    assert summarize_sampled_words(plan).filter("taken > 3 * size").isEmpty()
    mixed_df = build_mixed_corpus(odd_documents, plan)
    assert mixed_df.columns == odd_documents.columns
    assert count_words_by_source(records(mixed_df)) == round_targets(
        compute_expected_targets(make_edge_case_rows())
    )


def test_empty_input_returns_empty_mix(no_documents):
    assert (
        summarize_sampled_words(
            plan_mix(no_documents, assign_source_weights(no_documents))
        ).count()
        == 0
    )
