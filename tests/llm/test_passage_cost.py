"""Test that passage search batches windows, pairs and excerpts, with the same results as processing them individually."""

from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, numbered, generate_text
from tillbook.llm import alignment, passages
from tillbook.llm.arrays import (
    lengths_to_bounds,
    bounds_to_sequence_ids,
    stable_sort_with_indices,
)
from tillbook.llm.passages import PassageSearchConfig
from tillbook.llm.prefix_filter import may_be_similar, select_rarest_probes
from tillbook.llm.shuffles import interim_tables


def test_linked_windows_use_one_row_per_document(spark):
    duplicates_df = documents(spark, numbered([generate_text(Random(1), 1000)] * 10))
    with interim_tables(spark) as materialize:
        assert (
            passages._find_linked_windows(
                duplicates_df, PassageSearchConfig(), materialize
            ).count()
            == 10
        )


def test_filters_chunk_excerpts_in_one_batch(monkeypatch):
    cuts = pa.array(
        [[]] * 100, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    )
    keys = [{"doc_id": doc_id, "text_hash": 0} for doc_id in range(100)]
    excerpts = {
        "key": keys,
        "start": [7] * 100,
        "shingles": [np.arange(60).tobytes()] * 100,
        "cuts": cuts,
    }
    chunk = pa.record_batch(
        passages._build_shingle_chunk(pa.record_batch(excerpts), PassageSearchConfig())
    )
    holders = {
        "is_shared": np.ones(6000, bool),
        "source_id": np.zeros(6000, int),
        "n_rows": np.full(6000, 100),
    }
    monkeypatch.setattr(
        passages, "may_be_similar", filter_spy := Mock(wraps=may_be_similar)
    )
    spans = pa.table(
        passages._extract_candidate_spans(chunk, holders, PassageSearchConfig())
    ).to_pylist()
    assert all(
        (span["start"], span["shingles"]) == (7, list(range(60))) for span in spans
    )
    assert [span["key"] for span in spans if not span["open"]] == keys
    assert [span["key"] for span in spans if span["open"]] == keys[1:]
    assert filter_spy.call_count == 2


def test_merges_overlapping_windows_into_regions_regardless_of_batch_size():
    # Each window is (document ID, first position, number of additional positions, hash function, source ID).
    windows = [
        (1, 0, 9, 0, 1),
        (1, 10, 9, 1, 1),
        (2, 300, 5, 0, 1),
        (2, 305, 9, 1, 1),
        (2, 360, 1, 2, 2),
    ]
    windows += [
        (2, 408, 9, 0, 1),
        *((2, 10 + function, 20, function, 0) for function in range(5)),
    ]
    windows += [(3, 0, 0, 0, 2), (3, 0, 3, 4, 2)]
    columns = dict(
        zip(["doc_id", "position", "span", "function", "source_id"], zip(*windows)),
        back=[0] * 13,
    )
    list_columns = {
        name: [[value] for value in column] for name, column in columns.items()
    }
    table = pa.table(
        {**list_columns, "shift": list_columns["back"], "doc_id": columns["doc_id"]}
    )

    def make_region(start, end, source_id, last, fully_shared=()):
        link = {"source_id": source_id, "shift": 0, "first": start, "last": last}
        return {
            "start": start,
            "end": end,
            "links": [link],
            "fully_shared": list(fully_shared),
        }

    for batch_size in (1, 2, 5, 13):
        batches = passages._rebatch_by_document(iter(table.to_batches(batch_size)))
        assert [
            row
            for batch in batches
            for row in pa.table(
                passages._sweep_regions(batch, PassageSearchConfig())
            ).to_pylist()
        ] == [
            {
                "doc_id": 2,
                "regions": [
                    make_region(10, 80, 0, 34, [{"first": 14, "last": 30}]),
                    make_region(300, 407, 1, 314),
                ],
            },
            {"doc_id": 3, "regions": [make_region(0, 49, 2, 3)]},
        ]


def generate_edited_texts(
    rng: np.random.Generator, vocab_size: int
) -> list[np.ndarray]:
    """Generate slices of one synthetic shingle sequence, with up to about a third of each slice's shingles replaced."""
    base_shingles = rng.integers(vocab_size, size=200)
    excerpts = [base_shingles[rng.integers(30) : rng.integers(200)] for _ in range(120)]
    return [
        excerpt
        + vocab_size * (rng.random(len(excerpt)) < rng.choice([0, 0.03, 0.1, 0.33]))
        for excerpt in excerpts
    ]


@pytest.mark.parametrize("kinds", [40, 10**9])
def test_batched_verification_matches_per_pair_runs(kinds, monkeypatch):
    texts = generate_edited_texts(np.random.default_rng(2), kinds)
    bounds = lengths_to_bounds([len(text) for text in texts])
    actual = list(
        alignment.find_similar_runs_for_pairs(
            np.concatenate(texts), bounds, np.zeros(60, int), 46, 0.8
        )
    )
    monkeypatch.setattr(alignment, "_COUNTS_AT_ONCE", 0)
    pairs = enumerate(zip(texts[::2], texts[1::2]))
    assert (
        actual
        == [
            (index, run)
            for index, pair in pairs
            for run in alignment.find_similar_runs(*pair, 0, 46, 0.8)
        ]
        != []
    )


@pytest.mark.parametrize("kinds", [40, 10**9])
def test_concatenated_texts_match_per_text_spans_and_probes(kinds):
    rng = np.random.default_rng(3)
    texts_with_counts = [
        (text, (text % 7 + 1) * (text < kinds))
        for text in generate_edited_texts(rng, kinds)
    ]
    texts = [
        (text, counts, (counts > 0) & (rng.random(len(text)) < rng.random()))
        for text, counts in texts_with_counts
    ]
    shingles, counts, is_open = map(np.concatenate, zip(*texts))
    bounds = lengths_to_bounds([len(text) for text, _ in texts_with_counts])
    expected_masks = [
        may_be_similar(text, text_counts > 0, 46, 0.8, text_is_open)
        for text, text_counts, text_is_open in texts
    ]
    assert np.array_equal(
        may_be_similar(
            shingles, counts > 0, 46, 0.8, is_open, bounds_to_sequence_ids(bounds)
        ),
        np.hstack(expected_masks),
    )
    expected_probes = [
        offset + select_rarest_probes(*text, 46, 0.8)
        for offset, text in zip(bounds, texts)
    ]
    assert np.array_equal(
        select_rarest_probes(
            shingles, counts, is_open, 46, 0.8, bounds_to_sequence_ids(bounds)
        ),
        np.hstack(expected_probes),
    )


@pytest.mark.parametrize("dtype", [np.int64, np.uint64])
@pytest.mark.parametrize("reach", [50, 2**62])
def test_stable_sort_orders_values_differing_only_in_low_bits(dtype, reach):
    values = np.tile(np.random.default_rng(4).integers(-reach, reach, 500), 2).view(
        dtype
    )
    sorted_values, indices = stable_sort_with_indices(values)
    assert np.array_equal(indices, values.argsort(kind="stable")) and np.array_equal(
        sorted_values, values[indices]
    )
