import itertools
from random import Random

import numpy as np
import pytest
import xxhash

from tests.builders import values
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_words,
    numbered,
    make_edge_case_rows,
    read_parquet_rows,
    collect_sorted_tuples,
    words_of,
)
from tillbook.llm.queries import simhash_groups
from tillbook.llm.shuffles import interim_tables
from tillbook.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def brute_force_groups(rows: list[dict]) -> list[tuple]:
    fingerprints = [fingerprint(row.get("text")) for row in rows]
    labels = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2 and labels[i] != labels[
            j
        ]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    doc_ids = [row.get("doc_id") for row in rows]
    min_id_by_label = {
        label: doc_id
        for doc_id, label in sorted(
            (pair for pair in zip(doc_ids, labels) if pair[0] is not None)
        )[::-1]
    }
    return sort_rows(
        (doc_id, f"{bits:016x}", min_id_by_label.get(label))
        for doc_id, bits, label in zip(doc_ids, fingerprints, labels)
    )


def test_sample_corpus_groups_match_brute_force(spark, shop_dir):
    expected = brute_force_groups(read_parquet_rows(shop_dir))
    assert collect_sorted_tuples(simhash_groups(spark, shop_dir), "*") == expected
    assert len({group for _, _, group in expected}) < len(expected)


def test_incrementally_edited_texts_are_grouped_transitively(spark):
    rng = Random(2)
    words, texts = generate_words(rng, 1500), []
    for position in range(0, 1200, 20):
        words[position] = "changed"
        texts.append(" ".join(words))
    rows = numbered(rng.sample(texts, len(texts)))
    expected = brute_force_groups(rows)
    assert (
        collect_sorted_tuples(find_near_duplicate_groups(documents(spark, rows)), "*")
        == expected
    )
    assert (
        len({group for _, _, group in expected})
        < len({bits for _, bits, _ in expected}) / 2
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(0, 32), (1, 2), (2, 32), (2, 4), (3, 32)]
)
def test_splits_oversized_buckets_without_losing_pairs(spark, distance, max_bucket):
    rng = Random(distance)
    centre = rng.getrandbits(63)
    variable_bits = rng.sample(range(63), 14)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
        for _ in range(400)
    }
    fingerprints = sorted(
        cluster
        | {bits - 2**63 for bits in list(cluster)[:40]}
        | {rng.getrandbits(63) for _ in range(50)}
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    with interim_tables(spark) as materialize:
        fingerprints_df = materialize(
            spark.createDataFrame(
                [(bits,) for bits in fingerprints], "fingerprint bigint"
            )
        )
        assert (
            values(
                find_near_duplicate_pairs(
                    fingerprints_df, materialize, distance, max_bucket
                ),
                "a",
                "b",
            )
            == expected
        )


def test_edge_case_groups_match_brute_force(odd_documents):
    assert collect_sorted_tuples(
        find_near_duplicate_groups(odd_documents), "*"
    ) == brute_force_groups(make_edge_case_rows())


def test_deduplication_keeps_exactly_one_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = [1, 4, 5, 6, 7, 8, 8, -(2**63), 2**63 - 1, None]
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in expected
    )


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).count() == 0
