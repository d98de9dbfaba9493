import itertools
from collections import Counter, defaultdict
from random import Random

import pytest
import regex

from tests.builders import values
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_words,
    numbered,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_tuples,
)
from tillbook.llm import decontamination
from tillbook.llm.decontamination import (
    MatchConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contamination,
)
from tillbook.llm.queries import benchmark_contamination

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def brute_force_flags(rows: list[dict], items: list[tuple]) -> list[tuple]:
    """Compute expected flags by checking every window of each document-item alignment with at least seven matching words."""
    tokenized_items = [tokenize_words(text) for _, text in items]
    inverted_index = defaultdict(list)
    for item_idx, words in enumerate(tokenized_items):
        for item_pos, word in enumerate(words):
            inverted_index[word].append((item_idx, item_pos))
    flags = []
    for row in rows:
        words, covered_positions, matched_ids = (
            tokenize_words(row.get("text")),
            set(),
            set(),
        )
        match_counts = Counter(
            (item_idx, pos - item_pos)
            for pos, word in enumerate(words)
            for item_idx, item_pos in inverted_index.get(word, ())
        )
        for item_idx, offset in (
            alignment for alignment, count in match_counts.items() if count >= 7
        ):
            item_words = tokenized_items[item_idx]
            window_size, max_mismatches = (
                (13, 2) if len(item_words) >= 13 else (len(item_words), 0)
            )
            for start in range(
                max(0, -offset),
                min(len(item_words), len(words) - offset) - window_size + 1,
            ):
                if (
                    sum(
                        words[offset + pos] != item_words[pos]
                        for pos in range(start, start + window_size)
                    )
                    <= max_mismatches
                ):
                    covered_positions.update(
                        range(offset + start, offset + start + window_size)
                    )
                    matched_ids.add(items[item_idx][0])
        flags.append(
            (
                row.get("doc_id"),
                bool(covered_positions),
                len(covered_positions),
                sorted(matched_ids - {None}),
            )
        )
    return sort_rows(flags)


def test_sample_corpus_flags_match_brute_force(spark, shop_dir):
    items = [tuple(row.values()) for row in read_parquet_rows(shop_dir, "benchmark")]
    expected = brute_force_flags(read_parquet_rows(shop_dir), items)
    assert (
        collect_sorted_tuples(benchmark_contamination(spark, shop_dir), "*") == expected
    )
    assert 10 < sum(flag for _, flag, _, _ in expected) < 100


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item_words = [f"word{number}" for number in range(13)]
    substitutions = [
        positions
        for count in range(4)
        for positions in itertools.combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    flags_df = flag_contamination(
        documents(spark, numbered(texts)),
        spark.createDataFrame([(0, " ".join(item_words))], ITEMS_SCHEMA),
    )
    assert values(flags_df, "doc_id", "contaminated") == list(
        enumerate(len(positions) < 3 for positions in substitutions)
    )


@pytest.mark.parametrize("limits", [{}, {"MAX_FILTER_BITS": 1}, {"MAX_CONTEXTS": 0}])
def test_noisy_quote_flags_match_brute_force_with_saturated_filter_or_finer_seeds(
    spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(decontamination, name, limit)
    rng = Random(5)
    items = [generate_words(rng, count) for count in (6, 7, 12, 13, 14, 40, 40)]

    def generate_noisy_quote() -> str:
        quoted_words = rng.choice(items)[rng.choice([0, 0, 0, 3]) :]
        return rng.choice([" ", ", ", "—\n"]).join(
            word.upper() if rng.random() > 0.12 else "x" for word in quoted_words
        )

    rows = numbered(
        f"{generate_text(rng, rng.randrange(3))} “{generate_noisy_quote()}” {generate_noisy_quote()}"
        for _ in range(300)
    )
    item_rows = [(item_id, " ".join(words)) for item_id, words in enumerate(items)]
    flags_df = flag_contamination(
        documents(spark, rows), spark.createDataFrame(item_rows, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(flags_df, "*") == brute_force_flags(rows, item_rows)


def test_span_count_does_not_grow_with_items_sharing_a_template(spark):
    template = [f"shared{number}" for number in range(16)]
    texts = [
        template,
        template[-9:] + ["a7", "b7", "other", "d7"],
        template[-9:] + ["a7", "b8", "c9", "d10"],
    ]
    rows = numbered(map(" ".join, texts))
    span_counts = set()
    for item_count in (610, 700):
        items = [
            (item_id, " ".join([*template, *(f"{word}{item_id}" for word in "abcd")]))
            for item_id in range(item_count)
        ]
        benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
        span_counts.add(
            find_benchmark_overlaps(documents(spark, rows), benchmark_df).spans.count()
        )
    expected = brute_force_flags(rows, items)
    assert (
        collect_sorted_tuples(
            flag_contamination(documents(spark, rows), benchmark_df), "*"
        )
        == expected
    )
    assert ([len(matched_ids) for *_, matched_ids in expected], len(span_counts)) == (
        [700, 1, 0],
        1,
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        MatchConfig(masks=("11111111",))


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, odd_documents, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tillbook.llm.shuffles.MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_rows)
    duplicate_text, null_id_text = (
        " ".join(make_edge_case_rows()[row_idx]["text"].split()[5:25])
        for row_idx in (7, -1)
    )
    items = [
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (None, null_id_text),
    ]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    expected = brute_force_flags(make_edge_case_rows(), items)
    assert (
        collect_sorted_tuples(flag_contamination(odd_documents, benchmark_df), "*")
        == expected
    )
    clean_df = drop_contaminated(odd_documents, benchmark_df)
    assert clean_df.columns == odd_documents.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, flag, _, _ in expected if not flag
    )


def test_empty_inputs_produce_no_overlaps(spark, odd_documents, no_documents):
    assert set(
        values(
            flag_contamination(odd_documents, spark.createDataFrame([], ITEMS_SCHEMA)),
            "contaminated",
        )
    ) == {False}
    assert (
        flag_contamination(
            no_documents, spark.createDataFrame([(1, "a " * 20)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
