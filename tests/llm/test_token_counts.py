import itertools
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.builders import records, values
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_tuples,
)
from tillbook.llm.queries import COUNTING_TOKENIZER, section_token_counts
from tillbook.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    concat_fields,
    sum_tokens_by_section,
)
from tillbook.llm.tokenizing import Encoder, get_tokenizer_path

COUNT_COLUMNS = ("doc_id", "n_tokens", "n_crossing", "n_unassigned", "by_section")


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, get_tokenizer_path(COUNTING_TOKENIZER), by_word=True)


@pytest.fixture(scope="module")
def by_hand():
    """Return a reference counter that maps characters to sections, then assigns each token to a section it overlaps."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))

    def compute_expected_counts(
        doc_id, text, spans=None, rule="largest_overlap"
    ) -> tuple:
        text = text or ""
        if spans is None:
            spans = list(
                itertools.pairwise(
                    [
                        0,
                        *itertools.accumulate(
                            len(line) + 1 for line in text.split("\n")
                        ),
                    ]
                )
            )
        clipped = (
            [min(max(bound or 0, 0), len(text)) for bound in span] for span in spans
        )
        spans = sorted(clipped, key=lambda span: span[0])
        section_by_offset = {
            offset: index
            for index, span in reversed(list(enumerate(spans)))
            for offset in range(*span)
        }
        section_counts, n_crossing = Counter(), 0
        for span in tokenizer.encode(text, add_special_tokens=False).offsets:
            char_sections = [
                section_by_offset[offset]
                for offset in range(*span)
                if offset in section_by_offset
            ] or [None]
            n_crossing += (
                len({section_by_offset.get(offset) for offset in range(*span)}) > 1
            )
            section_by_rule = {
                "first": char_sections[0],
                "last": char_sections[-1],
                "largest_overlap": max(char_sections, key=char_sections.count),
            }
            section_counts[section_by_rule[rule]] += 1
        return (
            doc_id,
            section_counts.total(),
            n_crossing,
            section_counts[None],
            [section_counts[index] for index in range(len(spans))],
        )

    return compute_expected_counts


def summary(counts_df) -> list[tuple]:
    return collect_sorted_tuples(
        counts_df.withColumn("by_section", col("sections.n_tokens")), *COUNT_COLUMNS
    )


def test_sample_corpus_per_line_counts_match_reference(spark, shop_dir, by_hand):
    expected = sort_rows(
        by_hand(row["doc_id"], row["text"]) for row in read_parquet_rows(shop_dir)
    )
    assert summary(section_token_counts(spark, shop_dir)) == expected


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_counts_match_reference_when_sections_split_tokens_overlap_or_leave_gaps(
    spark, encoder, by_hand, rule
):
    rng = Random(10)

    def generate_span() -> tuple:
        start = rng.randint(-3, 70)
        return rng.choice([start] * 9 + [None]), rng.choice(
            [start + rng.randint(-1, 9)] * 9 + [None]
        )

    rows = [
        (
            doc_id,
            f"{generate_text(rng, 5)} 😀 international news today",
            [generate_span() for _ in range(doc_id % 25)],
        )
        for doc_id in range(300)
    ]
    input_rows = [
        (doc_id, text, [None, *(("part", *span) for span in spans)] if doc_id else None)
        for doc_id, text, spans in rows
    ]
    docs_df = spark.createDataFrame(
        input_rows,
        "doc_id long, text string, parts array<struct<n: string, a: int, b: int>>",
    )
    expected = sort_rows(by_hand(*row, rule) for row in rows)
    assert summary(count_tokens(docs_df, encoder, col("parts"), rule)) == expected
    assert sum(row[2] for row in expected) > 500


@pytest.mark.parametrize(
    ("rule", "question", "answer"),
    [("first", 3, 1), ("last", 2, 2), ("largest_overlap", 2, 2)],
)
def test_token_spanning_two_fields_is_counted_once(
    spark, encoder, rule, question, answer
):
    text, sections = concat_fields(
        "", question=lit("Yes? "), missing=lit(None), answer=lit("Quite so")
    )
    docs_df = spark.range(2).select(
        col("id").alias("doc_id"), text.alias("text"), sections.alias("fields")
    )
    totals_df = sum_tokens_by_section(
        count_tokens(docs_df, encoder, col("fields"), rule)
    )
    assert values(totals_df, "name", "n_tokens") == [
        ("answer", 2 * answer),
        ("missing", 0),
        ("question", 2 * question),
    ]


def test_edge_case_counts_match_reference(
    odd_documents, no_documents, encoder, by_hand
):
    counts_df = count_tokens(odd_documents, encoder)
    assert summary(counts_df) == sort_rows(
        by_hand(row.get("doc_id"), row.get("text")) for row in make_edge_case_rows()
    )
    [null_text_row] = records(counts_df.filter("doc_id = 1"))
    assert null_text_row["sections"] == [
        {"name": "title", "start": 0, "end": 0, "n_tokens": 0}
    ]
    assert count_tokens(no_documents, encoder).count() == 0
