"""Queries that run each operator on a directory of tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id,
text) and ``conversations`` (conv_id, turn, role, text), each in ``NAME.parquet``. Documents have no URL, so
``source`` is used as the host or owner, and ``lang`` within a source as the path or repository.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    get,
    lit,
    sha2,
    size,
    transform,
)

from tillbook.llm.chat_format import format_chats
from tillbook.llm.decontamination import flag_contamination
from tillbook.llm.mixing import plan_mix, summarize_sampled_words
from tillbook.llm.passages import remove_repeated_passages
from tillbook.llm.quality_rules import apply_quality_rules, fit_quality_rules
from tillbook.llm.secret_scan import BASE_PATTERNS, scan_secrets
from tillbook.llm.simhash import find_near_duplicate_groups
from tillbook.llm.site_quality import Site, classify_quality, fit_text_classifier
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import Encoder, get_tokenizer_path
from tillbook.operators.ranking import with_global_rank
from tillbook.sources.scratch import new_scratch_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# This tokenizer preserves whitespace, so every character of a section is accounted for.
COUNTING_TOKENIZER = "byte_bpe_50k.json"

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_site() -> Site:
    return Site(host=col("source"), path=col("lang"))


def assign_source_weights(
    documents: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, sorted by code point with nulls last."""
    ranked = with_global_rank(
        documents.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weight = get(lit(list(weights)), ((col("rank") - 1) % len(weights)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def round_trip_token_files(
    documents: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write token files, by default to a new scratch directory, and read back one row per document."""
    spark = documents.sparkSession
    folder = folder or new_scratch_path(spark, "tokens")
    encoder = Encoder(
        spark, get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir), by_word=True
    )
    write_token_files(documents, folder, encoder, EOS_TOKEN_ID, order)
    return read_token_files(spark, folder, with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, given its text and site, and whether it is kept."""
    documents = read_corpus_table(spark, data_dir)
    classifier = fit_text_classifier(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return classify_quality(documents, classifier, source_site())


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, applying the minimum-cost edits that make its role order valid."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files in id order and return each document's offset, length and checksum."""
    return round_trip_token_files(
        read_corpus_table(spark, data_dir), folder, tokenizer_dir
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: counts by kind and verdict, spans, and a digest of the base pattern spans."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return concat_ws(",", formatted)

    base_kinds = [pattern.name for pattern in BASE_PATTERNS]
    return scan_secrets(
        read_corpus_table(spark, data_dir), owner=col("source"), repository=col("lang")
    ).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
        concat_ws(",", "secrets.verdict").alias("verdicts"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the passages of 50 or more words that duplicate an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and the learned rules."""
    documents = read_corpus_table(spark, data_dir)
    return apply_quality_rules(
        documents,
        fit_quality_rules(documents, read_corpus_table(spark, data_dir, "labels")),
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, in its title and in each of its paragraphs."""
    encoder = Encoder(
        spark, get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir), by_word=True
    )
    return count_tokens(read_corpus_table(spark, data_dir), encoder)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, by how much, and with which items."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards for a mix the same size as the corpus."""
    documents = read_corpus_table(spark, data_dir)
    return summarize_sampled_words(
        plan_mix(documents, assign_source_weights(documents))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))
