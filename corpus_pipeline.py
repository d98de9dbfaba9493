"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Null and empty texts, duplicate rows, null ids and extra columns are handled as documented by each stage's operator,
and empty input produces empty output. ``sf_dir`` is the directory of the tables named in ``tillbook.llm.queries``.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import MixConfig, build_mixed_corpus, plan_mix
from tillbook.llm.queries import (
    assign_source_weights,
    read_corpus_table,
    source_site,
    round_trip_token_files,
)
from tillbook.llm.shuffles import interim_tables
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.site_quality import drop_low_quality, fit_text_classifier
from tillbook.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and site."""
    classifier = fit_text_classifier(docs, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, source_site())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, to match the source weights, and shuffle their order."""
    return build_mixed_corpus(
        docs,
        plan_mix(docs, assign_source_weights(docs), MixConfig(whole_documents=True)),
    )


def _file_order_columns(docs: DataFrame) -> list[Column]:
    """Return sort keys for Parquet file order, or an empty list if ``docs`` is not read directly from Parquet."""
    try:
        metadata = docs.metadataColumn("_metadata")
        sort_keys = [metadata["file_path"], metadata["row_index"]]
        docs.select(*sort_keys)
    except AnalysisException:
        return []
    return sort_keys


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files and return each row's position in them. Parquet input keeps the mixing stage's row order."""
    return round_trip_token_files(docs, folder, order=_file_order_columns(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet, and return the final stage's output.

    The token files and that output are written to ``tokens`` and ``index`` under ``output_dir``, which defaults
    to a new scratch path in the shared directory. Intermediate tables are deleted at the end.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    *document_stages, (_, last_stage) = STAGES
    with interim_tables(spark) as materialize:
        docs = read_corpus_table(spark, sf_dir)
        for _, stage in document_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir, f"{output_dir}/tokens").write.parquet(
            f"{output_dir}/index"
        )
    return spark.read.parquet(f"{output_dir}/index")
