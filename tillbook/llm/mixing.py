"""Mix sources by target weight into shards that are each a representative sample of the whole mix.

Each source's documents are concatenated in a seeded random order, once per epoch. That stream is truncated to the
source's target word count and split into equal-sized blocks. The splitting tree assigns blocks to shards, each
document belongs to the block it starts in, and each shard is shuffled independently. Planning uses only ids and
sizes; the text itself is not shuffled until the mix is written out.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    shiftright,
    sort_array,
    split,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm import documents as docs
from tillbook.llm.shuffles import join_group_stats, with_offsets
from tillbook.llm.splitting_tree import assign_blocks_to_shards
from tillbook.llm.texts import Texts
from tillbook.sources.scratch import checkpoint_dataframe

_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, using each document at most ``max_epochs`` times.

    By default, a source's last document is truncated to meet the target word count exactly. With ``whole_documents``,
    it is included in full if at least half of it fits, and dropped otherwise.
    """

    scale: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 512
    whole_documents: bool = False
    seed: int = 0


class MixPlan(NamedTuple):
    """Sampling plan: ``rows`` holds each input row's size and target; ``draws`` has one row per sampled occurrence."""

    rows: DataFrame
    draws: DataFrame


def _stream() -> Column:
    return xxhash64(col("source").cast("string")).alias("stream")


def _count_words(batch: pa.RecordBatch) -> dict:
    return {
        "key": batch["key"],
        "stream": batch["stream"],
        "size": Texts.of(batch["text"]).words().counts,
    }


def _with_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess until no source exceeds its epoch cap."""
    max_words = col("source_size") * config.max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_words = F.sum(
            col("source_size") * config.scale - when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _sample_documents(
    rows_df: DataFrame, sources_df: DataFrame, config: MixConfig
) -> DataFrame:
    quota = F.round("target").cast("bigint")
    size = col("size")
    start = col("offset") + col("epoch") * col("source_size")
    is_sampled = (
        2 * start + size <= 2 * quota if config.whole_documents else start < quota
    )
    sampled_words = size if config.whole_documents else least(size, quota - start)
    sampled_df = (
        rows_df.filter(size > 0)
        .withColumn("epoch", explode(lit(list(range(config.max_epochs)))))
        .filter(is_sampled)
        .withColumns(
            {"words": sampled_words, "block": floor(start / config.block_words)}
        )
    )
    quotas_df = sources_df.select(
        "stream", ceil(quota / config.block_words).alias("n_blocks")
    )
    # Force a sort-merge join: Spark estimates the block count from the much smaller source count and would broadcast.
    sharded_df = sampled_df.join(
        assign_blocks_to_shards(quotas_df, config.shard_blocks, config.seed).hint(
            "merge"
        ),
        ["stream", "block"],
    )
    sort_key = xxhash64("stream", start, lit(config.seed))
    return sharded_df.select(
        "key", "stream", "offset", "size", "words", "shard", sort_key.alias("place")
    )


def plan_mix(
    documents_df: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``documents_df`` using the ``weight`` of each ``source`` in ``weights_df``.

    Sizes are counts of words delimited by ASCII whitespace. A null source is treated as its own source. Sources
    without a positive, finite weight are not sampled, and multiple weights for a source are summed. Texts with no
    words are never sampled. Each row is a separate document, even if its id is null or duplicated. The plan is
    deterministic for the same rows and seed.
    """
    texts_df = documents_df.select(docs.key(), _stream(), docs.text())
    word_counts_df = checkpoint_dataframe(
        docs.map_texts(
            texts_df, _count_words, f"{docs.KEY_SCHEMA}, stream bigint, size bigint"
        )
    )
    weight = col("weight").cast("double")
    valid_weights_df = (
        weights_df.filter((weight > 0) & (weight < math.inf))
        .groupBy(_stream())
        .agg(F.sum(weight).alias("weight"))
    )
    source_sizes_df = word_counts_df.groupBy("stream").agg(
        count("*").alias("n_rows"), F.sum("size").alias("source_size")
    )
    sources_df = _with_targets(
        checkpoint_dataframe(
            source_sizes_df.join(valid_weights_df, "stream", "left").fillna(
                {"weight": 0.0}
            )
        ),
        config,
    )

    # Buckets are ranges of the random sort key, so the bucket count (about sqrt of the row count) does not affect offsets.
    sort_key = xxhash64("key", lit(config.seed))
    bucket = shiftright(sort_key, 63 - word_counts_df.count().bit_length() // 2)
    rows_df = join_group_stats(
        word_counts_df, sources_df.drop("weight"), ["stream"]
    ).withColumns({"lot": sort_key, "bucket": bucket})
    rows_df = with_offsets(rows_df, ["stream"], "bucket", ["lot", "key"], "size")
    rows_df = checkpoint_dataframe(rows_df.drop("lot", "bucket", "n_rows"))
    return MixPlan(rows_df, _sample_documents(rows_df, sources_df, config))


def summarize_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each input row's ``doc_id``, ``size``, source size and target, sampled words (``taken``) and ``shards``."""
    join_keys = ["stream", "offset", "size"]
    sampled_df = plan.draws.groupBy(*join_keys).agg(
        F.sum("words").alias("taken"), sort_array(collect_list("shard")).alias("shards")
    )
    return plan.rows.join(sampled_df, join_keys, "left").select(
        *("key.doc_id", "size", "source_size", "target"),
        coalesce("taken", lit(0)).alias("taken"),
        coalesce("shards", array()).alias("shards"),
    )


def build_mixed_corpus(documents_df: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled occurrence with all input columns, ordered by shard and shuffled within each shard.

    Input rows with the same id, text and source are deduplicated, so one representative is used for all their draws.
    """
    deduplicated_df = docs.deduplicate_by_key(
        docs.with_document_key(documents_df, _stream()), "key", "stream"
    )
    sampled_df = deduplicated_df.join(plan.draws, ["key", "stream"])
    truncated_text = array_join(
        F.slice(split("row.text", _WORD_END), 1, col("words").cast("int")), ""
    )
    row = when(
        col("words") < col("size"), col("row").withField("text", truncated_text)
    ).otherwise(col("row"))
    sharded_df = sampled_df.select(
        "shard", "place", row.alias("row")
    ).repartitionByRange("shard")
    return sharded_df.sortWithinPartitions("shard", "place").select("row.*")
