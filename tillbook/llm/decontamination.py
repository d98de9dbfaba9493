"""Detect benchmark passages in training texts using spaced seeds, allowing for word substitutions.

A seed is the hash of the words that a fixed mask selects. The masks are chosen so that, wherever the allowed
substitutions fall in a window, at least one mask avoids them all, so no overlap is missed. Training seeds are
joined to benchmark seeds, and each hit is verified word by word against the short context stored with the seed.
A Bloom filter of bounded size discards nearly all training seeds before the join. A benchmark that is too large
for the filter only makes the join larger.

Benchmark items often share a template, so a hit is never paired with each item. Seeds with identical contexts are
verified once. A hot seed, one with very many distinct contexts, is replaced on both sides of the join by refined
seeds that enumerate every possible overlap. The work per hit is therefore bounded independently of the benchmark.
"""

import itertools
import json
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm import documents as docs
from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mixed,
    pattern_hashes,
    matrix_to_list_array,
)
from tillbook.llm.shuffles import broadcast_if_small
from tillbook.llm.texts import Texts
from tillbook.sources.scratch import checkpoint_dataframe

# The Bloom filter has between 2^17 and 2^22 slots of eight bytes, so it never exceeds 32 MiB.
MIN_FILTER_BITS, MAX_FILTER_BITS = 17, 22

# With their contexts, this many seeds take about 50 MB.
MAX_BROADCAST_SEEDS = 200_000

# Above this, trying the 588 refined masks of the default config is cheaper than verifying every context of a seed.
MAX_CONTEXTS = 600

_WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_SEEDS_SCHEMA = (
    f"{docs.KEY_SCHEMA}, seed bigint, position int, n_words int, context array<bigint>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Defines an overlap: ``window`` consecutive words that match an item with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full, and one shorter than every mask never matches.
    In the masks, 1 marks a word that is hashed and 0 a word that is ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks would miss substitutions at the positions {replaced}"
                )

    @property
    def reach(self) -> int:
        """The maximum distance, in words, from the start of an overlap to a seed within it."""
        return self.window - min(map(len, self.masks))


class Overlaps(NamedTuple):
    """``spans`` has the document ``key``, the ``start`` and ``end`` word offsets, and the matched ``item_set``.

    ``item_sets`` has one row per ``item_set`` and ``item_id``.
    """

    spans: DataFrame
    item_sets: DataFrame


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _bloom_slots(seeds: np.ndarray, filter_bits: int) -> np.ndarray:
    return ((seeds * GOLDEN_RATIO_64) >> (64 - filter_bits)).view(np.int64)


def _bloom_bitmasks(seeds: np.ndarray) -> np.ndarray:
    """Return a bitmask of the four bits that each seed sets in its Bloom filter slot."""
    bit_positions = mixed(seeds)[:, None] >> np.array([0, 6, 12, 18], np.uint64) & 63
    return np.bitwise_or.reduce(np.uint64(1) << bit_positions, axis=1)


def _probe_bloom_filter(seeds: np.ndarray, seed_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter may contain."""
    slot_values = seed_filter[_bloom_slots(seeds, len(seed_filter).bit_length() - 1)]
    candidates = np.flatnonzero(slot_values)
    return candidates[
        _bloom_bitmasks(seeds[candidates]) & ~slot_values[candidates] == 0
    ]


def _extract_seeds(
    batch: pa.RecordBatch, matching: MatchConfig, seed_filter: Broadcast | None = None
) -> dict:
    """Extract seeds with their contexts: the hashes of the surrounding words, zero-padded outside the text."""
    texts = Texts.of(
        pc.utf8_lower(
            pc.replace_substring_regex(batch["text"], _NON_ASCII_SEPARATOR, " ")
        )
    )
    words = texts.words(_WORD_BYTES)
    hashes = texts.hashes(words)
    seeds_by_mask = []
    for mask_index, mask in enumerate(matching.masks):
        seeds = pattern_hashes(hashes, _mask_offsets(mask)) + np.uint64(mask_index)
        positions = (
            np.arange(len(seeds))
            if seed_filter is None
            else _probe_bloom_filter(seeds, seed_filter.value)
        )
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        mask_fits = positions + len(mask) <= words.bounds[rows + 1]
        seeds_by_mask.append(
            (seeds[positions[mask_fits]], positions[mask_fits], rows[mask_fits])
        )
    seeds, positions, rows = map(np.concatenate, zip(*seeds_by_mask))
    context_positions = positions[:, None] + np.arange(-matching.reach, matching.window)
    in_bounds = (context_positions >= words.bounds[rows, None]) & (
        context_positions < words.bounds[rows + 1, None]
    )
    return {
        "key": batch["key"].take(rows),
        "seed": seeds.view(np.int64),
        "position": positions - words.bounds[rows],
        "n_words": words.counts[rows],
        "context": matrix_to_list_array(
            hashes.take(context_positions, mode="clip").view(np.int64) * in_bounds
        ),
    }


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    filter_bits = min(
        max((8 * seeds.count()).bit_length(), MIN_FILTER_BITS), MAX_FILTER_BITS
    )

    def compute_slot_flags(batches):
        for batch in batches:
            values = batch["seed"].to_numpy().view(np.uint64)
            yield pa.record_batch(
                [
                    _bloom_slots(values, filter_bits),
                    _bloom_bitmasks(values).view(np.int64),
                ],
                ["slot", "flags"],
            )

    slots = (
        seeds.select("seed")
        .mapInArrow(compute_slot_flags, "slot bigint, flags bigint")
        .groupBy("slot")
    )
    slot_flags = slots.agg(bit_or("flags").alias("flags")).toArrow()
    seed_filter = np.zeros(1 << filter_bits, np.uint64)
    seed_filter[slot_flags["slot"].to_numpy()] = (
        slot_flags["flags"].to_numpy().view(np.uint64)
    )
    return seeds.sparkSession.sparkContext.broadcast(seed_filter)


def _verified_starts(matching: MatchConfig) -> Column:
    """Compare the two contexts of a hit and return the offsets at which an overlap of ``length`` words starts."""
    max_mismatches = when(
        col("length") == matching.window, matching.substitutions
    ).otherwise(0)
    mismatches = zip_with(
        "context",
        "item_context",
        lambda doc_word, item_word: when(
            (doc_word == 0) | (item_word == 0), matching.window + 1
        ).otherwise((doc_word != item_word).cast("int")),
    )

    def find_valid_starts(penalties: Column) -> Column:
        return F.filter(
            lit(list(range(matching.reach + 1))),
            lambda start: aggregate(
                F.slice(penalties, start + 1, "length"), lit(0), lambda acc, x: acc + x
            )
            <= max_mismatches,
        )

    # Wrap the mismatches in a single-element array so they are evaluated once rather than once per start offset.
    return flatten(transform(array(mismatches), find_valid_starts))


def _finer_masks(matching: MatchConfig) -> Column:
    """Enumerate every alignment of an overlap in a context: its ``start``, ``length`` and matching word ``offsets``."""
    lengths = range(matching.window - matching.reach, matching.window + 1)
    masks = [
        {"start": start, "length": length, "offsets": offsets}
        for start, length in itertools.product(range(matching.reach + 1), lengths)
        for offsets in itertools.combinations(
            range(start, start + length),
            length - matching.substitutions * (length == matching.window),
        )
    ]
    return from_json(
        lit(json.dumps(masks)),
        "array<struct<start: int, length: int, offsets: array<int>>>",
    )


def _refine_hot_seeds(
    seeds: DataFrame, hot_seeds: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Replace each hot seed with one seed per refined mask that fits its context. Other seeds get a null ``mask``."""
    mask = col("mask")
    masked = seeds.join(hot_seeds, "seed", "left").withColumn(
        "mask",
        explode_outer(when(col("n_contexts").isNotNull(), _finer_masks(matching))),
    )
    mask_fits = mask.isNull() | ~array_contains(
        F.slice("context", mask["start"] + 1, mask["length"]), 0
    )
    refined_seed = xxhash64(
        mask, transform(mask["offsets"], lambda offset: get("context", offset))
    )
    return masked.filter(mask_fits).withColumn(
        "seed", when(mask.isNull(), col("seed")).otherwise(refined_seed)
    )


def _build_seed_index(
    item_seeds: DataFrame, hot_seeds: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate seeds that verify identically. Return entries with an ``item_set`` digest, and each set's items."""
    is_refined = col("mask").isNotNull()
    seeds = (
        _refine_hot_seeds(item_seeds, hot_seeds, matching)
        .filter(~is_refined | (col("mask.length") == col("length")))
        .withColumn(
            "entry", xxhash64("seed", "length", when(~is_refined, col("context")))
        )
    )
    entry_items = checkpoint_dataframe(
        seeds.groupBy("entry", "seed", "length", "item_id").agg(
            F.min("context").alias("context")
        )
    )
    entries = checkpoint_dataframe(
        entry_items.groupBy("entry", "seed", "length").agg(
            F.min("context").alias("item_context"),
            bit_xor(xxhash64("item_id")).alias("item_set"),
        )
    )
    item_sets = (
        entry_items.join(entries.select("entry", "item_set"), "entry")
        .select("item_set", "item_id")
        .distinct()
    )
    return entries.drop("entry"), item_sets


def find_benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> Overlaps:
    """Return the verified overlaps around all seed hits between the documents and the benchmark.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Words are lowercased runs of letters and digits.
    Adjacent hits produce overlapping spans. A small benchmark is broadcast. With a large one, both sides are
    reshuffled, so adaptive query execution can split partitions skewed by a passage found in very many documents.
    """
    items = benchmark.select(col("item_id").alias("doc_id"), "text").select(
        docs.key(), docs.text()
    )
    item_seeds = checkpoint_dataframe(
        docs.map_texts(items, partial(_extract_seeds, matching=matching), _SEEDS_SCHEMA)
    ).withColumns(
        {"item_id": col("key.doc_id"), "length": least("n_words", lit(matching.window))}
    )
    context_counts = item_seeds.groupBy("seed").agg(
        count_distinct(xxhash64("length", "context")).alias("n_contexts")
    )
    hot_seeds = broadcast_if_small(
        checkpoint_dataframe(context_counts.filter(col("n_contexts") > MAX_CONTEXTS))
    )
    entries, item_sets = _build_seed_index(item_seeds, hot_seeds, matching)

    extract_candidates = partial(
        _extract_seeds, matching=matching, seed_filter=_build_bloom_filter(item_seeds)
    )
    seeds = _refine_hot_seeds(
        docs.map_texts(
            documents.select(docs.key(), docs.text()), extract_candidates, _SEEDS_SCHEMA
        ),
        hot_seeds,
        matching,
    )
    hits = seeds.join(broadcast_if_small(entries, MAX_BROADCAST_SEEDS), "seed")
    verified_hits = hits.withColumn(
        "starts", explode(array(_verified_starts(matching)))
    ).filter(size("starts") > 0)
    context_start = col("position") - matching.reach
    start = context_start + array_min("starts")
    end = context_start + array_max("starts") + col("length")
    return Overlaps(
        verified_hits.select("key", "item_set", start.alias("start"), end.alias("end")),
        item_sets,
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and the sorted matching ``items`` for every row.

    Duplicate rows and rows with null ids each get a result. Null and empty texts on either side never match. An
    item with a null id counts as contamination but is not listed in ``items``. No text is shuffled.
    """
    preceding = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding)), lit(0)
    )
    spans, item_sets = find_benchmark_overlaps(documents, benchmark, matching)
    overlap_stats = (
        spans.withColumn("new_words", new_words)
        .groupBy("key", "item_set")
        .agg(F.sum("new_words").alias("words"))
        .withColumn("words", F.sum("words").over(Window.partitionBy("key")))
        .join(broadcast_if_small(checkpoint_dataframe(item_sets)), "item_set")
        .groupBy("key", "words")
        .agg(sort_array(collect_set("item_id")).alias("items"))
    )
    return (
        documents.select(docs.key())
        .join(overlap_stats, "key", "left")
        .select(
            "key.doc_id",
            col("words").isNotNull().alias("contaminated"),
            coalesce("words", lit(0)).alias("n_overlap_words"),
            coalesce("items", array()).alias("items"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` would not flag, preserving all columns and duplicates."""
    return docs.exclude_by_key(
        documents,
        find_benchmark_overlaps(documents, benchmark, matching)
        .spans.select("key")
        .distinct(),
    )
