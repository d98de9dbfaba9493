"""Assign each source's blocks to shards, equivalent to a global shuffle but without shuffling the blocks.

The root of the splitting tree holds every source's block quota. Each node samples exactly enough blocks to fill
the left half of its shards from a multivariate hypergeometric distribution over its sources, and assigns the rest
to the right half. Each shard therefore gets a disjoint range of draw indices per source, which a per-source
permutation maps to block indices. Every node seeds its own random generator, so the result is deterministic
regardless of partitioning and task retries.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from tillbook.llm.arrays import mixed
from tillbook.operators.joins import repartition_across_cores

# Tree levels expanded per pass; the resulting nodes (up to 64 per input node) are then shuffled across tasks.
LEVELS_PER_PASS = 6

_NODE_SCHEMA = "first_shard bigint, end_shard bigint, stream bigint, n_blocks bigint, first_draw bigint, draws bigint"
_FEISTEL_ROUNDS = 4


class _Tree(NamedTuple):
    blocks: int
    shards: int
    seed: int

    def blocks_before(self, shard: int) -> int:
        return self.blocks * shard // self.shards


def multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for a uniform sample of ``sample_size`` items, drawn without replacement.

    Unlike NumPy's implementation, this supports billions of items. Bernoulli sampling gives approximately the
    right size, then uniformly chosen items are removed or added to make it exact.
    """
    sampled_counts = rng.binomial(counts, sample_size / max(counts.sum(), 1))
    surplus = int(sampled_counts.sum()) - sample_size
    pool = sampled_counts if surplus > 0 else counts - sampled_counts
    items = rng.choice(int(pool.sum()), abs(surplus), replace=False)
    adjustments = np.bincount(
        np.searchsorted(np.cumsum(pool), items, "right"), minlength=len(counts)
    )
    return sampled_counts - np.sign(surplus) * adjustments


def permute_positions(
    positions: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Apply a keyed permutation of ``range(size)`` to each position, using a Feistel network with cycle walking."""
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    permuted = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        bits = half_bits[pending]
        key = keys[pending].view(np.uint64)
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (mixed(right ^ key, round_index) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].view(np.int64) >= sizes[pending]]
    return permuted.view(np.int64)


def _expand_node(node: pa.Table, tree: _Tree) -> pa.Table:
    node = node.sort_by("stream")

    def split_range(
        start: int, end: int, first_draws: np.ndarray, draws: np.ndarray, levels: int
    ) -> Iterator[pa.Table]:
        if end - start == 1 or not levels:
            shard_columns = [np.full(len(draws), start), np.full(len(draws), end)]
            columns = [
                *shard_columns,
                node["stream"],
                node["n_blocks"],
                first_draws,
                draws,
            ]
            yield pa.table(columns, node.column_names).filter(draws > 0)
            return
        mid = (start + end) // 2
        rng = np.random.default_rng([tree.seed % 2**64, start, end])
        left_draws = multivariate_hypergeometric(
            rng, draws, tree.blocks_before(mid) - tree.blocks_before(start)
        )
        yield from split_range(start, mid, first_draws, left_draws, levels - 1)
        yield from split_range(
            mid, end, first_draws + left_draws, draws - left_draws, levels - 1
        )

    shard_range = (node[name][0].as_py() for name in ("first_shard", "end_shard"))
    return pa.concat_tables(
        split_range(
            *shard_range,
            node["first_draw"].to_numpy(),
            node["draws"].to_numpy(),
            LEVELS_PER_PASS,
        )
    )


def _resolve_drawn_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = permute_positions(
            *(batch[name].to_numpy() for name in ("draw", "n_blocks", "permutation"))
        )
        yield pa.record_batch(
            [batch["stream"], blocks, batch["first_shard"]],
            ["stream", "block", "shard"],
        )


def assign_blocks_to_shards(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to every ``block``, given materialized ``quotas`` of ``n_blocks`` per ``stream``.

    Uses the fewest shards possible with at most ``shard_blocks`` blocks each. Shard sizes differ by at most one.
    """
    total_blocks = quotas.agg(F.sum("n_blocks")).first()[0] or 0
    tree = _Tree(total_blocks, max(-(-total_blocks // shard_blocks), 1), seed)
    zero = lit(0).cast("bigint")
    nodes = quotas.filter(col("n_blocks") > 0).select(
        zero.alias("first_shard"),
        (zero + tree.shards).alias("end_shard"),
        *("stream", "n_blocks"),
        zero.alias("first_draw"),
        col("n_blocks").alias("draws"),
    )
    expand_node = partial(_expand_node, tree=tree)
    for _ in range(0, (tree.shards - 1).bit_length(), LEVELS_PER_PASS):
        nodes = (
            repartition_across_cores(nodes, "first_shard")
            .groupBy("first_shard")
            .applyInArrow(lambda node: expand_node(node), _NODE_SCHEMA)
        )
    draw = explode(sequence("first_draw", col("first_draw") + col("draws") - 1))
    draws = repartition_across_cores(nodes, "first_shard").select(
        "first_shard",
        "stream",
        "n_blocks",
        xxhash64("stream", lit(seed)).alias("permutation"),
        draw.alias("draw"),
    )
    return draws.mapInArrow(
        _resolve_drawn_blocks, "stream bigint, block bigint, shard bigint"
    )
