"""Prefix filtering to prune the candidate sources of a passage without false negatives.

Two runs have a Jaccard similarity of 0.8 only if each shares at least 80% of its shingles with the other. A run with
too many unshared shingles can therefore be skipped, and any other run shares one of its rarest with its source.
"""

from operator import sub

import numpy as np

from tillbook.llm.arrays import (
    first_occurrence_indices,
    concat_ranges,
    run_bounds,
    stable_sort_with_indices,
)

# Floating-point error must not exclude a run that lies exactly on the threshold.
TOLERANCE = 1e-6


def find_true_spans(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()


def find_true_spans_by_sequence(
    mask: np.ndarray, sequences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values, split at sequence boundaries."""
    bounds = run_bounds(mask, sequences)
    [true_runs] = mask[bounds[:-1]].nonzero()
    return bounds[true_runs], bounds[true_runs + 1] - bounds[true_runs]


def _boundary_penalties(positions: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return the penalty to subtract from each position's prefix score so that no run crosses a boundary."""
    bounds = np.concatenate([[0], is_boundary.nonzero()[0] + 1, [len(positions)]])
    return (2.0 * (bounds[:-1] + bounds[1:])).repeat(bounds[1:] - bounds[:-1])


def _candidate_run_mask(
    is_shared: np.ndarray,
    unshared: np.ndarray,
    width: int,
    min_similarity: float,
    is_open: np.ndarray | None,
    sequences: np.ndarray | None,
) -> np.ndarray:
    """Compute the ``may_be_similar`` mask. ``unshared`` selects the first occurrence of each unshared shingle."""
    [positions] = is_shared.nonzero()
    unshared_flags = np.zeros(len(is_shared), np.int64)
    unshared_flags[unshared] = 1
    prefix_scores = (1 - min_similarity) * np.arange(
        len(positions)
    ) - min_similarity * unshared_flags.cumsum()[positions]
    is_boundary = positions[1:] - positions[:-1] > (
        len(is_shared) if is_open is None else width // 2 + 1
    )
    if sequences is not None:
        is_boundary |= np.diff(sequences[positions]) != 0
    if is_boundary.any():
        prefix_scores = prefix_scores - _boundary_penalties(positions, is_boundary)
    suffix_max = np.maximum.accumulate(prefix_scores[::-1]) + (1 - min_similarity)
    # A run starting inside a block of shared shingles is contained in the run starting at the block's first shingle.
    is_block_start = np.ones(len(positions), bool)
    is_block_start[1:] = is_boundary | (positions[1:] - positions[:-1] > 1)
    [block_starts] = is_block_start.nonzero()
    starts = positions[block_starts]
    ends = (
        positions[
            len(positions)
            - 1
            - suffix_max.searchsorted(prefix_scores[block_starts] - TOLERANCE)
        ]
        + 1
    )
    is_candidate = ends - starts >= width
    if is_open is not None:
        [open_positions] = (is_open & is_shared).nonzero()
        is_candidate &= open_positions.searchsorted(ends) > open_positions.searchsorted(
            starts
        )
    run_ends = np.zeros(len(is_shared), np.int64)
    run_ends[starts[is_candidate]] = ends[is_candidate]
    return np.maximum.accumulate(run_ends) > np.arange(len(is_shared))


def may_be_similar(
    shingles: np.ndarray,
    is_shared: np.ndarray,
    width: int,
    min_similarity: float,
    is_open: np.ndarray | None = None,
    sequences: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of the shingles in runs that have enough shared shingles to reach ``min_similarity``.

    A run has at least ``width`` shingles, and starts and ends with a shared one. On the copy side, ``is_open`` marks
    the shingles that still need a source. A run must then contain a shared open shingle and no gap longer than half
    of ``width``. To process many texts at once, concatenate them and pass each shingle's ascending text index in
    ``sequences``.
    """
    if sequences is None and is_shared.all():
        return np.full(
            len(shingles), len(shingles) >= width and (is_open is None or is_open.any())
        )
    unshared = first_occurrence_indices(shingles, (~is_shared).nonzero()[0], sequences)
    return _candidate_run_mask(
        is_shared, unshared, width, min_similarity, is_open, sequences
    )


def map_to_first_occurrence(shingles: np.ndarray, sequences: np.ndarray) -> np.ndarray:
    """Return the index of each shingle's first occurrence in the same sequence."""
    sorted_shingles, order = stable_sort_with_indices(shingles)
    bounds = run_bounds(sorted_shingles, sequences[order])
    first_indices = np.empty(len(order), np.int64)
    first_indices[order] = order[bounds[:-1]].repeat(np.diff(bounds))
    return first_indices


def select_rarest_probes(
    shingles: np.ndarray,
    counts: np.ndarray,
    is_open: np.ndarray,
    width: int,
    min_similarity: float,
    sequences: np.ndarray | None = None,
) -> np.ndarray:
    """Return sorted probe indices such that every source of a run with an open shingle contains at least one probe.

    ``counts`` holds each shingle's frequency, or 0 if no source can contain it. The rarest shingles are selected in
    growing batches until the rest cannot form a similar run. The open shingles are used instead if their total
    frequency is no higher. Probes are selected independently for each of the ``sequences``.
    """
    sequences = np.zeros(len(shingles), np.int64) if sequences is None else sequences
    first_indices = map_to_first_occurrence(shingles, sequences)
    pending = np.arange(len(shingles))
    batch_size = 1
    is_first = first_indices == pending
    n_sequences = sequences.max(initial=0) + 1
    is_selected, is_probe = np.zeros((2, len(shingles)), bool)
    while len(pending):
        is_eligible = (counts[pending] > 0) & ~is_selected[first_indices[pending]]
        sequence_ids = sequences[pending]
        in_runs = _candidate_run_mask(
            is_eligible,
            is_first[pending] & ~is_eligible,
            width,
            min_similarity,
            is_open[pending],
            sequence_ids,
        )
        positions = pending[is_eligible & in_runs]
        batch_size = min(2 * batch_size, 2**30)
        bounds = run_bounds(sequences[positions])
        rare = positions[
            counts[positions]
            < 2
            * np.minimum.reduceat(counts[positions], bounds[:-1]).repeat(
                np.diff(bounds)
            )
        ]
        rare = rare[np.lexsort((counts[rare], ~is_open[rare], sequences[rare]))]
        bounds = run_bounds(sequences[rare])
        selected = rare[
            concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), batch_size))
        ]
        is_probe[first_occurrence_indices(shingles, selected, sequences)] = is_selected[
            first_indices[selected]
        ] = True
        pending = pending[
            (np.bincount(sequences[selected], minlength=n_sequences) > 0)[sequence_ids]
        ]
    probe_sets = open_probes, rare_probes = first_occurrence_indices(
        shingles, np.flatnonzero(is_open), sequences
    ), np.flatnonzero(is_probe)
    use_open = np.less_equal(
        *(
            np.bincount(sequences[probes], counts[probes], n_sequences)
            for probes in probe_sets
        )
    )
    return np.sort(
        np.append(
            open_probes[use_open[sequences[open_probes]]],
            rare_probes[~use_open[sequences[rare_probes]]],
        )
    )


def find_candidate_pairs(
    shingles: np.ndarray, bounds: np.ndarray, width: int, min_similarity: float
) -> np.ndarray:
    """Return the indices of pairs where both sides pass ``may_be_similar``. A pair's sides are stored consecutively."""
    sides = np.arange(len(bounds) - 1, dtype=np.int32).repeat(np.diff(bounds))
    sorted_shingles, order = stable_sort_with_indices(shingles)
    sorted_sides = sides[order]
    group_bounds = run_bounds(sorted_shingles, sorted_sides >> 1)
    in_both = sorted_sides[group_bounds[:-1]] != sorted_sides[group_bounds[1:] - 1]
    is_shared = np.empty(len(order), bool)
    is_shared[order] = in_both.repeat(np.diff(group_bounds))
    unshared = order[group_bounds[:-1][~in_both]]
    starts, _ = find_true_spans_by_sequence(
        _candidate_run_mask(is_shared, unshared, width, min_similarity, None, sides),
        sides,
    )
    return np.flatnonzero(
        np.bincount(sides[starts], minlength=len(bounds) - 1).reshape(-1, 2).all(axis=1)
    )


def passes_overlap_filter(
    query: np.ndarray, source: np.ndarray, width: int, min_similarity: float
) -> bool:
    """Check that each side has ``width`` consecutive shingles with no more unshared ones than the total overlap allows."""
    sides = query.tolist(), source.tolist()
    distinct = set(sides[0])
    shared = distinct.intersection(sides[1])
    if len(shared) + TOLERANCE < min_similarity * (
        width - (len(query) - len(distinct))
    ):
        return False
    max_unshared = int(
        len(shared) * (1 - min_similarity) / max(min_similarity, TOLERANCE) + TOLERANCE
    )
    for side in (side for side in sides if len(side) - len(shared) > max_unshared):
        unshared = {
            shingle: position
            for position, shingle in enumerate(side)
            if shingle not in shared
        }
        positions = [-1, *sorted(unshared.values()), len(side)]
        if (
            len(unshared) > max_unshared
            and max(map(sub, positions[max_unshared + 1 :], positions)) <= width
        ):
            return False
    return True
