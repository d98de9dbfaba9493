"""Candidate pair verification: align two excerpts to find their similar runs of shingles."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_bounds,
    has_duplicates,
    fast_isin,
    unique_with_inverse,
)
from tillbook.llm.ordered_runs import ordered_runs, find_similar_chains
from tillbook.llm.prefix_filter import (
    find_candidate_pairs,
    passes_overlap_filter,
    find_true_spans,
)

# Exact-match runs are batched so that the cumulative count matrix has roughly this many elements.
_COUNTS_AT_ONCE = 1 << 15


class SimilarRun(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def _matches(target: np.ndarray, source: np.ndarray, shift: int) -> np.ndarray:
    """Return (target, source) indices of shared shingles, preferring the expected source index over the first match."""
    order = source.argsort(kind="stable")
    first_indices = order.take(source[order].searchsorted(target), mode="clip")
    expected_indices = np.minimum(
        np.maximum(np.arange(shift, shift + len(target)), 0), len(source) - 1
    )
    source_indices = np.where(
        source[expected_indices] == target, expected_indices, first_indices
    )
    [target_indices] = (source[source_indices] == target).nonzero()
    return np.array([target_indices, source_indices[target_indices]]).T


def _find_previous_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the index of each shingle's previous occurrence, or -1 if there is none."""
    order = np.argsort(shingles, kind="stable")
    duplicate_indices = np.flatnonzero(shingles[order[1:]] == shingles[order[:-1]])
    previous = np.full(len(shingles), -1)
    previous[order[duplicate_indices + 1]] = order[duplicate_indices]
    return previous


def _scored(
    target: np.ndarray, source: np.ndarray, start: int, end: int, first: int, stop: int
) -> SimilarRun:
    target_set = set(target[start:end].tolist())
    source_set = set(source[first:stop].tolist())
    overlap = len(target_set & source_set)
    return SimilarRun(
        start, end, first, stop, overlap / (len(target_set) + len(source_set) - overlap)
    )


def _find_matching_runs(
    target: np.ndarray, source: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Return the target and source bounds of the exact-match runs for each distinct shift in ``matches``."""
    runs = []
    match_start = int(matches[0, 0])
    match_end = int(matches[-1, 0]) + 1
    for shift in set((matches[:, 1] - matches[:, 0]).tolist()):
        start = max(match_start, -shift)
        end = min(match_end, len(source) - shift)
        for left, right in find_true_spans(
            target[start:end] == source[start + shift : end + shift]
        ):
            runs.append(
                (
                    start + left,
                    start + right,
                    start + shift + left,
                    start + shift + right,
                )
            )
    return np.array(sorted(runs, key=itemgetter(0, 2)))


def _make_distinct_counter(
    mask: np.ndarray, previous: np.ndarray
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function counting distinct shingles selected by ``mask``, from a column of starts to rows of ends."""
    is_duplicate = mask & (previous >= 0)
    prefix_counts = lengths_to_bounds(mask)
    duplicate_offsets = lengths_to_bounds(is_duplicate)
    previous_indices = np.append(-1, previous[is_duplicate])

    def count_distinct(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        counts = prefix_counts[ends] - prefix_counts[starts]
        if len(previous_indices) > 1:
            duplicate_counts = (previous_indices >= starts).cumsum(
                axis=1, dtype=np.int32
            )
            counts -= duplicate_counts.take(
                duplicate_offsets[ends]
                + len(previous_indices) * np.arange(len(starts))[:, None]
            )
        return counts

    return count_distinct


def _source_bounds(
    runs: np.ndarray, start_run_ids: np.ndarray, end_run_ids: np.ndarray
) -> np.ndarray:
    """Return source bounds for ascending start and end runs: between each pair, and enclosing all runs in between."""
    source_starts, source_ends = bounds = np.empty(
        (2, 2, len(start_run_ids), len(end_run_ids)), np.int64
    )
    source_starts[0], source_ends[0] = runs[start_run_ids, 2:3], runs[end_run_ids, 3]
    offset = max(start_run_ids[0] - 1, 0)
    _, _, run_starts, run_ends = runs[offset : max(end_run_ids[-1], offset) + 1].T
    is_included = np.arange(len(run_ends)) + offset >= start_run_ids[:, None]
    columns = np.maximum(end_run_ids - offset, 0)
    source_starts[1] = np.minimum.accumulate(
        np.where(is_included, run_starts, run_ends.max()), axis=1
    ).take(columns, axis=1)
    source_ends[1] = np.maximum.accumulate(is_included * run_ends, axis=1).take(
        columns, axis=1
    )
    return bounds


def _find_longest_similar_runs(
    target: np.ndarray,
    source: np.ndarray,
    matches: np.ndarray,
    width: int,
    min_similarity: float,
) -> Iterator[SimilarRun]:
    """Yield the longest similar run starting at each exact-match run, unless an earlier result already covers it.

    Adding a shingle to both sides never lowers their similarity, so only exact-match run boundaries need checking.
    The source span lies between the same two runs or, for reordered text, encloses all runs in between. Cumulative
    counts give an upper bound on the similarity, which prunes candidates before the exact set comparison.
    """
    runs = _find_matching_runs(target, source, matches)
    is_shared = np.zeros(len(target), bool)
    is_shared[matches[:, 0]] = True
    previous = _find_previous_occurrences(target)
    count_shared = _make_distinct_counter(is_shared, previous)
    count_target_only = _make_distinct_counter(~is_shared, previous)
    count_source_only = _make_distinct_counter(
        ~fast_isin(source, target[is_shared]), _find_previous_occurrences(source)
    )
    ends, end_indices = unique_with_inverse(runs[:, 1])
    covered_end = 0
    batch_size = _COUNTS_AT_ONCE // max(len(target), len(source), len(runs)) + 1
    for batch_start in range(0, len(runs), batch_size):
        starts = runs[batch_start : batch_start + batch_size, :1]
        if max(starts[0, 0] + width, covered_end + 1) > ends[-1]:
            return
        overlap = count_shared(starts, ends)
        target_size = np.maximum(overlap + count_target_only(starts, ends), 1)
        passes_prefilter = (ends >= np.maximum(starts + width, covered_end + 1)) & (
            overlap / target_size >= min_similarity
        )
        [rows] = passes_prefilter.any(axis=1).nonzero()
        if not len(rows):
            continue
        start_run_ids, [end_run_ids] = (
            batch_start + rows,
            passes_prefilter.any(axis=0)[end_indices].nonzero(),
        )
        overlap, target_size, passes_prefilter = (
            matrix[rows].take(end_indices[end_run_ids], axis=1)
            for matrix in (overlap, target_size, passes_prefilter)
        )
        source_starts, source_ends = _source_bounds(runs, start_run_ids, end_run_ids)
        union_size = target_size + np.maximum(
            count_source_only(runs[start_run_ids, 2:3], source_ends), 0
        )
        is_candidate = (
            passes_prefilter
            & (source_ends - source_starts >= width)
            & (overlap / union_size >= min_similarity)
        )
        _, rows, columns = indices = np.unravel_index(
            np.flatnonzero(is_candidate), is_candidate.shape
        )
        candidates = np.array(
            [
                start_run_ids[rows],
                runs[end_run_ids[columns], 1],
                source_starts[indices],
                source_ends[indices],
            ]
        )
        while candidates.size:
            start_run_id = candidates[0].min()
            for bounds in sorted(
                set(zip(*candidates[1:, candidates[0] == start_run_id].tolist())),
                reverse=True,
            ):
                if (
                    run := _scored(target, source, int(runs[start_run_id, 0]), *bounds)
                ).similarity >= min_similarity:
                    covered_end = run.end
                    yield run
                    break
            candidates = candidates[
                :, (candidates[0] > start_run_id) & (candidates[1] > covered_end)
            ]


def _is_verbatim(
    target: np.ndarray, source: np.ndarray, shift: int, width: int
) -> bool:
    return (
        len(target) >= width
        and shift >= 0
        and target.tobytes() == source[shift : shift + len(target)].tobytes()
    )


def _align_pair(
    target: np.ndarray,
    source: np.ndarray,
    shift: int,
    width: int,
    min_similarity: float,
) -> Iterator[SimilarRun]:
    if _is_verbatim(target, source, shift, width):
        yield SimilarRun(0, len(target), shift, shift + len(target), 1.0)
    elif (
        not has_duplicates(target)
        and (runs := ordered_runs(target.tolist(), source.tolist())) is not None
    ):
        yield from map(
            SimilarRun._make, find_similar_chains(runs, width, min_similarity)
        )
    else:
        yield from find_similar_runs_by_sets(
            target, source, shift, width, min_similarity
        )


def find_similar_runs(
    target: np.ndarray,
    source: np.ndarray,
    shift: int,
    width: int,
    min_similarity: float,
) -> Iterator[SimilarRun]:
    """Yield runs of at least ``width`` shingles on both sides with a Jaccard similarity of at least ``min_similarity``.

    ``target[i]`` is expected near ``source[i + shift]``. A run starts and ends with a shared shingle and has no gap
    longer than half of ``width``. The results may overlap, and together they cover all qualifying runs.
    """
    if _is_verbatim(target, source, shift, width) or passes_overlap_filter(
        target, source, width, min_similarity
    ):
        yield from _align_pair(target, source, shift, width, min_similarity)


def find_similar_runs_for_pairs(
    shingles: np.ndarray,
    bounds: np.ndarray,
    shifts: np.ndarray,
    width: int,
    min_similarity: float,
) -> Iterator[tuple[int, SimilarRun]]:
    """Batch version of ``find_similar_runs`` yielding (pair index, run). ``shingles`` alternates targets and sources.

    Pairs with insufficient overlap are pruned in bulk before alignment.
    """
    for pair_index in find_candidate_pairs(
        shingles, bounds, width, min_similarity
    ).tolist():
        start, middle, end = bounds[2 * pair_index : 2 * pair_index + 3].tolist()
        for run in _align_pair(
            shingles[start:middle],
            shingles[middle:end],
            int(shifts[pair_index]),
            width,
            min_similarity,
        ):
            yield pair_index, run


def find_similar_runs_by_sets(
    target: np.ndarray,
    source: np.ndarray,
    shift: int,
    width: int,
    min_similarity: float,
) -> Iterator[SimilarRun]:
    """Find similar runs by set comparison, the ``find_similar_runs`` fallback for reordered or repetitive text."""
    all_matches = _matches(target, source, shift)
    [gaps] = (all_matches[1:, 0] - all_matches[:-1, 0] > width // 2 + 1).nonzero()
    for matches in (
        all_matches[left:right]
        for left, right in pairwise([0, *(gaps + 1).tolist(), len(all_matches)])
    ):
        if len(matches) < 2 or matches[-1, 0] + 1 - matches[0, 0] < width:
            continue
        (start, source_start), (end, source_end) = (
            matches.min(axis=0).tolist(),
            (matches.max(axis=0) + 1).tolist(),
        )
        full_run = _scored(target, source, start, end, source_start, source_end)
        if source_end - source_start >= width and full_run.similarity >= min_similarity:
            yield full_run
        else:
            yield from _find_longest_similar_runs(
                target, source, matches, width, min_similarity
            )
