"""Compare a copy with a source using runs of matching shingles instead of individual shingles.

If neither side has duplicate shingles and the matching runs appear in the same order in both, all shingle set sizes
can be derived from the run bounds. The cost of a comparison then depends on the number of edits, not on text length.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_bounds,
    bounds_to_sequence_ids,
    concat_ranges,
    stable_sort_with_indices,
)
from tillbook.llm.prefix_filter import TOLERANCE

# Each run is [copy_start, copy_end, source_start, source_end], with exclusive ends.
EqualRuns = list[list[int]]

_HALF_BITS = 32


def ordered_runs(
    copy_shingles: list[int], source_shingles: list[int]
) -> EqualRuns | None:
    """Return the matching runs of a copy and a source, or None if they are out of order or a shingle is duplicated."""
    source_positions = dict(zip(source_shingles, range(len(source_shingles))))
    if len(source_positions) < len(source_shingles) or len(set(copy_shingles)) < len(
        copy_shingles
    ):
        return None
    runs, copy_end, source_end = [], -1, -1
    for copy_pos, source_pos in enumerate(map(source_positions.get, copy_shingles)):
        if source_pos is None:
            continue
        if source_pos < source_end:
            return None
        if copy_pos != copy_end or source_pos != source_end:
            runs.append(run := [copy_pos, copy_pos, source_pos, source_pos])
        run[1] = copy_end = copy_pos + 1
        run[3] = source_end = source_pos + 1
    return runs


class RunsBySource(Sequence):
    """Lazy sequence of each source's matching runs with a copy.

    An item is None where ``is_tangled`` is set, which indicates out-of-order runs or duplicate shingles.
    """

    def __init__(self, runs: np.ndarray, holders: np.ndarray, has_conflict: np.ndarray):
        self._runs = runs
        self._holders = holders
        self.is_tangled = has_conflict.tolist()
        self._bounds = holders.searchsorted(np.arange(len(has_conflict) + 1)).tolist()

    def __len__(self) -> int:
        return len(self.is_tangled)

    def __getitem__(self, source_idx: int) -> EqualRuns | None:
        if self.is_tangled[source_idx]:
            return None
        return self._runs[
            :, self._bounds[source_idx] : self._bounds[source_idx + 1]
        ].T.tolist()

    def outlines(
        self, width: int, min_similarity: float
    ) -> dict[int, list[tuple[int, int]]]:
        """Return, per source, the (start, furthest end) spans in the copy that bound any ``find_similar_chains`` match."""
        copy_starts, copy_ends, source_starts, source_ends = self._runs
        weight = min_similarity / (1 + min_similarity)
        cum_overlap = (copy_ends - copy_starts).cumsum()
        start_scores, end_scores = cum_overlap - (copy_ends - copy_starts) - weight * (
            copy_starts + source_starts
        ), cum_overlap - weight * (copy_ends + source_ends)
        # Integer scores stay exact when each source is offset far below the previous one. Rounding favours keeping a chain.
        source_offsets = self._holders << 42
        start_scores, end_scores = (
            np.floor(scores * 256).astype(np.int64) - source_offsets
            for scores in (start_scores, end_scores)
        )
        last_runs = (
            len(end_scores)
            - 1
            - np.maximum.accumulate(end_scores[::-1]).searchsorted(start_scores - 1)
        )
        candidates = np.flatnonzero(
            (self._holders[last_runs] == self._holders)
            & (copy_ends[last_runs] - copy_starts >= width)
        )
        spans_by_source = {}
        for source_idx, start, end in zip(
            self._holders[candidates].tolist(),
            copy_starts[candidates].tolist(),
            copy_ends[last_runs[candidates]].tolist(),
        ):
            spans_by_source.setdefault(source_idx, []).append((start, end))
        return spans_by_source


class SourceIndex:
    """Inverted index of source shingles, sorted once so that a copy can be matched against all sources together."""

    def __init__(self, sources: Sequence[np.ndarray]):
        lengths = np.array([len(source) for source in sources])
        shingles, order = stable_sort_with_indices(np.concatenate(sources))
        source_indices = bounds_to_sequence_ids(lengths_to_bounds(lengths))[order]
        # Pad each source with one unused position so its last run cannot merge with the next source's first run.
        self._origins = lengths_to_bounds(lengths + 1)
        positions = order + source_indices
        is_first = np.ones(len(order), bool)
        is_first[1:] = (shingles[1:] != shingles[:-1]) | (
            source_indices[1:] != source_indices[:-1]
        )
        self._shingles = shingles[is_first]
        self._places = positions[is_first]
        self._holders = source_indices[is_first]
        duplicate_indices = np.flatnonzero(~is_first)
        self._earlier = positions[duplicate_indices - 1]
        self._again = positions[duplicate_indices]
        self._repeats = np.sort(np.concatenate([self._earlier, self._again]))

    def least_variety(self, width: int) -> np.ndarray:
        """Return, per source, a lower bound on the distinct shingle count of any window of ``width`` shingles."""
        is_within_window = self._again - self._earlier < width
        duplicate_positions = np.sort(self._again[is_within_window])
        previous_positions = np.sort(self._earlier[is_within_window])
        # The duplicate count peaks in a window that ends on a duplicate, so only those windows are checked.
        duplicate_counts = np.arange(
            1, len(duplicate_positions) + 1
        ) - previous_positions.searchsorted(duplicate_positions - width, "right")
        max_duplicates = np.zeros(len(self._origins) - 1, np.int64)
        np.maximum.at(
            max_duplicates,
            self._origins.searchsorted(duplicate_positions, "right") - 1,
            duplicate_counts,
        )
        return width - max_duplicates

    def _entries(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated indices of entries matching ``shingles``, and the number of sources containing each."""
        starts = self._shingles.searchsorted(shingles)
        counts = self._shingles.searchsorted(shingles, "right") - starts
        return concat_ranges(starts, counts), counts

    def shifts(
        self,
        copy_shingles: np.ndarray,
        probes: np.ndarray,
        n_sources: int,
        min_overlaps: np.ndarray,
    ) -> dict[int, int]:
        """Map each source containing one of ``copy_shingles[probes]`` to the alignment offset of its first matching probe.

        Only the first ``n_sources`` sources are considered. A source is skipped if it shares fewer distinct shingles
        with the copy than its entry in ``min_overlaps``.
        """
        sorted_shingles = np.sort(copy_shingles)
        entries, _ = self._entries(
            sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]
        )
        is_candidate = (
            np.bincount(self._holders[entries], minlength=len(min_overlaps))
            >= min_overlaps - TOLERANCE
        )
        is_candidate[n_sources:] = False
        if not is_candidate.any():
            return {}
        probes = np.sort(probes)
        entries, counts = self._entries(copy_shingles[probes])
        first_matches = np.full(len(min_overlaps), len(entries))
        np.minimum.at(first_matches, self._holders[entries], np.arange(len(entries)))
        source_indices = np.flatnonzero(is_candidate & (first_matches < len(entries)))
        first_matches = first_matches[source_indices]
        offsets = (
            self._places[entries[first_matches]]
            - self._origins[source_indices]
            - probes.repeat(counts)[first_matches]
        )
        return dict(zip(source_indices.tolist(), offsets.tolist()))

    def ordered_runs(
        self, copy_shingles: np.ndarray, candidate_sources: Sequence[int] | None = None
    ) -> RunsBySource:
        """Return each source's matching runs with the copy, or None if they are out of order or a shingle is duplicated.

        If ``candidate_sources`` is given, only the sources at those indices are compared.
        """
        order = copy_shingles.argsort()
        sorted_shingles = copy_shingles[order]
        source_has_conflict = np.zeros(len(self._origins) - 1, bool)
        if (sorted_shingles[1:] == sorted_shingles[:-1]).any():
            return RunsBySource(
                np.zeros((4, 0), np.int64), np.zeros(0, np.int64), ~source_has_conflict
            )
        entries, counts = self._entries(sorted_shingles)
        matches = self._places[entries] << _HALF_BITS | order.repeat(counts)
        if candidate_sources is not None:
            is_candidate = np.zeros(len(self._origins), bool)
            is_candidate[candidate_sources] = True
            matches = matches[is_candidate[self._holders[entries]]]
        matches.sort()
        is_boundary = np.ones(len(matches) + 1, bool)
        is_boundary[1:-1] = matches[1:] - matches[:-1] != (1 << _HALF_BITS) + 1
        bounds = np.flatnonzero(is_boundary)
        (positions, copy_starts), lengths = (
            np.divmod(matches[bounds[:-1]], 1 << _HALF_BITS),
            bounds[1:] - bounds[:-1],
        )
        source_indices = self._origins.searchsorted(positions, "right") - 1
        source_starts = positions - self._origins[source_indices]
        copy_ends = copy_starts + lengths

        non_final_runs = np.flatnonzero(source_indices[1:] == source_indices[:-1])
        scan_ends = positions + lengths
        scan_ends[non_final_runs] = positions[non_final_runs + 1]
        run_has_conflict = self._repeats.searchsorted(
            scan_ends
        ) > self._repeats.searchsorted(positions)
        run_has_conflict[non_final_runs] |= (
            copy_starts[non_final_runs + 1] < copy_ends[non_final_runs]
        )
        source_has_conflict[source_indices[run_has_conflict]] = True
        return RunsBySource(
            np.array([copy_starts, copy_ends, source_starts, source_starts + lengths]),
            source_indices,
            source_has_conflict,
        )


def _iter_chains(runs: EqualRuns, width: int) -> Iterator[tuple[EqualRuns, list[int]]]:
    """Split runs at gaps over ``width // 2`` and yield chains spanning at least ``width``, with cumulative run lengths."""
    chain_start = 0
    for chain_end, (_, copy_end, _, _) in enumerate(runs, 1):
        if chain_end == len(runs) or runs[chain_end][0] - copy_end > width // 2:
            if copy_end - runs[chain_start][0] >= width:
                chain = runs[chain_start:chain_end]
                yield chain, [0, *accumulate([run[1] - run[0] for run in chain])]
            chain_start = chain_end


def _find_furthest_ends(
    start_scores: list[float], end_scores: list[float]
) -> list[int]:
    """For each run, return the index of the last run whose end score is at least this run's start score."""
    suffix_maxima = list(accumulate(reversed(end_scores), max))
    last_run = len(end_scores) - 1
    return [
        last_run - bisect_left(suffix_maxima, score - TOLERANCE)
        for score in start_scores
    ]


def find_candidate_chains(
    runs: EqualRuns, is_eligible: bytearray, width: int, min_similarity: float
) -> list[EqualRuns]:
    """Return the runs within each span of the copy that ``may_be_similar`` flags as a candidate."""
    candidates = []
    for chain, cum_overlap in _iter_chains(runs, width):
        cum_eligible = [
            0,
            *accumulate([is_eligible.find(1, run[0], run[1]) >= 0 for run in chain]),
        ]
        start_scores = [
            count - min_similarity * run[0] for count, run in zip(cum_overlap, chain)
        ]
        end_scores = [
            count - min_similarity * run[1]
            for count, run in zip(cum_overlap[1:], chain)
        ]
        spans = []
        for first_run, last_run in enumerate(
            _find_furthest_ends(start_scores, end_scores)
        ):
            if (
                chain[last_run][1] - chain[first_run][0] >= width
                and cum_eligible[last_run + 1] > cum_eligible[first_run]
            ):
                if spans and chain[first_run][0] <= chain[spans[-1][1]][1]:
                    spans[-1][1] = max(spans[-1][1], last_run)
                else:
                    spans.append([first_run, last_run])
        candidates += [chain[first_run : last_run + 1] for first_run, last_run in spans]
    return candidates


def find_similar_chains(
    runs: EqualRuns, width: int, min_similarity: float
) -> Iterator[tuple[int, int, int, int, float]]:
    """Yield the bounds and Jaccard similarity of the longest similar chain starting at each run.

    Chains contained in a previously yielded chain are skipped.
    """
    for chain, cum_overlap in _iter_chains(runs, width):
        weight, covered_end = min_similarity / (1 + min_similarity), 0
        start_scores = [
            count - weight * (run[0] + run[2]) for count, run in zip(cum_overlap, chain)
        ]
        end_scores = [
            count - weight * (run[1] + run[3])
            for count, run in zip(cum_overlap[1:], chain)
        ]
        for first_run, last_run in enumerate(
            _find_furthest_ends(start_scores, end_scores)
        ):
            copy_start, _, source_start, _ = chain[first_run]
            while last_run >= first_run:
                _, copy_end, _, source_end = chain[last_run]
                if (
                    copy_end - copy_start < width
                    or source_end - source_start < width
                    or copy_end <= covered_end
                ):
                    break
                overlap = cum_overlap[last_run + 1] - cum_overlap[first_run]
                if (
                    similarity := overlap
                    / (copy_end - copy_start + source_end - source_start - overlap)
                ) >= min_similarity:
                    covered_end = copy_end
                    yield copy_start, copy_end, source_start, source_end, similarity
                last_run -= 1
