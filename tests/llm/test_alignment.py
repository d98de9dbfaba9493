import itertools
from random import Random

import numpy as np
import pytest

from tillbook.llm import alignment
from tillbook.llm.alignment import (
    SimilarRun,
    find_similar_runs,
    find_similar_runs_by_sets,
)
from tillbook.llm.ordered_runs import (
    SourceIndex,
    find_candidate_chains,
    find_similar_chains,
)
from tillbook.llm.prefix_filter import (
    may_be_similar,
    select_rarest_probes,
    find_true_spans,
)


def hash_shingles(words: list[int]) -> list[int]:
    return [hash(tuple(words[start : start + 5])) for start in range(len(words) - 4)]


def jaccard(target: list[int], source: list[int]) -> float:
    return len(set(target) & set(source)) / len(set(target) | set(source))


def brute_force_similar_positions(target: list[int], source: list[int]) -> set[int]:
    """Return the target positions in similar windows, checking every window bounded by two matching shingle pairs."""
    matches = [
        (target_pos, source_pos)
        for target_pos, a in enumerate(target)
        for source_pos, b in enumerate(source)
        if a == b
    ]
    match_mask = "".join("=" if shingle in source else "x" for shingle in target)
    positions = set()
    for (start, source_start), (last, source_last) in itertools.combinations(
        matches, 2
    ):
        if (
            min(last - start, source_last - source_start) >= 45
            and "x" * 24 not in match_mask[start:last]
        ):
            if (
                jaccard(
                    target[start : last + 1], source[source_start : source_last + 1]
                )
                >= 0.8
            ):
                positions.update(range(start, last + 1))
    return positions


def test_finds_similar_run_across_max_gap():
    source = list(range(70))
    target = [-word if word in (5, 40) else word for word in source]
    runs = find_similar_runs(
        np.array(hash_shingles(target)), np.array(hash_shingles(source)), 0, 46, 0.8
    )
    assert list(runs) == [SimilarRun(6, 66, 6, 66, 55 / 65)]


@pytest.mark.parametrize("edits", [2, 3, 5])
@pytest.mark.parametrize("repeats_a_line", [False, True])
def test_runs_cover_all_similar_windows_with_scattered_edits(edits, repeats_a_line):
    rng = Random(edits)
    for _ in range(40):
        words = list(range(rng.randrange(60, 60 + 25 * edits)))
        if repeats_a_line:
            words[45:55] = words[5:15]
        edited = list(words)
        for new_word, pos in enumerate(
            sorted(rng.sample(range(len(words)), edits), reverse=True), 1000
        ):
            edited[pos : pos + 1] = rng.choice([[], [new_word], [new_word, words[pos]]])
        target = hash_shingles(edited)
        source = hash_shingles(words)
        positions = set()
        for run in find_similar_runs(np.array(target), np.array(source), 0, 46, 0.8):
            target_window = target[run.start : run.end]
            source_window = source[run.source_start : run.source_end]
            assert (
                min(len(target_window), len(source_window)) >= 46
                and run.similarity == jaccard(target_window, source_window) >= 0.8
            )
            positions.update(range(run.start, run.end))
        assert positions >= brute_force_similar_positions(target, source)


def test_similar_source_contains_a_probe_regardless_of_shingle_frequency():
    rng = np.random.default_rng(1)
    source = np.array(hash_shingles(list(range(150))))
    for _ in range(200):
        target = np.array(
            hash_shingles([word + 1000 * (rng.random() < 0.03) for word in range(150)])
        )
        is_shared = np.isin(target, source)
        counts = np.where(
            is_shared,
            rng.integers(2, 1000, len(target)),
            rng.integers(3, size=len(target)),
        )
        for run in find_similar_runs(target, source, 0, 46, 0.8):
            is_unresolved = (counts > 0) & (np.arange(len(target)) >= run.end - 1)
            assert may_be_similar(target, counts > 0, 46, 0.8, is_unresolved)[
                run.start : run.end
            ].all()
            assert may_be_similar(source, np.isin(source, target), 46, 0.8)[
                run.source_start : run.source_end
            ].all()
            assert is_shared[
                select_rarest_probes(target, counts, is_unresolved, 46, 0.8)
            ].any()


def test_verifies_edited_copy_without_building_sets(monkeypatch):
    monkeypatch.delattr(alignment, "_scored")
    source = list(range(500))
    target = [-word if word % 100 == 50 else word for word in source]
    runs = find_similar_runs(
        np.array(hash_shingles(target)), np.array(hash_shingles(source)), 0, 46, 0.8
    )
    assert list(runs) == [SimilarRun(0, 496, 0, 496, 471 / 521)]


def generate_edited_copy(rng: Random) -> np.ndarray:
    """Return shingle hashes of a synthetic text with words randomly deleted, replaced, inserted, repeated or moved."""
    words = list(range(300))
    for _ in range(rng.randrange(12)):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice([0, 1, 1, 20])] = rng.sample(
            range(10**3, 10**6), rng.choice([0, 1, 20])
        )
    if rng.random() < 0.2:
        words = rng.choice([words[100:] + words[:100], words[:100] + words[80:]])
    return np.array(hash_shingles(words))


def test_ordered_runs_match_set_based_comparison():
    rng, fallback_flags = Random(2), set()
    sources = [generate_edited_copy(rng) for _ in range(25)]
    index = SourceIndex(sources)
    for target in (generate_edited_copy(rng) for _ in range(25)):
        is_unresolved = np.array([rng.random() < 0.02 for _ in target])
        for source, runs in zip(sources, index.ordered_runs(target), strict=True):
            fallback_flags.add(runs is None)
            expected = list(find_similar_runs_by_sets(target, source, 0, 46, 0.8))
            assert list(find_similar_runs(target, source, 0, 46, 0.8)) == expected
            if runs is not None:
                assert list(find_similar_chains(runs, 46, 0.8)) == expected
                spans = [
                    [chain[0][0], chain[-1][1]]
                    for chain in find_candidate_chains(
                        runs, bytearray(is_unresolved), 46, 0.8
                    )
                ]
                assert spans == find_true_spans(
                    may_be_similar(
                        target, np.isin(target, source), 46, 0.8, is_unresolved
                    )
                )
    assert fallback_flags == {False, True}


def test_outlines_cover_all_similar_chains():
    rng = Random(3)
    index = SourceIndex([generate_edited_copy(rng) for _ in range(25)])
    for target in (generate_edited_copy(rng) for _ in range(25)):
        runs_by_source = index.ordered_runs(target)
        outlines = runs_by_source.outlines(46, 0.8)
        for source_idx, runs in enumerate(runs_by_source):
            for start, end, *_ in find_similar_chains(runs or [], 46, 0.8):
                assert dict(outlines[source_idx])[start] >= end


def test_min_distinct_shingle_count_is_never_overestimated():
    rng = np.random.default_rng(4)
    sources = [
        rng.integers(cardinality, size=120) for cardinality in (1, 5, 40, 300, 10**12)
    ]
    min_distinct_counts = [
        min(len(set(source[start : start + 46])) for start in range(75))
        for source in sources
    ]
    lower_bounds = SourceIndex(sources).least_variety(46)
    assert (lower_bounds <= min_distinct_counts).all() and lower_bounds[-1] == 46


def test_does_not_align_texts_sharing_only_a_repeated_line(monkeypatch):
    monkeypatch.delattr(alignment, "_matches")
    line = list(range(12))
    target, source = (
        np.array(
            hash_shingles(
                [*line, *range(n, n + 9), *line, *range(n + 9, n + 18), *line]
            )
        )
        for n in (20, 50)
    )
    assert list(find_similar_runs(target, source, 0, 46, 0.8)) == []
