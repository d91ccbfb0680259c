from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linkmill.llm import alignment
from linkmill.llm.alignment import IndexedSequence, smith_waterman

SEQUENCES = st.lists(st.integers(0, 5), max_size=14)


def patience_blocks(left, right):
    return alignment.find_patience_blocks(IndexedSequence(left), IndexedSequence(right))


def moved_blocks(left, right, aligned):
    return alignment.find_moved_blocks(
        IndexedSequence(left), IndexedSequence(right), aligned
    )


def reference_score(query, passage):
    scores = np.zeros((len(query) + 1, len(passage) + 1), int)
    for i, query_word in enumerate(query):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i, j] + (2 if query_word == passage_word else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def test_patience_diff_prefers_unique_lines_over_longer_repeated_match():
    assert patience_blocks("---ab", "ab---") == [(3, 0, 2)]


def test_moved_and_repeated_blocks_extend_from_unique_lines_across_duplicates():
    assert moved_blocks(
        "cde-ab-x-ab", "-ab-cde", patience_blocks("cde-ab-x-ab", "-ab-cde")
    ) == [(3, 0, 4), (8, 0, 3)]


@given(SEQUENCES, SEQUENCES)
def test_moved_blocks_match_without_overlap_and_cover_all_unique_lines(left, right):
    aligned = patience_blocks(left, right)
    blocks = aligned + moved_blocks(left, right, aligned)
    covered = [
        start + offset for start, _, length in blocks for offset in range(length)
    ]
    assert all(left[i : i + length] == right[j : j + length] for i, j, length in blocks)
    assert len(covered) == len(set(covered))
    assert {
        position for position, value in enumerate(left) if right.count(value) == 1
    } <= set(covered)


def test_matches_repeated_lines_around_and_between_anchors():
    assert patience_blocks("x--a--y", "z--a--w") == [(1, 1, 5)]
    assert patience_blocks("1r2a3r4", "5r6a7r8") == [(1, 1, 1), (3, 3, 1), (5, 5, 1)]


def test_aligns_longer_of_two_swapped_blocks():
    assert patience_blocks("abcde", "deabc") == [(0, 2, 3)]


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_patience_blocks_match_and_are_ordered_in_both_sequences(left, right):
    blocks = patience_blocks(left, right)
    assert all(left[i : i + length] == right[j : j + length] for i, j, length in blocks)
    assert all(
        a.start + a.length <= b.start and a.other_start + a.length <= b.other_start
        for a, b in pairwise(blocks)
    )
    assert patience_blocks(left, left) == ([(0, 0, len(left))] if left else [])


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_matches_reference_score_within_reported_span(query, passage):
    score, start, end = smith_waterman(np.array(query), np.array(passage))
    assert (
        score
        == reference_score(query, passage)
        == reference_score(query, passage[start:end])
    )
