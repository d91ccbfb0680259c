"""Pairwise sequence alignment: patience diff for lines, Smith-Waterman for words."""

from bisect import bisect_left
from collections.abc import Hashable, Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Per-word alignment scores for a match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1


class MatchingBlock(NamedTuple):
    """A run of ``length`` matching elements, at ``start`` in one sequence and ``other_start`` in the other."""

    start: int
    other_start: int
    length: int


class IndexedSequence(tuple):
    """A sequence with a value-to-positions index (``places``), so a diff only needs to scan the shorter side."""

    def __init__(self, _elements: Iterable[Hashable]):
        self.places: dict[Hashable, list[int]] = {}
        for position, value in enumerate(self):
            self.places.setdefault(value, []).append(position)

    def only_place(self, value: Hashable, span: range) -> int | None:
        """Return the value's position if it occurs exactly once in ``span``, otherwise None."""
        positions = self.places.get(value, ())
        first_idx = bisect_left(positions, span.start)
        return (
            positions[first_idx]
            if bisect_left(positions, span.stop) == first_idx + 1
            else None
        )


def find_patience_blocks(
    seq_a: IndexedSequence, seq_b: IndexedSequence
) -> list[MatchingBlock]:
    """Return the matching blocks of a patience diff, in order.

    The anchors are the longest common subsequence of the elements that occur exactly once on each side. Each gap
    between anchors has its common prefix and suffix matched, and the remainder is diffed the same way.
    """
    matches = []
    pending_ranges = [(0, len(seq_a), 0, len(seq_b))]
    while pending_ranges:
        low_a, high_a, low_b, high_b = pending_ranges.pop()
        anchors = _longest_increasing_subsequence(
            _find_unique_anchors(
                seq_a, range(low_a, high_a), seq_b, range(low_b, high_b)
            )
        )
        matches += anchors
        boundaries = [(low_a - 1, low_b - 1), *anchors, (high_a, high_b)]
        for (left_a, left_b), (right_a, right_b) in pairwise(boundaries):
            while (
                left_a + 1 < right_a
                and left_b + 1 < right_b
                and seq_a[left_a + 1] == seq_b[left_b + 1]
            ):
                left_a, left_b = left_a + 1, left_b + 1
                matches.append((left_a, left_b))
            while (
                left_a + 1 < right_a
                and left_b + 1 < right_b
                and seq_a[right_a - 1] == seq_b[right_b - 1]
            ):
                right_a, right_b = right_a - 1, right_b - 1
                matches.append((right_a, right_b))
            if (
                left_a + 1 < right_a
                and left_b + 1 < right_b
                and (left_a + 1, right_a) != (low_a, high_a)
            ):
                pending_ranges.append((left_a + 1, right_a, left_b + 1, right_b))

    blocks: list[MatchingBlock] = []
    for pos_a, pos_b in sorted(matches):
        if (
            blocks
            and pos_a - blocks[-1].start
            == pos_b - blocks[-1].other_start
            == blocks[-1].length
        ):
            blocks[-1] = blocks[-1]._replace(length=blocks[-1].length + 1)
        else:
            blocks.append(MatchingBlock(pos_a, pos_b, 1))
    return blocks


def find_moved_blocks(
    seq_a: IndexedSequence, seq_b: IndexedSequence, aligned_blocks: list[MatchingBlock]
) -> list[MatchingBlock]:
    """Find matching blocks outside ``aligned_blocks`` that a diff misses because they were moved or duplicated.

    Each block is extended in both directions from an element that is unique in ``seq_b`` (Heckel, CACM 1978).
    """
    matched_positions = {
        pos_a
        for start, _, length in aligned_blocks
        for pos_a in range(start, start + length)
    }
    unique_values = (
        value
        for value in seq_a.places.keys() & seq_b.places.keys()
        if len(seq_b.places[value]) == 1
    )

    def can_match(pos_a: int, pos_b: int) -> bool:
        in_bounds = 0 <= pos_a < len(seq_a) and 0 <= pos_b < len(seq_b)
        return (
            in_bounds
            and pos_a not in matched_positions
            and seq_a[pos_a] == seq_b[pos_b]
        )

    blocks = []
    for anchor in sorted(
        pos_a for value in unique_values for pos_a in seq_a.places[value]
    ):
        if anchor not in matched_positions:
            start, end, offset = (
                anchor,
                anchor + 1,
                seq_b.places[seq_a[anchor]][0] - anchor,
            )
            while can_match(start - 1, start - 1 + offset):
                start -= 1
            while can_match(end, end + offset):
                end += 1
            matched_positions.update(range(start, end))
            blocks.append(MatchingBlock(start, start + offset, end - start))
    return blocks


def _find_unique_anchors(
    seq_a: IndexedSequence, span_a: range, seq_b: IndexedSequence, span_b: range
) -> list[tuple[int, int]]:
    scan_seq, scan_span = (
        (seq_a, span_a) if len(span_a) <= len(span_b) else (seq_b, span_b)
    )
    values = scan_seq[scan_span.start : scan_span.stop]
    pairs = (
        (seq_a.only_place(value, span_a), seq_b.only_place(value, span_b))
        for value in values
    )
    return sorted(pair for pair in pairs if None not in pair)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find a longest subsequence of pairs that increases in the second element, using patience sorting.

    ``pairs`` must be sorted by the first element.
    """
    pile_tops: list[tuple[int, int]] = []
    predecessors = {}
    for pair in pairs:
        pile_idx = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile_idx - 1] if pile_idx else None
        pile_tops[pile_idx : pile_idx + 1] = [pair]
    subsequence = []
    pair = pile_tops[-1] if pile_tops else None
    while pair:
        subsequence.append(pair)
        pair = predecessors[pair]
    return subsequence[::-1]


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, query_end, passage_end = _find_max_score_cell(query, passage)
    _, _, length = _find_max_score_cell(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end


def _find_max_score_cell(
    query: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the alignment matrix's maximum score and the first cell with that score, keeping one row in memory."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_penalties = GAP * np.arange(len(row))
    best = (0, 0, 0)
    for row_idx, word in enumerate(query, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH),
            np.maximum(row[1:] + GAP, 0),
        )
        # A cumulative maximum evaluates horizontal gaps of every length in one vectorized pass.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        col_idx = int(row.argmax())
        if row[col_idx] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
