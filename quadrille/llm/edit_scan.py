"""Finds word pairs at edit distance one in a sorted list, using banded dynamic programming.

Each word is a *probe* that scans the words after it. The edit distance matrix for a candidate has
one row per letter, and only the three cells around the diagonal can be within distance one. Rows
for the prefix that a word shares with its predecessor are reused, so each *step* computes one row
for one additional letter. Once a row exceeds one edit, all words with that prefix are skipped.
Steps are vectorized across all probes.
"""

import numpy as np

from quadrille.kernels.ragged import expand_ranges, counts_to_offsets
from quadrille.llm.texts import Texts

# The band of a word against its own prefix: the lower, main and upper diagonal cells.
_SAME_LENGTH_BAND = (1, 0, 1)
# A row can be two letters past the end of its probe, and reads one letter ahead.
_PADDING = 4
_NO_LETTER = -1


class SortedWords:
    """Groups of distinct words in code-point order, delimited by the ``is_group_start`` mask."""

    def __init__(self, words: Texts, is_group_start: np.ndarray):
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), "<i4"
        )
        self.lengths = words.code_points_before(np.arange(len(words)), words.bounds[1:])
        # The letter at 1-based depth d of a word is letters[origins[word] + d].
        self.origins = counts_to_offsets(self.lengths + _PADDING)
        self.letters = np.full(self.origins[-1], _NO_LETTER, np.int32)
        self.letters[expand_ranges(self.origins[:-1] + 1, self.lengths)[1]] = (
            code_points
        )
        self.group_ends = np.append(np.flatnonzero(is_group_start), len(words))[
            np.cumsum(is_group_start)
        ]
        successors = np.flatnonzero(~is_group_start)
        self.shared = np.zeros(len(words) + 1, np.int64)
        self.shared[successors] = self.common_prefix(successors - 1, successors)

    def common_prefix(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of distinct words."""
        scan_lengths = np.minimum(self.lengths[first], self.lengths[second]) + 1
        pair, depth = expand_ranges(1, scan_lengths)
        a, b = (
            self.letters[self.origins[words][pair] + depth] for words in (first, second)
        )
        mismatches = np.flatnonzero(a != b)
        return (
            depth[
                mismatches[
                    np.searchsorted(mismatches, counts_to_offsets(scan_lengths)[:-1])
                ]
            ]
            - 1
        )

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all word pairs at edit distance one within each group, lower index first."""
        suffix_lengths = self.lengths - self.shared[:-1]
        words, depths = expand_ranges(self.shared[:-1] + 1, suffix_lengths)
        step_offsets = counts_to_offsets(suffix_lengths)
        letters = self.letters[self.origins[words] + depths]
        skip_targets = step_offsets[self._first_without_prefix(words, depths)]
        is_word_end = depths == self.lengths[words]

        rows = [np.full(len(self.letters), cell, np.int8) for cell in _SAME_LENGTH_BAND]
        probes = np.flatnonzero(np.arange(1, len(self.lengths) + 1) < self.group_ends)
        steps, stops = step_offsets[probes + 1], step_offsets[self.group_ends[probes]]
        origins, pairs = self.origins[probes], [np.zeros((2, 0), np.int64)]
        while len(probes):
            band = self._next_row(
                rows, origins + depths.take(steps), letters.take(steps)
            )
            within_one_edit = np.minimum.reduce(band) <= 1
            candidates = np.flatnonzero(within_one_edit & is_word_end.take(steps))
            column = 1 + self.lengths[probes[candidates]] - depths[steps[candidates]]
            matches = candidates[
                (column == column.clip(0, 2))
                & (band[column.clip(0, 2), candidates] <= 1)
            ]
            pairs.append(np.stack((probes[matches], words[steps[matches]])))
            steps = np.where(within_one_edit, steps + 1, skip_targets.take(steps))
            if not (active := steps < stops).all():
                probes, steps, stops, origins = (
                    a[active] for a in (probes, steps, stops, origins)
                )
        return tuple(np.concatenate(pairs, axis=1))

    def _next_row(
        self, rows: list[np.ndarray], pos: np.ndarray, letter: np.ndarray
    ) -> np.ndarray:
        """Compute and store each probe's band for the next ``letter`` from the previous row."""
        prev_pos = pos - 1
        lower, diag, upper = (row.take(prev_pos) for row in rows)
        mismatch = [self.letters[shift:].take(prev_pos) != letter for shift in range(3)]
        rows[0][pos] = lower = np.minimum(lower + mismatch[0], diag + 1)
        rows[1][pos] = diag = np.minimum(
            diag + mismatch[1], np.minimum(lower, upper) + 1
        )
        rows[2][pos] = upper = np.minimum(upper + mismatch[2], diag + 1)
        return np.stack((lower, diag, upper))

    def _first_without_prefix(
        self, words: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """For each of ``words``, find the next word not sharing its first ``depths`` letters."""

        def advance(cursors: np.ndarray, depth: np.ndarray) -> np.ndarray:
            active = np.flatnonzero(depth)
            while len(active := active[self.shared[cursors[active]] >= depth[active]]):
                cursors[active] = next_smaller[cursors[active]]
            return cursors

        next_smaller = np.arange(1, len(self.shared))
        advance(next_smaller, self.shared[:-1])
        return advance(words + 1, depths)
