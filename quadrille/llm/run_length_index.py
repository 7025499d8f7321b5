"""A run-length compressed Burrows-Wheeler transform (BWT) index (Gagie, Navarro and Prezza, 2020).

Index size scales with the number of BWT runs, which is small for highly repetitive texts.
"""

import numpy as np

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm.arrays import changes, stable_argsort
from quadrille.llm.succinct import FIRST_SYMBOL, SEPARATOR, BitVector, suffix_array


class RunLengthIndex:
    """The BWT runs of a sequence, with a suffix array sample at the end of each run.

    Match lengths are capped at ``longest`` symbols, and matches never cross a separator.
    """

    def __init__(self, sequence: np.ndarray, longest: int):
        sa = suffix_array(sequence)
        bwt = sequence[sa - 1]
        is_head = changes(bwt)
        heads = np.flatnonzero(is_head)
        run_lengths = np.diff(heads, append=len(sa))
        self.size = len(sa)
        self.longest = longest
        self.heads = BitVector(is_head)

        # LF mapping (one step back in the text) maps each run to contiguous rows. Mapped runs are
        # ordered by symbol, so each run's head directly follows the end of the previous run.
        lf_order = stable_argsort(bwt[heads])
        self.shifts, self.ends_above = np.empty((2, len(heads)), np.int32)
        self.shifts[lf_order] = (
            counts_to_offsets(run_lengths[lf_order])[:-1] - heads[lf_order]
        )
        self.ends_above[lf_order] = (
            np.roll(sa[heads + run_lengths - 1][lf_order], 1) - 1
        )
        self.head_matches = _common_prefix_lengths(
            sequence, sa[heads] - 1, self.ends_above, longest
        )

        self.entry_rows = np.arange(1, 1 + np.count_nonzero(sequence == SEPARATOR))
        self.entries, self.above_entries = sa[self.entry_rows], sa[self.entry_rows - 1]

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each position's longest match among smaller suffixes.

        All texts are scanned backwards through the index in lockstep. Within a run, a match
        extends by one symbol. At a run head, it restarts from the suffix array sample at the end
        of the adjacent run (Boucher et al., 2021).
        """
        sources, lengths = np.zeros((2, self.size), np.int32)
        text_lengths = np.empty_like(self.entries)
        text_order = np.argsort(self.entries)
        text_lengths[text_order] = np.diff(self.entries[text_order], prepend=-1) - 1
        by_length = np.argsort(-text_lengths)
        rows = self.entry_rows[by_length]
        pos = self.entries[by_length]
        source = self.above_entries[by_length]
        length = np.zeros(len(by_length), np.int32)
        for n_active in len(by_length) - np.cumsum(np.bincount(text_lengths))[:-1]:
            rows, pos = rows[:n_active], pos[:n_active] - 1
            runs = self.heads.rank(rows + 1) - 1
            is_head = self.heads[rows]
            rows = rows + self.shifts[runs]
            sources[pos] = source = np.where(
                is_head, self.ends_above[runs], source[:n_active] - 1
            )
            lengths[pos] = length = np.where(
                is_head, self.head_matches[runs], length[:n_active] + 1
            )
        return sources, np.minimum(lengths, self.longest)


def _common_prefix_lengths(
    sequence: np.ndarray, a: np.ndarray, b: np.ndarray, max_length: int
) -> np.ndarray:
    lengths = np.zeros(len(a), np.int32)
    active = np.arange(len(a))
    for length in range(1, max_length + 1):
        symbols = sequence[a]
        matching = np.flatnonzero((symbols == sequence[b]) & (symbols >= FIRST_SYMBOL))
        active = active[matching]
        a = a[matching] + 1
        b = b[matching] + 1
        lengths[active] = length
    return lengths
