"""An FM-index (Ferragina and Manzini, 2000) with search vectorized across phrases."""

import numpy as np

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm.arrays import changes, concat_ranges
from quadrille.llm.succinct import BitVector, suffix_array

NO_SYMBOL = -1


class WaveletTree:
    """A sequence as one bit vector per level, in the pointerless layout of Claude et al. (2015).

    Following a position down all levels leads to the leaf for its symbol. The offset within that
    leaf is its rank: the number of earlier occurrences of the same symbol.
    """

    def __init__(self, sequence: np.ndarray):
        self.levels = []
        for bit in reversed(range(int(sequence.max()).bit_length())):
            is_one = sequence & (1 << bit) != 0
            left = sequence.compress(~is_one)
            right = sequence.compress(is_one)
            self.levels.append((bit, BitVector(is_one), len(left)))
            sequence = np.concatenate((left, right))
        leaves = np.flatnonzero(changes(sequence))
        self.leaf_starts = np.zeros(sequence.max() + 1, np.int64)
        self.leaf_starts[sequence[leaves]] = leaves

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit, level, num_zeros in self.levels:
            num_ones = level.rank(positions)
            positions = np.where(
                symbols & (1 << bit), num_zeros + num_ones, positions - num_ones
            )
        return positions - self.leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank."""
        symbols = np.zeros_like(positions)
        for _, level, num_zeros in self.levels:
            is_one = level[positions]
            num_ones = level.rank(positions)
            symbols = 2 * symbols + is_one
            positions = np.where(is_one, num_zeros + num_ones, positions - num_ones)
        return symbols, positions - self.leaf_starts[symbols]


class FMIndex:
    """The Burrows-Wheeler transform of a sequence and every ``sampling``-th suffix position."""

    def __init__(self, sequence: np.ndarray, sampling: int = 16):
        suffixes = suffix_array(sequence)
        self.transform = WaveletTree(sequence[suffixes - 1])
        self.first_rows = counts_to_offsets(np.bincount(sequence))
        is_sampled = suffixes % sampling == 0
        self.sampled = BitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence.

        Each phrase is a row of symbols present in the sequence, right-padded with NO_SYMBOL.
        """
        matched, rows = self.search(phrases)
        counts = rows[1] - rows[0]
        return np.repeat(matched, counts), self._locate(concat_ranges(rows[0], counts))

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search and return matching phrase indices and their suffix array ranges."""
        active = np.arange(len(phrases))
        rows = np.tile([[0], [self.first_rows[-1]]], len(phrases))
        for column in phrases.T[::-1]:
            has_symbol = column[active] != NO_SYMBOL
            symbols = column[active][has_symbol]
            ranks = self.transform.rank(symbols, rows[:, has_symbol])
            rows[:, has_symbol] = self.first_rows[symbols] + ranks
            has_match = rows[0] < rows[1]
            active = active[has_match]
            rows = rows[:, has_match]
        return active, rows

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to sequence positions by following the LF mapping to a sampled position."""
        starts = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled[rows]
            starts[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.transform.read(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return starts
