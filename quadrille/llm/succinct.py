"""Building blocks shared by the two compressed text indexes."""

import numpy as np

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm.arrays import changes, stable_argsort

# Every indexed sequence has a SEPARATOR after each text and ends with a unique TERMINATOR.
TERMINATOR, SEPARATOR, FIRST_SYMBOL = range(3)


def concatenate_texts(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join texts of non-negative symbols for indexing. Return the sequence and the text offsets."""
    separated = np.insert(
        symbols.astype(np.int32) + FIRST_SYMBOL, offsets[1:], SEPARATOR
    )
    return np.append(separated, np.int32(TERMINATOR)), offsets + np.arange(len(offsets))


def suffix_array(sequence: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
    size = len(sequence)
    symbol_bits = max(int(sequence.max()).bit_length(), 1)
    prefix_length = max((63 - size.bit_length()) // symbol_bits, 1)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: max(size - offset, 0)] |= sequence[offset:]
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    rows = suffixes = np.arange(size)
    while len(rows):
        by_key = stable_argsort(keys)
        order[rows] = suffixes = suffixes[by_key]
        is_group_start = changes(keys[by_key])
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * np.int64(size) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """A bit vector with vectorized, constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_before = counts_to_offsets(np.bitwise_count(self.words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6] >> (positions & 63).view(np.uint64)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & low_mask
        )
