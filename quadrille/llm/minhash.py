"""Word shingling, MinHash signatures and near-duplicate matching for a bounded batch of texts."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np

from quadrille.kernels.ragged import batch_slices, counts_to_offsets
from quadrille.llm.arrays import (
    changes,
    distinct,
    concat_ranges,
    splitmix64,
    sum_by_group,
)
from quadrille.llm.texts import Texts

_CACHED_HASHES = 1 << 15
_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class ShingleSets:
    """Sets of distinct 64-bit shingle hashes. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build shingles of ``width`` lowercased words. A shorter text yields a single shingle."""
        words = texts.lowered().words()
        word_hashes = words.hashes()
        lengths = np.diff(words.bounds)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingle_starts = concat_ranges(words.bounds[:-1], counts)
        text_lengths = np.repeat(lengths, counts)
        hashes = word_hashes[shingle_starts]
        for offset in range(1, width):
            extended_hashes = splitmix64(hashes) + word_hashes.take(
                shingle_starts + offset, mode="clip"
            )
            hashes = np.where(offset < text_lengths, extended_hashes, hashes)
        hashes = splitmix64(hashes)
        bounds = counts_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_distinct = changes(hashes)
        is_distinct[bounds[:-1][counts > 0]] = True
        return cls(hashes[is_distinct], counts_to_offsets(is_distinct)[bounds])

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        parts = (self.hashes, splitmix64(self.hashes))
        return np.column_stack([sum_by_group(part, self.bounds) for part in parts])

    def bitmaps(self, widths: np.ndarray) -> np.ndarray:
        """Return concatenated bitmaps of ``widths`` 64-bit words. Each shingle toggles one bit.

        The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
        difference (Sandes, Teodoro and Melo, 2020). A bitmap can be XOR-folded to any width that
        divides its own.
        """
        bounds = counts_to_offsets(widths)
        set_ids = np.arange(len(widths)).repeat(self.sizes)
        bits = np.zeros(bounds[-1], np.uint64)
        word_indices = (
            bounds[set_ids] + (self.hashes >> 6).view(np.int64) % widths[set_ids]
        )
        np.bitwise_xor.at(bits, word_indices, np.uint64(1) << (self.hashes & 63))
        return bits

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return each set's MinHash signature, with one 32-bit value per permutation."""
        multipliers = splitmix64(np.arange(num_permutations, dtype=np.uint64)) | 1
        nonempty = np.flatnonzero(self.sizes)
        min_hashes = np.zeros((len(self.sizes), num_permutations), np.uint64)
        for batch in batch_slices(self.sizes[nonempty], _CACHED_HASHES):
            starts = self.bounds[nonempty[batch]]
            hashes = self.hashes[starts[0] : self.bounds[nonempty[batch][-1] + 1]]
            block_size = max(_CACHED_HASHES // len(hashes), 1)
            for offset in range(0, num_permutations, block_size):
                permuted = multipliers[offset : offset + block_size, None] * hashes
                minima = np.minimum.reduceat(permuted, starts - starts[0], axis=1)
                min_hashes[nonempty[batch], offset : offset + block_size] = minima.T
        return splitmix64(min_hashes).astype(np.uint32)


def bitmap_word_count(sizes: np.ndarray) -> np.ndarray:
    """Return the bitmap width in 64-bit words for each set size, rounded up to a power of two."""
    return 1 << np.ceil(np.log2(np.maximum(_BITS_PER_SHINGLE * sizes / 64, 1))).astype(
        np.int64
    )


class Bitmaps(NamedTuple):
    """Set sizes, connected component IDs, and bitmaps sized by :func:`bitmap_word_count`."""

    sizes: np.ndarray
    groups: np.ndarray
    bits: np.ndarray

    def folded(self, indices: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold the equal-width bitmaps at ``indices`` to ``width`` words, one per column."""
        widths = bitmap_word_count(self.sizes)
        selected_bits = self.bits[
            concat_ranges(counts_to_offsets(widths)[indices], widths[indices])
        ]
        return np.bitwise_xor.reduce(
            selected_bits.reshape(len(indices), -1, width), axis=1
        ).T.copy()


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash recall settings for near-duplicate detection."""

    shingle_words: int = 5

    threshold: float = 0.8
    """The minimum Jaccard similarity between shingle sets."""

    coordinates: int = 128
    """The MinHash signature length (number of permutations)."""

    miss_chance: float = 1e-6
    """The maximum false negative probability for a pair exactly at the threshold."""

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.min_matches < 1
        ):
            raise ValueError(f"{self} cannot tell near duplicates from other texts")

    @cached_property
    def min_matches(self) -> int:
        """The number of matching signature values a candidate pair needs (a binomial quantile)."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_chance for prob in cdf)

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def may_link(
        self, sizes: np.ndarray, other_sizes: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Check if pairs can reach the threshold, given set sizes and bitmap Hamming distances."""
        numerator, denominator = self._ratio
        min_difference = np.maximum(distances, np.abs(sizes - other_sizes))
        return (denominator + numerator) * min_difference <= (
            denominator - numerator
        ) * (sizes + other_sizes)

    def with_prospects(self, left: Bitmaps, right: Bitmaps) -> list[np.ndarray]:
        """Flag each side's sets that have a candidate on the other side in a different group."""
        masks = [np.zeros(len(side.sizes), bool) for side in (left, right)]
        widths = [bitmap_word_count(side.sizes) for side in (left, right)]
        for width_pair in product(*map(np.unique, widths)):
            rows, columns = (
                np.flatnonzero(side_widths == width)
                for side_widths, width in zip(widths, width_pair)
            )
            left_bits = left.folded(rows, min(width_pair))
            right_bits = right.folded(columns, min(width_pair))
            max_total_size = left.sizes[rows].max() + right.sizes[columns].max()
            max_distance = math.ceil(
                max_total_size * (1 - self.threshold) / (1 + self.threshold)
            )
            for batch in batch_slices(np.full(len(rows), len(columns)), _CACHED_HASHES):
                distances = np.zeros((batch.stop - batch.start, len(columns)), np.int32)
                for left_word, right_word in zip(left_bits[:, batch, None], right_bits):
                    distances += np.bitwise_count(left_word ^ right_word)
                i, j = np.nonzero(distances <= max_distance)
                a, b = rows[batch][i], columns[j]
                is_candidate = self.may_link(
                    left.sizes[a], right.sizes[b], distances[i, j]
                )
                is_candidate &= left.groups[a] != right.groups[b]
                masks[0][a[is_candidate]] = masks[1][b[is_candidate]] = True
        return masks

    def links(self, texts: Texts, groups: np.ndarray) -> list[tuple[int, int]]:
        """Return near-duplicate edges forming a spanning forest over the components in ``groups``.

        Each text's signature is compared with those of earlier texts in other components that pass
        the bitmap filter. Candidates are verified by exact Jaccard similarity, best match first.
        Once an edge is found, the rest of the matched component is skipped, so near-identical
        texts need only one verification each.
        """
        sets = ShingleSets.of(texts, self.shingle_words)
        signatures = sets.signatures(self.coordinates)
        sizes = sets.sizes
        shingles, shingle_ids = distinct(sets.hashes)
        in_probe = np.zeros(len(shingles), np.int32)
        numerator, denominator = self._ratio
        width = bitmap_word_count(sizes.mean())
        bitmaps = sets.bitmaps(np.full(len(sizes), width)).reshape(-1, width)
        groups, edges = groups.copy(), []
        for probe in np.flatnonzero(sizes)[1:]:
            candidates = np.flatnonzero(groups[:probe] != groups[probe])
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
                axis=1, dtype=np.int64
            )
            candidates = candidates[
                self.may_link(sizes[probe], sizes[candidates], distances)
            ]
            matches = np.count_nonzero(
                signatures[candidates] == signatures[probe], axis=1
            )
            pending = candidates[
                np.argsort(-matches)[: (matches >= self.min_matches).sum()]
            ]
            probe_shingles = shingle_ids[sets.bounds[probe] : sets.bounds[probe + 1]]
            batch_size = 1
            in_probe[probe_shingles] = 1
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_shingles = shingle_ids[
                    concat_ranges(sets.bounds[batch], sizes[batch])
                ]
                overlap = sum_by_group(
                    in_probe[batch_shingles], counts_to_offsets(sizes[batch])
                )
                for neighbor in batch[
                    denominator * overlap
                    >= numerator * (sizes[batch] + len(probe_shingles) - overlap)
                ]:
                    if groups[neighbor] != groups[probe]:
                        groups[groups == groups[probe]] = groups[neighbor]
                        edges.append((neighbor, probe))
                pending = pending[groups[pending] != groups[probe]]
                batch_size = 4 * batch_size
            in_probe[probe_shingles] = 0
        return edges
