"""Vectorized operations and word tokenization for texts stored in one UTF-8 byte array."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quadrille.kernels.ragged import batch_slices, counts_to_offsets
from quadrille.llm.arrays import concat_ranges, splitmix64, sum_by_group

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def byte_class(chars: str, beyond_ascii: bool = True) -> bytes:
    """Build a lookup table matching the given ASCII characters and, optionally, non-ASCII bytes."""
    return bytes(
        chr(byte) in chars if byte < 128 else beyond_ascii for byte in range(256)
    )


NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
LETTERS = byte_class(string.ascii_letters)
LETTERS_AND_DIGITS = byte_class(string.ascii_letters + string.digits)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]].tobytes()

    def runs(self, size_in_bytes: int) -> Iterator["Texts"]:
        """Yield chunks of about ``size_in_bytes``, in order and without splitting any text."""
        for chunk in batch_slices(np.diff(self.bounds), size_in_bytes):
            bounds = self.bounds[chunk.start : chunk.stop + 1]
            yield Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters only, which preserves all byte offsets."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def marked(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given spans of ``data`` as separate texts. The spans may overlap."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            counts_to_offsets(ends - starts),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Remove the given spans of ``data``, which must be disjoint and each within one text."""
        edges = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = counts_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return Texts(self.data[keep_mask], self.bounds - removed_before)

    def code_points_before(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.bounds[text_indices]
        continuation_counts = np.searchsorted(
            continuations, positions
        ) - np.searchsorted(continuations, starts)
        return positions - starts - continuation_counts

    def words(self, lookup_table: bytes = NOT_SPACE) -> "Words":
        """Split the texts into words, the maximal runs of bytes in a :func:`byte_class`."""
        word_mask = self.marked(lookup_table)
        return self.tokens(word_mask, word_mask)

    def tokens(self, token_mask: np.ndarray, word_mask: np.ndarray) -> "Words":
        """Return one token per run of ``word_mask`` bytes and one per other ``token_mask`` byte."""
        continues_word = np.zeros(len(token_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(token_mask & ~continues_word[:-1])
        ends = np.flatnonzero(token_mask & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Word spans in ``texts.data``. Text ``i`` contains spans ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = self.texts.octets()
        lengths = self.ends - self.starts
        word_hashes = splitmix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_offsets = 8 * concat_ranges(np.ones_like(long_words), tail_counts)
        word_indices = np.repeat(long_words, tail_counts)
        tails = (
            windows[self.starts[word_indices] + tail_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - tail_offsets, 8)]
        )
        word_hashes[long_words] += sum_by_group(
            splitmix64(splitmix64(tails) + tail_offsets.view(np.uint64)),
            counts_to_offsets(tail_counts),
        )
        return splitmix64(word_hashes + lengths.view(np.uint64))

    def encoded(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        edges = np.concatenate(([0], np.column_stack((self.starts, self.ends)).ravel()))
        gaps_and_words = Texts(self.texts.data, edges).to_arrow()
        encoded = gaps_and_words.take(
            np.arange(1, 2 * len(self), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
