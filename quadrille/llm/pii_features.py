"""Candidate segment generation and span-level feature extraction for PII detection."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quadrille.kernels.ragged import flags, counts_to_offsets
from quadrille.llm.arrays import distinct, find_group_indices, concat_ranges, splitmix64
from quadrille.llm.semi_crf import FEATURE_BITS, Segments
from quadrille.llm.texts import LETTERS_AND_DIGITS, NOT_SPACE, Texts, byte_class

MAX_ENTITY_TOKENS = 16

# Titles that precede a name, and the spelled-out "dot" used in obfuscated email addresses.
_TITLES = ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sr", "sra")
_SPELLED_DOT = ("dot",)

_DIGITS = byte_class(string.digits, beyond_ascii=False)
_LOWER, _UPPER, _DIGIT = 1, 2, 4
_BYTE_CLASS_TABLE = bytes(
    (
        _DIGIT
        if _DIGITS[byte]
        else _UPPER if chr(byte) in string.ascii_uppercase else is_word
    )
    for byte, is_word in enumerate(LETTERS_AND_DIGITS)
)
_STARTS_PER_BATCH = 1 << 13


class Cues(NamedTuple):
    """Candidate rules learned from labelled spans, applied on top of the built-in rules.

    A token is a cue if its shape is in ``shapes`` or it follows a word in ``lead_ins``.
    ``openers`` and ``closers`` are the token shapes allowed at the start and end of an entity.
    """

    shapes: tuple[int, ...] = ()
    lead_ins: tuple[int, ...] = ()
    openers: tuple[int, ...] = ()
    closers: tuple[int, ...] = ()


class Lattice:
    """Candidate lattice over texts tokenized into alphanumeric runs and single symbols.

    A candidate is a span of up to MAX_ENTITY_TOKENS tokens on one line that has valid start and
    end tokens and contains a *cue*: a digit, an at sign, the word "dot", a capitalised word (in
    any script) following another capitalised word or a title, or a match for ``learned_cues``.
    Segments without a cue are treated as non-entity text.
    """

    def __init__(self, texts: Texts, learned_cues: Cues):
        self.tokens = texts.lowered().tokens(
            texts.marked(NOT_SPACE), texts.marked(LETTERS_AND_DIGITS)
        )
        starts = self.tokens.starts
        ends = self.tokens.ends
        byte_classes = _byte_classes(texts)
        classes = np.bitwise_or.reduceat(byte_classes, starts)
        first_bytes = texts.data[starts]
        line_breaks = np.searchsorted(starts, np.flatnonzero(texts.data == ord("\n")))
        self.opens_line = flags(
            len(starts) + 1, np.append(line_breaks, self.tokens.bounds)
        )
        self.lines = np.cumsum(self.opens_line)
        self.words = self.tokens.hashes()
        self.is_word = classes > 0
        self.spaced = (starts > np.roll(ends, 1)) | self.opens_line[:-1]

        starts_upper = byte_classes[starts] == _UPPER
        title_case = (classes == _LOWER | _UPPER) & starts_upper
        self.shapes = np.where(
            self.is_word, 256 + classes.astype(int) + 8 * title_case, first_bytes
        )
        self.can_open = self.is_word | np.isin(
            self.shapes, (*b"+(", *learned_cues.openers)
        )
        self.can_close = self.is_word | np.isin(self.shapes, learned_cues.closers)
        self.widths = np.where(classes & _DIGIT, np.minimum(ends - starts, 20), 0)
        is_title = _matches_any_word(self.words, _TITLES)
        in_name_context = np.roll(starts_upper | is_title, 1) | np.roll(is_title, 2)
        is_email_cue = (first_bytes == ord("@")) | _matches_any_word(
            self.words, _SPELLED_DOT
        )
        is_cue = (self.widths > 0) | is_email_cue | starts_upper & in_name_context
        is_cue |= np.isin(self.shapes, learned_cues.shapes)
        if learned_cues.lead_ins:
            is_cue |= np.isin(
                self._lead_ins(), np.array(learned_cues.lead_ins, np.uint64)
            )
        self.cues_before = counts_to_offsets(is_cue)

        self.digit_places = np.flatnonzero(texts.marked(_DIGITS))
        digits = texts.data[self.digit_places] - ord("0")
        doubled = 2 * digits - 9 * (digits > 4)
        parity = np.arange(len(digits)) % 2
        self.luhn_sums = np.stack(
            [counts_to_offsets(np.where(parity == n, doubled, digits)) for n in (0, 1)]
        )

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments with their hashed features, in bounded-size batches."""
        max_ends = np.minimum(
            np.arange(len(self.tokens)) + MAX_ENTITY_TOKENS, len(self.tokens)
        )
        starts = np.flatnonzero(
            self.can_open & (self.cues_before[max_ends] > self.cues_before[:-1])
        )
        for offset in range(0, len(starts), _STARTS_PER_BATCH):
            spans_by_length = self._grow(starts[offset : offset + _STARTS_PER_BATCH])
            first, last, *signatures = map(np.concatenate, zip(*spans_by_length))
            text_indices = find_group_indices(first, self.tokens.bounds)
            raw_features = self._describe(first, last, *signatures)
            hashes = [
                _hash_feature(template_id, *parts)
                for template_id, parts in enumerate(raw_features)
            ]
            features = np.stack(hashes).T
            text_starts = self.tokens.bounds[text_indices]
            yield Segments(
                text_indices, first - text_starts, last + 1 - text_starts, features
            )

    def cues_for(self, first: np.ndarray, last: np.ndarray) -> Cues:
        """Derive the cues that make these token spans, and others of the same form, candidates."""
        no_cue = self.cues_before[last + 1] == self.cues_before[first]
        span_tokens = concat_ranges(first[no_cue], (last + 1 - first)[no_cue])
        lead_ins = self._lead_ins()[first[no_cue]]
        fields = (
            self.shapes[span_tokens],
            lead_ins[lead_ins != 0],
            self.shapes[first],
            self.shapes[last],
        )
        return Cues(*(tuple(np.unique(values).tolist()) for values in fields))

    def _lead_ins(self) -> np.ndarray:
        """Return the hash of each token's previous word in its line (skipping symbols), or 0."""
        word_indices = np.where(self.is_word, np.arange(len(self.tokens)), -1)
        previous = np.maximum.accumulate(np.append(-1, word_indices))[:-1]
        return self.words[previous] * (
            (previous >= 0) & (self.lines[previous] == self.lines[:-1])
        )

    def _grow(self, first: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield first and last token indices and three shape signatures for each span length."""
        coarse_hash, fine_hash, shape_mask = np.zeros((3, len(first)), np.uint64)
        for step in range(MAX_ENTITY_TOKENS):
            if step:
                same_line = ~self.opens_line[first + step]
                first, coarse_hash, fine_hash, shape_mask = (
                    c[same_line] for c in (first, coarse_hash, fine_hash, shape_mask)
                )
            last = first + step
            shape = (2 * self.shapes[last] + (self.spaced[last] & (step > 0))).view(
                np.uint64
            )
            coarse_hash = splitmix64(coarse_hash + shape)
            fine_hash = splitmix64(
                fine_hash + 32 * shape + self.widths[last].view(np.uint64)
            )
            shape_mask = shape_mask | np.uint64(1) << (splitmix64(shape) >> 58)
            is_valid = self.can_close[last] & (
                self.cues_before[last + 1] > self.cues_before[first]
            )
            yield [
                column[is_valid]
                for column in (first, last, coarse_hash, fine_hash, shape_mask)
            ]

    def _describe(
        self,
        first: np.ndarray,
        last: np.ndarray,
        coarse_hash: np.ndarray,
        fine_hash: np.ndarray,
        shape_mask: np.ndarray,
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the values to hash for each feature template."""
        span = np.stack((self.tokens.starts[first], self.tokens.ends[last]))
        low, high = np.searchsorted(self.digit_places, span)
        n_digits = np.minimum(high - low, 21)
        passes_luhn = (
            self.luhn_sums[high % 2, high] - self.luhn_sums[high % 2, low]
        ) % 10 == 0

        def get_context(
            values: np.ndarray, index: np.ndarray, offset: int
        ) -> np.ndarray:
            same_line = (index + offset >= 0) & (
                self.lines[index + offset] == self.lines[index]
            )
            return values.take(index + offset, mode="clip") * same_line

        left_context = get_context(self.shapes, first, -1), self.spaced[first]
        right_context = get_context(self.shapes, last, 1), get_context(
            self.spaced, last, 1
        )
        return [
            (np.zeros_like(first),),
            (coarse_hash,),
            (fine_hash,),
            (shape_mask,),
            (last - first,),
            (n_digits, shape_mask),
            (passes_luhn, (n_digits >= 12) & (n_digits <= 19)),
            (self.words[first],),
            (self.words[last],),
            (self.words[np.minimum(first + 1, last)],),
            (self.words[np.maximum(last - 1, first)],),
            (self.shapes[first], *left_context),
            (self.shapes[last], *right_context),
            (get_context(self.words, first, -1),),
            (get_context(self.words, first, -2),),
            (get_context(self.words, first, -3),),
            (get_context(self.words, first, -2), get_context(self.words, first, -1)),
        ]


def _byte_classes(texts: Texts) -> np.ndarray:
    """Classify each byte. Every byte of a capital letter counts as uppercase, in any script."""
    classes = np.frombuffer(
        texts.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    ).copy()
    lead_offsets = np.flatnonzero(texts.data >= 0xC0)
    sizes = 2 + (texts.data[lead_offsets] >= 0xE0) + (texts.data[lead_offsets] >= 0xF0)
    codes, inverse = distinct(
        texts.octets()[lead_offsets].view(np.int64) & ((1 << 8 * sizes) - 1)
    )
    chars = (
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in codes.tolist()
    )
    is_upper = np.array([char.istitle() for char in chars], bool)[inverse]
    classes[concat_ranges(lead_offsets[is_upper], sizes[is_upper])] = _UPPER
    return classes


def _matches_any_word(hashes: np.ndarray, words: tuple[str, ...]) -> np.ndarray:
    return np.isin(hashes, Texts.of(pa.array(words)).words().hashes())


def _hash_feature(template_id: int, *parts: np.ndarray) -> np.ndarray:
    hash_value = np.uint64(template_id << 40)
    for part in parts:
        hash_value = splitmix64(part.astype(np.uint64) + hash_value)
    return (hash_value >> (64 - FEATURE_BITS)).astype(np.int32)
