"""Check the compressed text indexes and their underlying word arrays against plain Python."""

import os
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quadrille.kernels.ragged import counts_to_offsets
from quadrille.llm.fm_index import NO_SYMBOL, FMIndex
from quadrille.llm.run_length_index import RunLengthIndex
from quadrille.llm.succinct import (
    FIRST_SYMBOL,
    SEPARATOR,
    concatenate_texts,
    suffix_array,
)
from quadrille.llm.texts import Texts

no_deadline = settings(deadline=None)


@st.composite
def sequences(draw):
    texts = draw(
        st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=4)
    )
    texts *= draw(st.integers(1, 3))
    return concatenate_texts(
        np.array(sum(texts, []), int), counts_to_offsets([len(text) for text in texts])
    )[0]


def sorted_suffixes(sequence):
    return sorted(range(len(sequence)), key=lambda pos: sequence[pos:].tolist())


@no_deadline
@given(st.lists(st.none() | st.text("aAé \n\0", max_size=30), max_size=6))
def test_words_map_one_to_one_to_ids_and_hashes(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).lowered().words()
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    vocabulary, word_ids = words.encoded()
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert vocabulary.take(word_ids).to_pylist() == sum(expected, [])
    assert (
        len(set(zip(word_ids, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


@no_deadline
@given(sequences())
def test_suffixes_are_sorted(sequence):
    assert suffix_array(sequence).tolist() == sorted_suffixes(sequence)


@no_deadline
@given(sequences(), st.integers(1, 9))
def test_fm_index_locates_every_occurrence(sequence, sample_rate):
    text = sequence.tolist()
    occurrences = {
        (tuple(text[pos : pos + n]), pos)
        for n in (1, 2, 4)
        for pos in range(len(text) - n)
    }
    ngrams = sorted(
        {ngram for ngram, _ in occurrences} | {ngram[::-1] for ngram, _ in occurrences}
    )
    padded = np.array(
        [[*ngram, *[NO_SYMBOL] * 4][:4] for ngram in ngrams], int
    ).reshape(-1, 4)
    matches = zip(*FMIndex(sequence, sample_rate).find(padded))
    assert sorted((ngrams[ngram_id], pos) for ngram_id, pos in matches) == sorted(
        occurrences
    )


@no_deadline
@given(sequences(), st.integers(1, 50))
def test_matching_statistics_return_lexicographic_predecessor(sequence, max_length):
    sources, lengths = RunLengthIndex(sequence, max_length).matching_statistics()
    order = sorted_suffixes(sequence)
    text = sequence.tolist()
    for predecessor, pos in zip(order, order[1:]):
        if text[pos] >= FIRST_SYMBOL:
            common_prefix = os.path.commonprefix(
                [text[predecessor:], text[pos : text.index(SEPARATOR, pos)]]
            )
            assert (sources[pos], lengths[pos]) == (
                predecessor,
                min(len(common_prefix), max_length),
            )


def test_duplicate_texts_barely_increase_run_length_index_size():
    text = np.random.default_rng(0).integers(0, 20, 500)
    single, repeated = (
        concatenate_texts(np.tile(text, n), 500 * np.arange(n + 1))[0] for n in (1, 100)
    )
    assert (
        len(RunLengthIndex(repeated, 50).shifts)
        <= len(RunLengthIndex(single, 50).shifts) + 2
    )
