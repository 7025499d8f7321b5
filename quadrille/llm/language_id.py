"""Span-level language identification for mixed-language text.

A word's script determines its candidate languages, and character n-grams score it in each one.
Viterbi decoding over those scores, with a penalty for each language switch, produces the spans.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.kernels.ragged import flags, counts_to_offsets
from quadrille.llm import arrays
from quadrille.llm.frames import RUN_BYTES, apply_text_kernel, with_struct_fields
from quadrille.llm.scripts import NO_LETTER, SCRIPTS, script_table
from quadrille.llm.texts import LETTERS, Texts
from quadrille.plans.stages import Batches

UNDETERMINED = "und"

_FEATURE_BITS = range(1, 17)
_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.02
# Scores are fixed-point integers with this many units per nat, so tied paths compare exactly equal.
_SCORE_SCALE = 16
_EXCLUDED_SCORE = -(1 << 28)
_LANE_WORDS = 256
_SPANS_TYPE = "array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities and script usage flags for each of the ``languages``."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    uses_script: np.ndarray
    scripts: np.ndarray

    def identify(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add ``lang_spans`` (in code points), ``lang_pred`` and ``score``, without a shuffle.

        A language switch costs ``switch_penalty`` nats. Each span is weighted by its letter count
        times the probability of its label. ``lang_pred`` is the language with the highest total
        weight (the first on ties), and ``score`` is that weight divided by the text's letter count.

        Null texts and texts without letters are UNDETERMINED with score 0, as are all texts if the
        model has no languages. Results depend only on the full text, so duplicates get the same
        output. Other columns are preserved unless their names clash. Empty input stays empty.
        """
        penalty = round(switch_penalty * _SCORE_SCALE)
        run_bytes = 16 * RUN_BYTES // max(len(self.languages), 8)
        schema_ddl = f"lang_pred string, score double, lang_spans {_SPANS_TYPE}"
        labels = apply_text_kernel(
            lambda texts: self._label(texts, penalty), schema_ddl, run_bytes=run_bytes
        )
        return with_struct_fields(docs, labels)

    def _label(self, texts: Texts, penalty: int) -> list:
        words = texts.words(LETTERS)
        vocabulary, word_ids = words.encoded()
        spelling = _Spelling.of(vocabulary, self.scripts, len(self.gram_scores))
        valid_indices = np.flatnonzero(spelling.letters[word_ids])
        if not len(valid_indices) or not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                [[]] * len(texts),
            ]
        word_ids = word_ids[valid_indices]
        bounds = np.searchsorted(valid_indices, words.bounds)
        scores = self._word_scores(spelling).take(word_ids, axis=0)
        span_starts, labels = decode_spans(scores, bounds, penalty)

        span_bounds = np.append(span_starts, len(scores))
        text_ids = arrays.find_group_indices(span_starts, bounds)
        span_scores = (
            np.add.reduceat(scores, span_starts, dtype=np.float64) / _SCORE_SCALE
        )
        label_probs = np.exp(
            span_scores[np.arange(len(labels)), labels]
            - np.logaddexp.reduce(span_scores, 1)
        )
        lang_weights = np.zeros((len(texts), len(self.languages)))
        span_weights = label_probs * arrays.sum_by_group(
            spelling.letters[word_ids], span_bounds
        )
        np.add.at(lang_weights, (text_ids, labels), span_weights)
        letter_counts = arrays.sum_by_group(spelling.letters[word_ids], bounds)
        lang_names = pa.array([*self.languages, UNDETERMINED])
        byte_offsets = np.stack(
            (
                words.starts[valid_indices[span_starts]],
                words.ends[valid_indices[span_bounds[1:] - 1]],
            )
        )
        starts, ends = texts.code_points_before(text_ids, byte_offsets)
        span_records = arrays.records(
            start=starts, end=ends, lang=lang_names.take(labels)
        )
        return [
            lang_names.take(
                np.where(
                    letter_counts > 0, lang_weights.argmax(axis=1), len(self.languages)
                )
            ),
            np.minimum(lang_weights.max(axis=1) / np.maximum(letter_counts, 1), 1),
            arrays.to_list_array(text_ids, len(texts), span_records),
        ]

    def _word_scores(self, spelling: "_Spelling") -> np.ndarray:
        """Score each word in each language, relative to the best language that uses its script.

        If no language uses a word's script, all languages get the same score.
        """
        char_scores = sum(
            self.gram_scores.take(ngrams, axis=0) for ngrams in spelling.grams
        )
        scores = arrays.sum_by_group(char_scores, spelling.bounds) * (
            _SCORE_SCALE / _MAX_NGRAM_LENGTH
        )
        scores[~self.uses_script[spelling.scripts]] = np.finfo(scores.dtype).min
        return np.maximum(
            scores - scores.max(axis=1, keepdims=True), _EXCLUDED_SCORE
        ).astype(np.int32)


def fit_language_model(docs: DataFrame, model_bytes: int = 64 << 20) -> LanguageModel:
    """Fit a model from the n-gram and script counts of ``text`` for every distinct ``lang``.

    N-grams are hashed into 65,536 features per language, or fewer if needed to keep the model
    within ``model_bytes``, since every task holds a copy. Rows with a null ``lang`` or no letters
    contribute no counts. Rows are not deduplicated.
    """
    training_df = docs.selectExpr("string(lang)", "string(text)").where(
        "lang IS NOT NULL"
    )
    max_features = model_bytes // (
        4 * max(training_df.select("lang").distinct().count(), 1)
    )
    num_features = max(
        (1 << bits for bits in _FEATURE_BITS if 1 << bits <= max_features), default=2
    )
    script_lookup = script_table()
    num_slots = num_features + len(SCRIPTS)

    def count_partition(batches: Batches) -> Batches:
        counts_by_lang = defaultdict(lambda: np.zeros(num_slots))
        for batch in batches:
            for language in batch["lang"].unique():
                lang_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for texts in Texts.of(lang_texts).runs(4 * RUN_BYTES):
                    counts_by_lang[language.as_py()] += _count_features_and_scripts(
                        texts, script_lookup, num_features
                    )
        for language, lang_counts in counts_by_lang.items():
            nonzero_slots = np.flatnonzero(lang_counts)
            lang_names = pa.repeat(language, len(nonzero_slots))
            yield pa.record_batch(
                {
                    "lang": lang_names,
                    "slot": nonzero_slots,
                    "count": lang_counts[nonzero_slots],
                }
            )

    partial_counts_df = training_df.mapInArrow(
        count_partition, "lang string, slot long, count double"
    )
    totals_df = partial_counts_df.groupBy("lang", "slot").agg(
        F.sum("count").alias("count")
    )
    cells = F.collect_list(F.struct("slot", "count")).alias("cells")
    profiles = totals_df.groupBy("lang").agg(cells).toArrow().sort_by("lang")
    lang_ids, slot_ids, slot_counts = arrays.flatten_struct_lists(
        profiles["cells"].combine_chunks()
    )
    count_matrix = np.zeros((num_slots, len(profiles)), np.float32)
    count_matrix[slot_ids, lang_ids] = slot_counts

    ngram_counts = count_matrix[:num_features]
    letter_counts = count_matrix[num_features:]
    ngram_probs = ngram_counts / ngram_counts.sum(axis=0)
    background = (
        ngram_probs.sum(axis=1, keepdims=True) / max(len(profiles), 1)
        + 1 / num_features
    )
    gram_scores = np.log(ngram_probs + _SMOOTHING * background)
    gram_scores[0] = 0
    uses_script = letter_counts >= _MIN_SCRIPT_SHARE * letter_counts.sum(axis=0)
    return LanguageModel(
        tuple(profiles["lang"].to_pylist()), gram_scores, uses_script, script_lookup
    )


def decode_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode a batch of texts and return each span's first word index and label."""
    starts, ends = (
        indices[np.diff(bounds) > 0] for indices in (bounds[:-1], bounds[1:] - 1)
    )
    is_text_start = flags(len(scores), starts)
    states = _viterbi_forward(scores, is_text_start, penalty)
    switches = np.roll(states < -penalty, 1, axis=1) | is_text_start
    last_switch = np.maximum.accumulate(
        switches * np.arange(len(scores), dtype=np.int32), axis=1
    )
    spans = []
    while len(ends):
        labels = states[:, ends].argmax(axis=0)
        starts = last_switch[labels, ends]
        spans.append((starts, labels))
        ends = starts[~is_text_start[starts]] - 1
    starts, labels = map(np.concatenate, zip(*spans))
    return np.sort(starts), labels[np.argsort(starts)]


def _viterbi_forward(
    scores: np.ndarray, is_text_start: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each (label, word), relative to that word's best label.

    Words are split into lanes for vectorized processing. A lane is recomputed whenever its initial
    state, taken from the previous lane, changes. Paths converge quickly, usually within two passes.
    """
    num_words, num_labels = scores.shape
    padding = -num_words % _LANE_WORDS
    steps = (
        np.pad(scores, ((0, padding), (0, 0)))
        .reshape(-1, _LANE_WORDS, num_labels)
        .transpose(1, 2, 0)
    )
    floors = (
        np.pad(np.where(is_text_start, 0, -penalty), (0, padding))
        .reshape(-1, _LANE_WORDS)
        .T
    )
    states = np.empty(steps.shape, np.int32)
    initial_states = np.zeros(steps.shape[1:], np.int32)
    stale_lanes = np.arange(steps.shape[2])
    while len(stale_lanes):
        lane_scores = np.ascontiguousarray(steps[:, :, stale_lanes])
        state = initial_states[:, stale_lanes]
        for step, floor in zip(lane_scores, floors[:, stale_lanes].astype(np.int32)):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        states[:, :, stale_lanes] = lane_scores
        final_states = np.maximum(states[-1, :, :-1], -penalty)
        stale_lanes = 1 + np.flatnonzero(
            (final_states != initial_states[:, 1:]).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return states.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]


@dataclass(frozen=True)
class _Spelling:
    """Character-level features of lowercased, space-terminated words delimited by ``bounds``.

    ``grams`` has one row per n-gram length, with the feature ending at each character (0 if none).
    ``letters`` holds each word's letter count, and ``scripts`` the script of its first letter.
    """

    bounds: np.ndarray
    grams: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: pa.Array, script_lookup: np.ndarray, num_features: int
    ) -> "_Spelling":
        words = Texts.of(vocabulary)
        delimited = np.insert(words.data, words.bounds[1:], ord(" ")).tobytes()
        code_points = np.frombuffer(
            delimited.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        bounds = np.append(0, np.flatnonzero(code_points == ord(" ")) + 1)
        scripts = script_lookup[code_points]
        is_letter = scripts != NO_LETTER
        letter_offsets = counts_to_offsets(is_letter)[bounds]
        first_scripts = np.append(scripts[is_letter], NO_LETTER)[letter_offsets[:-1]]

        ngrams = np.zeros((_MAX_NGRAM_LENGTH, len(code_points)), np.int32)
        hashes = np.zeros(len(code_points), np.uint64)
        within_word = np.ones(len(code_points), bool)
        for lag, row in enumerate(ngrams):
            lagged = np.roll(code_points, lag)
            hashes = arrays.splitmix64(hashes + lagged)
            row[:] = (
                np.maximum(hashes >> (65 - num_features.bit_length()), 1) * within_word
            )
            within_word &= (lagged != ord(" ")) | (lag == 0)
        return cls(bounds, ngrams, np.diff(letter_offsets), first_scripts)


def _count_features_and_scripts(
    texts: Texts, script_lookup: np.ndarray, num_features: int
) -> np.ndarray:
    """Return n-gram feature counts concatenated with per-script letter counts."""
    vocabulary, word_ids = texts.words(LETTERS).encoded()
    spelling = _Spelling.of(vocabulary, script_lookup, num_features)
    word_counts = np.bincount(word_ids) * (spelling.letters > 0)
    char_weights = np.repeat(word_counts, np.diff(spelling.bounds))
    ngram_counts = sum(
        np.bincount(row, char_weights * (row > 0), num_features)
        for row in spelling.grams
    )
    return np.append(
        ngram_counts,
        np.bincount(spelling.scripts, word_counts * spelling.letters, len(SCRIPTS)),
    )
