"""A toxicity classifier trained to be insensitive to identity terms alone.

The model is a logistic regression on hashed words and word prefixes, with counterfactual logit
pairing (Garg et al., 2019): each labelled sentence that contains an identity term is paired with
copies that substitute other terms, and the squared logit differences are added to the loss.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.llm.arrays import changes, distinct, sum_by_group
from quadrille.llm.frames import (
    RUN_BYTES,
    apply_text_kernel,
    select_id_and_text,
    with_struct_fields,
)
from quadrille.llm.texts import LETTERS, Texts
from quadrille.plans.stages import local_table, materialize

# Common English words for sexuality, gender, religion, origin, age and disability.
IDENTITY_TERMS = tuple("""
    gay gays lesbian lesbians bisexual queer homosexual heterosexual transgender nonbinary
    woman women man men female male
    muslim muslims jewish jew jews christian christians catholic protestant hindu buddhist sikh
    atheist black white asian african european hispanic latino latina mexican indian chinese
    japanese arab american immigrant immigrants refugee refugees
    elderly teenage blind deaf disabled autistic
    """.split())

_FEATURE_BITS = 22
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8, 10, 12)
_SHORT_TEXT_WORDS = 10
_SWAPS_PER_SENTENCE = 6
_MIN_EVIDENCE = 2
_MAX_PRIOR_SCALE = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected hashed ``features``, their ``weights`` and the ``bias`` term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        Scores depend only on the full text, so identical texts get identical scores and no shuffle
        is needed. Text that is null, empty or has no words scores 0. Existing columns with these
        names are overwritten, and empty input gives empty output.
        """

        def kernel(texts: Texts) -> list[np.ndarray]:
            weights = np.zeros(1 << _FEATURE_BITS, np.float32)
            weights[self.features] = self.weights
            bags = _WordBags.of(texts)
            word_logits = weights[bags.features].sum(axis=0)[bags.words] * bags.amounts
            scores = _sigmoid(sum_by_group(word_logits, bags.bounds) + self.bias) * (
                np.diff(bags.bounds) > 0
            )
            return [scores, (scores >= 0.5).astype(np.int32)]

        return with_struct_fields(
            docs, apply_text_kernel(kernel, "score double, predicted int")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing_weight: float = 5.0,
    max_examples: int = 8000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Training uses at most ``max_examples`` whole documents and ``max_bytes`` of text, half of each
    per class, sampled by a hash of the id. Class weights are balanced. ``pairing_weight`` scales
    the penalty on swapping ``identity_terms``; 0 disables it.

    Null labels and null ids are ignored, and an id with several labels is toxic if any label is.
    If either class has no examples, the model predicts non-toxic for every document.
    """
    sample = _sample_labelled_docs(docs, labels, max_examples // 2, max_bytes // 2)
    texts = Texts.of(sample["text"])
    toxic = sample["toxic"].to_numpy()
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    bags = _build_word_bags(texts)
    features, scales = _select_informative_features(bags, toxic)
    examples = _Matrix.of(bags, features, scales)
    originals, counterfactuals = (
        _Matrix.of(_build_word_bags(sentences), features, scales)
        for sentences in _generate_counterfactuals(texts, identity_terms)
    )
    sample_weights = np.where(toxic, (~toxic).sum() / toxic.sum(), 1)
    penalty = pairing_weight / _SWAPS_PER_SENTENCE

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        logits = examples.times(weights) + bias
        logit_diffs = originals.times(weights) - counterfactuals.times(weights)
        log_loss = sample_weights @ (np.logaddexp(0, logits) - toxic * logits)
        errors = sample_weights * (_sigmoid(logits) - toxic)
        pairing_grad = (
            2
            * penalty
            * (
                originals.transposed_times(logit_diffs)
                - counterfactuals.transposed_times(logit_diffs)
            )
        )
        gradient = np.append(
            examples.transposed_times(errors) + pairing_grad + weights, errors.sum()
        )
        return (
            log_loss + penalty * logit_diffs @ logit_diffs + weights @ weights / 2,
            gradient,
        )

    solution = _minimize(loss_and_gradient, np.zeros(len(features) + 1))
    return ToxicityModel(features, solution[:-1] * scales, float(solution[-1]))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, rows: int, size: int
) -> pa.Table:
    """Sample ``text`` and ``toxic`` for at most ``rows`` ids and ``size`` bytes per class."""
    docs = select_id_and_text(docs)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.expr("sum(coalesce(octet_length(text), 0) + 1) AS size")
    )
    labelled = materialize(
        doc_sizes.join(doc_labels, "doc_id").where(F.col("size") <= size)
    )
    selected = []
    for toxic in (False, True):
        candidates = (
            labelled.where(F.col("toxic") == toxic)
            .orderBy(F.xxhash64("doc_id"))
            .take(rows)
        )
        cumulative_sizes = accumulate(row["size"] for row in candidates)
        selected += [
            (row.doc_id, toxic)
            for row, total in zip(candidates, cumulative_sizes)
            if total <= size
        ]
    sampled_labels = local_table(
        docs.sparkSession, selected, "doc_id long, toxic boolean"
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id").toArrow().sort_by("doc_id")


def _generate_counterfactuals(
    texts: Texts, terms: Sequence[str]
) -> tuple[Texts, Texts]:
    """Return sentences with identity terms and aligned copies with terms swapped round-robin."""
    term_pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, terms))})\b")
    replacements = cycle(terms)
    first_words = {term.split()[0] for term in terms}
    originals = [
        sentence
        for text in (
            texts[i].decode(errors="replace").lower() for i in range(len(texts))
        )
        if not first_words.isdisjoint(re.findall(r"\w+", text))
        for sentence in re.split(r"[.!?\n]+", text)
        if term_pattern.search(sentence)
        for _ in range(_SWAPS_PER_SENTENCE)
    ]
    counterfactuals = [
        term_pattern.sub(lambda _: next(replacements), sentence)
        for sentence in originals
    ]
    return Texts.of(pa.array(originals, pa.string())), Texts.of(
        pa.array(counterfactuals, pa.string())
    )


@dataclass(frozen=True)
class _WordBags:
    """Bag-of-words encoding: each text's distinct ``words`` and their term weights, ``amounts``.

    ``features`` has one column per word, holding the hashes of the word and its prefixes, or 0
    where the prefix length exceeds the word length.
    """

    bounds: np.ndarray
    words: np.ndarray
    amounts: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "_WordBags":
        words = texts.lowered().words(LETTERS)
        hashes, word_ids = distinct(words.hashes())
        token_indices = np.empty(len(hashes), np.int64)
        token_indices[word_ids] = np.arange(len(words))
        starts = words.starts[token_indices]
        ends = words.ends[token_indices]
        features = np.zeros((1 + len(_PREFIX_BYTES), len(hashes)), np.uint64)
        features[0] = hashes
        for row, prefix_len in zip(features[1:], _PREFIX_BYTES):
            has_prefix = starts + prefix_len <= ends
            row[has_prefix] = ~replace(
                words, starts=starts[has_prefix], ends=starts[has_prefix] + prefix_len
            ).hashes()

        doc_word_keys = np.sort(
            np.repeat(np.arange(len(texts)), np.diff(words.bounds)) << 32 | word_ids
        )
        group_starts = np.flatnonzero(changes(doc_word_keys))
        bounds = np.searchsorted(group_starts, words.bounds)
        bag_sizes = np.diff(bounds)
        sublinear_tf = 1 + np.log(np.diff(group_starts, append=len(doc_word_keys)))
        term_weights = sublinear_tf / np.repeat(
            np.sqrt(bag_sizes + _SHORT_TEXT_WORDS), bag_sizes
        )
        buckets = (features >> (64 - _FEATURE_BITS)).astype(np.int32)
        return cls(
            bounds, doc_word_keys[group_starts].astype(np.int32), term_weights, buckets
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


def _build_word_bags(texts: Texts) -> list[_WordBags]:
    return [_WordBags.of(batch) for batch in texts.runs(RUN_BYTES)] or [
        _WordBags.of(texts)
    ]


def _select_informative_features(
    batches: list[_WordBags], toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose presence depends on the class, and each weight's prior scale.

    The scale is proportional to the feature's log-count ratio (Wang and Manning, 2012), so a few
    labels are enough to identify a rare insult among many thousands of harmless words.
    """
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.int32)
    doc_offset = 0
    for bags in batches:
        doc_feature_keys = np.sort(
            bags.owners() << 32 | bags.features[:, bags.words], axis=None
        )
        doc_indices, features = np.divmod(
            doc_feature_keys[changes(doc_feature_keys)], 1 << 32
        )
        flat_indices = (
            toxic[doc_offset + doc_indices].astype(np.int64) << _FEATURE_BITS | features
        )
        np.add.at(counts.reshape(-1), flat_indices[features > 0], np.int32(1))
        doc_offset += len(bags)
    features = np.flatnonzero(counts.sum(axis=0) > 1)
    counts = counts[:, features]
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_likelihood_ratios = (
        counts * np.log(np.maximum(counts, 1) / (counts.sum(axis=0) * class_fractions))
    ).sum(axis=0)
    is_informative = log_likelihood_ratios > _MIN_EVIDENCE
    ratios = np.abs(
        np.diff(np.log(counts[:, is_informative] / class_fractions + 2), axis=0)
    )[0]
    return features[is_informative], _MAX_PRIOR_SCALE * ratios / ratios.max(initial=1)


@dataclass(frozen=True)
class _Matrix:
    """A sparse document-feature matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, batches: list[_WordBags], features: np.ndarray, scales: np.ndarray
    ) -> "_Matrix":
        feature_to_column = np.full(1 << _FEATURE_BITS, -1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        entries, row_count = [], 0
        for bags in batches:
            columns = feature_to_column[bags.features][:, bags.words]
            word_indices = np.nonzero(columns >= 0)[1]
            columns = columns[columns >= 0]
            values = bags.amounts[word_indices] * scales[columns]
            entries.append((row_count + bags.owners()[word_indices], columns, values))
            row_count += len(bags)
        return cls((row_count, len(features)), *map(np.concatenate, zip(*entries)))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns] * self.values, self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows] * self.values, self.shape[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    steps: int = 200,
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with backtracking line search."""
    (value, gradient), history = objective(point), []
    for _ in range(steps):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        if value - trial[0] <= 1e-7 * value:
            break
        history = [*history[-9:], (step, trial[1] - gradient)]
        point, (value, gradient) = point + step, trial
    return point
