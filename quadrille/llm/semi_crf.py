"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A text is split into segments. Each is either a single non-entity token, which scores 0, or a
labelled entity of bounded length, which is scored by span-level features. Adjacent segments add a
transition score for their labels. Decoding predicts boundaries and labels jointly.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quadrille.llm.arrays import changes

FEATURE_BITS = 17

_NON_ENTITY = -1
_NEGLIGIBLE_THRESHOLD = 1e-4


class Segments(NamedTuple):
    """Candidate entities: token spans ``starts`` to ``ends`` in ``texts``, with their features."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Entity(NamedTuple):
    """A scored segment. Entities sort by text and then by end."""

    text: int
    end: int
    start: int
    kind: int
    score: float


@dataclass(frozen=True)
class SemiMarkovCRF:
    """CRF with ``weights`` by feature and label, and label ``transitions`` (non-entity last)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Segments, np.ndarray]],
        num_labels: int,
        epochs: int = 3,
    ) -> "SemiMarkovCRF":
        """Maximise the likelihood with AdaGrad, given each candidate's label (-1 for none)."""
        model = cls(
            np.zeros((1 << FEATURE_BITS, num_labels), np.float32),
            np.zeros((num_labels + 1,) * 2),
        )
        weight_sq_grads = np.ones_like(model.weights)
        transition_sq_grads = np.ones_like(model.transitions)
        for segments, labels in [batch for batch in batches if len(batch[1])] * epochs:
            probs, expected_transitions = model.marginals(
                segments, model.scores(segments)
            )
            errors = (labels[:, None] == np.arange(num_labels)) - probs
            has_error = np.abs(errors).max(axis=1) > _NEGLIGIBLE_THRESHOLD
            feature_ids, inverse = np.unique(
                segments.features[has_error], return_inverse=True
            )
            feature_errors = np.repeat(
                errors[has_error].T, segments.features.shape[1], axis=1
            )
            gradient = np.column_stack(
                [np.bincount(inverse.ravel(), row) for row in feature_errors]
            )
            weight_sq_grads[feature_ids] += gradient**2
            model.weights[feature_ids] += gradient / np.sqrt(
                weight_sq_grads[feature_ids]
            )

            gradient = (
                _count_true_transitions(segments, labels, num_labels)
                - expected_transitions
            )
            gradient[_NON_ENTITY, _NON_ENTITY] = 0
            transition_sq_grads += gradient**2
            model.transitions[:] += gradient / np.sqrt(transition_sq_grads)
        return model

    def scores(self, segments: Segments) -> np.ndarray:
        """Return each candidate's score for every label."""
        return sum(self.weights.take(column, axis=0) for column in segments.features.T)

    def marginals(
        self, segments: Segments, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute candidate label marginals and expected transition counts by forward-backward."""
        texts, starts, ends, _ = segments
        scores = scores.astype(np.float64)
        size = ends.max() + 1
        factors = np.exp(self.transitions)
        alpha, alpha_in = _forward_pass(texts, starts, ends, scores, factors, size)
        backward = _forward_pass(
            texts, size - ends, size - starts, scores, factors.T, size
        )
        beta, beta_out = (log_weights[::-1] for log_weights in backward)
        log_z = alpha[size, :, _NON_ENTITY, None]
        outside_scores = alpha_in[starts, texts] + beta_out[ends, texts] - log_z[texts]
        edge_probs = np.exp(
            (alpha - log_z)[..., None] + self.transitions + beta[..., None, :]
        )
        return np.exp(outside_scores[:, :_NON_ENTITY] + scores), edge_probs.sum(
            axis=(0, 1)
        )

    def contenders(self, segments: Segments) -> list[Entity]:
        """Return the candidates that outscore non-entity tokens under best-case transitions."""
        max_gain_in = (
            self.transitions[:, :_NON_ENTITY] - self.transitions[:, _NON_ENTITY, None]
        ).max(axis=0)
        max_gain_out = (
            self.transitions[:_NON_ENTITY] - self.transitions[_NON_ENTITY]
        ).max(axis=1)
        scores = self.scores(segments)
        rows, labels = np.nonzero(scores + max_gain_in + max_gain_out > 0)
        spans = (
            column[rows] for column in (segments.texts, segments.ends, segments.starts)
        )
        return list(
            map(Entity, *(c.tolist() for c in (*spans, labels, scores[rows, labels])))
        )

    def best_segmentation(self, candidates: list[Entity]) -> list[Entity]:
        """Run Viterbi over one text's sorted :meth:`contenders`, skipping non-entity tokens."""
        transitions = self.transitions.tolist()
        ends = [entity.end for entity in candidates]
        # (score, backpointer) of the best path ending in entity n, and exiting any of the first n.
        paths, best_exits = [], [(0.0, -1)]
        for entity in candidates:
            adjacent = range(
                bisect_left(ends, entity.start), bisect_right(ends, entity.start)
            )
            score, prev = best_exits[adjacent.start]
            options = [
                (paths[n][0] + transitions[candidates[n].kind][entity.kind], n)
                for n in adjacent
            ]
            score, prev = max(
                [(score + transitions[_NON_ENTITY][entity.kind], prev), *options]
            )
            exit_score = score + entity.score + transitions[entity.kind][_NON_ENTITY]
            best_exits.append(max(best_exits[-1], (exit_score, len(paths))))
            paths.append((score + entity.score, prev))
        best_path, prev = [], best_exits[-1][1]
        while prev >= 0:
            best_path.append(candidates[prev])
            prev = paths[prev][1]
        return best_path[::-1]


def _forward_pass(
    texts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scores: np.ndarray,
    factors: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return log weights of all paths ending in, and entering, each label by position and text."""
    alpha, alpha_in = log_weights = np.full(
        (2, size + 1, texts.max() + 1, len(factors)), -np.inf
    )
    order = np.lexsort((texts, ends))
    rows_by_end = np.split(order, np.searchsorted(ends[order], np.arange(1, size + 1)))
    for pos, rows in enumerate(rows_by_end):
        alpha[pos, :, _NON_ENTITY] = alpha_in[pos - 1, :, _NON_ENTITY] if pos else 0
        path_scores = alpha_in[starts[rows], texts[rows], :_NON_ENTITY] + scores[rows]
        offsets = np.flatnonzero(changes(texts[rows]))
        alpha[pos, texts[rows][offsets], :_NON_ENTITY] = np.logaddexp.reduceat(
            path_scores, offsets
        )
        max_alpha = alpha[pos].max(axis=1, keepdims=True)
        alpha_in[pos] = np.log(np.exp(alpha[pos] - max_alpha) @ factors) + max_alpha
    return log_weights


def _count_true_transitions(
    segments: Segments, labels: np.ndarray, num_labels: int
) -> np.ndarray:
    """Count the transitions in the ground-truth labels, excluding non-entity to non-entity."""
    entities = list(zip(*(column[labels >= 0] for column in (*segments[:3], labels))))
    by_start = {(text, start): label for text, start, _, label in entities}
    by_end = {(text, end): label for text, _, end, label in entities}
    counts = np.zeros((num_labels + 1,) * 2)
    for boundary in by_start | by_end:
        counts[
            by_end.get(boundary, _NON_ENTITY), by_start.get(boundary, _NON_ENTITY)
        ] += 1
    return counts
