"""A linear-chain conditional random field (CRF) for sequence labelling with word-shape features.

Sequences are processed in batches, one position at a time. Labels follow the BIO scheme: 0 is
outside any entity, and entity type ``k`` uses ``2k + 1`` (beginning) and ``2k + 2`` (inside).
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from cartilha.llm.arrays import sizes_to_offsets, sizes_to_group_ids, concat_ranges
from cartilha.llm.optimise import minimise

# Context window: a word's label depends on the word shapes at these relative offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)

_MAX_DIGITS = 20


@dataclass(frozen=True)
class Sequences:
    """A batch of concatenated word sequences, with each word encoded as an index into ``shapes``."""

    shapes: list[str]
    codes: np.ndarray
    lengths: np.ndarray

    def features(self) -> list[list[str]]:
        """Return the features of each distinct shape, followed by those of the sequence padding."""
        return [*map(_shape_features, self.shapes), ["void"]]

    def contexts(self) -> list[np.ndarray]:
        """Return, for each context offset, the shape index at that offset from each word."""
        padding = max(map(abs, CONTEXT_OFFSETS))
        indices = np.arange(len(self.codes)) + padding * (
            sizes_to_group_ids(self.lengths) + 1
        )
        padded_codes = np.full(
            len(self.codes) + padding * (len(self.lengths) + 1), len(self.shapes)
        )
        padded_codes[indices] = self.codes
        return [padded_codes[indices + offset] for offset in CONTEXT_OFFSETS]

    def by_position(self) -> tuple[np.ndarray, list[slice]]:
        """Return word indices ordered by position within the sequence, and a slice per position.

        Sequences are sorted longest first, so those active at a position are a prefix of those
        active at the previous one.
        """
        starts = sizes_to_offsets(self.lengths)[
            np.argsort(-self.lengths, kind="stable")
        ]
        batch_sizes = len(self.lengths) - np.cumsum(np.bincount(self.lengths))[:-1]
        offsets = sizes_to_offsets(batch_sizes).tolist()
        return starts[concat_ranges(0, batch_sizes)] + sizes_to_group_ids(
            batch_sizes
        ), list(map(slice, offsets, offsets[1:]))


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights by (feature, offset, label) and label transition weights."""

    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: Sequences,
        labels: np.ndarray,
        entities: int,
        penalty: float,
        steps: int,
    ) -> "Crf":
        """Fit by maximum likelihood with L2 regularisation of strength ``penalty``."""
        shape_features = sequences.features()
        num_labels = 2 * entities + 1
        feature_index = {
            name: i for i, name in enumerate(sorted(set().union(*shape_features)))
        }
        shape_ids, feature_ids = _build_incidence(shape_features, feature_index)
        order, position_slices = sequences.by_position()
        contexts = [codes[order] for codes in sequences.contexts()]
        one_hot = np.eye(num_labels)[labels[order]]
        prev_labels = np.where(
            concat_ranges(0, sequences.lengths) == 0, 0, np.roll(labels, 1)
        )
        observed_transitions = _sums(
            prev_labels, np.eye(num_labels)[labels], num_labels
        )

        def build_model(params: np.ndarray) -> "Crf":
            transitions, weights = np.split(params, [num_labels * num_labels])
            transitions = np.where(
                _allowed_transitions(num_labels),
                transitions.reshape(num_labels, num_labels),
                -np.inf,
            )
            return cls(
                feature_index,
                weights.reshape(-1, len(CONTEXT_OFFSETS), num_labels),
                transitions,
            )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            emissions = _emission_scores(
                model._shape_scores(shape_ids, feature_ids, len(shape_features)),
                contexts,
            )
            log_partition, marginals, expected_transitions = _forward_backward(
                emissions, model.transitions, position_slices
            )
            true_score = (
                np.vdot(emissions, one_hot)
                + params[: num_labels * num_labels] @ observed_transitions.ravel()
            )
            residuals = np.hstack(
                [
                    _sums(codes, marginals - one_hot, len(shape_features))
                    for codes in contexts
                ]
            )
            gradient = np.append(
                expected_transitions - observed_transitions,
                _sums(feature_ids, residuals[shape_ids], len(feature_index)),
            )
            loss = log_partition - true_score + penalty / 2 * (params @ params)
            return loss, gradient + penalty * params

        return build_model(
            minimise(
                loss_and_gradient,
                num_labels * (num_labels + len(feature_index) * len(CONTEXT_OFFSETS)),
                steps,
            )
        )

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        shape_features, (order, position_slices) = (
            sequences.features(),
            sequences.by_position(),
        )
        shape_scores = self._shape_scores(
            *_build_incidence(shape_features, self.features), len(shape_features)
        )
        # Score relative to the no-entity path so that values stay small at any sequence length.
        shape_scores = (shape_scores - shape_scores[:, :, :1]).astype(np.float32)
        transitions = (self.transitions - self.transitions[0, 0]).astype(np.float32)
        path_scores = _emission_scores(
            shape_scores, [codes[order] for codes in sequences.contexts()]
        ).T.copy()

        for first in position_slices[:1]:
            path_scores[:, first] += transitions[0, :, None]
        for prev, curr in pairwise(position_slices):
            prev_scores = path_scores[
                :, None, prev.start : prev.start + curr.stop - curr.start
            ]
            path_scores[:, curr] += (prev_scores + transitions[:, :, None]).max(axis=0)

        labels = np.zeros(len(order), np.int8)
        next_labels = np.zeros(0, int)
        for curr in reversed(position_slices):
            path_scores[:, curr][:, : len(next_labels)] += transitions[:, next_labels]
            labels[order[curr]] = next_labels = path_scores[:, curr].argmax(axis=0)
        return labels

    def _shape_scores(
        self, shape: np.ndarray, feature_ids: np.ndarray, num_shapes: int
    ) -> np.ndarray:
        """Sum each shape's feature weights into an array indexed by (offset, shape, label)."""
        scores = np.zeros((num_shapes, *self.weights.shape[1:]))
        np.add.at(scores, shape, self.weights[feature_ids])
        return scores.transpose(1, 0, 2).copy()


def _shape_features(shape: str) -> list[str]:
    short_shape = re.sub("9+", "9", shape)
    bigrams = {first + second for first, second in pairwise(f"^{short_shape}$")}
    num_digits = min(shape.count("9"), _MAX_DIGITS)
    ngram_features = [f"has {ngram}" for ngram in sorted(bigrams | set(short_shape))]
    return [
        "word",
        f"shape {shape}",
        f"outline {short_shape}",
        f"digits {num_digits}",
        *ngram_features,
    ]


def _build_incidence(
    shape_features: list[list[str]], feature_index: dict[str, int]
) -> np.ndarray:
    """Return the indices of the sparse shape-feature incidence matrix, skipping unknown features."""
    pairs = [
        (shape_id, feature_index[name])
        for shape_id, names in enumerate(shape_features)
        for name in names
        if name in feature_index
    ]
    return np.array(pairs).T


def _allowed_transitions(num_labels: int) -> np.ndarray:
    """Return the mask of valid BIO transitions: I must follow B or I of the same entity type."""
    prev_label, next_label = np.indices((num_labels, num_labels))
    return (
        (next_label == 0)
        | (next_label % 2 == 1)
        | (prev_label == next_label)
        | (prev_label == next_label - 1)
    )


def _sums(group_ids: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum the rows of ``values`` by group."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    )


def _emission_scores(
    shape_scores: np.ndarray, contexts: list[np.ndarray]
) -> np.ndarray:
    return sum(
        scores.take(codes, axis=0) for scores, codes in zip(shape_scores, contexts)
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, position_slices: list[slice]
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log partition function, per-word marginals and expected transition counts.

    Words must be ordered by position. Each sequence starts with a transition from label 0.
    """
    max_scores = emissions.max(axis=1, keepdims=True)
    potentials = np.exp(emissions - max_scores)
    exp_transitions = np.exp(transitions)
    forward = np.zeros_like(potentials)
    prev_forward = np.zeros_like(potentials)
    scales = np.ones_like(max_scores)
    prev_forward[:, 0] = 1
    for prev, curr in pairwise([None, *position_slices]):
        if prev:
            prev_forward[curr] = forward[prev][: curr.stop - curr.start]
        unscaled = prev_forward[curr] @ exp_transitions * potentials[curr]
        scales[curr] = unscaled.sum(axis=1, keepdims=True)
        forward[curr] = unscaled / scales[curr]

    backward = np.ones_like(potentials)
    potentials = potentials / scales
    for curr, prev in pairwise(reversed(position_slices)):
        backward[prev][: curr.stop - curr.start] = (
            backward[curr] * potentials[curr]
        ) @ exp_transitions.T
    expected_transitions = prev_forward.T @ (backward * potentials) * exp_transitions
    return (
        np.log(scales).sum() + max_scores.sum(),
        forward * backward,
        expected_transitions,
    )
