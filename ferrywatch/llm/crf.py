"""A two-state linear-chain conditional random field over hashed word features."""

from dataclasses import dataclass

import numpy as np

from ferrywatch.llm.arrays import GOLDEN_RATIO_64, concat_ranges
from ferrywatch.llm.texts import Words

STEM_BYTES = (4, 5, 6, 7)
hash_word_forms = len(STEM_BYTES) + 3

_SLOT_BITS = 20
_STEPS = 300
_SEQUENCES_PER_STEP = 256
_LEARNING_RATE = 0.5
_PENALTY = 0.1
_STRETCH_WORDS = 2**15


def word_forms(words: Words) -> np.ndarray:
    """Return one row of whole-word hashes and one row per stem length, so that inflections share features."""
    stems = [
        (words.heads << 64 - 8 * size >> 56 - 8 * size | size) * GOLDEN_RATIO_64
        for size in STEM_BYTES
    ]
    return np.stack([words.hashes, *stems])


def sequence_start_mask(words: Words) -> np.ndarray:
    """Return a boolean mask marking the first word of each text."""
    return np.diff(words.text_of, prepend=-1) != 0


def compute_feature_indices(words: Words) -> np.ndarray:
    """Return each word's weight indices, one row per feature type: word forms, previous word and next word."""
    is_start = sequence_start_mask(words)
    prev_hashes = np.where(is_start, 1, np.roll(words.hashes, 1)) * GOLDEN_RATIO_64
    next_hashes = (
        ~np.where(np.roll(is_start, -1), 1, np.roll(words.hashes, -1)) * GOLDEN_RATIO_64
    )
    return np.array(
        [
            row >> 64 - _SLOT_BITS
            for row in (*word_forms(words), prev_hashes, next_hashes)
        ],
        np.int32,
    )


def _normalized_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply small matrices batched along the last axis, normalizing each product to sum to 1."""
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    product /= product.sum(axis=(0, 1))
    return product


def _propagate(message: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Return the prefix products of a row vector with a sequence of matrices, using a recursive pairwise scan."""
    messages = np.empty((1, *potentials.shape[1:]), potentials.dtype)
    messages[..., :1] = _normalized_matmul(message, potentials[..., :1])
    if potentials.shape[-1] > 1:
        messages[..., 1::2] = _propagate(
            message, _normalized_matmul(potentials[..., :-1:2], potentials[..., 1::2])
        )
        messages[..., 2::2] = _normalized_matmul(
            messages[..., 1:-1:2], potentials[..., 2::2]
        )
    return messages


def _compute_messages(potentials: np.ndarray) -> np.ndarray:
    """Compute the scaled sum-product message at every position, including the initial and final messages."""
    chunks = [np.ones((1, 2, 1), potentials.dtype)]
    for start in range(0, potentials.shape[-1], _STRETCH_WORDS):
        chunks.append(
            _propagate(
                chunks[-1][..., -1:], potentials[..., start : start + _STRETCH_WORDS]
            )
        )
    return np.concatenate(chunks, axis=-1)[0]


@dataclass
class ChainCrf:
    """A binary CRF with a 2x2 transition matrix; the feature weights and bias score state 1 relative to state 0."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def _forward_backward(
        self, slots: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return forward messages, potentials and backward messages. Sequence starts get no transition score."""
        scores = sum(self.weights.take(row) for row in slots) + self.bias
        potentials = np.where(is_start, 1, np.exp(self.transitions)[..., None])
        potentials[:, 1] *= np.exp(np.clip(scores, -30, 30))
        return (
            _compute_messages(potentials),
            potentials,
            _compute_messages(potentials.transpose(1, 0, 2)[..., ::-1])[:, ::-1],
        )

    def marginals(self, slots: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each word's marginal probability of state 1, given its entire sequence."""
        forward, _, backward = self._forward_backward(slots, is_start)
        joint = (forward * backward)[:, 1:]
        return joint[1] / joint.sum(axis=0)

    def gradients(
        self, slots: np.ndarray, is_start: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return conditional log-likelihood gradients (observed minus expected counts) in field order."""
        forward, potentials, backward = self._forward_backward(slots, is_start)
        pair_marginals = forward[:, None, :-1] * potentials * backward[None, :, 1:]
        pair_marginals /= pair_marginals.sum(axis=(0, 1))
        residuals = labels - pair_marginals[:, 1].sum(axis=0)
        observed = np.bincount(
            (2 * np.roll(labels, 1) + labels)[~is_start], minlength=4
        ).reshape(2, 2)
        weight_gradient = np.bincount(
            slots.reshape(-1), np.tile(residuals, len(slots)), len(self.weights)
        )
        return [
            weight_gradient,
            residuals.sum(keepdims=True),
            observed - pair_marginals[..., ~is_start].sum(axis=-1),
        ]

    @classmethod
    def fit(
        cls, slots: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> "ChainCrf":
        """Maximize the L2-regularized likelihood of labelled sequences, delimited by ``offsets``, with AdaGrad."""
        active_slots, compact_slots = np.unique(slots, return_inverse=True)
        model = cls(
            np.zeros(len(active_slots), np.float32),
            np.full(1, -6, np.float32),
            np.zeros((2, 2), np.float32),
        )
        parameters = [model.weights, model.bias, model.transitions]
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        lengths = np.diff(offsets)
        rng = np.random.default_rng(0)
        for _ in range(_STEPS if len(lengths) else 0):
            batch = rng.permutation(len(lengths))[:_SEQUENCES_PER_STEP]
            word_indices = concat_ranges(offsets[batch], lengths[batch])
            is_start = word_indices == np.repeat(offsets[batch], lengths[batch])
            gradients = model.gradients(
                compact_slots[:, word_indices], is_start, labels[word_indices]
            )
            gradients[0] -= _PENALTY * len(batch) / len(lengths) * model.weights
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        weights = np.zeros(2**_SLOT_BITS, np.float32)
        weights[active_slots] = model.weights
        return cls(weights, model.bias, model.transitions)
