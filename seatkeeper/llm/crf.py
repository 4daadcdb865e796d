"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) tagging."""

from typing import NamedTuple

import numpy as np

from seatkeeper.llm.arrays import mask_to_spans, expand_counts

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
FEATURE_BITS = 18

_EPOCHS = 60
_LEARNING_RATE = 0.4
_L2_PENALTY = 0.3


class Crf(NamedTuple):
    """A trained CRF model. Every sequence is assumed to start and end in the OUTSIDE state.

    Attributes:
        weights: BEGIN and INSIDE scores for each hashed feature. The OUTSIDE score is always zero.
        transitions: Transition scores, indexed by previous tag (row) and next tag (column).
    """

    weights: np.ndarray
    transitions: np.ndarray


def train(features: np.ndarray, tags: np.ndarray, offsets: np.ndarray) -> Crf:
    """Fit a CRF to short tagged sequences, maximising L2-regularised likelihood with AdaGrad.

    ``features`` has one row per feature template and one column per token. Sequence i spans tokens
    ``offsets[i]:offsets[i + 1]``.
    """
    feature_ids, inverse = np.unique(features, return_inverse=True)
    seq_ids, steps = expand_counts(np.diff(offsets))
    # Pad sequences on both sides with tokens that can only be tagged OUTSIDE.
    shape = (np.diff(offsets).max(initial=0) + 2, len(offsets) - 1)
    padded = np.full(shape, OUTSIDE)
    padded[steps + 1, seq_ids] = tags
    observed_counts = np.bincount(
        (padded[:-1] * 3 + padded[1:]).ravel(), minlength=9
    ).reshape(3, 3)
    one_hot_tags = np.eye(3)[tags]

    params = [np.zeros((len(feature_ids), 2)), np.zeros((3, 3))]
    squared_grad_sums = [np.full(param.shape, 1e-2) for param in params]
    weights, transitions = params
    potentials = np.zeros((*shape, 3))
    potentials[..., OUTSIDE] = 1
    for _ in range(_EPOCHS):
        potentials[steps + 1, seq_ids, 1:] = np.exp(compute_emissions(weights, inverse))
        marginals, expected_counts = forward_backward(potentials, np.exp(transitions))
        errors = np.tile(
            (one_hot_tags - marginals[steps + 1, seq_ids])[:, 1:].T, len(inverse)
        )
        weight_grad = np.column_stack(
            [np.bincount(inverse.ravel(), e, len(feature_ids)) for e in errors]
        )
        grads = weight_grad, observed_counts - expected_counts
        for param, squared_grad_sum, grad in zip(
            params, squared_grad_sums, grads, strict=True
        ):
            grad -= _L2_PENALTY * param
            squared_grad_sum += grad**2
            param += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)

    weight_table = np.zeros((1 << FEATURE_BITS, 2), np.float32)
    weight_table[feature_ids] = weights
    return Crf(weight_table, transitions)


def compute_emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the BEGIN and INSIDE emission scores for each token."""
    return sum(weights.take(feature_ids, axis=0) for feature_ids in features)


def forward_backward(
    potentials: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return marginal tag probabilities by step and sequence, and expected transition counts."""

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / (values @ np.ones((3, 1)))

    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    forward[0] = normalise(potentials[0])
    for step in range(1, len(potentials)):
        forward[step] = normalise(
            forward[step - 1] @ exp_transitions * potentials[step]
        )
    expected_counts = np.zeros((3, 3))
    for step in range(len(potentials) - 1, 0, -1):
        suffix_scores = potentials[step] * backward[step]
        suffix_scores /= (
            forward[step - 1] @ exp_transitions * suffix_scores
        ) @ np.ones((3, 1))
        expected_counts += forward[step - 1].T @ suffix_scores * exp_transitions
        backward[step - 1] = suffix_scores @ exp_transitions.T
    return forward * backward, expected_counts


def decode(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the most likely tags for a batch of sequences, given ``compute_emissions`` scores.

    Most tokens are provably OUTSIDE on the best path, so Viterbi only runs on the remaining spans.
    """
    tags = np.full(len(emissions), OUTSIDE)
    candidate_spans = mask_to_spans(
        _find_candidate_tokens(emissions, transitions), offsets
    )
    transition_scores = transitions.tolist()
    for start, stop in zip(candidate_spans.starts, candidate_spans.stops, strict=True):
        tags[start:stop] = viterbi(emissions[start:stop].tolist(), transition_scores)
    return tags


def viterbi(emissions: list[list[float]], transitions: list[list[float]]) -> list[int]:
    """Return the most likely tags for a single sequence with OUTSIDE tokens on both sides."""
    scores, backpointers = [0.0, -np.inf, -np.inf], []
    for begin_score, inside_score in [*emissions, (0.0, 0.0)]:
        best = [
            max((scores[prev] + transitions[prev][tag], prev) for prev in TAGS)
            for tag in TAGS
        ]
        scores = [
            best[OUTSIDE][0],
            best[BEGIN][0] + begin_score,
            best[INSIDE][0] + inside_score,
        ]
        backpointers.append(bytes(prev for _, prev in best))
    tags = [OUTSIDE]
    for prev_tags in reversed(backpointers[1:]):
        tags.append(prev_tags[tags[-1]])
    return tags[:0:-1]


def _find_candidate_tokens(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Flag the tokens in any span whose score upper bound is at least its all-OUTSIDE score."""
    relative = transitions - transitions[OUTSIDE, OUTSIDE]
    max_inner = relative[1:, 1:].max()
    boundary_score = (
        relative[OUTSIDE, 1:].max() + relative[1:, OUTSIDE].max() - max_inner
    )
    cum_scores = np.append(
        0.0, np.cumsum(np.maximum(emissions[:, 0], emissions[:, 1]) + max_inner)
    )
    prefix_min = np.minimum.accumulate(cum_scores[:-1])
    suffix_max = np.maximum.accumulate(cum_scores[:0:-1])[::-1]
    return suffix_max - prefix_min + boundary_score >= -1e-6
