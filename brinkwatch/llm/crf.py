"""Binary linear-chain conditional random field (Lafferty et al., 2001), vectorized over many sequences.

The score of a labeling is the sum of each positive token's ``emission`` score, plus the ``transition`` weight for each
adjacent pair of positive tokens. With binary labels, transitions into and out of a span need no separate weights: they
are absorbed by the emission bias. Sequences are concatenated into one array, and ``has_prev`` marks the tokens that
belong to the same sequence as the previous token.
"""

from collections.abc import Callable
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

_MAX_LOG_ODDS = 60.0
_TOKENS_PER_BATCH = 1 << 16


class Posterior(NamedTuple):
    """Marginal probabilities and the log partition function.

    ``tokens`` is the probability that each token is positive, and ``pairs`` that both it and the previous token are.
    """

    tokens: np.ndarray
    pairs: np.ndarray
    log_normalizer: float


def _clip_log_odds(log_odds: np.ndarray | float) -> np.ndarray:
    return np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` with initial value 0, using odd-even reduction."""
    if len(a) < 2:
        return b
    even = slice(0, len(a) - len(a) % 2, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.zeros(len(a) + 1)
    x[2::2] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    prev_x = x[:-1:2]
    x[1::2] = (a[::2] * prev_x + b[::2]) / (c[::2] * prev_x + 1)
    return x[1:]


def _pass_messages(
    emission: np.ndarray, transition: float, has_prev: np.ndarray
) -> Posterior:
    """Run forward-backward on one batch. With binary labels, each message is a scalar: the odds of a positive label."""
    odds = np.exp(_clip_log_odds(emission))
    edge_potentials = np.where(has_prev, np.exp(_clip_log_odds(transition)), 1)
    ones = np.ones_like(odds)
    forward = _solve_recurrence(odds * edge_potentials, odds, ones)
    backward = _solve_recurrence(
        (odds * np.roll(edge_potentials, -1))[::-1], odds[::-1], ones
    )[::-1]
    message_product = forward * backward
    prev_forward = np.roll(forward, 1)
    pair_weights = has_prev * edge_potentials * prev_forward * backward
    return Posterior(
        message_product / (message_product + odds),
        pair_weights / (1 + prev_forward + backward + pair_weights),
        np.log1p(forward).sum(),
    )


def forward_backward(
    emission: np.ndarray, transition: float, has_prev: np.ndarray
) -> Posterior:
    """Compute exact marginals, processing whole sequences in batches to keep intermediate arrays small."""
    sequence_starts = np.flatnonzero(~has_prev)
    batch_bounds = [
        *sequence_starts[
            np.unique(sequence_starts // _TOKENS_PER_BATCH, return_index=True)[1]
        ],
        len(has_prev),
    ]
    token_probs = np.empty(len(has_prev))
    pair_probs = np.empty(len(has_prev))
    log_normalizer = 0.0
    for batch in starmap(slice, pairwise(batch_bounds)):
        token_probs[batch], pair_probs[batch], batch_log_normalizer = _pass_messages(
            emission[batch], transition, has_prev[batch]
        )
        log_normalizer += batch_log_normalizer
    return Posterior(token_probs, pair_probs, log_normalizer)


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, using ``diagonal`` as a Jacobi preconditioner."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    while norm_sq > 1e-8 * initial_norm_sq:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution


def fit(
    features: np.ndarray,
    token_types: np.ndarray,
    labels: np.ndarray,
    has_prev: np.ndarray,
    n_features: int,
    penalty: float,
    tolerance: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and transition weight to ``labels`` by maximum likelihood with an L2 ``penalty``.

    ``features[token_types[t]]`` holds the feature indices of token ``t``, padded with -1. Each step uses the exact
    gradient and an approximate Hessian that treats tokens as independent. Training stops once the relative decrease
    in loss is at most ``tolerance``.
    """
    n_positive_pairs = np.sum(labels & np.roll(labels, 1) & has_prev)
    type_indices = np.nonzero(features >= 0)[0]
    feature_indices = features[features >= 0]

    def sum_by_feature(type_values: np.ndarray) -> np.ndarray:
        return np.bincount(feature_indices, type_values[type_indices], n_features)

    def score_types(feature_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            type_indices, feature_weights[feature_indices], len(features)
        )

    def sum_by_type(token_values: np.ndarray) -> np.ndarray:
        return np.bincount(token_types, token_values, len(features))

    def evaluate(params: np.ndarray) -> tuple[float, Posterior]:
        emission = score_types(params)[token_types]
        posterior = forward_backward(emission, params[-1], has_prev)
        observed_score = (
            _clip_log_odds(emission[labels]).sum()
            + _clip_log_odds(params[-1]) * n_positive_pairs
        )
        return (
            posterior.log_normalizer - observed_score + penalty / 2 * params @ params,
            posterior,
        )

    def compute_newton_step(params: np.ndarray, posterior: Posterior) -> np.ndarray:
        token_probs, pair_probs, _ = posterior
        variances = sum_by_type(token_probs * (1 - token_probs))
        weight_step = _conjugate_gradient(
            lambda vector: sum_by_feature(variances * score_types(vector))
            + penalty * vector,
            sum_by_feature(variances) + penalty,
            sum_by_feature(sum_by_type(labels - token_probs)) - penalty * params[:-1],
        )
        transition_step = (
            n_positive_pairs - pair_probs.sum() - penalty * params[-1]
        ) / (pair_probs @ (1 - pair_probs) + penalty)
        return np.append(weight_step, transition_step)

    # Feature 0 is the bias, initialized to the smoothed log-odds of a positive label.
    params = np.zeros(n_features + 1)
    params[0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    loss, posterior = evaluate(params)
    while True:
        step = compute_newton_step(params, posterior)
        step /= max(1.0, np.abs(step).max() / 2)
        while (candidate := evaluate(params + step))[0] > loss:
            step /= 2
        params, improvement, (loss, posterior) = (
            params + step,
            loss - candidate[0],
            candidate,
        )
        if improvement <= tolerance * loss:
            return params[:-1], float(params[-1])
