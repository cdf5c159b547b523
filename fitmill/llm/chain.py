"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira 2001).

The sequences in a batch are concatenated into one chain. The transition into a sequence's first
token ignores the previous tag, which keeps the sequences independent without padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# The transition weights (span opening, continuing and closing) follow the feature weights.
NUM_TRANSITIONS = 3
_MAX_SCORE = 50.0


@dataclass(frozen=True)
class Posterior:
    """Per-token P(tag = 1), pairwise P(previous tag = 1, tag = 1), and the log partition log Z."""

    marginals: np.ndarray
    continued: np.ndarray
    log_partition: float


def forward_backward(
    scores: np.ndarray, is_first: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute exact marginals from each token's score for tag 1 relative to tag 0."""
    opening, continuing, closing = np.exp(transitions.clip(-_MAX_SCORE, _MAX_SCORE))
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    factors = np.ones((2, 2, len(scores)))
    factors[0, 1], factors[1, 0], factors[1, 1] = (
        opening * odds,
        closing,
        continuing * odds,
    )
    factors[1][:, is_first] = factors[0][:, is_first]

    prev_alpha = _compute_messages(factors)
    beta = _compute_messages(factors.transpose(1, 0, 2)[..., ::-1])[:, ::-1]
    alpha = prev_alpha[0] * factors[0] + prev_alpha[1] * factors[1]
    normalisers = (alpha * beta).sum(axis=0)
    return Posterior(
        marginals=alpha[1] * beta[1] / normalisers,
        continued=prev_alpha[1] * factors[1, 1] * beta[1] / normalisers * ~is_first,
        log_partition=np.log(alpha.sum(axis=0)).sum(),
    )


def _compute_messages(factors: np.ndarray) -> np.ndarray:
    """Compute each factor's normalised incoming message by recursive pairwise multiplication."""
    length = factors.shape[-1]
    messages = np.full((2, length), 0.5)
    if length > 1:
        first = factors[..., : length - 1 : 2]
        second = factors[..., 1::2]
        pairs = first[:, :1] * second[0] + first[:, 1:] * second[1]
        pairs /= pairs.sum(axis=(0, 1))
        unpaired = factors[..., length // 2 * 2 :]
        messages[:, ::2] = _compute_messages(np.concatenate([pairs, unpaired], axis=-1))
        even_messages = messages[:, : length - 1 : 2]
        odd_messages = even_messages[0] * first[0] + even_messages[1] * first[1]
        messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages


@dataclass(frozen=True)
class TaggedTokens:
    """Concatenated sequences, with a row of feature indices and a tag for each token."""

    features: np.ndarray
    tags: np.ndarray
    is_first: np.ndarray

    def loss(self, weights: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
        """Return the L2-regularised negative log-likelihood of the tags and its gradient."""
        scores = weights[self.features].sum(axis=1)
        posterior = forward_backward(scores, self.is_first, weights[-NUM_TRANSITIONS:])
        continued = self.tags * np.roll(self.tags, 1) * ~self.is_first
        observed = self._counts(self.tags, continued, len(weights))
        expected = self._counts(posterior.marginals, posterior.continued, len(weights))
        clip_correction = (scores - _MAX_SCORE).clip(0).sum()
        nll = posterior.log_partition + clip_correction - observed @ weights
        return (
            nll + penalty * (weights @ weights) / 2,
            expected - observed + penalty * weights,
        )

    def _counts(self, tags: np.ndarray, continued: np.ndarray, size: int) -> np.ndarray:
        counts = sum(np.bincount(column, tags, size) for column in self.features.T)
        n_outgoing = tags[~np.roll(self.is_first, -1)].sum()
        n_continued = continued.sum()
        counts[-NUM_TRANSITIONS:] = (
            tags.sum() - n_continued,
            n_continued,
            n_outgoing - n_continued,
        )
        return counts


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    size: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimise a strictly convex loss with L-BFGS, starting from zero weights.

    Stops when the relative improvement of a step is at most ``tolerance``.
    """
    weights, history = np.zeros(size), deque(maxlen=8)
    loss, gradient = loss_fn(weights)
    while gradient.any():
        step = -_direction(gradient, history)
        while (trial := loss_fn(weights + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        weights = weights + step
        improvement = loss - trial[0]
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
        if improvement <= tolerance * abs(loss):
            break
    return weights


def _direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
