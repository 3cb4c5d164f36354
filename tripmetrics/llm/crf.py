"""A binary (bad/good) linear-chain conditional random field, vectorized over many chains.

The score of a label sequence is the sum of the unary scores of its good lines, plus a transition bonus for each pair
of adjacent lines with the same label. A unary score is linear in the features of the current, previous and next line.
With two labels, each forward-backward message is a scalar: the log odds of the good label.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tripmetrics.llm.arrays import interleave, concat_ranges

# A unary score large enough to clamp a line to its observed label.
_CERTAIN_LOG_ODDS = 1e3


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LineChains:
    """Index arrays for consecutive lines grouped into non-empty chains of the given lengths."""

    def __init__(self, lengths: np.ndarray):
        from_start = concat_ranges(0, lengths)
        from_end = np.repeat(lengths, lengths) - 1 - from_start
        self.is_last = from_end == 0
        self.linked = np.flatnonzero(from_end)
        self.directions = interleave(lengths, from_start), interleave(lengths, from_end)

    def forward_backward(
        self, unary_scores: np.ndarray, bonus: float
    ) -> tuple[np.ndarray, float, float]:
        """Return P(good) per line, the expected number of same-label transitions, and the log partition function."""
        alpha, beta = (
            self._accumulate(unary_scores, bonus, *direction)
            for direction in self.directions
        )
        left = alpha[self.linked]
        right = beta[self.linked + 1]
        expected_agreements = _sigmoid(
            bonus + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        ).sum()
        log_partition = np.logaddexp(alpha, np.where(self.is_last, 0, bonus)).sum()
        return _sigmoid(alpha + beta - unary_scores), expected_agreements, log_partition

    @staticmethod
    def _accumulate(
        unary_scores: np.ndarray, bonus: float, index: np.ndarray, offsets: list[int]
    ) -> np.ndarray:
        """Pass messages in one direction and return each line's log odds given the lines up to and including it."""
        log_odds = np.empty_like(unary_scores)
        log_odds[index] = unary_scores
        for prev_start, start, stop in zip(offsets, offsets[1:], offsets[2:]):
            previous = log_odds[prev_start : prev_start + stop - start]
            log_odds[start:stop] += np.logaddexp(previous + bonus, 0) - np.logaddexp(
                previous, bonus
            )
        return log_odds[index]


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. ``weights`` has one row per feature and columns for the current, previous and next line."""

    weights: np.ndarray
    bonus: float

    def evidence(self, features: np.ndarray, chains: LineChains) -> np.ndarray:
        """Compute each line's unary score for the good label from its own and its neighbours' features."""
        unary_scores, as_previous, as_next = (features @ self.weights).T.copy()
        unary_scores[chains.linked + 1] += as_previous[chains.linked]
        unary_scores[chains.linked] += as_next[chains.linked + 1]
        return unary_scores

    def marginals(self, features: np.ndarray, chains: LineChains) -> np.ndarray:
        """Return each line's marginal probability of being good, given its whole chain."""
        return chains.forward_backward(self.evidence(features, chains), self.bonus)[0]


def fit_crf(
    features: np.ndarray,
    chains: LineChains,
    labels: np.ndarray,
    penalty: float,
    max_iter: int = 80,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. Labels are 1 for good, -1 for bad and 0 for unlabelled."""
    # Scaling the features speeds up convergence and makes the penalty apply evenly to all of them.
    scale = (
        1 / np.sqrt((features**2).sum(axis=0) / max(len(features), 1) + 0.01)[:, None]
    )

    def unpack(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[:-1].reshape(-1, 3) * scale, parameters[-1])

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack(parameters)
        unary_scores = crf.evidence(features, chains)
        unclamped = chains.forward_backward(unary_scores, crf.bonus)
        clamped = chains.forward_backward(
            unary_scores + _CERTAIN_LOG_ODDS * labels, crf.bonus
        )
        unary_gradient, bonus_gradient, loss = (
            expected - observed for expected, observed in zip(unclamped, clamped)
        )
        residuals = np.zeros((len(labels), 3))
        residuals[:, 0] = unary_gradient
        residuals[chains.linked, 1] = unary_gradient[chains.linked + 1]
        residuals[chains.linked + 1, 2] = unary_gradient[chains.linked]
        loss += (
            _CERTAIN_LOG_ODDS * (labels > 0).sum()
            + penalty / 2 * parameters @ parameters
        )
        return (
            loss,
            np.append(features.T @ residuals * scale, bonus_gradient)
            + penalty * parameters,
        )

    return unpack(
        _minimise_bfgs(
            compute_loss_and_gradient, np.zeros(3 * features.shape[1] + 1), max_iter
        )
    )


def _minimise_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``loss_fn`` starting from ``x``, using BFGS with a backtracking line search."""
    loss, gradient = loss_fn(x)
    identity = np.eye(len(x))
    inverse_hessian = identity / (1 + np.linalg.norm(gradient))
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-2:
            break
        direction = -inverse_hessian @ gradient
        for n_backtracks in itertools.count():
            step = direction / 2**n_backtracks
            new_loss, new_gradient = loss_fn(x + step)
            if new_loss <= loss + 1e-4 * gradient @ step or n_backtracks == 30:
                break
        gradient_delta = new_gradient - gradient
        if (curvature := step @ gradient_delta) > 0:
            inverse_hessian *= max(
                1, curvature / (gradient_delta @ inverse_hessian @ gradient_delta)
            )
            projection = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        x = x + step
        loss = new_loss
        gradient = new_gradient
    return x
