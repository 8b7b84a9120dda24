"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches, concatenated into flat arrays and delimited by offsets.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

# Log-odds beyond this magnitude are effectively certain, and are clipped to prevent underflow.
_MAX_LOG_ODDS = 40.0


class ChainCrf(NamedTuple):
    """A CRF whose score sums ``features @ weights`` at each label 1 and all transition scores."""

    weights: np.ndarray
    transitions: np.ndarray  # indexed by [previous label, current label]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2: float
    ) -> Self:
        """Fit by maximum likelihood with a penalty of ``l2 / 2`` times the squared L2 norm."""
        steps = np.setdiff1d(np.arange(len(labels)), offsets)
        transition_counts = np.bincount(
            2 * labels[steps - 1] + labels[steps], minlength=4
        )
        observed = np.concatenate([labels @ features, transition_counts])

        def build_model(params: np.ndarray) -> Self:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            pairwise, log_partition = build_model(params).forward_backward(
                features, offsets
            )
            expected_transitions = pairwise[:, :, steps].sum(axis=2).ravel()
            expected = np.concatenate(
                [pairwise[:, 1].sum(axis=0) @ features, expected_transitions]
            )
            loss = log_partition - observed @ params + l2 / 2 * params @ params
            return loss, expected - observed + l2 * params

        return build_model(_minimize_lbfgs(compute_loss, np.zeros(len(observed))))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its full sequence."""
        pairwise, _ = self.forward_backward(features, offsets)
        return pairwise[:, 1].sum(axis=0)

    def forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the pairwise marginals and the log partition function summed over all sequences.

        The marginals are indexed by ``[previous label, current label, position]``.
        """
        log_odds = features @ self.weights
        scales = np.maximum(log_odds, 0)
        emissions = np.exp(
            np.maximum(np.stack([-scales, log_odds - scales]), -_MAX_LOG_ODDS)
        )
        potentials = np.exp(self.transitions)[:, :, None] * emissions
        # Ignore the previous label at the start of each sequence to keep sequences independent.
        starts = offsets[:-1][np.diff(offsets) > 0]
        potentials[:, :, starts] = emissions[:, starts]

        max_length = np.diff(offsets).max(initial=0)
        uniform = np.ones((2, 2, 1))
        forward = _compute_messages(
            np.concatenate([uniform, potentials], axis=2), max_length
        )[:, :-1]
        reversed_potentials = potentials.transpose(1, 0, 2)[:, :, ::-1]
        backward = _compute_messages(
            np.concatenate([uniform, reversed_potentials], axis=2), max_length
        )[:, -2::-1]
        forward_scores = forward[:, None] * potentials
        pairwise = forward_scores * backward
        log_partition = np.log(forward_scores.sum(axis=(0, 1))).sum() + scales.sum()
        return pairwise / pairwise.sum(axis=(0, 1)), log_partition


def _compute_messages(matrices: np.ndarray, max_length: int) -> np.ndarray:
    """Return the normalized column sums of the cumulative product of 2 x 2 matrices.

    Uses a prefix scan that doubles the window each pass until it covers ``max_length``, the length
    of the longest sequence.
    """
    products = matrices / matrices.sum(axis=(0, 1))
    window = 1
    while window < max_length:
        left = products[:, :, :-window]
        right = products[:, :, window:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, window:] = combined / combined.sum(axis=(0, 1))
        window *= 2
    return products.sum(axis=0)


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a strictly convex loss with L-BFGS until the gradient or improvement is negligible.

    ``loss_fn`` must return both the loss and its gradient.
    """
    loss, gradient = loss_fn(params)
    history = deque(maxlen=10)
    while np.linalg.norm(gradient) > tolerance:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        step = direction / max(np.abs(direction).max(), 1)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and step.any():
            step = step / 2
        if loss - trial[0] <= tolerance * max(abs(loss), 1):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
