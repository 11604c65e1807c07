"""Fit logistic regression models to a bounded sample of sparse feature vectors."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from clicksieve.llm.arrays import offsets_to_row_indices, row_sums

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix with `width` columns and row offsets in `bounds`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the dense matrix `weights`."""
        return row_sums(weights[self.columns] * self.values[:, None], self.bounds)

    def transposed_times(self, other: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by the dense matrix `other`."""
        rows = offsets_to_row_indices(self.bounds)
        products = (column[rows] * self.values for column in other.T)
        return np.stack(
            [np.bincount(self.columns, terms, self.width) for terms in products], axis=1
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy loss and its gradient with respect to the logits."""
    label_indices = np.arange(len(labels)), labels
    grad = softmax(logits)
    grad[label_indices] -= 1
    return (
        float((np.logaddexp.reduce(logits, axis=1) - logits[label_indices]).sum()),
        grad,
    )


def minimise(
    objective: Objective, initial_params: np.ndarray, tolerance: float = 1e-5
) -> np.ndarray:
    """Minimise a smooth convex function by L-BFGS until relative improvement is below `tolerance`.

    `objective` must return a non-negative loss and its gradient.
    """
    params, history = initial_params, deque(maxlen=10)
    loss, grad = objective(params)
    while True:
        step = -_lbfgs_direction(grad, history)
        new_loss, new_grad = objective(params + step)
        while new_loss > loss + 1e-4 * np.vdot(grad, step):
            step = step / 2
            new_loss, new_grad = objective(params + step)
        if not loss - new_loss > tolerance * max(loss, 1.0):
            return params + step
        if np.vdot(step, new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian to the gradient using the two-loop recursion."""
    if not history:
        return grad / max(1.0, np.linalg.norm(grad))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, grad) / np.vdot(step, grad_delta))
        grad = grad - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    grad = grad * np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for step, grad_delta in history:
        grad = (
            grad
            + (alphas.pop() - np.vdot(grad_delta, grad) / np.vdot(step, grad_delta))
            * step
        )
    return grad
