"""Limited-memory BFGS (L-BFGS) for fitting small classifiers on bounded training samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_STEP_SIZES = 0.5 ** np.arange(30)


def minimise(
    objective: Objective, num_params: int, max_iterations: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Find the parameters minimising a smooth convex ``objective`` that returns (loss, gradient).

    Starts from the zero vector. Stops after ``max_iterations`` iterations, or once the relative
    decrease in the loss is no greater than ``tolerance``.
    """
    params = np.zeros(num_params)
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        direction = -_inverse_hessian_times(gradient, history)
        for step_size in _STEP_SIZES:
            step = step_size * direction
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + _SUFFICIENT_DECREASE * (gradient @ step):
                break
        if not loss - new_loss > tolerance * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the approximate inverse Hessian by two-loop recursion over (step, gradient delta) pairs."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    product, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ product / (step @ gradient_delta))
        product -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    product *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        product += (alpha - gradient_delta @ product / (step @ gradient_delta)) * step
    return product
