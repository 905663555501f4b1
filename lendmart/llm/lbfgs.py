"""L-BFGS optimiser (Liu and Nocedal, 1989) for losses where each evaluation is a distributed pass over the data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

HISTORY_SIZE = 20
SUFFICIENT_DECREASE = 1e-4


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    preconditioner: np.ndarray,
    passes: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a convex loss using at most `passes` evaluations.

    Stops early once a step's predicted decrease, relative to the loss, is within `tolerance`.
    `preconditioner` is an estimate of the diagonal of the inverse Hessian.
    """
    params = initial_params
    history = deque(maxlen=HISTORY_SIZE)
    loss, gradient = loss_and_gradient(params)
    step = -preconditioner * gradient
    step *= min(1, loss / max(-step @ gradient, 1e-300))
    for _ in range(passes - 1):
        if -step @ gradient <= tolerance * max(loss, 1):
            break
        new_loss, new_gradient = loss_and_gradient(params + step)
        if new_loss > loss + SUFFICIENT_DECREASE * step @ gradient:
            step /= 3
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, history, preconditioner)
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, ...]],
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    result *= preconditioner
    if history:
        step, gradient_delta = history[-1]
        result *= (
            step @ gradient_delta / (gradient_delta @ (preconditioner * gradient_delta))
        )
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / (step @ gradient_delta)) * step
    return result
