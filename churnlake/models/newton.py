"""Newton's method for models whose loss is a sum over rows.

With a few dozen weights the Hessian is cheap to aggregate, and convergence takes about five passes
over the data, versus dozens for MLlib's gradient method. Multiple models can share each pass.
"""

from collections.abc import Callable

import numpy as np

# Maps weights of shape (num_models, num_weights) to each model's mean loss, gradient and Hessian.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_PASSES = 200
# Convergence is quadratic: after a step this small, the error is about its square.
_STEP_TOLERANCE = 1e-4
_LOSS_TOLERANCE = 1e-12


def minimise(
    objective: Objective, initial_weights: np.ndarray, l2_penalties: np.ndarray
) -> np.ndarray:
    """Return weights minimising each model's convex loss plus `sum(l2_penalties * weights**2) / 2`.

    Uses backtracking: a step that fails to reduce the loss is halved and retried.
    """
    weights = initial_weights.copy()
    steps = np.zeros_like(initial_weights)
    best_losses = np.full(len(initial_weights), np.inf)
    converged = np.zeros(len(initial_weights), dtype=bool)
    for _ in range(_MAX_PASSES):
        if converged.all():
            return weights + steps
        trial_weights = weights + steps
        losses, gradients, hessians = objective(trial_weights)
        losses = losses + (l2_penalties * trial_weights**2).sum(axis=1) / 2
        for i in np.flatnonzero(~converged):
            if not (
                np.isfinite(losses[i]) and losses[i] <= best_losses[i] + _LOSS_TOLERANCE
            ):
                steps[i] /= 2
                continue
            weights[i], best_losses[i] = trial_weights[i], losses[i]
            penalised_gradient = gradients[i] + l2_penalties[i] * trial_weights[i]
            steps[i] = -np.linalg.solve(
                hessians[i] + np.diag(l2_penalties[i]), penalised_gradient
            )
            converged[i] = np.abs(steps[i]).max() < _STEP_TOLERANCE
    raise ArithmeticError(f"the fit did not converge in {_MAX_PASSES} passes")
