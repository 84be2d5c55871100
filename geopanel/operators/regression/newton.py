"""Batched Newton's method for many small convex problems, shared by the GLM solvers.

Features are standardised and the label is scaled to a mean of 1, so the tolerances below are
independent of the scale of the data.
"""

import sys

import numpy as np
from pyspark import cloudpickle

from geopanel.operators.stats.moments import CONSTANT_SPREAD

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 100
# Convergence is quadratic, so the error after a step this small is roughly the step size squared.
_STEP_TOLERANCE = 1e-6
# Collinear features and solutions at infinity both produce a near-singular Hessian.
_MIN_CURVATURE = 1e-12
_LOSS_TOLERANCE = 1e-12


def inverse_scales(
    mins: np.ndarray, maxs: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Return each feature's inverse standard deviation, or 0 to exclude a constant feature."""
    non_constant = maxs - mins > CONSTANT_SPREAD * np.maximum(
        np.abs(mins), np.abs(maxs)
    )
    return np.divide(
        1, np.sqrt(variance), out=np.zeros(variance.shape), where=non_constant
    )


class NewtonSearch:
    """Optimiser state for a batch of Newton searches, one per row of ``start``.

    Evaluate the ``running`` searches at their ``trials()`` and pass the results to ``advance``
    until none remain. A step that increases the loss is halved. ``penalty`` holds per-parameter L2
    weights, each adding ``weight * parameter**2 / 2`` to the loss. A search ends as ``converged``,
    or as ``failed`` if it has no unique finite solution.
    """

    def __init__(self, start: np.ndarray, penalty: np.ndarray):
        self.estimates = start.astype(float)
        self.converged = np.zeros(len(start), bool)
        self.failed = np.zeros(len(start), bool)
        self._penalty = penalty
        self._steps = np.zeros(start.shape)
        self._losses = np.full(len(start), np.inf)

    @property
    def running(self) -> np.ndarray:
        """The indices of searches that have neither converged nor failed."""
        return np.flatnonzero(~(self.converged | self.failed))

    def trials(self) -> np.ndarray:
        """Return the next candidate parameters to evaluate for each running search."""
        return (self.estimates + self._steps)[self.running]

    def advance(
        self, loss: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Run one iteration, given the mean loss, gradient and Hessian at ``trials()``."""
        running, trials = self.running, self.trials()
        penalty = self._penalty[running]
        loss = loss + (penalty * trials**2).sum(axis=1) / 2
        gradient = gradient + penalty * trials
        hessian = hessian + penalty[:, :, None] * np.eye(trials.shape[1])

        is_finite = np.isfinite(loss) & np.isfinite(hessian).all(axis=(1, 2))
        is_accepted = is_finite & (loss <= self._losses[running] + _LOSS_TOLERANCE)
        self._steps[running[~is_accepted]] /= 2
        accepted = running[is_accepted]
        self.estimates[accepted], self._losses[accepted] = (
            trials[is_accepted],
            loss[is_accepted],
        )
        self._plan_steps(accepted, gradient[is_accepted], hessian[is_accepted])
        self.failed[np.isinf(self._losses)] = True

    def _plan_steps(
        self, indices: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        eigvals = np.linalg.eigvalsh(hessian)
        is_pos_def = eigvals[:, 0] > _MIN_CURVATURE * eigvals[:, -1]
        self.failed[indices[~is_pos_def]] = True
        indices = indices[is_pos_def]
        steps = -np.linalg.solve(hessian[is_pos_def], gradient[is_pos_def, :, None])[
            :, :, 0
        ]
        self._steps[indices] = steps
        converged = indices[np.abs(steps).max(axis=1) < _STEP_TOLERANCE]
        self.estimates[converged] += self._steps[converged]
        self.converged[converged] = True
