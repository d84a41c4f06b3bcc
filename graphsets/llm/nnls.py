"""Least squares with non-negative coefficients (Lawson and Hanson's active-set method)."""

from __future__ import annotations

import numpy as np


def nnls(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a @ x - b|``. At most ``len(b)`` coefficients are positive."""
    x = np.zeros(a.shape[1])
    active = np.zeros(len(x), bool)
    limit = tolerance * max(1.0, float(np.abs(a.T @ b).max(initial=0.0)))
    for _ in range(3 * len(x)):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        if active.sum() >= len(b) or gradient.max(initial=-np.inf) <= limit:
            break
        active[gradient.argmax()] = True
        while True:
            on = np.flatnonzero(active)
            own = a[:, on]
            trial = np.linalg.solve(own.T @ own + 1e-12 * np.eye(len(on)), own.T @ b)
            if trial.min(initial=1.0) > 0:
                x[:] = 0.0
                x[on] = trial
                break
            low = trial <= 0
            step = np.min(x[on][low] / np.maximum(x[on][low] - trial[low], 1e-300))
            x[on] += step * (trial - x[on])
            gone = on[x[on] <= 1e-12 * max(1.0, x.max())]
            gone = gone if len(gone) else on[low][:1]
            active[gone] = False
            x[gone] = 0.0
            if not active.any():
                break
    return x
