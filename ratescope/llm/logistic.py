"""Logistic regression for calibrating scores."""

import numpy as np


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights and, last, the offset that turn rows of ``x`` into probabilities of ``y``.

    Labels are softened as in Platt's scaling, so separable data keep finite weights;
    a Newton step is halved until it improves the fit.
    """
    x = np.column_stack((x, np.ones(len(x))))
    target = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    w = np.zeros(x.shape[1])

    def loss(w):
        z = x @ w
        return (np.logaddexp(0, z) - target * z).sum() + ridge * (w**2).sum() / 2

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (p - target) + ridge * w)
        size = 1.0
        while loss(w - size * step) > loss(w) and size > 1e-6:
            size /= 2
        w = w - size * step
        if abs(size * step).max() < 1e-6:
            break
    return w
