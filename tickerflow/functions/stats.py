"""Small numeric helpers used on one-row-per-group tables."""

from __future__ import annotations

import math

import numpy as np


def t_two_sided_p(t: float, df: int) -> float:
    """P(|T| > |t|) for Student t with a whole number of degrees of freedom.

    For whole degrees the distribution is a finite sum of powers of cos(theta),
    where tan(theta) = |t| / sqrt(df): even powers if ``df`` is even, odd ones
    after an arc if it is odd.
    """
    if t is None or df is None or not math.isfinite(t) or df <= 0:
        return float("nan")
    df = int(df)
    theta = math.atan2(abs(t), math.sqrt(df))
    square = math.cos(theta) ** 2
    odd = df % 2
    term = math.cos(theta) if odd else 1.0
    total = term if df > 1 else 0.0
    for power in range(2 + odd, df - 1, 2):
        term *= square * (power - 1) / power
        total += term
    inside = math.sin(theta) * total
    if odd:
        inside = 2 / math.pi * (theta + inside)
    return min(1.0, max(0.0, 1.0 - inside))


def min_norm_solve(cov: np.ndarray, cxy: np.ndarray) -> np.ndarray:
    """Least-squares coefficients of least Euclidean norm from centred moments."""
    return np.linalg.pinv(cov, rcond=1e-12, hermitian=True) @ cxy
