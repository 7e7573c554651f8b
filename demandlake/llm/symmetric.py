"""Leading eigenvectors of a symmetric matrix.

Householder reflections bring the matrix to tridiagonal form, Sturm counts
bisect its largest eigenvalues, and inverse iteration finds their vectors,
kept orthogonal within clusters of close eigenvalues.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``a = q t q'``."""
    a, n = a.astype(np.float64).copy(), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        x = a[k + 1:, k].copy()
        if not np.any(x[1:]):
            continue
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        v = x / np.linalg.norm(x)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), (np.diag(a, 1) + np.diag(a, -1)) / 2, q


def _above(diagonal: np.ndarray, off2: np.ndarray, at: np.ndarray, tiny: float) -> np.ndarray:
    """Number of eigenvalues greater than each value of ``at``."""
    d = diagonal[0] - at
    count = (d > 0).astype(int)
    for k in range(1, len(diagonal)):
        d = diagonal[k] - at - off2[k - 1] / np.where(np.abs(d) < tiny, -tiny, d)
        count += d > 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling."""
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = (np.full(count, edge) for edge in ((diagonal - reach).min(), (diagonal + reach).max()))
    tiny = max(np.abs(diagonal).max(), np.abs(reach).max(), 1e-300) * EPS**2
    rank = np.arange(1, count + 1)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        more = _above(diagonal, off**2, middle, tiny) >= rank
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, shift: float, b: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of ``(t - shift) x = b`` by elimination with row exchanges."""
    n = len(diagonal)
    main, upper, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), b.copy()
    for k in range(n - 1):
        low, below, after = off[k], main[k + 1], upper[k + 1]
        if abs(low) > abs(main[k]):
            factor = main[k] / low
            main[k], main[k + 1] = low, upper[k] - factor * below
            upper[k], upper[k + 1], second[k] = below, -factor * after, after
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            factor = low / (main[k] if main[k] else tiny)
            main[k + 1] = below - factor * upper[k]
            x[k + 1] -= factor * x[k]
    main = np.where(np.abs(main) < tiny, tiny, main)
    for k in range(n - 1, -1, -1):
        x[k] = (x[k] - (upper[k] * x[k + 1] if k + 1 < n else 0) - (second[k] * x[k + 2] if k + 2 < n else 0)) / main[k]
    return x


def leading_vectors(a: np.ndarray, count: int, steps: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """``(values, vectors)``: the largest eigenvalues, falling, and unit eigenvectors as columns."""
    n = len(a)
    count = min(count, n)
    diagonal, off, q = tridiagonal(a)
    values = leading_values(diagonal, off, count)
    scale = max(np.abs(values).max(initial=0), np.abs(diagonal).max(initial=0))
    if not scale:
        return values, np.eye(n)[:, :count]
    rng, found, first = np.random.default_rng(11), np.zeros((n, count)), 0
    for k in range(count):
        if k and values[k - 1] - values[k] > 1e-3 * scale:
            first = k
        x = rng.standard_normal(n)
        for _ in range(steps):
            x = _solve(diagonal, off, values[k], x, EPS * scale)
            for _ in range(2):
                x -= found[:, first:k] @ (found[:, first:k].T @ x)
            x /= np.linalg.norm(x)
        found[:, k] = x
    return values, q @ found
