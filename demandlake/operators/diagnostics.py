"""Tests and features of one monthly series, in NumPy.

Each function takes the values in order of time and returns None where the
series is too short or a denominator is zero.
"""

from __future__ import annotations

import numpy as np

YEAR = 12


def _spread(r: np.ndarray, lags: int = 3) -> tuple[float, float]:
    """Mean square of residuals, and their long-run variance with falling weights on ``lags`` autocovariances."""
    s = float(r @ r) / len(r)
    return s, s + 2 * sum((1 - j / (lags + 1)) * float(r[j:] @ r[:-j]) for j in range(1, lags + 1)) / len(r)


def level_stability(y: np.ndarray) -> float | None:
    """KPSS statistic: large if the level drifts."""
    r = y - y.mean()
    _, v = _spread(r)
    return float((np.cumsum(r) ** 2).sum() / (len(y) ** 2 * v)) if v > 0 else None


def unit_root(y: np.ndarray) -> float | None:
    """Phillips-Perron statistic with a constant: very negative if shocks die out."""
    x, z = y[:-1], y[1:]
    k, centred = len(z), x - x.mean()
    if k < 4 or not (sxx := float(centred @ centred)):
        return None
    b = float(centred @ z) / sxx
    r = z - z.mean() - b * centred
    error = np.sqrt(float(r @ r) / (k - 2) / sxx)
    s, v = _spread(r)
    total = float(((z - z.mean()) ** 2).sum())
    if not (error > 0 and v > 0 and total > 0):
        return None
    return float(np.sqrt(s / v) * (b - 1) / error - k * (v - s) / (2 * np.sqrt(v * total)))


def variance_clustering(y: np.ndarray, lags: int = YEAR) -> float | None:
    """Share of the squared deviations' variance that those of the last ``lags`` months explain."""
    d = (y - y.mean()) ** 2
    if len(d) <= 2 * lags:
        return None
    target = d[lags:]
    x = np.column_stack([np.ones(len(target)), *[d[lags - j:len(d) - j] for j in range(1, lags + 1)]])
    total = float(((target - target.mean()) ** 2).sum())
    if not total > 0:
        return None
    rest = target - x @ np.linalg.lstsq(x, target, rcond=None)[0]
    return 1 - float(rest @ rest) / total


def hurst(y: np.ndarray) -> float | None:
    """Long memory from the slope of the log periodogram at low frequencies: 0.5 for noise, above for trends that persist."""
    n = len(y)
    at = np.arange(1, int(n**0.6) + 1)
    power = np.abs(np.fft.fft(y - y.mean())[at]) ** 2
    if len(at) < 4 or not (power > 0).all():
        return None
    x = -2 * np.log(2 * np.sin(np.pi * at / n))
    x -= x.mean()
    return 0.5 + float(x @ np.log(power)) / float(x @ x)


def transformation(y: np.ndarray) -> float | None:
    """Box-Cox lambda that makes the yearly spread least dependent on the yearly mean (Guerrero); positive series only."""
    years = y[len(y) % YEAR:].reshape(-1, YEAR)
    if len(years) < 2 or not (y > 0).all():
        return None
    means, sds = years.mean(axis=1), years.std(axis=1, ddof=1)
    if not sds.any():
        return None
    lambdas = np.arange(-100, 201) / 100
    ratios = sds[:, None] / means[:, None] ** (1 - lambdas)
    return float(lambdas[(ratios.std(axis=0, ddof=1) / ratios.mean(axis=0)).argmin()])


def distribution_shift(y: np.ndarray, width: int = YEAR) -> tuple[float, int] | None:
    """Largest Kullback-Leibler divergence between neighbouring years' densities, and the month in which the later one starts."""
    if len(y) < 2 * width or not np.ptp(y) > 0:
        return None
    z = (y - y.mean()) / y.std()
    grid = np.linspace(z.min() - 1, z.max() + 1, 100)
    each = np.exp(-0.5 * ((grid - z[:, None]) / 0.4) ** 2)
    sums = np.cumsum(np.vstack([np.zeros(len(grid)), each]), axis=0)
    density = np.maximum(sums[width:] - sums[:-width], 1e-12)
    density /= density.sum(axis=1, keepdims=True)
    before, after = density[:-width], density[width:]
    divergence = (after * np.log(after / before)).sum(axis=1)
    return float(divergence.max()), int(divergence.argmax()) + width
