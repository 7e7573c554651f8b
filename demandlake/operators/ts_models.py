"""Per-series model fits in NumPy, called inside grouped pandas UDFs.

Spark groups the panel by series; each call sees one series (a few dozen
months) and returns its forecasts. The methods follow Hyndman and
Athanasopoulos, *Forecasting: Principles and Practice* (3rd ed.):

* Exponential smoothing in the error-correction form, errors additive or
  multiplicative, trend none / additive / damped and season none / additive /
  multiplicative, parameters from a vectorised grid, the form chosen by
  corrected AIC. Multiplicative forms need positive values throughout and a
  multiplicative season has multiplicative errors.
* ARIMA(p, d, q) with p <= 2, d <= 1, q <= 1, an optional seasonal difference
  and one seasonal AR or MA term, fitted by conditional least squares and chosen
  by corrected AIC.
* STL-style decomposition with a periodic season: local-linear (tricube)
  trend, cycle-subseries means for the season, bisquare robustness weights.

Fixed starting values and grids keep every fit bounded in time; a series that
is too short or constant for a form simply does not offer that form.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SEASON = 12
ALPHAS = np.array([0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.99])
BETA_SHARE = np.array([0.01, 0.1, 0.3])
GAMMAS = np.array([0.01, 0.1, 0.3])
PHIS = np.array([0.8, 0.9, 0.98])


@dataclass
class Fit:
    model: str
    mean: np.ndarray
    sd: np.ndarray
    aicc: float
    fitted: np.ndarray | None = None
    params: dict[str, float] | None = None


def _aicc(sse: np.ndarray, n: int, k: int) -> np.ndarray:
    sse = np.maximum(sse, 1e-12)
    aic = n * np.log(sse / n) + 2 * (k + 1)
    denom = n - k - 2
    return np.where(denom > 0, aic + 2 * (k + 1) * (k + 2) / max(denom, 1), np.inf)


def _ets_form_prefixes(y: np.ndarray, h: int, trend: str, season: str, lengths: list[int],
                       errors: tuple[str, ...] = ("A", "M")) -> dict[int, Fit | None]:
    """One trend and season fitted to each prefix ``y[:n]``, ``n`` in ``lengths``, with the likelier kind of errors.

    The starting states use only the first one or two seasons and the
    recursion at time ``t`` never looks ahead, so the states and the error sums
    of a prefix are those of the full run stopped at its end. One pass over the
    longest prefix therefore yields the exact fit of every prefix (a rolling
    backtest refits every origin at the cost of one fit). With an additive or no
    season, both kinds of errors have the same states, so one pass serves both.
    """
    n_all, m = len(y), SEASON
    out: dict[int, Fit | None] = {n: None for n in lengths}
    positive = int(np.argmax(y <= 0)) if (y <= 0).any() else n_all
    seasonal, scaled = season != "N", season == "M"
    valid = sorted(n for n in lengths if n <= (positive if scaled else n_all) and not (seasonal and n < 2 * m) and not (trend != "N" and n < 4))
    if not valid or (scaled and "M" not in errors):
        return out
    # Candidate grid: every combination, vectorised as arrays of length C.
    a = ALPHAS
    b = BETA_SHARE if trend != "N" else np.array([0.0])
    g = GAMMAS if seasonal else np.array([0.0])
    p = PHIS if trend == "Ad" else np.array([1.0])
    A, B, G, P = (x.ravel() for x in np.meshgrid(a, b, g, p, indexing="ij"))
    B = B * A
    G = G * (1 - A)
    C = len(A)
    if seasonal:
        base = y[:m].mean()
        s0 = y[:m] / base if scaled else y[:m] - base
        l0 = base
        b0 = (y[m:2 * m].mean() - y[:m].mean()) / m if trend != "N" else 0.0
    else:
        s0 = np.zeros(m)
        l0 = y[0]
        b0 = (y[1] - y[0]) if trend != "N" and n_all > 1 else 0.0
    lvl = np.full(C, l0, dtype=float)
    slope = np.full(C, b0, dtype=float)
    seas = np.tile(s0, (C, 1)).astype(float)
    sse, relative, logs = np.zeros(C), np.zeros(C), np.zeros(C)
    n_run = valid[-1]
    fitted = np.zeros((C, n_run))
    snaps = {}
    wanted = set(valid)
    for t in range(n_run):
        sidx = t % m
        line = lvl + P * slope
        f = line * seas[:, sidx] if scaled else line + seas[:, sidx]
        e = y[t] - f
        fitted[:, t] = f
        sse += e * e
        if "M" in errors and t < positive:
            # A forecast of zero or less has no multiplicative error and rules the candidate out.
            above = np.where(f > 0, f, np.nan)
            relative += (e / above) ** 2
            logs += np.log(above)
        if scaled:
            e = e / above
            slope = P * slope + B * line * e
            lvl = line * (1 + A * e)
            seas[:, sidx] = seas[:, sidx] * (1 + G * e)
        else:
            lvl = line + A * e
            slope = P * slope + B * e
            if seasonal:
                seas[:, sidx] = seas[:, sidx] + G * e
        if t + 1 in wanted:
            snaps[t + 1] = (sse.copy(), relative.copy(), logs.copy(), lvl.copy(), slope.copy(), seas.copy())
    k = 1 + (trend != "N") + (trend == "Ad") + (1 if seasonal else 0) + 1 + (trend != "N") + (m - 1 if seasonal else 0)
    for n in valid:
        sse_n, relative_n, logs_n, *states = snaps[n]
        scores = {}
        if "A" in errors and not scaled:
            scores["A"] = _aicc(sse_n, n, k)
        if "M" in errors and n <= positive:
            # The likelihood of relative errors, brought to the units of squared errors.
            scores["M"] = _aicc(relative_n * np.exp(2 * logs_n / n), n, k)
        scores = {kind: np.where(np.isfinite(v), v, np.inf) for kind, v in scores.items()}
        kind = min(scores, key=lambda kind: scores[kind].min())
        best = int(np.argmin(scores[kind]))
        if not np.isfinite(scores[kind][best]):
            continue
        al, be, ga, ph = A[best], B[best], G[best], P[best]
        sigma2 = (sse_n if kind == "A" else relative_n)[best] / max(n - k, 1)
        mean, var = _ets_forecast(n, h, kind, season, [v[best] for v in states], (al, be, ga, ph), sigma2)
        params = {"alpha": float(al), "beta": float(be) if trend != "N" else math.nan,
                  "gamma": float(ga) if seasonal else math.nan, "phi": float(ph) if trend == "Ad" else math.nan,
                  "sigma2": float(sigma2)}
        out[n] = Fit(f"ETS({kind},{trend},{season})", mean, np.sqrt(var), float(scores[kind][best]), fitted[best, :n].copy(), params)
    return out


def _ets_forecast(n: int, h: int, errors: str, season: str, states: list, params: tuple[float, ...], sigma2: float) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance 1 to ``h`` months after ``n`` months, from the last level, slope and season."""
    (level, slope, seas), (al, be, ga, ph) = states, params
    steps = np.arange(1, h + 1)
    line, own = level + np.cumsum(ph ** steps) * slope, seas[(n + steps - 1) % SEASON]
    mean = line * own if season == "M" else line + own
    c = al + be * np.cumsum(ph ** np.arange(1, h))
    if season == "A":
        c = c + ga * (np.arange(1, h) % SEASON == 0)
    if errors == "A":
        return mean, sigma2 * (1 + np.concatenate([[0.0], np.cumsum(c * c)]))
    # Relative errors grow with the level: second moments follow from those of earlier steps.
    centre = line if season == "M" else mean
    second = centre ** 2
    for j in range(1, h):
        second[j] += sigma2 * (c[:j] ** 2 @ second[j - 1::-1])
    if season != "M":
        return mean, np.maximum((1 + sigma2) * second - centre ** 2, 0)
    years = (steps - 1) // SEASON
    return mean, own ** 2 * np.maximum(second * (1 + sigma2) * (1 + ga ** 2 * sigma2) ** years - centre ** 2, 0)


ETS_FORMS = tuple((trend, season) for season in "NAM" for trend in ("N", "A", "Ad"))


def ets(y: np.ndarray, h: int) -> Fit | None:
    """Best exponential smoothing model by corrected AIC."""
    return ets_prefixes(y, h, [len(y)])[len(y)]


def ets_prefixes(y: np.ndarray, h: int, lengths: list[int],
                 forms: tuple[tuple[str, str], ...] = ETS_FORMS, errors: tuple[str, ...] = ("A", "M")) -> dict[int, Fit | None]:
    """:func:`ets` of every prefix ``y[:n]``, ``n`` in ``lengths``, from one pass per form."""
    y = np.asarray(y, dtype=float)
    finite = np.cumsum(~np.isfinite(y)) == 0
    ok = [n for n in lengths if n >= 3 and n <= len(y) and finite[n - 1]]
    per_form = [_ets_form_prefixes(y, h, t, s, ok, errors) for t, s in forms] if ok else []
    out: dict[int, Fit | None] = {n: None for n in lengths}
    for n in ok:
        fits = [f[n] for f in per_form if f[n] is not None]
        out[n] = min(fits, key=lambda f: f.aicc) if fits else None
    return out


def ses(y: np.ndarray, h: int) -> Fit | None:
    """Simple exponential smoothing (additive error, no trend, no season)."""
    return ses_prefixes(y, h, [len(y)])[len(y)]


def ses_prefixes(y: np.ndarray, h: int, lengths: list[int]) -> dict[int, Fit | None]:
    return ets_prefixes(y, h, lengths, (("N", "N"),), ("A",))


def _difference(y: np.ndarray, d: int, seasonal: int) -> np.ndarray:
    z = y.copy()
    if seasonal:
        z = z[SEASON:] - z[:-SEASON]
    for _ in range(d):
        z = np.diff(z)
    return z


def _css_arma(z: np.ndarray, p: int, q: int, with_mean: bool = True) -> tuple[float, np.ndarray, float, float]:
    """AR coefficients by least squares, MA(1) by a grid on the conditional sum of squares."""
    n = len(z)
    mu = z.mean() if with_mean else 0.0
    w = z - mu
    best = (np.inf, np.zeros(p), 0.0, mu)
    thetas = np.linspace(-0.9, 0.9, 19) if q else np.array([0.0])
    if n <= p + 3:
        return best
    X = np.column_stack([w[p - i - 1:n - i - 1] for i in range(p)]) if p else np.zeros((n - p, 0))
    target = w[p:]
    phi = np.linalg.lstsq(X, target, rcond=None)[0] if p else np.zeros(0)
    ar_res = target - (X @ phi if p else 0.0)
    # The MA recursion e_t = r_t - theta e_(t-1) runs for every grid value at once.
    E = np.empty((len(thetas), len(ar_res)))
    prev = np.zeros(len(thetas))
    for t in range(len(ar_res)):
        prev = ar_res[t] - thetas * prev
        E[:, t] = prev
    for j, th in enumerate(thetas):
        e = E[j]
        sse = float(e @ e)
        if sse < best[0]:
            best = (sse, phi, float(th), mu)
    return best


def kpss(x: np.ndarray) -> float:
    """KPSS statistic of stationarity around a level; above 0.463 it is rejected at 5%."""
    n, e = len(x), x - np.mean(x)
    lags = int(4 * (n / 100) ** 0.25)
    spread = e @ e + 2 * sum((1 - k / (lags + 1)) * (e[k:] @ e[:-k]) for k in range(1, lags + 1))
    return float(np.sum(np.cumsum(e) ** 2) / (n * spread)) if spread > 0 else 0.0


def differencing(y: np.ndarray) -> tuple[int, int]:
    """Plain and seasonal differences a series needs, whatever its units.

    A seasonal difference is taken when the season explains over 64% of the
    detrended variance, a plain one when the rest is not stationary.
    """
    D = 0
    if len(y) >= 2 * SEASON + 6:
        _, season, rest = stl(y, 7)
        D = int(np.var(season + rest) > 0 and 1 - np.var(rest) / np.var(season + rest) > 0.64)
    return int(kpss(_difference(y, 0, D)) > 0.463), D


#: Values tried for a seasonal AR or MA term, and by how much its AICc must win, as the best of many values.
SEASONAL_TERMS = np.array([v / 10 for v in range(-9, 10) if v])
SEASONAL_GAIN = 3.0


def _without_season(w: np.ndarray, kind: str, value: float) -> np.ndarray:
    """``w`` cleared of its seasonal AR or MA term; months before the first count as zero."""
    x = w.copy()
    for t in range(SEASON, len(w), SEASON):
        block = slice(t, min(t + SEASON, len(w)))
        before = slice(t - SEASON, block.stop - SEASON)
        x[block] -= value * (w if kind == "AR" else x)[before]
    return x


def _with_season(x: np.ndarray, kind: str, value: float) -> np.ndarray:
    """Inverse of :func:`_without_season`."""
    w = x.copy()
    for t in range(SEASON, len(x)):
        w[t] += value * (w if kind == "AR" else x)[t - SEASON]
    return w


def arima(y: np.ndarray, h: int) -> Fit | None:
    """Automatic ARIMA: differences by tests, then the other orders by corrected AIC.

    A seasonal AR or MA term is looked for around the best plain orders, which are
    then chosen again beside it.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 6 or not np.all(np.isfinite(y)) or np.ptp(y) == 0:
        return None
    d, D = differencing(y)
    z = _difference(y, d, D)
    if len(z) < 8:
        return None
    # A constant in the differenced series is a level (no difference) or a drift
    # (one difference); with two differences it is left out.
    with_mean = d + D <= 1
    level = z.mean() if with_mean else 0.0

    def fitted(p: int, q: int, term: tuple[str, float] | None = None) -> tuple:
        """AICc, orders, seasonal term and coefficients; all orders are scored on the same number of months, so units don't matter."""
        x = _without_season(z - level, *term) if term else z
        sse, phi, th, mu = _css_arma(x, p, q, with_mean and term is None)
        m, k = len(z) - p, p + q + with_mean + (term is not None)
        score = float(_aicc(np.array([sse * len(z) / m]), len(z), k)[0]) if np.isfinite(sse) else np.inf
        return score, (p, q), term, (x, phi, th, mu, sse / max(m - k, 1))

    orders = [(p, q) for p in (0, 1, 2) for q in (0, 1)]
    best = min((fitted(*o) for o in orders), key=lambda f: f[0])
    if len(z) >= 2 * SEASON + 6:
        seasonal = min((fitted(*best[1], (kind, v)) for kind in ("AR", "MA") for v in SEASONAL_TERMS), key=lambda f: f[0])
        if seasonal[0] < best[0] - SEASONAL_GAIN:
            best = min((fitted(*o, seasonal[2]) for o in orders), key=lambda f: f[0])
    score, (p, q), term, (x, phi, th, mu, sigma2) = best
    if not np.isfinite(score):
        return None
    mean, sd = _arima_forecast(y, x, d, D, phi, th, mu, sigma2, h, term, level)
    return Fit(f"ARIMA({p},{d},{q})({int(term is not None and term[0] == 'AR')},{D},{int(term is not None and term[0] == 'MA')})[12]", mean, sd, score,
               params={"seasonal": term[1]} if term else None)


def _arima_forecast(y, z, d, D, phi, th, mu, sigma2, h, term=None, level=0.0):
    p = len(phi)
    w = list(z - mu)
    e_last = 0.0
    if th:
        e = 0.0
        for t in range(p, len(w)):
            pred = sum(phi[i] * w[t - i - 1] for i in range(p))
            e = w[t] - pred - th * e
        e_last = e
    fut = []
    for step in range(h):
        pred = sum(phi[i] * w[len(w) - i - 1] for i in range(p)) + (th * e_last if step == 0 else 0.0)
        w.append(pred)
        fut.append(pred + mu)
    fc = np.array(fut)
    if term:
        fc = _with_season(np.array(w), *term)[-h:] + level
    # Undo the differences on the level series.
    hist = y.copy()
    levels = []
    for step in range(h):
        val = fc[step]
        if D and d:
            val = val + (hist[-1] - hist[-1 - SEASON]) + hist[-SEASON]
        elif D:
            val = val + hist[-SEASON]
        elif d:
            val = val + hist[-1]
        hist = np.append(hist, val)
        levels.append(val)
    # psi weights of the ARMA part, integrated for the differences.
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        acc = th if j == 1 else 0.0
        for i in range(min(p, j)):
            acc += phi[i] * psi[j - i - 1]
        psi[j] = acc
    if term:
        psi = _with_season(psi, *term)
    if d:
        psi = np.cumsum(psi)
    if D:
        psi = psi + np.concatenate([np.zeros(SEASON), psi[:-SEASON]]) if h > SEASON else psi
    sd = np.sqrt(sigma2 * np.cumsum(psi * psi))
    return np.array(levels), sd


def mean_model(y: np.ndarray, h: int) -> Fit:
    y = np.asarray(y, dtype=float)
    s = float(np.std(y, ddof=1)) if len(y) > 1 else float("nan")
    sd = np.full(h, s * math.sqrt(1 + 1 / len(y)) if len(y) > 1 else np.nan)
    return Fit("MEAN", np.full(h, float(np.mean(y))), sd, float("inf"))


def snaive(y: np.ndarray, h: int) -> Fit | None:
    y = np.asarray(y, dtype=float)
    if len(y) < SEASON:
        return None
    steps = np.arange(1, h + 1)
    mean = np.array([y[len(y) - SEASON + ((s - 1) % SEASON)] for s in steps])
    res = y[SEASON:] - y[:-SEASON]
    sigma = float(np.sqrt(np.mean(res * res))) if len(res) else float("nan")
    sd = sigma * np.sqrt(np.floor((steps - 1) / SEASON) + 1)
    return Fit("SNAIVE", mean, sd, float("inf"))


MODELS = {"ets": ets, "ses": ses, "arima": arima, "snaive": snaive, "mean": mean_model}


def with_fallback(y: np.ndarray, h: int, chain: tuple[str, ...]) -> Fit:
    """First model of the chain that fits; the mean model when none does."""
    for name in chain:
        try:
            fit = MODELS[name](y, h)
        except (FloatingPointError, np.linalg.LinAlgError, ValueError):
            fit = None
        if fit is not None and np.all(np.isfinite(fit.mean)):
            return fit
    return mean_model(y, h)


PREFIX_MODELS = {"ets": ets_prefixes, "ses": ses_prefixes}
FIT_ERRORS = (FloatingPointError, np.linalg.LinAlgError, ValueError)


def fallback_prefixes(y: np.ndarray, h: int, chain: tuple[str, ...], lengths: list[int]) -> dict[int, Fit]:
    """:func:`with_fallback` of every prefix ``y[:n]``, ``n`` in ``lengths``.

    Models with a prefix form (exponential smoothing) fit all prefixes in one
    pass; the others are fitted prefix by prefix.
    """
    y = np.asarray(y, dtype=float)
    pending = sorted(set(lengths))
    out: dict[int, Fit] = {}
    for name in chain:
        if not pending:
            break
        fits: dict[int, Fit | None] = {}
        if name in PREFIX_MODELS:
            try:
                fits = PREFIX_MODELS[name](y, h, pending)
            except FIT_ERRORS:
                fits = {}
        for n in pending:
            if n not in fits:
                try:
                    fits[n] = MODELS[name](y[:n], h)
                except FIT_ERRORS:
                    fits[n] = None
        for n, fit in fits.items():
            if fit is not None and np.all(np.isfinite(fit.mean)):
                out[n] = fit
        pending = [n for n in pending if n not in out]
    for n in pending:
        out[n] = mean_model(y[:n], h)
    return out


def _loess_trend(y: np.ndarray, w: np.ndarray, span: int) -> np.ndarray:
    """Local-linear trend with tricube weights: a weighted line through the ``span`` months around each month."""
    half, t = span // 2, np.arange(len(y), dtype=float)
    away = t - t[:, None]
    k = np.clip(1 - (np.abs(away) / (half + 1)) ** 3, 0, None) ** 3 * w
    k0, k1, k2 = k.sum(axis=1), (k * away).sum(axis=1), (k * away ** 2).sum(axis=1)
    y0, y1 = k @ y, (k * away) @ y
    spread = k0 * k2 - k1 ** 2
    line = spread > 1e-9 * k0 * k2
    # A single month with weight has no slope.
    flat = np.where(k0 > 0, y0 / np.where(k0 > 0, k0, 1), y)
    return np.where(line, (k2 * y0 - k1 * y1) / np.where(line, spread, 1), flat)


def stl(y: np.ndarray, trend_window: int = 7, robust: bool = True, outer: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trend, periodic season and remainder of a monthly series."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    w = np.ones(n)
    season = np.zeros(n)
    trend = np.zeros(n)
    for _ in range(outer if robust else 1):
        for _ in range(2):
            detr = y - trend
            if n >= 2 * SEASON:
                pos = np.arange(n) % SEASON
                means = np.array([np.average(detr[pos == j], weights=w[pos == j] + 1e-12) for j in range(SEASON)])
                season = (means - means.mean())[pos]
            trend = _loess_trend(y - season, w, trend_window)
        rem = y - trend - season
        if not robust:
            break
        h = 6 * np.median(np.abs(rem)) + 1e-12
        u = np.clip(np.abs(rem) / h, 0, 1)
        w = (1 - u ** 2) ** 2
    return trend, season, y - trend - season


def strengths(trend: np.ndarray, season: np.ndarray, rem: np.ndarray) -> tuple[float, float]:
    """Trend and seasonal strength ``max(0, 1 - var(R) / var(component + R))``."""
    def one(comp):
        v = np.var(comp + rem, ddof=1) if len(rem) > 1 else 0.0
        return float(max(0.0, 1 - np.var(rem, ddof=1) / v)) if v > 0 else float("nan")
    return one(trend), one(season)
