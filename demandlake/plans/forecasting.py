"""Statistical models per series: exponential smoothing, ARIMA, STL and features.

These fits are iterative per series, so they run as grouped pandas UDFs: Spark
shuffles the zero-filled panel by series key and each Python task receives one
series (a few dozen months) as an Arrow batch. Backtests loop over the
forecast origins inside the group, so the history is never copied per origin.
Everything around the fits (panel building, scoring, summaries) stays in
Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.errors import ERROR_COLUMNS, error_columns
from ..operators import diagnostics as dx
from ..operators import ts_models as tm
from ..operators.models import DRIFT, MEAN, NAIVE, SNAIVE, TREND, lag_count, origin_statistics, simple_forecasts
from ..operators.relational import apply_per_group
from ..sources.snapshots import SERIES, monthly_actuals
from ..sources.tables import Tables
from .panels import _idx, actual_panel

ETS_CODE, ARIMA_CODE = 140, 160


def _yyyymm(i: int) -> str:
    return f"{i // 12:04d}{i % 12 + 1:02d}"


def _key_fields(keys: Sequence[str]) -> str:
    return ", ".join(f"{k} string" for k in keys)


def _forecast_schema(keys: Sequence[str]) -> str:
    return (f"{_key_fields(keys)}, model string, step int, calmonth string, mean double, sd double, "
            "lower_bound double, upper_bound double")


def fit_series(panel: DataFrame, keys: Sequence[str], chain: tuple[str, ...], horizon: int = 12,
               level: float = 95.0) -> DataFrame:
    """Fit the first model of ``chain`` that works on each series; forecast ``horizon`` months.

    ``panel`` holds ``keys, idx, y``. The model actually used is in ``model``.
    """
    keys = list(keys)
    z = NormalDist().inv_cdf(0.5 + level / 200.0)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        y = pdf["y"].to_numpy(dtype=float)
        last = int(pdf["idx"].iloc[-1])
        fit = tm.with_fallback(y, horizon, chain)
        steps = np.arange(1, horizon + 1)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(horizon))
        out["model"] = fit.model
        out["step"] = steps.astype("int32")
        out["calmonth"] = [_yyyymm(last + s) for s in steps]
        out["mean"] = fit.mean
        out["sd"] = fit.sd
        out["lower_bound"] = fit.mean - z * fit.sd
        out["upper_bound"] = fit.mean + z * fit.sd
        return out

    return apply_per_group(panel.select(*keys, "idx", "y"), keys, run, _forecast_schema(keys))


def forecast_ets(spark: SparkSession, data_dir: str, horizon: int = 12, level: float = 95.0) -> DataFrame:
    """Exponential smoothing per series, form chosen by corrected AIC; mean as last resort."""
    return fit_series(actual_panel(spark, data_dir), SERIES, ("ets",), horizon, level)


def forecast_ses(spark: SparkSession, data_dir: str, horizon: int = 12, level: float = 95.0) -> DataFrame:
    """Simple exponential smoothing per series."""
    return fit_series(actual_panel(spark, data_dir), SERIES, ("ses",), horizon, level)


def forecast_arima(spark: SparkSession, data_dir: str, horizon: int = 12, level: float = 95.0) -> DataFrame:
    """Automatic ARIMA per series."""
    return fit_series(actual_panel(spark, data_dir), SERIES, ("arima",), horizon, level)


def model_fallback(spark: SparkSession, data_dir: str, primary: str = "arima", fallback: str = "ets",
                   horizon: int = 12) -> DataFrame:
    """Primary model per series, else the fallback, else the mean; ``model`` records which."""
    return fit_series(actual_panel(spark, data_dir), SERIES, (primary, fallback), horizon)


REPORT_PARAMS = ["alpha", "beta", "gamma", "phi", "sigma2"]


def model_table(panel: DataFrame, keys: Sequence[str], chain: tuple[str, ...] = ("ets",)) -> DataFrame:
    """The model each series gets and its fitted parameters: one row per series.

    ``beta``, ``gamma`` and ``phi`` are NULL for forms without trend, season or
    damping; every parameter is NULL when the series falls back to its mean.
    """
    keys = list(keys)
    schema = (f"{_key_fields(keys)}, model string, n int, " + ", ".join(f"{p} double" for p in REPORT_PARAMS)
              + ", aicc double")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        y = pdf["y"].to_numpy(dtype=float)
        fit = tm.with_fallback(y, 1, chain)
        params = fit.params or {}
        row = {k: pdf[k].iloc[0] for k in keys} | {"model": fit.model, "n": len(y)}
        row |= {p: params.get(p, np.nan) for p in REPORT_PARAMS}
        row["aicc"] = fit.aicc if np.isfinite(fit.aicc) else np.nan
        return pd.DataFrame([row]).astype({"n": "int32"})

    return apply_per_group(panel.select(*keys, "idx", "y"), keys, run, schema)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen exponential smoothing form, smoothing and damping parameters, variance and AICc per series."""
    return model_table(actual_panel(spark, data_dir), SERIES)


def origin_forecasts(panel: DataFrame, keys: Sequence[str], models: dict[int, tuple[str, ...]],
                     first_origin: int, last_origin: int, horizon: int = 12) -> DataFrame:
    """UDF models refitted at every origin of each series: ``keys, versmon, model, step, calmonth, fct``."""
    keys = list(keys)
    schema = f"{_key_fields(keys)}, versmon string, model int, step int, calmonth string, fct double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        idx = pdf["idx"].to_numpy()
        y = pdf["y"].to_numpy(dtype=float)
        rows = []
        # Training length per origin.
        lengths = {o: int(np.searchsorted(idx, o, side="right"))
                   for o in range(max(first_origin, int(idx[0])), last_origin + 1)}
        fits = {code: tm.fallback_prefixes(y, horizon, chain, list(lengths.values())) for code, chain in models.items()}
        for origin, n in lengths.items():
            for code in models:
                fit = fits[code][n]
                for s in range(horizon):
                    rows.append((_yyyymm(origin), code, s + 1, _yyyymm(origin + s + 1), float(fit.mean[s])))
        out = pd.DataFrame(rows, columns=["versmon", "model", "step", "calmonth", "fct"])
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "versmon", "model", "step", "calmonth", "fct"]].astype({"model": "int32", "step": "int32"})

    return apply_per_group(panel.select(*keys, "idx", "y"), keys, run, schema)


def backtest_models(spark: SparkSession, data_dir: str, first_origin: str = "202301", last_origin: str = "202411",
                    year: int = 2024, horizon: int = 12) -> DataFrame:
    """Rolling-origin backtest of models 100 to 160 over zero-filled series, scored on one year."""
    panel = actual_panel(spark, data_dir, end=last_origin)
    lo, hi = _idx(first_origin), _idx(last_origin)
    stats = origin_statistics(panel, SERIES, "y", lags=lag_count(horizon)).where(F.col("idx").between(lo, hi))
    native = simple_forecasts(stats, SERIES, horizon, (MEAN, NAIVE, SNAIVE, DRIFT, TREND)).withColumnRenamed("mean", "fct")
    fitted = origin_forecasts(panel, SERIES, {ETS_CODE: ("ets",), ARIMA_CODE: ("arima", "ets")}, lo, hi, horizon)
    fc = native.unionByName(fitted).where(F.substring("calmonth", 1, 4) == str(year))
    act = monthly_actuals(Tables(spark, data_dir).demand_snapshots).where(F.substring("calmonth", 1, 4) == str(year))
    both = fc.join(act, [*SERIES, "calmonth"], "left").select(
        *SERIES, "versmon", "calmonth", "model", "step",
        F.coalesce("q", F.lit(0.0)).alias("act"), F.coalesce("fct", F.lit(0.0)).alias("fct"))
    return both.withColumns(error_columns()).select(*SERIES, "versmon", "calmonth", "model", "step", "act", "fct",
                                                    *ERROR_COLUMNS)


def decompose(panel: DataFrame, keys: Sequence[str], trend_window: int = 7) -> DataFrame:
    """Robust trend / periodic season / remainder per series."""
    keys = list(keys)
    schema = f"{_key_fields(keys)}, calmonth string, y double, trend double, season double, remainder double, adjusted double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        y = pdf["y"].to_numpy(dtype=float)
        trend, season, rem = tm.stl(y, trend_window)
        out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(len(y)))
        out["calmonth"] = [_yyyymm(int(i)) for i in pdf["idx"]]
        out["y"], out["trend"], out["season"], out["remainder"] = y, trend, season, rem
        out["adjusted"] = y - season
        return out

    return apply_per_group(panel.select(*keys, "idx", "y"), keys, run, schema)


def stl_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, season, remainder and seasonally adjusted value of every monthly series."""
    return decompose(actual_panel(spark, data_dir), SERIES)


def component_strengths(components: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trend and seasonal strength ``max(0, 1 - var(R) / var(component + R))`` per series."""
    def strength(comp):
        ratio = F.try_divide(F.var_samp("remainder"), F.var_samp(F.col(comp) + F.col("remainder")))
        return F.greatest(F.lit(0.0), 1 - ratio)
    return components.groupBy(*keys).agg(strength("trend").alias("trend_strength"),
                                         strength("season").alias("seasonal_strength"))


def stl_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend and seasonal strength per series from its decomposition."""
    return component_strengths(stl_components(spark, data_dir), SERIES)


def strongest_series(panel: DataFrame, keys: Sequence[str], feature: str = "seasonal_strength") -> DataFrame:
    """History (``keys, calmonth, q``) of the series with the highest ``feature``; ties all kept.

    ``feature`` is ``seasonal_strength`` or ``trend_strength`` of the robust
    decomposition. The maximum is a one-row aggregate; the tied series are found
    by a join on the value and their history by a null-safe join on the keys,
    so no step gathers the series or their strengths in one place.
    """
    keys = list(keys)
    strengths = component_strengths(decompose(panel, keys), keys)
    top = strengths.agg(F.max(feature).alias("_top"))
    best = strengths.join(top, F.col(feature) == F.col("_top")).select(*keys, F.col(feature).alias("strength"))
    on = [panel[k].eqNullSafe(best[k]) for k in keys]
    return panel.join(best, on).select(*[panel[k] for k in keys], F.lit(feature).alias("feature"), "strength",
                                       "calmonth", F.col("y").alias("q"))


def most_seasonal_series(spark: SparkSession, data_dir: str, feature: str = "seasonal_strength") -> DataFrame:
    """Monthly actuals of the series whose decomposition shows the strongest season (or trend)."""
    return strongest_series(actual_panel(spark, data_dir), SERIES, feature)


FEATURES = ["n", "mean", "var", "trend_strength", "seasonal_strength", "spikiness", "linearity", "curvature",
            "x_acf1", "diff1_acf1", "x_pacf2", "kpss", "entropy", "lumpiness", "stability", "flat_spots",
            "crossing_points", "longest_zero_run", "zero_share", "peak_month", "trough_month",
            "unit_root", "variance_clustering", "hurst", "transformation", "shift_kl_max", "shift_kl_month"]


def _features(y: np.ndarray) -> dict[str, float]:
    n = len(y)
    out: dict[str, float] = {"n": float(n), "mean": float(np.mean(y)), "var": float(np.var(y, ddof=1)) if n > 1 else np.nan}
    trend, season, rem = tm.stl(y)
    out["trend_strength"], out["seasonal_strength"] = tm.strengths(trend, season, rem)
    loo = [np.var(np.delete(rem, i), ddof=1) for i in range(n)] if n > 2 else []
    out["spikiness"] = float(np.var(loo, ddof=1)) if len(loo) > 1 else np.nan
    t = np.arange(n, dtype=float)
    if n > 3:
        basis = np.polynomial.legendre.legvander(2 * t / (n - 1) - 1, 2)
        coef = np.linalg.lstsq(basis, trend, rcond=None)[0]
        out["linearity"], out["curvature"] = float(coef[1]), float(coef[2])
    else:
        out["linearity"] = out["curvature"] = np.nan

    def acf1(x):
        x = x - x.mean()
        den = float(x @ x)
        return float(x[:-1] @ x[1:] / den) if len(x) > 2 and den > 0 else np.nan

    out["x_acf1"], out["diff1_acf1"] = acf1(y), acf1(np.diff(y))
    if n > 4 and np.var(y) > 0:
        w = y - y.mean()
        X = np.column_stack([w[1:-1], w[:-2]])
        out["x_pacf2"] = float(np.linalg.lstsq(X, w[2:], rcond=None)[0][1])
    else:
        out["x_pacf2"] = np.nan
    s = np.cumsum(y - y.mean())
    lag = int(np.floor(3 * np.sqrt(n) / 13)) if n > 0 else 0
    e = y - y.mean()
    lrv = float(e @ e) / n + 2 * sum((1 - k / (lag + 1)) * float(e[k:] @ e[:-k]) / n for k in range(1, lag + 1))
    out["kpss"] = float(s @ s) / (n * n * lrv) if lrv > 0 else np.nan
    spec = np.abs(np.fft.rfft(e)) ** 2
    p = spec / spec.sum() if spec.sum() > 0 else None
    out["entropy"] = float(-(p[p > 0] * np.log(p[p > 0])).sum() / np.log(len(p))) if p is not None and len(p) > 1 else np.nan
    tiles = [y[i:i + 12] for i in range(0, n, 12) if len(y[i:i + 12]) > 1]
    out["lumpiness"] = float(np.var([np.var(x, ddof=1) for x in tiles], ddof=1)) if len(tiles) > 1 else np.nan
    out["stability"] = float(np.var([np.mean(x) for x in tiles], ddof=1)) if len(tiles) > 1 else np.nan
    bins = np.digitize(y, np.quantile(y, np.linspace(0, 1, 11)[1:-1])) if n > 1 else np.zeros(n)
    runs, best = 1, 1
    for i in range(1, n):
        runs = runs + 1 if bins[i] == bins[i - 1] else 1
        best = max(best, runs)
    out["flat_spots"] = float(best)
    med = np.median(y)
    above = y > med
    out["crossing_points"] = float(np.sum(above[1:] != above[:-1]))
    zrun = best_zero = 0
    for v in y:
        zrun = zrun + 1 if v == 0 else 0
        best_zero = max(best_zero, zrun)
    out["longest_zero_run"] = float(best_zero)
    out["zero_share"] = float(np.mean(y == 0))
    shift = dx.distribution_shift(y) or (None, None)
    extra = {"unit_root": dx.unit_root(y), "variance_clustering": dx.variance_clustering(y), "hurst": dx.hurst(y),
             "transformation": dx.transformation(y), "shift_kl_max": shift[0], "shift_kl_month": shift[1]}
    out |= {name: np.nan if value is None else float(value) for name, value in extra.items()}
    out["peak_month"] = float(np.argmax(season[:12]) + 1) if n >= 24 else np.nan
    out["trough_month"] = float(np.argmin(season[:12]) + 1) if n >= 24 else np.nan
    return out


def feature_table(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wide feature row per series."""
    keys = list(keys)
    schema = f"{_key_fields(keys)}, " + ", ".join(f"{f} double" for f in FEATURES)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        feats = _features(pdf["y"].to_numpy(dtype=float))
        row = {k: pdf[k].iloc[0] for k in keys} | {f: feats.get(f, np.nan) for f in FEATURES}
        return pd.DataFrame([row])

    return apply_per_group(panel.select(*keys, "idx", "y"), keys, run, schema)


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decomposition, autocorrelation, unit-root, entropy, shift and zero-run features per series."""
    return feature_table(actual_panel(spark, data_dir), SERIES)


def diagnose_series(spark: SparkSession, data_dir: str, shortest: int = 36) -> DataFrame:
    """``SERIES, n, kpss, pp, arch``: is the level stable, is there a unit root, does the variance cluster.

    The tests are null for series of fewer than ``shortest`` months and for constant ones.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("idx")["y"].to_numpy(dtype=float)
        tests = (None, None, None) if len(y) < shortest or not np.ptp(y) > 0 else (dx.level_stability(y), dx.unit_root(y), dx.variance_clustering(y))
        return pd.DataFrame([(*pdf[SERIES].iloc[0], len(y), *tests)], columns=[*SERIES, "n", "kpss", "pp", "arch"]).astype({c: float for c in ("kpss", "pp", "arch")})

    tested = apply_per_group(actual_panel(spark, data_dir), SERIES, run, f"{_key_fields(SERIES)}, n int, kpss double, pp double, arch double")
    return tested.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("kpss", "pp", "arch")})
