import datetime as dt
import os
import tempfile

import numpy as np
import pytest

from demandlake.operators import ts_models as tm
from demandlake.operators.models import lag_count, origin_statistics, simple_forecasts
from demandlake.plans.exports import export_layout, read_export, write_export


def test_simple_models_hand_worked(spark):
    # Series 10, 20, 30, 60 in consecutive months; forecasts one step ahead.
    panel = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate([10, 20, 30, 60])], "k string, idx int, y double")
    stats = origin_statistics(panel, ["k"], "y", moving=[2], lags=lag_count(12)).where("idx = 3")
    got = {r.model: r.mean for r in simple_forecasts(stats, ["k"], 12, (100, 110, 130, 150)).where("step = 1").collect()}
    assert got[100] == pytest.approx(30) and got[110] == 60
    assert got[130] == pytest.approx(76.666667) and got[150] == pytest.approx(70)
    ma2 = stats.select("_ma2").first()[0]
    assert ma2 == pytest.approx(45)


def test_ets_recovers_a_level_and_ses_is_flat():
    rng = np.random.default_rng(11)
    y = 50 + rng.normal(0, 1, 60)
    fit = tm.ses(y, 12)
    assert np.allclose(fit.mean, fit.mean[0]) and abs(fit.mean[0] - 50) < 2
    assert np.all(np.diff(fit.sd) >= 0)


def test_ets_picks_a_seasonal_form_for_seasonal_data():
    t = np.arange(48)
    y = 100 + 30 * np.sin(2 * np.pi * t / 12) + np.random.default_rng(2).normal(0, 1, 48)
    fit = tm.ets(y, 12)
    assert fit.model.endswith(("A)", "M)"))  # the same at a constant level
    assert np.max(np.abs(fit.mean - (100 + 30 * np.sin(2 * np.pi * np.arange(48, 60) / 12)))) < 8


def test_arima_follows_a_trend_and_fallback_chain_ends_in_mean():
    y = 5.0 + 2.0 * np.arange(40) + np.random.default_rng(4).normal(0, 0.5, 40)
    fit = tm.arima(y, 3)
    assert fit.mean[0] == pytest.approx(5 + 2 * 40, abs=3)
    assert tm.with_fallback(np.array([3.0, 3.0]), 2, ("arima", "ets")).model == "MEAN"


def test_stl_parts_add_up():
    t = np.arange(36)
    y = t + 10 * np.sin(2 * np.pi * t / 12)
    trend, season, rem = tm.stl(y)
    assert np.allclose(trend + season + rem, y)
    assert abs(season[:12].sum()) < 1e-9


def test_export_file_round_trip(spark):
    # Made-up forecast rows for the test.
    rows = [("202312", "1", "000000000000000042", "C3", "C2", "C1", "P1", "S1", "202401", -1.5, 2.3456, None, "EA"),
            ("202312", "1", "000000000000000000", "C3", "C2", "C1", "P1", "S1", "202402", 1234567.0005, 0.0, 1.0, "EA")]
    fct = spark.createDataFrame(rows, "versmon string, ftype string, material string, cust_hie03 string, "
                                      "cust_hie02 string, cust_hie01 string, plant string, salesorg string, "
                                      "calmonth string, demnd_qty double, bseln_qty double, promo_qty double, "
                                      "base_uom string")
    exp = export_layout(fct, "210", "202401", "202412")
    folder = tempfile.mkdtemp(prefix="export-")
    path = write_export(exp, folder, now=dt.datetime(2024, 1, 2, 3, 4, 5))
    assert os.path.basename(path).startswith("20240102_030405_") and [f for f in os.listdir(folder) if f[0] != "."] == [os.path.basename(path)]
    text = open(path).read()
    with pytest.raises(FileExistsError):
        write_export(exp, folder, now=dt.datetime(2024, 1, 2, 3, 4, 5))
    assert [f for f in os.listdir(folder) if f[0] != "."] == [os.path.basename(path)]
    assert "E" not in text.split("\n", 1)[1].replace("EA", "")
    back = {r.calmonth: r for r in read_export(spark, path).collect()}
    assert back["202401"].material == "000000000000000042" and back["202401"].demnd_qty == 0.0
    assert back["202401"].bseln_qty == 2.346 and back["202402"].material == "000000000000000000"
    assert back["202402"].demnd_qty == pytest.approx(1234567.001) and back["202401"].model == "210"
    assert back["202401"].step == 1


def _panel(spark, series):
    from demandlake.functions.calendar import index_to_yyyymm
    from pyspark.sql import functions as F
    rows = [(k, 24252 + i, float(v)) for k, ys in series.items() for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "k string, idx int, y double")
    return df.withColumn("calmonth", index_to_yyyymm(F.col("idx")))


def test_model_table_matches_a_direct_fit(spark):
    from demandlake.plans.forecasting import REPORT_PARAMS, model_table
    t = np.arange(36)
    series = {
        "seasonal": list(100 + 30 * np.sin(2 * np.pi * t / 12) + np.random.default_rng(5).normal(0, 1, 36)),
        "trend": list(10 + 2.0 * t + np.random.default_rng(6).normal(0, 0.5, 36)),
        "short": [4.0, 6.0],
    }
    got = {r.k: r for r in model_table(_panel(spark, series), ["k"]).collect()}
    assert set(got) == set(series)
    for k, ys in series.items():
        fit = tm.with_fallback(np.array(ys), 1, ("ets",))
        row = got[k]
        assert row.model == fit.model and row.n == len(ys)
        for p in REPORT_PARAMS:
            want = (fit.params or {}).get(p, float("nan"))
            if np.isnan(want):
                assert getattr(row, p) is None
            else:
                assert getattr(row, p) == pytest.approx(want)
    assert got["short"].model == "MEAN" and got["short"].aicc is None
    assert got["seasonal"].model.endswith("A)") and got["seasonal"].gamma is not None


def test_strongest_series_keeps_ties_and_null_keys(spark):
    from demandlake.plans.forecasting import strongest_series
    t = np.arange(36)
    wave = list(50 + 20 * np.sin(2 * np.pi * t / 12))
    noise = list(50 + np.random.default_rng(9).normal(0, 5, 36))
    panel = _panel(spark, {"a": wave, "b": noise, "c": wave})
    # A series with a NULL key and the same seasonal shape ties with "a" and "c".
    panel = panel.unionByName(_panel(spark, {"x": wave}).selectExpr("CAST(NULL AS string) AS k", "idx", "y", "calmonth"))
    out = strongest_series(panel, ["k"]).collect()
    keys = {r.k for r in out}
    assert keys == {"a", "c", None}
    assert len(out) == 3 * 36
    assert len({r.strength for r in out}) == 1


@pytest.mark.parametrize("chain", [("ets",), ("ses",), ("arima", "ets"), ("snaive", "ets")])
def test_prefix_fits_equal_a_refit_of_every_prefix(chain):
    rng = np.random.default_rng(4)
    t = np.arange(40)
    shapes = [100 + 30 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 3, 40), 5 + 0.8 * t + rng.normal(0, 2, 40),
              np.where(rng.random(40) < 0.6, 0.0, rng.gamma(2, 10, 40)), np.zeros(40)]
    for y in shapes:
        lengths = list(range(1, 41))
        pre = tm.fallback_prefixes(y, 12, chain, lengths)
        for n in lengths:
            one = tm.with_fallback(y[:n], 12, chain)
            assert pre[n].model == one.model
            assert np.array_equal(pre[n].mean, one.mean)
            assert np.array_equal(pre[n].sd, one.sd, equal_nan=True)
            if one.fitted is not None:
                assert np.array_equal(pre[n].fitted, one.fitted)


def test_arima_grid_recursion_matches_a_per_value_loop():
    # The MA(1) grid runs as one vector recursion; each value must equal its own scalar loop.
    rng = np.random.default_rng(8)
    z = np.cumsum(rng.normal(0, 1, 40))
    sse, phi, th, mu = tm._css_arma(z, 1, 1)
    w = z - z.mean()
    X = w[:-1, None]
    phi1 = np.linalg.lstsq(X, w[1:], rcond=None)[0]
    r = w[1:] - X @ phi1
    best = (np.inf, None)
    for cand in np.linspace(-0.9, 0.9, 19):
        e, prev = np.zeros_like(r), 0.0
        for t in range(len(r)):
            e[t] = r[t] - cand * prev
            prev = e[t]
        s = float(e @ e)
        if s < best[0]:
            best = (s, float(cand))
    assert sse == best[0] and th == best[1] and np.array_equal(phi, phi1)


def test_arima_orders_do_not_depend_on_units_and_noise_is_not_differenced():
    rng = np.random.default_rng(5)
    series = rng.normal(50, 5, (40, 48))
    noise = [tm.arima(y, 12).model for y in series]
    assert noise == [tm.arima(100 * y, 12).model for y in series]
    assert sum(",0," in m.split("(")[1] and "(0,0,0)[12]" in m for m in noise) >= 34
    walks = np.cumsum(rng.normal(0, 5, (40, 48)), axis=1)
    assert sum(tm.differencing(y)[0] for y in walks) >= 28
    season = np.tile(np.arange(12.0) * 10, 4)
    assert all(tm.differencing(season + rng.normal(0, 5, 48))[1] == 1 for _ in range(10))


def test_multiplicative_series_are_recognised():
    rng = np.random.default_rng(21)
    t = np.arange(72)
    season = 1 + 0.5 * np.sin(2 * np.pi * t / 12)
    scaled = [(100 + 4 * t) * season * (1 + rng.normal(0, 0.05, 72)) for _ in range(20)]
    fits = [tm.ets(y, 24) for y in scaled]
    assert sum(f.model.startswith("ETS(M,") and f.model.endswith(",M)") for f in fits) >= 17
    added = [500 + 50 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 20, 72) for _ in range(20)]
    assert sum(tm.ets(y, 12).model.endswith(",A)") for y in added) >= 12
    ahead = np.arange(72, 96)
    truth = (100 + 4 * ahead) * (1 + 0.5 * np.sin(2 * np.pi * ahead / 12))
    assert np.median([np.mean(np.abs(f.mean / truth - 1)) for f in fits]) < 0.1
    # One value of zero leaves only additive forms.
    y = scaled[0].copy()
    y[40] = 0
    assert tm.ets(y, 12).model.startswith("ETS(A,")


@pytest.mark.parametrize("trend,season", [("N", "N"), ("Ad", "N"), ("A", "A"), ("A", "M")])
def test_variance_of_relative_errors_equals_a_simulation(trend, season):
    rng = np.random.default_rng(3)
    al, be, ga, ph, sigma = 0.4, 0.1 * (trend != "N"), 0.2 * (season != "N"), 0.9 if trend == "Ad" else 1.0, 0.05
    shape = np.sin(2 * np.pi * np.arange(12) / 12)
    seas = {"N": np.zeros(12), "A": 20 * shape, "M": 1 + 0.2 * shape}[season]
    mean, var = tm._ets_forecast(24, 14, "M", season, [100.0, 1.0 * (trend != "N"), seas], (al, be, ga, ph), sigma ** 2)
    runs = 200_000
    level, slope, s = np.full(runs, 100.0), np.full(runs, 1.0 * (trend != "N")), np.tile(seas, (runs, 1))
    for step in range(14):
        line, e, at = level + ph * slope, rng.normal(0, sigma, runs), step % 12
        f = line * s[:, at] if season == "M" else line + s[:, at]
        y = f * (1 + e)
        scale = line if season == "M" else f
        level, slope = line + al * scale * e, ph * slope + be * scale * e
        s[:, at] = s[:, at] * (1 + ga * e) if season == "M" else s[:, at] + ga * f * e * (season == "A")
        assert abs(y.mean() / mean[step] - 1) < 0.01
        assert abs(y.var() / var[step] - 1) < 0.06


@pytest.mark.parametrize("kind,value", [("AR", 0.7), ("MA", 0.7)])
def test_arima_recovers_a_seasonal_term(kind, value):
    rng = np.random.default_rng(17)
    found = []
    for _ in range(20):
        x = rng.normal(0, 5, 180)
        y = 100 + tm._with_season(x, kind, value)[60:]
        fit = tm.arima(y, 24)
        found.append((fit.model.endswith("(1,0,0)[12]" if kind == "AR" else "(0,0,1)[12]"), (fit.params or {}).get("seasonal", 0)))
        assert np.isfinite(fit.mean).all() and (np.diff(fit.sd) >= -1e-9).all()
    assert sum(f for f, _ in found) >= 14
    assert abs(np.median([v for f, v in found if f]) - value) <= 0.15
    w = rng.normal(0, 1, 40)
    assert np.allclose(tm._with_season(tm._without_season(w, kind, value), kind, value), w)
