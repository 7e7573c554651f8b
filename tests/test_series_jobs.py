"""Model choice, interval, density and diagnosis jobs against plain versions."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from demandlake.operators import diagnostics as dx
from demandlake.plans import champion, forecasting, hierarchy, release
from demandlake.sources.snapshots import SERIES


def months(text):
    return text.str[:4].astype(int) * 12 + text.str[4:].astype(int) - 1


def latest(data_dir):
    snap = pd.read_parquet(f"{data_dir}/demand_snapshots.parquet")
    return snap[snap["upd_date"] == snap.groupby("versmon")["upd_date"].transform("max")]


def actual_series(data_dir):
    """Zero-filled monthly actuals per series, straight from the tables: key to (first month, values)."""
    snap = latest(data_dir)
    act = snap[(snap["vtype"] == "010") & (snap["ftype"] == "1") & (months(snap["calmonth"]) == months(snap["versmon"]) - 1)]
    out = {}
    for key, rows in act.groupby(SERIES):
        at = months(rows["calmonth"])
        y = np.zeros(at.max() - at.min() + 1)
        np.add.at(y, at - at.min(), rows["demnd_qty"])
        out[key] = int(at.min()), y
    return out


def plain_forecasts(y, h):
    """Forecasts by model of a history, h months ahead (h up to 12)."""
    n, t = len(y), np.arange(1, len(y) + 1)
    out = {100: y.mean(), 110: y[-1], 212: y[-12:].mean()}
    if n >= 13 - h:
        out[120] = y[n - 13 + h]
    if n > 1:
        slope, start = np.polyfit(t, y, 1)
        out |= {130: y[-1] + h * (y[-1] - y[0]) / (n - 1), 150: start + slope * (n + h)}
    return out


def test_champions_equal_a_plain_backtest(spark, sf0001):
    end = 2024 * 12 + 11
    got = champion.champion_forecast(spark, sf0001).toPandas()
    series = actual_series(sf0001)
    assert len(got) == 12 * len(series)
    for key, rows in got.groupby(SERIES):
        first, y = series[key]
        y = np.append(y, np.zeros(end + 1 - first - len(y)))
        errors = {}
        for origin in range(max(first, 2023 * 12), end):
            for h in range(max(1, 2024 * 12 - origin), min(12, end - origin) + 1):
                for model, f in plain_forecasts(y[:origin - first + 1], h).items():
                    errors.setdefault(model, []).append(f - y[origin - first + h])
        scores = [(round(float(np.sqrt(np.mean(np.square(e)))), 6), m) for m, e in errors.items() if len(e) == len(errors[100])]
        rmse, model = min(scores) if scores else (None, 100)
        assert set(rows["model"]) == {str(model)} and rows["rmse"].iloc[0] == pytest.approx(rmse, abs=2e-6)
        want = [plain_forecasts(y, h)[model] for h in range(1, 13)]
        assert rows.sort_values("calmonth")["forecast"].tolist() == pytest.approx(want, abs=1e-6)


def test_intervals_equal_the_dense_covariance(spark, sf0001):
    levels, snap = hierarchy.LEVELS, latest(sf0001)
    mats = pd.read_parquet(f"{sf0001}/materials.parquet")[levels]
    snap = snap.merge(mats, on="material")
    fct = snap[snap["vtype"] == "060"]
    act = snap[(snap["vtype"] == "010") & (snap["ftype"] == "1") & (months(snap["calmonth"]) == months(snap["versmon"]) - 1)]
    pairs = (fct[fct["ftype"] == "1"].groupby(["material", "versmon", "calmonth"])["demnd_qty"].sum().rename("f").reset_index()
             .merge(act.groupby(["material", "calmonth"])["demnd_qty"].sum().rename("a").reset_index(), on=["material", "calmonth"]))
    pairs["step"] = months(pairs["calmonth"]) - months(pairs["versmon"])
    got = hierarchy.reconciled_intervals(spark, sf0001).toPandas()
    z = NormalDist().inv_cdf(0.975)
    groups = list(fct.groupby(["versmon", "calmonth"]))
    assert got.groupby(["versmon", "calmonth"]).ngroups == len(groups)
    for (version, month), rows in groups[::17]:
        series = rows.pivot_table(index=[*levels, "plant", "salesorg"], columns="ftype", values="demnd_qty", aggfunc="sum").reindex(columns=["1", "2"])
        reviewed = series["2"].fillna(series["1"]).groupby(levels).sum()
        own = series["1"].groupby(levels).sum()
        keys = [k[:d] for d in range(4) for k in dict.fromkeys(tuple(i[:d]) for i in own.index)]
        s = np.array([[float(i[:len(k)] == k) for i in own.index] for k in keys])
        y = np.array([own[k] if len(k) == 3 else reviewed.to_numpy() @ row for k, row in zip(keys, s)])
        inner = np.linalg.inv(s.T @ np.diag(1 / s.sum(axis=1)) @ s)
        q, var = s @ inner @ s.T @ (y / s.sum(axis=1)), np.diag(s @ inner @ s.T)
        seen = pairs[(pairs["calmonth"] < version) & (pairs["step"] == months(pd.Series([month]))[0] - months(pd.Series([version]))[0])]
        sd = np.sqrt(var * ((seen["f"] - seen["a"]) ** 2).mean()) if len(seen) else np.full(len(keys), np.nan)
        part = got[(got["versmon"] == version) & (got["calmonth"] == month)]
        found = {tuple(r[c] for c in levels[:r["depth"]]): r for _, r in part.iterrows()}
        assert found.keys() == set(keys)
        for k, value, spread in zip(keys, q, sd):
            r = found[k]
            assert [r["q"], r["sd"], r["lower_bound"], r["upper_bound"]] == pytest.approx([value, spread, value - z * spread, value + z * spread], rel=1e-7, abs=1e-6, nan_ok=True)


def test_release_covers_every_series_and_adds_up(spark, sf0001, tmp_path):
    out = release.forecast_release(spark, sf0001, folder=str(tmp_path)).toPandas()
    known = set(pd.read_parquet(f"{sf0001}/materials.parquet")["material"])
    assert set(map(tuple, out[SERIES].drop_duplicates().to_numpy())) == {k for k in actual_series(sf0001) if k[0] in known}
    assert (out.groupby(SERIES)["calmonth"].agg(["nunique", "size"]) == 12).all(axis=None) and out["calmonth"].min() == "202501"
    files = [f for f in tmp_path.iterdir() if f.name[0] != "."]
    lines = files[0].read_text().splitlines()
    assert len(files) == 1 and len(lines) == len(out) + 1 and lines[0].startswith("versmon;vtype;ftype;material;cl3;") and '"' not in lines[1]


def test_diagnoses_of_made_up_series(spark, sf0001):
    rng = np.random.default_rng(6)
    noise = rng.standard_normal(600)
    walk = np.cumsum(noise)
    assert dx.level_stability(noise) < 0.46 < dx.level_stability(walk)
    assert dx.unit_root(noise) < -10 and dx.unit_root(walk) > -2.9
    assert abs(dx.hurst(noise) - 0.5) < 0.25 and dx.hurst(walk) > 1
    wild = [0.0]
    for e in rng.standard_normal(600):
        wild.append(e * np.sqrt(0.2 + 0.7 * wild[-1] ** 2))
    assert dx.variance_clustering(np.array(wild)) > dx.variance_clustering(noise)
    level = np.repeat(np.arange(1, 11) * 100.0, 12)
    season = np.tile(1 + 0.3 * np.sin(np.arange(12)), 10)
    assert dx.transformation(level * season) == pytest.approx(0, abs=0.02)
    assert dx.transformation(level + 50 * season) == pytest.approx(1, abs=0.02)
    shifted = np.concatenate([noise[:60], noise[60:120] + 8])
    assert abs(dx.distribution_shift(shifted)[1] - 60) <= 1
    assert dx.transformation(np.zeros(48)) is None and dx.unit_root(np.ones(48)) is None and dx.distribution_shift(np.ones(48)) is None
    got = forecasting.diagnose_series(spark, sf0001).toPandas().set_index(SERIES)
    for key, (_, y) in actual_series(sf0001).items():
        row = got.loc[key]
        assert row["n"] == len(y)
        if len(y) < 36:
            assert row[["kpss", "pp", "arch"]].isna().all()
        else:
            r, n = y - y.mean(), len(y)
            v = np.mean(r**2) + sum(w * (r[j:] @ r[:-j]) for j, w in ((1, 1.5), (2, 1.0), (3, 0.5))) / n
            assert row["kpss"] == pytest.approx((np.cumsum(r) ** 2).sum() / n**2 / v)
            assert row["arch"] <= 1 and np.isfinite(row["pp"])


def test_series_features_hold_known_values(spark):
    y = np.array([0.0, 0.0, 0.0, *np.tile([5, 6, 7, 8, 9, 20, 9, 8, 7, 6, 5, 4], 4)])
    rows = [("m", i, float(v)) for i, v in enumerate(y)]
    r = forecasting.feature_table(spark.createDataFrame(rows, "material string, idx int, y double"), ["material"]).first()
    assert (r.n, r.longest_zero_run, r.zero_share) == (51, 3, pytest.approx(3 / 51)) and r.mean == pytest.approx(y.mean())
    assert r.seasonal_strength > 0.9 and r.unit_root == pytest.approx(dx.unit_root(y)) and r.shift_kl_month == dx.distribution_shift(y)[1]
