"""Properties of the model jobs on real tables: decompositions add up, forecasts
have the promised shape and bounds, reconciled trees are coherent, and a
per-series fit equals a direct NumPy fit of the same history."""

import os

import numpy as np
import pandas as pd
import pytest

from demandlake.operators import ts_models as tm
from demandlake.plans import forecasting, hierarchy
from demandlake.plans.panels import actual_panel
from demandlake.sources.snapshots import SERIES

from table_checks import data_root


def _histories(spark, data_dir):
    pdf = actual_panel(spark, data_dir).toPandas().sort_values([*SERIES, "idx"])
    return {k: g["y"].to_numpy(dtype=float) for k, g in pdf.groupby(SERIES, dropna=False)}, pdf


def test_stl_components_add_up_and_strengths_follow_from_them(spark, sf0001):
    comp = forecasting.stl_components(spark, sf0001).toPandas()
    assert np.allclose(comp["trend"] + comp["season"] + comp["remainder"], comp["y"], atol=1e-9)
    assert np.allclose(comp["adjusted"], comp["y"] - comp["season"], atol=1e-9)
    hist, panel = _histories(spark, sf0001)
    assert len(comp) == len(panel)
    got = forecasting.stl_strength(spark, sf0001).toPandas().set_index(SERIES)
    for key, g in comp.groupby(SERIES, dropna=False):
        r = g["remainder"].to_numpy()
        for comp_col, out in (("trend", "trend_strength"), ("season", "seasonal_strength")):
            total = np.var(g[comp_col].to_numpy() + r, ddof=1)
            want = max(0.0, 1 - np.var(r, ddof=1) / total) if total > 0 else None
            value = got.loc[key, out]
            if want is None:
                assert value is None or np.isnan(value)
            else:
                assert value == pytest.approx(want, abs=1e-9) and 0 <= value <= 1


@pytest.mark.parametrize("job", ["forecast_ets", "forecast_ses", "forecast_arima", "model_fallback"])
def test_forecasts_have_twelve_steps_bounds_and_equal_a_direct_fit(spark, sf0001, job):
    out = getattr(forecasting, job)(spark, sf0001).toPandas()
    hist, panel = _histories(spark, sf0001)
    assert len(out) == 12 * len(hist)
    assert out.groupby(SERIES, dropna=False)["step"].apply(lambda s: sorted(s) == list(range(1, 13))).all()
    ok = out["sd"].notna()
    assert (out.loc[ok, "lower_bound"] <= out.loc[ok, "mean"]).all() and (out.loc[ok, "mean"] <= out.loc[ok, "upper_bound"]).all()
    chain = {"forecast_ets": ("ets",), "forecast_ses": ("ses",), "forecast_arima": ("arima",),
             "model_fallback": ("arima", "ets")}[job]
    last = panel.groupby(SERIES, dropna=False)["calmonth"].max()
    for key, g in out.groupby(SERIES, dropna=False):
        g = g.sort_values("step")
        fit = tm.with_fallback(hist[key], 12, chain)
        assert set(g["model"]) == {fit.model}
        assert np.allclose(g["mean"].to_numpy(), fit.mean, rtol=1e-9, atol=1e-9)
        first = pd.Period(f"{last[key][:4]}-{last[key][4:]}", "M") + 1
        assert g["calmonth"].iloc[0] == first.strftime("%Y%m")
    if job == "forecast_ses":
        assert (out.groupby(SERIES, dropna=False)["mean"].nunique() == 1).all()


@pytest.mark.parametrize("job", ["reconcile_ols", "reconcile_wls_struct", "reconcile_wls_var",
                                 "reconcile_mint_cov", "reconcile_mint_shrink", "reconcile_top_down",
                                 "reconcile_middle_out"])
def test_every_reconciliation_is_coherent(spark, sf0001, job):
    out = getattr(hierarchy, job)(spark, sf0001).toPandas()
    assert len(out) > 0
    levels = hierarchy.LEVELS
    for d in range(len(levels)):
        parents = out[out["depth"] == d].set_index([*levels[:d], "versmon", "calmonth"])["q"]
        kids = out[out["depth"] == d + 1].groupby([*levels[:d], "versmon", "calmonth"], dropna=False)["q"].sum()
        if d == 0:
            parents = out[out["depth"] == 0].set_index(["versmon", "calmonth"])["q"]
        joined = pd.concat([parents.rename("p"), kids.rename("k")], axis=1, join="inner")
        assert len(joined) > 0
        assert np.allclose(joined["p"], joined["k"], rtol=1e-7, atol=1e-6), job


def test_hierarchical_backtest_covers_every_origin_and_leaf(spark, sf0001):
    out = hierarchy.hierarchical_backtest(spark, sf0001).toPandas()
    origins = sorted(out["versmon"].unique())
    assert origins[0] == "202301" and origins[-1] == "202411" and len(origins) == 23
    per = out.groupby(["versmon", "material"])["step"].apply(lambda s: sorted(s) == list(range(1, 13)))
    assert per.all()
    assert (out["lower_bound"] <= out["mean"]).all() and (out["mean"] <= out["upper_bound"]).all()


def test_backtest_models_scores_every_model_on_the_year(spark, sf0001):
    out = forecasting.backtest_models(spark, sf0001).toPandas()
    assert set(out["model"]) == {100, 110, 120, 130, 140, 150, 160}
    assert out["calmonth"].str.startswith("2024").all()
    assert np.allclose(out["e"], out["act"] - out["fct"], atol=1e-9)
    assert out["step"].between(1, 12).all()


def test_models_by_level_follow_each_depths_chain(spark, sf0001):
    out = hierarchy.models_by_level(spark, sf0001).toPandas()
    allowed = {0: ("ARIMA", "ETS", "SNAIVE", "MEAN"), 1: ("ARIMA", "ETS", "SNAIVE", "MEAN"),
               2: ("ETS", "SNAIVE", "MEAN"), 3: ("SNAIVE", "MEAN")}
    for depth, models in out.groupby("depth")["model"]:
        assert all(m.startswith(allowed[depth]) for m in models), depth
    nodes = out.groupby(["depth", *hierarchy.LEVELS], dropna=False)
    assert nodes["step"].apply(lambda s: sorted(s) == list(range(1, 13))).all()
    # Seasonal naive at a leaf repeats the last twelve months of its history.
    panel = hierarchy.node_panel(spark, sf0001).where("depth = 3").toPandas().sort_values("idx")
    leaf = out[(out["depth"] == 3) & (out["model"] == "SNAIVE")].iloc[0]
    hist = panel[panel["material"] == leaf["material"]]["y"].to_numpy()
    got = out[(out["depth"] == 3) & (out["material"] == leaf["material"])].sort_values("step")["mean"].to_numpy()
    assert np.allclose(got, hist[-12:])


def test_accuracy_by_level_scores_base_and_reconciled_forecasts(spark, sf0001):
    out = hierarchy.accuracy_by_level(spark, sf0001).toPandas()
    assert set(out["method"]) == {"ets", "mint_shrink"}
    assert set(out["depth"]) == {0, 1, 2, 3}
    assert (out["rmse"] >= out["mae"] - 1e-9).all() and (out["mae"] >= 0).all()
    # Both methods score the same nodes per origin and depth.
    nodes = out.pivot_table(index=["versmon", "depth"], columns="method", values="nodes")
    assert (nodes["ets"] == nodes["mint_shrink"]).all()
    assert out.loc[out["depth"] == 0, "nodes"].eq(1).all()


def _mean_squared_errors(data_dir, levels):
    """Per version and node, the mean squared one-step error before the version, straight from the tables."""
    snap = pd.read_parquet(f"{data_dir}/demand_snapshots.parquet")
    snap = snap[snap["upd_date"] == snap.groupby("versmon")["upd_date"].transform("max")]
    month = lambda c: snap[c].str[:4].astype(int) * 12 + snap[c].str[4:].astype(int)
    ahead = month("calmonth") - month("versmon")
    total = lambda rows: snap[rows].groupby(["material", "calmonth"])["demnd_qty"].sum(min_count=1)
    forecast = (snap["vtype"] == "060") & (ahead == 1)
    f1 = total(forecast & (snap["ftype"] == "1"))
    f2 = total(forecast & (snap["ftype"] == "2")).reindex(f1.index).fillna(0.0)
    act = total((snap["vtype"] == "010") & (snap["ftype"] == "1") & (ahead == -1))
    leaves = pd.concat({"act": act, "f1": f1, "f2": f2}, axis=1).reset_index()
    leaves = leaves.merge(pd.read_parquet(f"{data_dir}/materials.parquet")[levels], on="material")
    parts = []
    for depth in range(len(levels) + 1):
        sums = leaves.groupby([*levels[:depth], "calmonth"], dropna=False)[["act", "f1", "f2"]].sum(min_count=1).reset_index()
        sums["mse"] = (sums["act"] - sums["f1" if depth == len(levels) else "f2"]) ** 2
        sums["depth"] = depth
        for version in snap["versmon"].unique():
            before = sums[sums["calmonth"] < version].reindex(columns=["depth", *levels, "mse"])
            parts.append(before.groupby(["depth", *levels], dropna=False)["mse"].mean().reset_index().assign(versmon=version))
    return pd.concat([p.astype({c: object for c in levels}) for p in parts if len(p)])


@pytest.mark.parametrize("job,weight", [("reconcile_ols", None), ("reconcile_wls_struct", "leaves"),
                                        ("reconcile_wls_var", "mse")])
def test_least_squares_reconciliation_equals_a_dense_solve(spark, sf0001, job, weight):
    levels = hierarchy.LEVELS
    tree = hierarchy.stored_forecast_tree(spark, sf0001).toPandas()
    got = getattr(hierarchy, job)(spark, sf0001).toPandas()
    key = ["depth", *levels]
    if weight == "mse":
        mse = _mean_squared_errors(sf0001, levels)
        mse[levels] = mse[levels].where(mse[levels].notna(), None)
        tree = tree.merge(mse, on=["versmon", *key], how="left")
        # A node without errors gets the mean of its level per leaf, else of the tree, else its leaf count.
        per_leaf = tree["mse"] / tree["leaves"]
        level, whole = (per_leaf.groupby([tree[c] for c in by]).transform("mean") for by in (["versmon", "calmonth", "depth"], ["versmon", "calmonth"]))
        tree["mse"] = np.maximum(tree["mse"].fillna(tree["leaves"] * level.fillna(whole).fillna(1.0)), 1e-9)

    def node_key(r):
        return (int(r["depth"]), *[None if pd.isna(r[c]) else r[c] for c in levels])

    checked = 0
    for (v, m), nodes in tree.groupby(["versmon", "calmonth"]):
        nodes = nodes.sort_values(key, na_position="first").reset_index(drop=True)
        leaves = nodes[nodes["depth"] == len(levels)].reset_index(drop=True)
        # Summing matrix: a node covers a leaf when the leaf's first `depth` levels equal the node's.
        S = np.array([[float(all(lf[c] == nd[c] for c in levels[:int(nd["depth"])])) for _, lf in leaves.iterrows()]
                      for _, nd in nodes.iterrows()])
        w = nodes[weight].to_numpy(dtype=float) if weight else np.ones(len(nodes))
        Wi = np.diag(1 / w)
        yhat = nodes["y"].to_numpy(dtype=float)
        want = S @ np.linalg.solve(S.T @ Wi @ S, S.T @ Wi @ yhat)
        part = got[(got["versmon"] == v) & (got["calmonth"] == m)]
        gmap = {node_key(r): r["q"] for _, r in part.iterrows()}
        for i, (_, nd) in enumerate(nodes.iterrows()):
            assert gmap[node_key(nd)] == pytest.approx(want[i], rel=1e-7, abs=1e-6)
        checked += 1
    assert checked == tree.groupby(["versmon", "calmonth"]).ngroups > 0


def test_every_backtest_model_scores_the_same_origins_of_short_series(spark):
    errors = forecasting.backtest_models(spark, os.path.join(data_root(), "odd"))
    rows = {r.model: r["count"] for r in errors.where("model in (100, 140, 160)").groupBy("model").count().collect()}
    assert rows[100] == rows[140] == rows[160]
