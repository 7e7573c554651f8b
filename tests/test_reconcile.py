import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlake.operators.reconcile import bottom_up, middle_out, mint, mint_vectors, node_rollup, pooled_variance, top_down, wls

LEVELS = ["p1", "p2", "mat"]
# Made-up tree: two top groups, three middle groups, five leaves.
LEAVES = [("A", "A1", "m1"), ("A", "A1", "m2"), ("A", "A2", "m3"), ("B", "B1", "m4"), ("B", "B1", "m5")]


def _two_leaf_nodes(spark, weights=(1.0, 1.0, 1.0)):
    rows = [("v", 0, None, 100.0, weights[0]), ("v", 1, "a", 30.0, weights[1]), ("v", 1, "b", 50.0, weights[2])]
    return spark.createDataFrame(rows, "g string, depth int, mat string, y double, w double")


def _values(df, col="r"):
    return {(r.depth, r.mat): round(getattr(r, col), 6) for r in df.collect()}


def test_ols_structural_and_variance_weights(spark):
    ols = _values(wls(_two_leaf_nodes(spark), ["mat"], ["g"]))
    assert ols == {(0, None): 93.333333, (1, "a"): 36.666667, (1, "b"): 56.666667}
    struct = _values(wls(_two_leaf_nodes(spark, (2.0, 1.0, 1.0)), ["mat"], ["g"]))
    assert struct == {(0, None): 90.0, (1, "a"): 35.0, (1, "b"): 55.0}
    var = _values(wls(_two_leaf_nodes(spark, (4.0, 1.0, 3.0)), ["mat"], ["g"]))
    assert var == {(0, None): 90.0, (1, "a"): 32.5, (1, "b"): 57.5}


def test_bottom_up_and_top_down(spark):
    nodes = _two_leaf_nodes(spark)
    leaves = nodes.where("depth = 1")
    assert _values(bottom_up(leaves, ["mat"], ["g"], "y")) == {(0, None): 80.0, (1, "a"): 30.0, (1, "b"): 50.0}
    assert _values(top_down(nodes, ["mat"], ["g"], "y")) == {(0, None): 100.0, (1, "a"): 37.5, (1, "b"): 62.5}


def test_top_down_zero_siblings_split_equally(spark):
    rows = [("v", 0, None, 90.0), ("v", 1, "a", 0.0), ("v", 1, "b", 0.0), ("v", 1, "c", 0.0)]
    nodes = spark.createDataFrame(rows, "g string, depth int, mat string, y double")
    got = _values(top_down(nodes, ["mat"], ["g"], "y"))
    assert got[(1, "a")] == got[(1, "b")] == 30.0


def _tree_nodes(spark, values):
    leaves = spark.createDataFrame([("v", *k, 0.0) for k in LEAVES], "g string, p1 string, p2 string, mat string, y double")
    nodes = node_rollup(leaves, LEVELS, ["g"], {"n": F.count(F.lit(1))}).orderBy("depth", *LEVELS).collect()
    keyed = [(r.g, r.depth, r.p1, r.p2, r.mat) for r in nodes]
    return keyed


def _summing_matrix(keys):
    leaf_keys = [k for k in keys if k[1] == 3]
    S = np.zeros((len(keys), len(leaf_keys)))
    for i, k in enumerate(keys):
        for j, lk in enumerate(leaf_keys):
            if all(k[2 + d] == lk[2 + d] for d in range(k[1])):
                S[i, j] = 1
    return S


def test_tree_passes_match_dense_wls_and_middle_out_adds_up(spark):
    keys = _tree_nodes(spark, None)
    rng = np.random.default_rng(3)
    y, w = rng.uniform(10, 100, len(keys)), rng.uniform(0.5, 3, len(keys))
    nodes = spark.createDataFrame([(*k, float(a), float(b)) for k, a, b in zip(keys, y, w)],
                                  "g string, depth int, p1 string, p2 string, mat string, y double, w double")
    got = {(r.depth, r.p1, r.p2, r.mat): r.r for r in wls(nodes, LEVELS, ["g"]).collect()}
    S = _summing_matrix(keys)
    Wi = np.diag(1 / w)
    dense = S @ np.linalg.solve(S.T @ Wi @ S, S.T @ Wi @ y)
    for k, v in zip(keys, dense):
        assert got[k[1:]] == pytest.approx(v, rel=1e-9)
    mo = {(r.depth, r.p1, r.p2, r.mat): r.r for r in middle_out(nodes, LEVELS, ["g"], 2).collect()}
    assert mo[(0, None, None, None)] == pytest.approx(sum(v for k, v in mo.items() if k[0] == 3))


def test_distributed_mint_shrink_matches_dense(spark):
    keys = _tree_nodes(spark, None)
    n, T, h = len(keys), 9, 2
    rng = np.random.default_rng(7)
    E = rng.normal(0, 1, (T, n)) * rng.uniform(0.5, 4, n)
    Y = rng.uniform(10, 100, (n, h))
    fc = spark.createDataFrame([(*k, s + 1, float(Y[i, s])) for i, k in enumerate(keys) for s in range(h)],
                               "g string, depth int, p1 string, p2 string, mat string, step int, y double")
    res = spark.createDataFrame([(*k, t, float(E[t, i])) for i, k in enumerate(keys) for t in range(T)],
                                "g string, depth int, p1 string, p2 string, mat string, t int, e double")
    got = {(r.depth, r.p1, r.p2, r.mat, r.step): r.r for r in mint(fc, res, LEVELS, ["g"]).collect()}
    d = (E ** 2).mean(axis=0)
    X = E / np.sqrt(d)
    G = X @ X.T
    A = (G ** 2).sum() - n * T * T
    B = (np.diag(G) ** 2).sum() - (X ** 4).sum()
    lam = min(1.0, max(1e-6, (T * B - A) / ((T - 1) * A)))
    W = lam * np.diag(d) + (1 - lam) * E.T @ E / T
    S = _summing_matrix(keys)
    Wi = np.linalg.inv(W)
    dense = S @ np.linalg.solve(S.T @ Wi @ S, S.T @ Wi @ Y)
    for i, k in enumerate(keys):
        for s in range(h):
            assert got[(*k[1:], s + 1)] == pytest.approx(dense[i, s], rel=1e-7)


def test_missing_errors_and_variances_match_dense(spark):
    """Two trees at once; one node lacks some months, another has no errors at all."""
    keys = _tree_nodes(spark, None)
    n, T, h = len(keys), 8, 2
    rng = np.random.default_rng(9)
    rows, wanted = [], {}
    leaves = _summing_matrix(keys).sum(axis=1)
    for g in ("one", "two"):
        E = rng.normal(0, 1, (T, n)) * rng.uniform(0.5, 4, n)
        Y = rng.uniform(10, 100, (n, h))
        seen = np.ones((T, n), dtype=bool)
        seen[:3, 2], seen[:, 6] = False, False
        rows += [(g, *k[1:], Y[i].tolist(), [float(e) if s else None for e, s in zip(E[:, i], seen[:, i])], float(leaves[i])) for i, k in enumerate(keys)]
        E = np.where(seen, E, 0.0)
        d = (E**2).sum(axis=0) / np.maximum(seen.sum(axis=0), 1)
        level = [k[1] == keys[6][1] and seen[0, i] for i, k in enumerate(keys)]
        d[6] = leaves[6] * (d / leaves)[level].mean()
        X = E / np.sqrt(d)
        G = X @ X.T
        A, B = (G**2).sum() - n * T * T, (np.diag(G)**2).sum() - (X**4).sum()
        lam = min(1.0, max(1e-6, (T * B - A) / ((T - 1) * A)))
        W = (1 - lam) * E.T @ E / T
        np.fill_diagonal(W, d)
        S = _summing_matrix(keys)
        inner = np.linalg.inv(S.T @ np.linalg.inv(W) @ S)
        for i, (r, v) in enumerate(zip(S @ inner @ S.T @ np.linalg.inv(W) @ Y, np.diag(S @ inner @ S.T))):
            wanted[(g, *keys[i][1:])] = (*r, v)
    nodes = spark.createDataFrame(rows, "g string, depth int, p1 string, p2 string, mat string, y array<double>, e array<double>, leaves double")
    got = {(r.g, r.depth, r.p1, r.p2, r.mat): (*r.r, r["var"]) for r in mint_vectors(nodes, LEVELS, ["g"], h).collect()}
    assert got.keys() == wanted.keys()
    for k, v in wanted.items():
        assert got[k] == pytest.approx(v, rel=1e-7)


def test_nodes_without_errors_are_not_trusted_most(spark):
    rows = [("v", 1, "a", 400.0, 1.0), ("v", 1, "b", 200.0, 1.0), ("v", 1, "new", None, 1.0), ("v", 0, None, None, 3.0), ("w", 0, None, None, 2.0), ("w", 1, "a", None, 2.0)]
    nodes = spark.createDataFrame(rows, "g string, depth int, mat string, mse double, leaves double")
    got = {(r.g, r.mat): r.w for r in pooled_variance(nodes, ["g"], "mse", "leaves").collect()}
    assert got == {("v", "a"): 400.0, ("v", "b"): 200.0, ("v", "new"): 300.0, ("v", None): 900.0, ("w", None): 2.0, ("w", "a"): 2.0}


def test_stacked_designs_equal_each_design_run_alone(spark, sf0001):
    from pyspark.sql import functions as F
    from demandlake.operators import reconcile as rec
    from demandlake.plans import hierarchy_design as hd
    leaves = rec.cut(hd.leaf_panel(spark, sf0001))
    cut_idx = leaves.agg(F.max("idx")).first()[0] - 5
    stacks = hd.stacked_designs(leaves, hd.DESIGNS, [[], ["salesorg"]])
    stacked = hd.design_forecasts(stacks[3], ["l1", "l2", "l3"], hd.DESIGN_KEYS, cut_idx, 6)
    stacked = (stacked.where((F.col("design") == "customer") & (F.col("group_cols") == "salesorg"))
               .groupBy(*hd.GRAIN, "method", "step").agg(F.sum("fct").alias("fct")))
    alone = hd.design_forecasts(leaves, hd.DESIGNS["customer"], ["salesorg"], cut_idx, 6)
    alone = alone.groupBy(*hd.GRAIN, "method", "step").agg(F.sum("fct").alias("fct"))
    key = lambda r: (r.material, r.cust_hie03 or "", r.method, r.step)
    a, b = sorted(stacked.collect(), key=key), sorted(alone.collect(), key=key)
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert key(x) == key(y) and x.fct == pytest.approx(y.fct, rel=1e-9, abs=1e-9)


def test_design_scores_cover_every_design_and_selection_takes_the_best(spark, sf0001):
    from demandlake.plans import hierarchy_design as hd
    scores = hd.compare_hierarchies(spark, sf0001).toPandas()
    assert len(scores) == len(hd.DESIGNS) * 2 * len(hd.METHODS)
    assert scores["n"].nunique() == 1 and (scores["rmse"] >= 0).all()
    best = scores.groupby(["design", "method"])["rmse"].mean().reset_index().sort_values(["rmse", "design", "method"]).iloc[0]
    chosen = hd.select_hierarchy(spark, sf0001).toPandas()
    assert set(chosen["design"]) == {best["design"]} and set(chosen["method"]) == {best["method"]}
    assert chosen["design_rmse"].iloc[0] == pytest.approx(best["rmse"])
