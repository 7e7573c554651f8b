import random

import numpy as np
import pytest

from demandlake.operators import crossed
from demandlake.operators.crossed import crossed_least_squares, crossed_sums
from demandlake.plans.crossed import reconcile_crossed
from table_checks import duck_rows

FIRST, SECOND = ["a1", "a2"], ["b1", "b2", "b3"]


def dense(leaves):
    """Node values of one problem by a dense least-squares solve; ``leaves``: key to (own, node) base."""
    keys = list(leaves)
    rows, base = {}, []
    for i in range(len(FIRST) + 1):
        for j in range(len(SECOND) + 1):
            for k in dict.fromkeys((key[:i], key[2:2 + j]) for key in keys):
                inside = [(key[:i], key[2:2 + j]) == k for key in keys]
                rows[(i, j, *k)] = inside
                base.append(sum(leaves[key][i + j < 5] for key, yes in zip(keys, inside) if yes))
    s = np.array(list(rows.values()), dtype=float)
    return dict(zip(rows, s @ np.linalg.lstsq(s, np.array(base), rcond=None)[0]))


@pytest.mark.parametrize("leaves_in_a_task", [0, 10, 1_000])
def test_equals_a_dense_solve_per_problem(spark, leaves_in_a_task):
    rng = random.Random(5)
    problems = {}
    for g in ("g1", "g2"):
        keys = {(p := rng.choice("xy"), p + rng.choice("12"), c := rng.choice(["u", "v", None]), rng.choice(["1", None]), rng.choice(["7", "8", None])) for _ in range(25)}
        problems[g] = {k: (rng.uniform(-5, 90), rng.uniform(0, 90)) for k in sorted(keys, key=str)}
    problems["zero"] = {("x", "x1", "u", "1", "7"): (0.0, 0.0)}
    problems["one"] = {("x", "x1", "u", "1", None): (4.0, 16.0)}
    rows = [(g, *k, *v) for g, leaves in problems.items() for k, v in leaves.items()]
    leaves = spark.createDataFrame(rows, "g string, a1 string, a2 string, b1 string, b2 string, b3 string, own double, node double")
    got = crossed_sums(crossed_least_squares(leaves, FIRST, SECOND, ["g"], "own", "node", leaves_in_a_task=leaves_in_a_task), FIRST, SECOND, ["g"], "x").collect()
    want = {(g, *k): v for g, leaves in problems.items() for k, v in dense(leaves).items()}
    found = {(r.g, r.first_depth, r.second_depth, (r.a1, r.a2)[:r.first_depth], (r.b1, r.b2, r.b3)[:r.second_depth]): r.x for r in got}
    assert found.keys() == want.keys() and len(got) == len(want)
    assert all(found[k] == pytest.approx(v, abs=1e-7) for k, v in want.items())


def test_steps_of_a_problem_that_fits_a_task_need_no_jobs(spark, monkeypatch):
    monkeypatch.setattr(crossed, "_solved_across_tasks", None)
    rows = [("g", "x", str(i % 7), str(i % 3), str(i % 5), str(i), float(i), float(i * i % 11)) for i in range(50)]
    leaves = spark.createDataFrame(rows, "g string, a1 string, a2 string, b1 string, b2 string, b3 string, own double, node double")
    assert crossed_least_squares(leaves, FIRST, SECOND, ["g"], "own", "node").count() == 50


def test_stored_forecasts_add_up_and_cover_all_nodes(spark, sf0001):
    got = reconcile_crossed(spark, sf0001).toPandas()
    by = got.groupby(["pdepth", "cdepth", "versmon", "calmonth"])["q"].sum().unstack(["pdepth", "cdepth"])
    assert len(by.columns) == 16 and np.allclose(by.to_numpy(), by[[(0, 0)]].to_numpy(), rtol=1e-9, atol=1e-6)
    _, leaves = duck_rows("""SELECT count(*) FROM (SELECT DISTINCT s.versmon, calmonth, material, cust_hie01, cust_hie02, cust_hie03
        FROM demand_snapshots s JOIN (SELECT versmon, max(upd_date) u FROM demand_snapshots GROUP BY 1) l ON s.versmon = l.versmon AND upd_date = u
        WHERE vtype = '060' AND ftype IN ('1', '2') AND material IN (SELECT material FROM materials))""", sf0001)
    assert (got.query("pdepth == 3 and cdepth == 3").shape[0]) == leaves[0][0]
