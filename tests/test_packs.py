"""Exploded packs against a day-by-day walk through the links."""

import random
from collections import defaultdict

import duckdb
import pytest

from demandlake.plans import packs


def _reaches(links, day, at, goal):
    seen, todo = set(), [at]
    while todo:
        if (at := todo.pop()) == goal:
            return True
        if at not in seen:
            seen.add(at)
            todo += [p for p, a, b, _ in links[at] if a <= day <= b]
    return False


def _explode(links, day, material, pieces, out, packed=False):
    held = [(p, q) for p, a, b, q in links[material] if a <= day <= b and not _reaches(links, day, p, material)]
    if not held:
        out[material, packed] += pieces
    for part, quantity in held:
        _explode(links, day, part, pieces * quantity, out, True)


def _by_material(rows):
    links = defaultdict(list)
    for material, part, start, stop, quantity in rows:
        links[material].append((part, start, stop, quantity))
    return links


@pytest.mark.parametrize("seed", [1, 2])
def test_contents_equal_a_walk_on_each_day(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(22):
        start = rng.randrange(20)
        rows.append((rng.choice("ABCDEFGH"), rng.choice("DEFGHIJK"), start, rng.choice([start, start + 6, 2_932_896]), float(rng.randint(1, 4))))
    rows += [("A", "I", 3, 9, 2.0), ("A", "I", 5, 12, 1.0), ("C", "C", 0, 30, 5.0)]
    links = _by_material(rows)
    got = packs.contents(spark.createDataFrame(rows, "material string, part string, start int, stop int, quantity double")).collect()
    heads = {r.material for r in got}
    for day in range(-1, 32):
        for material in "ABCDEFGH":
            want = defaultdict(float)
            _explode(links, day, material, 1.0, want)
            found = defaultdict(float)
            for r in got:
                if r.material == material and r.start <= day <= r.stop:
                    found[r.part, r.packed] += r.pieces
            assert found == want if material in heads else want == {(material, False): 1.0}


def test_without_links_everything_is_sold_as_such(spark):
    assert packs.contents(spark.createDataFrame([], "material string, part string, start int, stop int, quantity double")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_component_demand_equals_a_walk_per_sale(spark, folder, request):
    path = request.getfixturevalue(folder)
    read = lambda sql: duckdb.sql(sql.format(path)).fetchall()
    pad = "case when regexp_full_match(trim({0}), '[0-9]+') then lpad(trim({0}), greatest(18, length(trim({0})))::int, '0') else trim({0}) end"
    links = _by_material(read(f"select {pad.format('material')}, {pad.format('idnrk')}, datefrom - date '1970-01-01', dateto - date '1970-01-01', quantity from (select distinct * from '{{}}/bom_links.parquet')"))
    sales = read(f"""with d as (select distinct *, coalesce(try_cast(regexp_extract(src_file, '_r([0-9]+)\\.csv$', 1) as int), 0) n, strftime(calday, '%Y%m') m from '{{}}/daily_sales.parquet')
        select {pad.format('material')}, plant, salesorg, m, calday - date '1970-01-01', sum(coalesce(sls_qt_so, 0) + coalesce(sls_qt_foc, 0))
        from d where n = (select max(n) from d e where e.m = d.m) group by all""")
    want, known = defaultdict(lambda: [0.0, 0.0]), {}
    for material, plant, org, month, day, qty in sales:
        if (material, day) not in known:
            known[material, day] = defaultdict(float)
            _explode(links, day, material, 1.0, known[material, day])
        for (part, packed), pieces in known[material, day].items():
            want[part, plant, org, month][packed] += qty * pieces
    got = {(r.material, r.plant, r.salesorg, r.calmonth): [r.direct_qty, r.packed_qty] for r in packs.component_demand(spark, path).collect()}
    assert got.keys() == want.keys() and any(v[1] for v in got.values())
    assert all(got[k] == pytest.approx(want[k], abs=1e-6) for k in want)
