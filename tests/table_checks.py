"""Helpers that hold job results against reference SQL run by DuckDB.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(sql: str, data_dir: str):
    """Run reference SQL over the tables of a folder, each registered as a view."""
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), digits) + 0.0
    return v


def _sortkey(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _raw(v):
    if v is None or isinstance(v, (int, bool, str)):
        return v
    if isinstance(v, float) or (hasattr(v, "__float__") and not isinstance(v, (int, bool))):
        f = float(v)
        return None if math.isnan(f) else f
    return v


def assert_same_rows(df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False):
    """Compare a Spark result with the reference SQL, column by column name.

    Rows are aligned by their values rounded to ``digits``; the comparison itself
    uses the unrounded values, so a value lying on a rounding boundary in one
    engine and a last bit off it in the other does not count as a difference.
    """
    cols, expected = duck_rows(sql, data_dir)
    got = df.select(*cols).collect()
    exp = [(tuple(_norm(v, digits) for v in r), tuple(_raw(v) for v in r)) for r in expected]
    act = [(tuple(_norm(v, digits) for v in r), tuple(_raw(v) for v in r)) for r in got]
    if not ordered:
        exp = sorted(exp, key=lambda p: _sortkey(p[0]))
        act = sorted(act, key=lambda p: _sortkey(p[0]))
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    tol = 10.0 ** -digits
    bad = []
    for (_, a), (_, e) in zip(act, exp):
        for i, (x, y) in enumerate(zip(a, e)):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-6, abs_tol=tol):
                    bad.append((cols[i], a, e))
                    break
            elif x != y:
                bad.append((cols[i], a, e))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
