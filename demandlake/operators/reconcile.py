"""Forecast reconciliation over a product tree, as level-by-level Spark passes.

A tree is given by level columns, coarse to fine (for example ``prdh1, prdh2,
material``). A node at depth ``d`` has its first ``d`` level columns set and
the rest NULL; depth 0 is the total. Node frames carry grouping columns (such
as ``versmon, calmonth``) that index independent reconciliation problems.

Weighted least squares (``S (S' W^-1 S)^-1 S' W^-1 yhat`` with diagonal ``W``)
needs no matrix on a tree. With base forecast ``y`` and weight ``w`` per node:

* up:   a leaf has ``m = y, v = w``; a parent with child sums ``M, V`` has
        ``m = (V y + w M) / (V + w)`` and ``v = V w / (V + w)``;
* down: the root keeps ``r = m``; a child gets ``r = m + v / V_p (r_p - M_p)``.

Each pass is one aggregation and one join per level, keyed by the parent, so
no step holds more than a parent and its children. Minimum-trace
reconciliation with a shrunk covariance ``W = D + U U'`` (``U`` the scaled
residuals, rank ``T``) reduces to one set of these passes plus one ``T x T``
solve per problem (Woodbury identity); only that small system is solved in one
task. The passes carry all columns of ``U`` and the forecasts as one array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ..session import checkpoint_dir

METHODS = ["bottom_up", "top_down", "middle_out", "ols", "wls_struct", "wls_var", "mint_cov", "mint_shrink"]


def cut(df: DataFrame) -> DataFrame:
    """Materialise a pass result in the shared checkpoint folder.

    Each tree level feeds both the next level and the opposite pass, so
    without a cut the plan (and the recomputation) grows with every level.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def prefix_key(levels: Sequence[str], d: int) -> Column:
    """Null-safe text key of the first ``d`` level values."""
    if d <= 0:
        return F.lit("[]")
    return F.to_json(F.array(*[F.col(c).cast("string") for c in levels[:d]]))


def node_rollup(leaves: DataFrame, levels: Sequence[str], group: Sequence[str],
                sums: dict[str, Column]) -> DataFrame:
    """All nodes of the tree over the leaf rows, with ``depth`` and the given sums."""
    levels, group = list(levels), list(group)
    sets = [[*group, *levels[:d]] for d in range(len(levels) + 1)]
    depth = sum((1 - F.grouping(c)) for c in levels).cast("int")
    return leaves.groupingSets(sets, *group, *levels).agg(
        *[expr.alias(name) for name, expr in sums.items()], depth.alias("depth"))


def wls(nodes: DataFrame, levels: Sequence[str], group: Sequence[str], y: str = "y", w: str = "w",
        out: str = "r") -> DataFrame:
    """Diagonal-weight reconciliation of every node (two passes over the levels)."""
    levels, group = list(levels), list(group)
    L = len(levels)
    carry = [*group, "depth", *levels]

    def at(d):
        rows = nodes.where(F.col("depth") == d)
        return rows.select(*carry, F.col(y).alias("_y"), F.col(w).alias("_w"),
                           prefix_key(levels, d).alias("_self"), prefix_key(levels, d - 1).alias("_parent"))

    up = {L: at(L).withColumns({"_m": F.col("_y"), "_v": F.col("_w"),
                                "_csum": F.lit(None).cast("double"), "_cw": F.lit(None).cast("double")})}
    for d in range(L - 1, -1, -1):
        child = up[d + 1].groupBy(*group, F.col("_parent").alias("_self")).agg(
            F.sum("_m").alias("_csum"), F.sum("_v").alias("_cw"))
        here = at(d).join(child, [*group, "_self"], "left")
        has = F.col("_csum").isNotNull()
        up[d] = cut(here.withColumns({
            "_m": F.when(has, (F.col("_cw") * F.col("_y") + F.col("_w") * F.col("_csum")) / (F.col("_cw") + F.col("_w")))
                   .otherwise(F.col("_y")),
            "_v": F.when(has, F.col("_cw") * F.col("_w") / (F.col("_cw") + F.col("_w"))).otherwise(F.col("_w"))}))
    down = {0: up[0].withColumn("_r", F.col("_m"))}
    for d in range(1, L + 1):
        par = down[d - 1].select(*group, F.col("_self").alias("_parent"), F.col("_r").alias("_rp"),
                                 F.col("_csum").alias("_csump"), F.col("_cw").alias("_cwp"))
        ch = up[d].join(par, [*group, "_parent"])
        down[d] = cut(ch.withColumn("_r", F.col("_m") + F.col("_v") / F.col("_cwp") * (F.col("_rp") - F.col("_csump"))))
    res = down[0].select(*carry, F.col("_r").alias(out))
    for d in range(1, L + 1):
        res = res.unionByName(down[d].select(*carry, F.col("_r").alias(out)))
    return res


def top_down(nodes: DataFrame, levels: Sequence[str], group: Sequence[str], y: str = "y",
             out: str = "r", anchor_depth: int = 0) -> DataFrame:
    """Split anchor-level forecasts down by the proportions of the base forecasts.

    Nodes at ``anchor_depth`` keep their base; each deeper node gets its parent's
    value times its base over the sum of its siblings' bases (an equal split
    when that sum is 0). Nodes above the anchor are not returned.
    """
    levels, group = list(levels), list(group)
    carry = [*group, "depth", *levels]
    cur = nodes.where(F.col("depth") == anchor_depth).select(
        *carry, F.col(y).alias(out), prefix_key(levels, anchor_depth).alias("_self"))
    res = cur.drop("_self")
    for d in range(anchor_depth + 1, len(levels) + 1):
        kids = nodes.where(F.col("depth") == d).select(*carry, F.col(y).alias("_b"),
                                                       prefix_key(levels, d).alias("_next"),
                                                       prefix_key(levels, d - 1).alias("_self"))
        sib = Window.partitionBy(*group, "_self")
        share = F.when(F.sum("_b").over(sib) != 0, F.col("_b") / F.sum("_b").over(sib)) \
            .otherwise(1.0 / F.count(F.lit(1)).over(sib))
        kids = kids.withColumn("_share", share)
        cur = kids.join(cur.select(*group, "_self", F.col(out).alias("_rp")), [*group, "_self"]) \
            .withColumn(out, F.col("_rp") * F.col("_share")) \
            .select(*carry, out, F.col("_next").alias("_self"))
        res = res.unionByName(cur.drop("_self"))
    return res


def bottom_up(leaves: DataFrame, levels: Sequence[str], group: Sequence[str], y: str = "y",
              out: str = "r") -> DataFrame:
    """Every node as the sum of the leaf forecasts below it."""
    return node_rollup(leaves, levels, group, {out: F.sum(y)}).select(*group, "depth", *levels, out)


def middle_out(nodes: DataFrame, levels: Sequence[str], group: Sequence[str], anchor_depth: int,
               y: str = "y", out: str = "r") -> DataFrame:
    """Anchor level keeps its base; sums above it, proportional splits below it."""
    levels, group = list(levels), list(group)
    below = top_down(nodes, levels, group, y, out, anchor_depth)
    anchors = below.where(F.col("depth") == anchor_depth)
    above = node_rollup(anchors, levels[:anchor_depth], group, {out: F.sum(out)}) \
        .where(F.col("depth") < anchor_depth)
    for c in levels[anchor_depth:]:
        above = above.withColumn(c, F.lit(None).cast("string"))
    return below.unionByName(above.select(*group, "depth", *levels, out))


def outer_sums(df: DataFrame, group: Sequence[str], a: str, b: str, w: str | None = None,
               out_i: str = "_a", out_j: str = "_b") -> DataFrame:
    """``sum_i a_i b_i' / w_i`` per group, from one row per node holding the arrays ``a`` and ``b``.

    Each partition multiplies its rows' stacked arrays once (a dense product in
    NumPy) and emits one partial matrix per group, so the shuffle carries
    ``len(a) * len(b)`` cells per partition instead of per node.
    """
    group = list(group)
    schema = StructType([df.schema[g] for g in group] + [
        StructField(out_i, IntegerType()), StructField(out_j, IntegerType()), StructField("_v", DoubleType())])
    cols = list(dict.fromkeys([*group, a, b, *([w] if w else [])]))

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for key, sub in pdf.groupby(group, dropna=False, sort=False):
                left = np.stack(sub[a].to_numpy()).astype(float)
                right = np.stack(sub[b].to_numpy()).astype(float)
                if w:
                    left = left / sub[w].to_numpy(dtype=float)[:, None]
                prod = left.T @ right
                acc[key] = acc[key] + prod if key in acc else prod
        for key, prod in acc.items():
            keys = key if isinstance(key, tuple) else (key,)
            i, j = np.meshgrid(np.arange(prod.shape[0]), np.arange(prod.shape[1]), indexing="ij")
            out = pd.DataFrame({out_i: i.ravel().astype("int32"), out_j: j.ravel().astype("int32"), "_v": prod.ravel()})
            for g, v in zip(group, keys):
                out.insert(len(out.columns) - 3, g, v)
            yield out[[*group, out_i, out_j, "_v"]]

    parts = df.select(*cols).mapInPandas(run, schema)
    return parts.groupBy(*group, out_i, out_j).agg(F.sum("_v").alias("_v"))


def project(nodes: DataFrame, levels: Sequence[str], group: Sequence[str], size: int, y: str = "y", w: str = "w",
            out: str = "r", variance: str = "var") -> DataFrame:
    """:func:`wls` of ``size`` right-hand sides at once: ``y`` and ``out`` are arrays, one row per node.

    ``variance`` is that of the reconciled value if ``w`` is the variance of
    the base: a parent's certainty passes down with its value.
    """
    levels, group = list(levels), list(group)
    carry = [*group, "depth", *levels]

    def at(d):
        return nodes.where(F.col("depth") == d).select(
            *carry, F.col(y).alias("_m"), F.col(w).alias("_v"), prefix_key(levels, d).alias("_self"), prefix_key(levels, d - 1).alias("_parent"))

    up = {len(levels): at(len(levels)).withColumns({"_sums": F.lit(None).cast("array<double>"), "_all": F.lit(None).cast("double")})}
    for d in range(len(levels) - 1, -1, -1):
        child = up[d + 1].groupBy(*group, F.col("_parent").alias("_self")).agg(
            F.array(*[F.sum(F.get("_m", F.lit(k))) for k in range(size)]).alias("_sums"), F.sum("_v").alias("_all"))
        both = F.col("_all") + F.col("_v")
        up[d] = cut(at(d).join(child, [*group, "_self"]).withColumns({
            "_m": F.zip_with("_m", "_sums", lambda own, total: (F.col("_all") * own + F.col("_v") * total) / both),
            "_v": F.col("_all") * F.col("_v") / both}))
    down = up[0].withColumns({out: F.col("_m"), variance: F.col("_v")})
    res = down.select(*carry, out, variance)
    for d in range(1, len(levels) + 1):
        above = down.select(*group, F.col("_self").alias("_parent"), F.zip_with(out, "_sums", lambda r, total: r - total).alias("_gap"),
                            F.col("_all").alias("_among"), (F.col("_all") - F.col(variance)).alias("_gained"))
        share = F.col("_v") / F.col("_among")
        down = cut(up[d].join(above, [*group, "_parent"]).withColumns({
            out: F.zip_with("_m", "_gap", lambda m, gap: m + share * gap), variance: F.col("_v") - share * share * F.col("_gained")}))
        res = res.unionByName(down.select(*carry, out, variance))
    return res


def pooled_variance(nodes: DataFrame, group: Sequence[str], own: str, leaves: str, out: str = "w") -> DataFrame:
    """Adds the error variance of each node: its ``own``, or if null that of its level, per leaf.

    A level without any own variance takes that of the group; a group without
    one weighs nodes by their leaves.
    """
    per_leaf = F.avg(F.col(own) / F.col(leaves))
    level = nodes.groupBy(*group, "depth").agg(per_leaf.alias("_level"))
    whole = nodes.groupBy(*group).agg(per_leaf.alias("_whole"))
    variance = F.coalesce(F.col(own), F.col(leaves) * F.coalesce("_level", "_whole", F.lit(1.0)))
    return (nodes.join(level, [*group, "depth"]).join(whole, list(group)).withColumn(out, F.greatest(variance, F.lit(1e-9)))
            .drop("_level", "_whole"))


def mint_vectors(nodes: DataFrame, levels: Sequence[str], group: Sequence[str], horizon: int, shrink: bool = True,
                 loading: float = 1e-6) -> DataFrame:
    """Minimum-trace reconciliation of one row per node, with ``y`` and ``e`` as arrays.

    ``y`` holds the base forecasts of ``horizon`` steps, ``e`` the errors of the
    same months for every node of a group, null where a node has none. Returns
    ``group, depth, levels``, the reconciled ``r`` and the variance ``var`` of
    its one-step error.

    The error covariance is ``W = diag(D) + U U'``: ``U`` holds the errors, and
    ``D`` fills each node's variance up to the mean of its own squared errors.
    The weight of the errors' correlation is the Schafer-Strimmer intensity
    (``shrink``), or all but ``loading`` of it. A node without errors gets the
    variance per leaf of its level (column ``leaves``, else 1 per node). The
    columns of ``U`` and the forecasts are projected together; the rest is one
    small system per group.
    """
    levels, group = list(levels), list(group)
    node = [*group, "depth", *levels]
    leaves = F.col("leaves") if "leaves" in nodes.columns else F.lit(1.0)
    square = lambda xs: F.aggregate(xs, F.lit(0.0), lambda total, x: total + F.coalesce(x * x, F.lit(0.0)))
    present = F.size(F.filter("e", lambda x: x.isNotNull()))
    rows = cut(nodes.select(*node, "y", "e", leaves.cast("double").alias("_leaves"), present.alias("_n"), F.try_divide(square(F.col("e")), present).alias("_d")))
    months = rows.agg(F.max(F.size("e"))).first()[0] or 0
    months = max(months, 1)
    known = rows.groupBy(*group).agg(F.greatest(F.max("_n"), F.lit(1)).alias("_T"), F.count(F.lit(1)).alias("_nodes"))
    errors = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda t: F.coalesce(F.get("e", t), F.lit(0.0)))
    rows = cut(pooled_variance(rows, group, "_d", "_leaves", "_d").join(known, group).withColumn("e", errors)
               .withColumn("_x", F.transform("e", lambda e: e / F.sqrt("_d"))))

    grams = outer_sums(rows, group, "_x", "_x").withColumn("_g2", F.col("_v") * F.col("_v"))
    sums = (grams.groupBy(*group).agg(F.sum("_g2").alias("_all2"), F.sum(F.when(F.col("_a") == F.col("_b"), F.col("_g2"))).alias("_diag2"))
            .join(rows.groupBy(*group).agg(F.sum(F.aggregate("_x", F.lit(0.0), lambda total, x: total + x * x * x * x)).alias("_x4"),
                                           F.first("_T").alias("_T"), F.first("_nodes").alias("_nodes")), group))
    between = F.col("_all2") - F.col("_nodes") * F.col("_T") * F.col("_T")
    noise = F.try_divide(F.col("_T") * (F.col("_diag2") - F.col("_x4")) - between, (F.col("_T") - 1) * between)
    lam = F.least(F.lit(1.0), F.greatest(F.lit(loading), F.coalesce(noise, F.lit(1.0)))) if shrink else F.lit(loading)
    weighted = cut(rows.join(sums.select(*group, lam.alias("_lam")), group).select(
        *node, "y", (F.col("_d") * (1 - (1 - F.col("_lam")) * F.col("_n") / F.col("_T"))).alias("w"),
        F.transform("e", lambda e: e * F.sqrt((1 - F.col("_lam")) / F.col("_T"))).alias("_u")).withColumn("_uy", F.concat("_u", "y")))

    projected = project(weighted, levels, group, months + horizon, y="_uy")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in node]
    both = cut(weighted.alias("a").join(projected.alias("b"), same).select(
        *[F.col(f"a.{c}") for c in node], "_u", "w", "r", "var", F.zip_with("_uy", "r", lambda base, r: base - r).alias("_off")))
    system = outer_sums(both, group, "_u", "_off", "w")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in both.select(*group).schema)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        m = np.zeros((months, months + horizon))
        m[pdf["_a"], pdf["_b"]] = pdf["_v"]
        inverse = np.linalg.inv(np.eye(months) + (m[:, :months] + m[:, :months].T) / 2)
        columns = np.concatenate([inverse @ m[:, months:], np.linalg.cholesky(inverse)], axis=1)
        return pd.DataFrame([{**{g: pdf[g].iloc[0] for g in group}, "_columns": columns.T.tolist()}])

    solved = system.groupBy(*group).applyInPandas(solve, f"{kinds}, _columns array<array<double>>")
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda so_far, x: so_far + x)
    along = F.transform("_columns", lambda column: total(F.zip_with(F.slice("r", 1, months), column, lambda u, x: u * x)))
    shifted = both.join(solved, group).withColumn("_along", along)
    return shifted.select(
        *node, F.zip_with(F.slice("r", months + 1, horizon), F.slice("_along", 1, horizon), lambda y, shift: y - shift).alias("r"),
        (F.col("var") + total(F.transform(F.slice("_along", horizon + 1, months), lambda x: x * x))).alias("var"))


def mint(forecasts: DataFrame, residuals: DataFrame, levels: Sequence[str], group: Sequence[str],
         shrink: bool = True, loading: float = 1e-6) -> DataFrame:
    """:func:`mint_vectors` of long tables.

    ``forecasts``: ``group, depth, levels, step, y`` and, if known, ``leaves``.
    ``residuals``: ``group, depth, levels, t, e``; a month without a row is one
    without an error. Returns ``group, depth, levels, step, r``.
    """
    node = [*group, "depth", *levels]
    steps, months = ([r[0] for r in df.select(c).distinct().orderBy(c).collect()] for df, c in ((forecasts, "step"), (residuals, "t")))
    wide = lambda df, c, values, value: [F.max(F.when(F.col(c) == v, F.col(value))) for v in values]
    count = [F.max("leaves").alias("leaves")] if "leaves" in forecasts.columns else []
    base = forecasts.groupBy(*node).agg(F.array(*[F.coalesce(c, F.lit(0.0)) for c in wide(forecasts, "step", steps, "y")]).alias("y"), *count)
    errors = residuals.groupBy(*node).agg(F.array(*wide(residuals, "t", months, "e")).cast("array<double>").alias("e"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in node]
    none = F.array_repeat(F.lit(None).cast("double"), len(months))
    rows = base.alias("a").join(errors.alias("b"), same, "left").select("a.*", F.coalesce("e", none).alias("e"))
    out = mint_vectors(rows, levels, group, len(steps), shrink, loading)
    names = F.array(*[F.lit(s).cast("int") for s in steps])
    return out.select(*node, F.inline(F.arrays_zip(names.alias("step"), F.col("r"))))
