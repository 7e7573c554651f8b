"""Hierarchical forecasting jobs over the product tree (prdh1, prdh2, material).

Two sources of base forecasts feed the reconciliation operators:

* stored forecast versions of the demand fact: leaves are the unreviewed
  (``ftype '1'``) material forecasts, inner nodes the reviewed (``ftype '2'``)
  sums of their leaves, so the base forecasts do not add up;
* model forecasts refitted at every backtest origin: exponential smoothing at
  every node of a zero-filled, rolled-up panel.

Independent problems (one per version and target month, or per origin) are
grouping columns, so all of them run in the same Spark passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import index_to_yyyymm, month_index, months_diff
from ..operators import reconcile as rec
from ..operators import ts_models as tm
from ..operators.panel import fill_gaps, with_index
from ..operators.relational import apply_per_group
from ..sources.snapshots import actual_rows, latest_loads
from ..sources.tables import Tables
from .panels import _idx

LEVELS = ["prdh1", "prdh2", "material"]
VERSION = ["versmon", "calmonth"]
OUT = ["depth", *LEVELS, "versmon", "calmonth", "q"]


def _leaf_forecasts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unreviewed (``f1``) and reviewed (``f2``, 0 when missing) sums of the materials with unreviewed forecasts."""
    return rows.where(F.col("ftype").isin("1", "2")).groupBy("material", *keys).agg(
        F.sum(F.when(F.col("ftype") == "1", F.col("demnd_qty"))).alias("f1"),
        F.coalesce(F.sum(F.when(F.col("ftype") == "2", F.col("demnd_qty"))), F.lit(0.0)).alias("f2"),
        F.count(F.when(F.col("ftype") == "1", 1)).alias("_n1")).where("_n1 > 0").drop("_n1")


def stored_forecast_tree(spark: SparkSession, data_dir: str, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Nodes per version and target month with base ``y``, leaf count and leaf sums.

    Leaves: materials with unreviewed forecasts (their sum). Inner nodes: the
    sum of their leaves' reviewed forecasts (0 when there are none).
    """
    t = Tables(spark, data_dir)
    rows = latest_loads(t.demand_snapshots).where(F.col("vtype") == "060")
    mats = t.materials.select("material", *[c for c in levels if c != "material"])
    leaves = _leaf_forecasts(rows, VERSION).join(mats, "material")
    nodes = rec.node_rollup(leaves, levels, VERSION, {"f1": F.sum("f1"), "f2": F.sum("f2"),
                                                      "leaves": F.count(F.lit(1)).cast("double")})
    return nodes.withColumn("y", F.when(F.col("depth") == len(levels), F.col("f1")).otherwise(F.col("f2")))


def _out(df: DataFrame, col: str = "r") -> DataFrame:
    return df.select(F.col("depth").cast("int").alias("depth"), *LEVELS, *VERSION, F.col(col).alias("q"))


def reconcile_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node as the sum of its leaves' unreviewed forecasts."""
    nodes = stored_forecast_tree(spark, data_dir)
    return _out(nodes.withColumn("r", F.col("f1")))


def reconcile_top_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total's base split down the tree by the base forecasts' proportions."""
    return _out(rec.top_down(stored_forecast_tree(spark, data_dir), LEVELS, VERSION, "y"))


def reconcile_middle_out(spark: SparkSession, data_dir: str, anchor_depth: int | None = None) -> DataFrame:
    """Anchor at the middle level (depth ceil(levels / 2)); sums above, proportional splits below."""
    depth = anchor_depth if anchor_depth is not None else -(-len(LEVELS) // 2)
    return _out(rec.middle_out(stored_forecast_tree(spark, data_dir), LEVELS, VERSION, depth, "y"))


def reconcile_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares reconciliation with identity weights."""
    nodes = stored_forecast_tree(spark, data_dir).withColumn("w", F.lit(1.0))
    return _out(rec.wls(nodes, LEVELS, VERSION, "y", "w"))


def reconcile_wls_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted least squares with each node's leaf count as weight."""
    return _out(rec.wls(stored_forecast_tree(spark, data_dir), LEVELS, VERSION, "y", "leaves"))


def stored_residuals(spark: SparkSession, data_dir: str, levels: Sequence[str] = LEVELS) -> DataFrame:
    """One-step errors of each node's own base forecast: ``depth, levels, idx, e``.

    Base forecasts are those of ``stored_forecast_tree``: unreviewed at the
    leaves, reviewed above. Only months in which a node has both an actual and a
    forecast count.
    """
    t = Tables(spark, data_dir)
    act = actual_rows(t.demand_snapshots).groupBy("material", "calmonth").agg(F.sum("demnd_qty").alias("act"))
    rows = latest_loads(t.demand_snapshots).where((F.col("vtype") == "060") & (months_diff("calmonth", "versmon") == 1))
    both = act.join(_leaf_forecasts(rows, ["calmonth"]), ["material", "calmonth"], "full")
    mats = t.materials.select("material", *[c for c in levels if c != "material"])
    leaves = both.join(mats, "material").withColumn("idx", month_index("calmonth"))
    nodes = rec.node_rollup(leaves, levels, ["idx"], {c: F.sum(c) for c in ("act", "f1", "f2")})
    base = F.when(F.col("depth") == len(levels), F.col("f1")).otherwise(F.col("f2"))
    return nodes.select("depth", *levels, "idx", (F.col("act") - base).alias("e")).where("e is not null")


def _errors_before(nodes: DataFrame, errors: DataFrame) -> DataFrame:
    """``versmon, depth, levels, idx, e``: the errors of the months before each version, so no version looks ahead."""
    versions = nodes.select("versmon").distinct()
    return errors.join(F.broadcast(versions), F.col("idx") < month_index("versmon"))


def reconcile_wls_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted least squares with each node's mean squared one-step error before the version as weight.

    A node without such errors, as that of a new material, gets the mean of its
    level per leaf.
    """
    nodes = stored_forecast_tree(spark, data_dir)
    squares = (_errors_before(nodes, stored_residuals(spark, data_dir)).groupBy("versmon", "depth", *LEVELS)
               .agg(F.avg(F.col("e") * F.col("e")).alias("_mse")))
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"v.{c}")) for c in ("versmon", "depth", *LEVELS)]
    joined = rec.cut(nodes.alias("n").join(squares.alias("v"), same, "left").select("n.*", "v._mse"))
    return _out(rec.wls(rec.cut(rec.pooled_variance(joined, VERSION, "_mse", "leaves")), LEVELS, VERSION, "y", "w"))


def _mint_stored(spark: SparkSession, data_dir: str, shrink: bool) -> DataFrame:
    """MinT over stored forecasts: one problem per version, steps as columns.

    The node set of a version is the union over its target months (a missing
    base forecast counts as 0); the covariance is that of the one-step errors of
    the months before the version.
    """
    nodes = rec.cut(stored_forecast_tree(spark, data_dir).withColumn("step", months_diff("calmonth", "versmon").cast("int")))
    errors = _errors_before(nodes, stored_residuals(spark, data_dir)).withColumnRenamed("idx", "t")
    out = rec.mint(nodes.select("versmon", "depth", *LEVELS, "step", "y", "leaves"), errors, LEVELS, ["versmon"], shrink=shrink)
    months = nodes.select("versmon", "step", "calmonth").distinct()
    return _out(out.join(F.broadcast(months), ["versmon", "step"]))


def reconcile_mint_shrink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace-minimising reconciliation with the residual covariance shrunk to its diagonal."""
    return _mint_stored(spark, data_dir, shrink=True)


def reconcile_mint_cov(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace-minimising reconciliation with the sample residual covariance.

    With more nodes than months the sample covariance is singular; it is then
    loaded with a vanishing multiple of its diagonal, the limit of the
    shrinkage estimator as its intensity goes to zero.
    """
    return _mint_stored(spark, data_dir, shrink=False)


def _squared_errors(rows: DataFrame) -> DataFrame:
    """``versmon, step, m``: mean squared material error at a step over the months before each version."""
    act = (rows.where((F.col("vtype") == "010") & (F.col("ftype") == "1") & (months_diff("calmonth", "versmon") == -1))
           .groupBy("material", "calmonth").agg(F.sum("demnd_qty").alias("act")))
    fct = rows.where((F.col("vtype") == "060") & (F.col("ftype") == "1")).groupBy("material", "versmon", "calmonth").agg(F.sum("demnd_qty").alias("fct"))
    off = F.col("act") - F.col("fct")
    # One row per step and month: what follows grows with the calendar only.
    monthly = (act.join(fct, ["material", "calmonth"]).groupBy(months_diff("calmonth", "versmon").alias("step"), F.col("calmonth").alias("month"))
               .agg(F.sum(off * off).alias("squares"), F.count(off).alias("n")))
    versions = rows.where("vtype = '060'").select("versmon").distinct()
    return (F.broadcast(versions).join(monthly, F.col("month") < F.col("versmon")).groupBy("versmon", "step")
            .agg(F.try_divide(F.sum("squares"), F.sum("n")).alias("m")))


def reconciled_intervals(spark: SparkSession, data_dir: str, level: float = 95.0) -> DataFrame:
    """Coherent stored forecasts of every node with the bounds of their own distribution.

    Materials start from their unreviewed forecasts, other nodes from the
    reviewed ones of their series where those exist. A node's base error grows
    with its number of materials, scaled by the errors that forecasts of the
    same step made before the version. Versions without such errors have no bounds.
    """
    t = Tables(spark, data_dir)
    mats = t.materials.select("material", "prdh1", "prdh2")
    rows = rec.cut(latest_loads(t.demand_snapshots).join(mats.select("material"), "material", "left_semi")
                   .select("material", "plant", "salesorg", *VERSION, "vtype", "ftype", "demnd_qty"))
    qty = lambda ftype: F.sum(F.when(F.col("ftype") == ftype, F.col("demnd_qty")))
    series = (rows.where("vtype = '060'").groupBy("material", "plant", "salesorg", *VERSION).agg(qty("1").alias("f1"), qty("2").alias("f2")))
    leaves = (series.groupBy("material", *VERSION).agg(F.coalesce(F.sum("f1"), F.lit(0.0)).alias("f1"), F.coalesce(F.sum(F.coalesce("f2", "f1")), F.lit(0.0)).alias("f2"))
              .join(mats, "material"))
    nodes = rec.node_rollup(leaves, LEVELS, VERSION, {"f1": F.sum("f1"), "f2": F.sum("f2"), "leaves": F.count(F.lit(1)).cast("double")})
    base = F.when(F.col("depth") == len(LEVELS), F.col("f1")).otherwise(F.col("f2"))
    coherent = rec.project(rec.cut(nodes.withColumn("y", F.array(base))), LEVELS, VERSION, 1, w="leaves")
    z = NormalDist().inv_cdf(0.5 + level / 200.0)
    q, sd = F.get("r", F.lit(0)), F.sqrt(F.col("var") * F.col("m"))
    scaled = coherent.withColumn("step", months_diff("calmonth", "versmon")).join(F.broadcast(_squared_errors(rows)), ["versmon", "step"], "left")
    return scaled.select(F.col("depth").cast("int").alias("depth"), *LEVELS, *VERSION, q.alias("q"), sd.alias("sd"),
                         (q - z * sd).alias("lower_bound"), (q + z * sd).alias("upper_bound"))


def leaf_forecasts(spark: SparkSession, data_dir: str, method: str = "bottom_up") -> DataFrame:
    """Leaf rows of one reconciliation with version, step and month."""
    runs = {"bottom_up": reconcile_bottom_up, "top_down": reconcile_top_down, "middle_out": reconcile_middle_out,
            "ols": reconcile_ols, "wls_struct": reconcile_wls_struct, "wls_var": reconcile_wls_var,
            "mint_cov": reconcile_mint_cov, "mint_shrink": reconcile_mint_shrink}
    if method not in runs:
        raise ValueError(f"unknown reconciliation method {method!r}; use one of {sorted(runs)}")
    nodes = runs[method](spark, data_dir).where(F.col("depth") == len(LEVELS))
    return nodes.select(F.lit(method).alias("method"), "prdh1", "prdh2", "material", "versmon",
                        months_diff("calmonth", "versmon").cast("int").alias("step"), "calmonth", "q")


def node_panel(spark: SparkSession, data_dir: str, levels: Sequence[str] = LEVELS) -> DataFrame:
    """Zero-filled monthly actuals of every node of the tree: ``depth, levels, idx, y``."""
    t = Tables(spark, data_dir)
    act = actual_rows(t.demand_snapshots).groupBy("material", "calmonth").agg(F.sum("demnd_qty").alias("q"))
    filled = fill_gaps(with_index(act), ["material"], "q", fill=0.0, full=True)
    mats = t.materials.select("material", *[c for c in levels if c != "material"])
    leaves = filled.join(mats, "material")
    return rec.node_rollup(leaves, levels, ["idx"], {"y": F.sum("q")})


def origin_fits(panel: DataFrame, levels: Sequence[str], chain_by_depth: dict[int, tuple[str, ...]],
                first: int, last: int, horizon: int, group: Sequence[str] = (), shortest: int = 3) -> DataFrame:
    """One row per node and origin: arrays of forecasts ``mean`` and their ``sd``, in-sample errors ``e``, and ``model``.

    ``group`` columns tell independent trees apart. Origins with fewer than
    ``shortest`` months of history are left out.
    """
    keys = [*group, "depth", *levels]
    kinds = ", ".join(f"{c} {panel.schema[c].dataType.simpleString()}" for c in keys)
    schema = f"{kinds}, versmon string, mean array<double>, sd array<double>, e array<double>, model string"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        idx, y = pdf["idx"].to_numpy(), pdf["y"].to_numpy(dtype=float)
        chain = chain_by_depth.get(int(pdf["depth"].iloc[0]), ("ets",))
        # Training length per origin; all origins of the node are fitted in one pass.
        lengths = {o: int(np.searchsorted(idx, o, side="right")) for o in range(max(first, int(idx[0]) + shortest - 1), last + 1)}
        fits = tm.fallback_prefixes(y, horizon, chain, list(lengths.values()))
        rows = []
        for origin, n in lengths.items():
            fit = fits[n]
            fitted = fit.fitted if fit.fitted is not None else np.full(n, y[:n].mean())
            rows.append((*pdf[keys].iloc[0], f"{origin // 12:04d}{origin % 12 + 1:02d}", fit.mean, fit.sd, y[:n] - fitted, fit.model))
        return pd.DataFrame(rows, columns=[*keys, "versmon", "mean", "sd", "e", "model"])

    return apply_per_group(panel, keys, run, schema)


def _by_step(df: DataFrame, values: str, *others: str, out: str = "y") -> DataFrame:
    """One row per step from an array column."""
    return df.select("versmon", "depth", *LEVELS, *others, F.posexplode(values).alias("step", out)).withColumn("step", F.col("step") + 1)


def hierarchical_backtest(spark: SparkSession, data_dir: str, first_origin: str = "202301",
                          last_origin: str = "202411", horizon: int = 12, level: float = 95.0,
                          method: str = "mint_shrink") -> DataFrame:
    """Per origin: exponential smoothing at every node, reconciled by shrinkage; leaf forecasts with bounds.

    Bounds are normal quantiles of the reconciled forecast's own distribution;
    over the steps its variance grows as that of the leaf's base forecast.
    """
    z = NormalDist().inv_cdf(0.5 + level / 200.0)
    fits = rec.cut(origin_fits(node_panel(spark, data_dir), LEVELS, {}, _idx(first_origin), _idx(last_origin), horizon))
    nodes = fits.select("versmon", "depth", *LEVELS, F.col("mean").alias("y"), "e")
    reconciled = rec.mint_vectors(nodes, LEVELS, ["versmon"], horizon, shrink=(method == "mint_shrink"))
    leaf = F.col("depth") == len(LEVELS)
    base = fits.where(leaf).select("versmon", "material", "sd", F.col("model").alias("base_model"))
    growth = F.transform("sd", lambda sd: F.coalesce(F.try_divide(sd, F.get("sd", F.lit(0))), F.lit(1.0)))
    steps = reconciled.where(leaf).join(base, ["versmon", "material"]).select(
        "versmon", *LEVELS, "base_model", F.sqrt("var").alias("_sd"), F.posexplode(F.arrays_zip(F.col("r"), growth.alias("growth"))).alias("step", "_at"))
    half = z * F.col("_sd") * F.col("_at.growth")
    return steps.withColumn("step", F.col("step") + 1).select(
        "versmon", *LEVELS, "step", index_to_yyyymm(month_index("versmon") + F.col("step")).alias("calmonth"), F.col("_at.r").alias("mean"),
        (F.col("_at.r") - half).alias("lower_bound"), (F.col("_at.r") + half).alias("upper_bound"), "base_model")


BY_LEVEL = {0: ("arima", "ets", "snaive"), 1: ("arima", "ets", "snaive"), 2: ("ets", "snaive"), 3: ("snaive",)}


def models_by_level(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """ARIMA at the top, exponential smoothing in the middle, seasonal naive at the leaves.

    Each node falls back along its chain and finally to the mean; ``model``
    records the model used.
    """
    panel = node_panel(spark, data_dir)
    last = panel.agg(F.max("idx")).first()[0]
    fits = origin_fits(panel, LEVELS, BY_LEVEL, last, last, horizon)
    steps = fits.select("versmon", "depth", *LEVELS, "model", F.posexplode(F.arrays_zip("mean", "sd")).alias("step", "at"))
    return steps.withColumn("step", F.col("step") + 1).select(
        "depth", *LEVELS, "model", "step", index_to_yyyymm(month_index("versmon") + F.col("step")).alias("calmonth"), "at.mean", "at.sd")


def accuracy_by_level(spark: SparkSession, data_dir: str, first_origin: str = "202301",
                      last_origin: str = "202411", horizon: int = 12, season: int = 12) -> DataFrame:
    """Mean RMSE, MAE, MAPE and MASE by origin, method and hierarchy depth.

    Methods: the base exponential smoothing forecasts and their shrinkage
    reconciliation, scored against each node's actuals; MASE scales by the
    node's mean seasonal difference up to the origin.
    """
    panel = node_panel(spark, data_dir)
    fits = rec.cut(origin_fits(panel, LEVELS, {}, _idx(first_origin), _idx(last_origin), horizon))
    fc = _by_step(fits, "mean")
    recd = _by_step(rec.mint_vectors(fits.withColumnRenamed("mean", "y"), LEVELS, ["versmon"], horizon), "r")
    both = (fc.withColumn("method", F.lit("ets")).unionByName(recd.withColumn("method", F.lit("mint_shrink"))))
    both = both.withColumn("idx", month_index("versmon") + F.col("step"))
    nid = F.to_json(F.array(F.col("depth").cast("string"), *[F.col(c) for c in LEVELS]))
    actual = panel.withColumn("_node", nid).select("_node", "idx", F.col("y").alias("act"))
    scored = both.withColumn("_node", nid).join(actual, ["_node", "idx"])
    by_month = Window.partitionBy("_node").orderBy("idx")
    scale = (panel.withColumn("_node", nid).withColumn("_d", F.abs(F.col("y") - F.lag("y", season).over(by_month)))
             .select("_node", index_to_yyyymm("idx").alias("versmon"), F.avg("_d").over(by_month).alias("_scale")))
    scored = scored.join(scale, ["_node", "versmon"], "left").withColumn("e", F.col("act") - F.col("y"))
    per_node = scored.groupBy("versmon", "method", "depth", "_node").agg(
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg(F.abs("e")).alias("mae"),
        F.avg(F.try_divide(100 * F.abs("e"), F.abs("act"))).alias("mape"),
        F.try_divide(F.avg(F.abs("e")), F.first("_scale")).alias("mase"))
    return per_node.groupBy("versmon", "method", "depth").agg(
        F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"), F.avg("mape").alias("mape"),
        F.avg("mase").alias("mase"), F.count(F.lit(1)).alias("nodes"))
