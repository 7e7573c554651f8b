"""Choosing a hierarchy design by holdout accuracy.

Candidate designs organise the same material-by-customer series differently:

* ``product``: prdh1 > prdh2 > material (customers summed);
* ``customer``: cust_hie01 > cust_hie02 > cust_hie03 (materials summed);
* ``product_customer``: prdh1 > prdh2 > material > cust_hie03, the product tree
  with customer groups under each material.

Each design can also be built separately within group columns (for example
per sales organisation). For every design, group subset and reconciliation
method, base exponential smoothing forecasts of all nodes are fitted on the
training months, reconciled, and the design's leaf forecasts are split down to
material and customer grain by training shares, so that every design is scored
on the same series over the last months of the panel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import index_to_yyyymm, month_index
from ..operators import reconcile as rec
from ..operators.panel import fill_gaps
from ..sources.snapshots import actual_rows
from ..sources.tables import Tables
from .forecasting import fit_series

GRAIN = ["material", "cust_hie03"]
DESIGNS = {
    "product": ["prdh1", "prdh2", "material"],
    "customer": ["cust_hie01", "cust_hie02", "cust_hie03"],
    "product_customer": ["prdh1", "prdh2", "material", "cust_hie03"],
}
METHODS = ("bottom_up", "top_down", "ols", "wls_struct")


def leaf_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled monthly actuals per sales organisation, material and customer group, with hierarchy labels."""
    t = Tables(spark, data_dir)
    rows = actual_rows(t.demand_snapshots)
    monthly = rows.groupBy("salesorg", *GRAIN, "calmonth").agg(F.sum("demnd_qty").alias("q")) \
        .withColumn("idx", month_index("calmonth"))
    keys = ["salesorg", *GRAIN]
    filled = fill_gaps(monthly, keys, "q", fill=0.0, full=True)
    labels = rows.groupBy("salesorg", "cust_hie03").agg(F.min("cust_hie01").alias("cust_hie01"),
                                                         F.min("cust_hie02").alias("cust_hie02"))
    mats = t.materials.select("material", "prdh1", "prdh2")
    return (filled.join(mats, "material")
            .join(labels, [filled["salesorg"] == labels["salesorg"], filled["cust_hie03"].eqNullSafe(labels["cust_hie03"])], "left")
            .select(filled["salesorg"], "material", filled["cust_hie03"], "prdh1", "prdh2", "cust_hie01", "cust_hie02",
                    "idx", F.col("q").alias("y")))


def base_forecasts(train: DataFrame, levels: Sequence[str], groups: Sequence[str], horizon: int) -> DataFrame:
    """Exponential smoothing forecast ``y`` and leaf count ``w`` of every node and step, stored for several uses.

    ``groups`` index independent trees (a design, a group subset and a group
    value); all of them are fitted in the same passes.
    """
    levels, groups = list(levels), list(groups)
    nodes = rec.node_rollup(train, levels, [*groups, "idx"], {"y": F.sum("y"), "leaves": F.count(F.lit(1))})
    key = [*groups, "depth", *levels]
    # The per-node fit takes text keys; the depth goes through as text and comes back as a number.
    base = fit_series(nodes.withColumn("depth", F.col("depth").cast("string")), key, ("ets",), horizon)
    base = base.withColumn("depth", F.col("depth").cast("int"))
    counts = nodes.groupBy(*key).agg(F.max("leaves").cast("double").alias("w"))
    nid = [F.col(f"b.{c}").eqNullSafe(F.col(f"c.{c}")) for c in key]
    return rec.cut(base.alias("b").join(counts.alias("c"), nid)
                   .select(*[F.col(f"b.{c}") for c in key], "b.step", F.col("b.mean").alias("y"), "c.w"))


def design_forecasts(leaves: DataFrame, levels: Sequence[str], groups: Sequence[str], cut_idx: int,
                     horizon: int, methods: Sequence[str] = METHODS) -> DataFrame:
    """Forecasts of one design from the months before ``cut_idx``: ``groups, grain, method, step, fct``."""
    train = leaves.where(F.col("idx") < cut_idx)
    return split_forecasts(train, base_forecasts(train, levels, groups, horizon), levels, groups, methods)


def split_forecasts(train: DataFrame, node_fc: DataFrame, levels: Sequence[str], groups: Sequence[str],
                    methods: Sequence[str] = METHODS) -> DataFrame:
    """Base forecasts reconciled and split to material-customer grain: ``groups, grain, method, step, fct``."""
    levels, groups = list(levels), list(groups)
    group = [*groups, "step"]
    runs = {
        "bottom_up": lambda: rec.bottom_up(node_fc.where(F.col("depth") == len(levels)), levels, group, "y"),
        "top_down": lambda: rec.top_down(node_fc, levels, group, "y"),
        "ols": lambda: rec.wls(node_fc.withColumn("w", F.lit(1.0)), levels, group, "y", "w"),
        "wls_struct": lambda: rec.wls(node_fc, levels, group, "y", "w"),
    }
    out = None
    for m in methods:
        leaves_fc = runs[m]().where(F.col("depth") == len(levels)).withColumn("method", F.lit(m))
        out = leaves_fc if out is None else out.unionByName(leaves_fc)
    # Split each design leaf to material-customer grain by training shares.
    shares = train.groupBy(*groups, *levels, *[g for g in GRAIN if g not in levels]).agg(F.sum("y").alias("_s"))
    parent = Window.partitionBy(*groups, *levels)
    shares = shares.withColumn("_share", F.when(F.sum("_s").over(parent) != 0, F.col("_s") / F.sum("_s").over(parent))
                               .otherwise(1.0 / F.count(F.lit(1)).over(parent)))
    on = [*groups, *levels]
    joined = out.alias("f").join(shares.alias("s"), [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in on])
    return joined.select(*[F.col(f"s.{c}") for c in groups], *[F.col(f"s.{c}") for c in GRAIN],
                         F.col("f.method"), F.col("f.step"), (F.col("f.r") * F.col("s._share")).alias("fct"))


DESIGN_KEYS = ["design", "group_cols", "_group"]


def stacked_designs(leaves: DataFrame, designs: dict[str, list[str]], subsets: Sequence[Sequence[str]]) -> dict[int, DataFrame]:
    """The leaf panel once per design and group subset, stacked by tree depth.

    A design's levels become generic columns ``l1..lk``; ``design``,
    ``group_cols`` and the group value ``_group`` mark which tree a row belongs
    to. Designs of the same depth then share one fit and one set of
    reconciliation passes.
    """
    stacks: dict[int, DataFrame] = {}
    for design, levels in designs.items():
        for groups in subsets:
            value = F.to_json(F.array(*[F.col(g).cast("string") for g in groups])) if groups else F.lit("[]")
            part = leaves.select(F.lit(design).alias("design"), F.lit("+".join(groups) or "none").alias("group_cols"),
                                 value.alias("_group"),
                                 *[F.col(c).alias(f"l{i + 1}") for i, c in enumerate(levels)],
                                 *GRAIN, "idx", "y")
            k = len(levels)
            stacks[k] = part if k not in stacks else stacks[k].unionByName(part)
    return stacks


#: By tree depth: the training rows of the stacked designs and their base forecasts.
Fits = dict[int, tuple[DataFrame, DataFrame]]


def _fits(spark: SparkSession, data_dir: str, test_periods: int, group_options: Sequence[str],
          max_group_cols: int) -> tuple[Fits, DataFrame, int]:
    """Base forecasts of every design and group subset, the leaf panel and the first holdout month."""
    leaves = rec.cut(leaf_panel(spark, data_dir))
    last = leaves.agg(F.max("idx")).first()[0]
    cut_idx = last - test_periods + 1
    subsets = [list(c) for k in range(min(max_group_cols, len(group_options)) + 1)
               for c in combinations(group_options, k)]
    fits = {}
    for k, stacked in stacked_designs(leaves.where(F.col("idx") < cut_idx), DESIGNS, subsets).items():
        fits[k] = stacked, base_forecasts(stacked, _levels(k), DESIGN_KEYS, test_periods)
    return fits, leaves, cut_idx


def _levels(depth: int) -> list[str]:
    return [f"l{i + 1}" for i in range(depth)]


def _holdout_forecasts(fits: Fits, methods: Sequence[str] = METHODS) -> DataFrame:
    """``design, group_cols, grain, method, step, fct`` of every fitted design and group subset."""
    out = reduce(DataFrame.unionByName, [split_forecasts(train, base, _levels(k), DESIGN_KEYS, methods) for k, (train, base) in fits.items()])
    # Forecasts of a design built within groups are summed back to the common grain.
    return out.groupBy("design", "group_cols", *GRAIN, "method", "step").agg(F.sum("fct").alias("fct"))


def compare_hierarchies(spark: SparkSession, data_dir: str, test_periods: int = 6,
                        group_options: Sequence[str] = ("salesorg",), max_group_cols: int = 3) -> DataFrame:
    """RMSE, MAE and MAPE per design, group subset and method on the holdout months.

    Each actual of the holdout at material-customer grain is paired with the
    forecast every design and method made for it.
    """
    return _scores(*_fits(spark, data_dir, test_periods, group_options, max_group_cols))


def _scores(fits: Fits, leaves: DataFrame, cut_idx: int) -> DataFrame:
    fc = _holdout_forecasts(fits)
    actual = (leaves.where(F.col("idx") >= cut_idx).groupBy(*GRAIN, "idx").agg(F.sum("y").alias("act"))
              .withColumn("step", (F.col("idx") - cut_idx + 1).cast("int")))
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"f.{c}")) for c in GRAIN] + [F.col("a.step") == F.col("f.step")]
    paired = actual.alias("a").join(fc.alias("f"), on).select(
        "f.design", "f.group_cols", "f.method", F.col("a.act").alias("act"),
        (F.col("a.act") - F.col("f.fct")).alias("e"))
    return paired.groupBy("design", "group_cols", "method").agg(
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg(F.abs("e")).alias("mae"),
        F.avg(F.try_divide(100 * F.abs("e"), F.abs("act"))).alias("mape"), F.count(F.lit(1)).alias("n"))


def select_hierarchy(spark: SparkSession, data_dir: str, test_periods: int = 6,
                     group_options: Sequence[str] = ("salesorg",)) -> DataFrame:
    """Leaf forecasts (material, customer group) of the design and method with the lowest mean RMSE.

    They come from the base forecasts that were scored; no series is fitted twice.
    """
    fits, leaves, cut_idx = _fits(spark, data_dir, test_periods, group_options, 3)
    scores = rec.cut(_scores(fits, leaves, cut_idx))
    ranked = scores.groupBy("design", "method").agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"),
                                                     F.avg("mape").alias("mape"))
    # Designs times methods: a dozen rows.
    best = ranked.orderBy("rmse", "design", "method").first()
    if best is None:
        raise ValueError("no design was scored")
    depth, whole = len(DESIGNS[best["design"]]), (F.col("design") == best["design"]) & (F.col("group_cols") == "none")
    train, base = fits[depth]
    chosen = _holdout_forecasts({depth: (train.where(whole), base.where(whole))}, [best["method"]])
    return chosen.select(F.lit(best["design"]).alias("design"), "method", *GRAIN, "step",
                         index_to_yyyymm(F.lit(cut_idx - 1) + F.col("step")).alias("calmonth"),
                         F.col("fct").alias("mean"), F.lit(best["rmse"]).alias("design_rmse"))
