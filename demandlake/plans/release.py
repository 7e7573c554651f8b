"""The monthly forecast release: from stored actuals to the file for reporting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import index_to_yyyymm, month_index
from ..operators import reconcile as rec
from ..operators.panel import fill_gaps, with_index
from ..session import checkpoint_dir
from ..sources.snapshots import SERIES, monthly_actuals
from ..sources.tables import Tables
from .exports import EXPORT_COLUMNS, QTY, write_export
from .hierarchy import origin_fits

LEVELS = ["prdh1", "prdh2", "prdh3", "prdh4", "material"]
TREE = ["plant", "salesorg"]


def release_forecasts(spark: SparkSession, data_dir: str, horizon: int = 12) -> DataFrame:
    """``material, plant, salesorg, versmon, calmonth, q``: coherent forecasts of every series.

    Each plant and sales organisation has a product tree of its own. Every node
    gets an exponential smoothing model, or its mean where none can be fitted;
    minimum-trace reconciliation makes the nodes add up. All trees go through the
    same passes. ``versmon`` is the last month with actuals.
    """
    t = Tables(spark, data_dir)
    materials = t.materials.select(*LEVELS)
    actual = monthly_actuals(t.demand_snapshots).join(materials.select("material"), "material", "left_semi")
    panel = rec.cut(fill_gaps(with_index(actual), SERIES, "q", fill=0.0, full=True))
    last = panel.agg(F.max("idx")).first()[0]
    if last is None:
        return panel.select(*SERIES, F.col("calmonth").alias("versmon"), "calmonth", "q")
    nodes = rec.node_rollup(panel.join(materials, "material"), LEVELS, [*TREE, "idx"], {"y": F.coalesce(F.sum("q"), F.lit(0.0))})
    fits = rec.cut(origin_fits(nodes, LEVELS, {}, last, last, horizon, group=TREE, shortest=1))
    coherent = rec.mint_vectors(fits.select(*TREE, "depth", *LEVELS, F.col("mean").alias("y"), "e"), LEVELS, TREE, horizon)
    origin = index_to_yyyymm(F.lit(last))
    return (coherent.where(F.col("depth") == len(LEVELS)).select(*SERIES, origin.alias("versmon"), F.posexplode("r").alias("_step", "q"))
            .withColumn("calmonth", index_to_yyyymm(month_index("versmon") + F.col("_step") + 1)).drop("_step"))


def forecast_release(spark: SparkSession, data_dir: str, folder: str | None = None, model_code: str = "210") -> DataFrame:
    """Forecast every series a year ahead and write the release file into ``folder``; returns its rows.

    Without a folder, the file goes to a new one in the shared checkpoint folder.
    Forecasts below zero are released as zero.
    """
    units = Tables(spark, data_dir).materials.select("material", F.col("base_uom").alias("buom"))
    text = {"vtype": model_code, "ftype": "2", "cl3": "", "cl2": "", "cl1": ""}
    rows = release_forecasts(spark, data_dir).join(units, "material").withColumns({
        **{c: F.lit(v) for c, v in text.items()}, "demnd_qty": F.round(F.greatest("q", F.lit(0.0)), 3).cast(QTY),
        **{c: F.lit(0).cast(QTY) for c in ("bseln_qty", "promo_qty", "dmdcp_qty", "prmcp_qty")}})
    release = rec.cut(rows.select(*EXPORT_COLUMNS)).orderBy("versmon", "plant", "material", "salesorg", "calmonth")
    write_export(release, folder or f"{checkpoint_dir(spark).rstrip('/')}/release-{uuid.uuid4().hex}")
    return release
