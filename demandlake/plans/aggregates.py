"""Aggregations, hierarchy rollups, shares and top-k reports over the demand fact.

Most jobs start from the latest-load actuals (``vtype '010'``, ``ftype '1'``,
last month's actual) joined to the material master for its product levels.
Multi-level sums are written as grouping sets, so Spark expands each row once
and aggregates every level in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import months_diff
from ..functions.keys import customer_id, material_id
from ..operators.classify import abc_label
from ..operators.cumulative import running_share
from ..operators.relational import label_filter, pivot_months, top_k, with_grand_total
from ..sources.sales import sales_value
from ..sources.snapshots import SERIES, actual_rows, forecast_rows, monthly_actuals
from ..sources.tables import Tables

PRODUCT_LEVELS = ["prdh1", "prdh2", "prdh3", "prdh4", "material"]


def actuals_with_materials(spark: SparkSession, data_dir: str, columns: Sequence[str] = (),
                           material_filter: Column | None = None) -> DataFrame:
    """Latest-load actual rows inner-joined to the material master (optionally filtered first)."""
    t = Tables(spark, data_dir)
    mats = t.materials if material_filter is None else t.materials.where(material_filter)
    mats = mats.select("material", *[c for c in columns if c not in ("material", "base_uom")])
    return actual_rows(t.demand_snapshots).join(mats, "material")


def _grouping_id(levels: Sequence[str], present: Sequence[str]) -> int:
    n = len(levels)
    return sum(1 << (n - 1 - i) for i, c in enumerate(levels) if c not in present)


def depth_of(levels: Sequence[str]) -> Column:
    """Number of hierarchy columns grouped (not rolled up) in this row."""
    return sum((1 - F.grouping(c)) for c in levels).cast("int")


def aggregate_by_attribute(spark: SparkSession, data_dir: str, field: str = "prdh2") -> DataFrame:
    """Monthly actuals re-keyed to ``salesorg_plant_<material attribute>``."""
    rows = actuals_with_materials(spark, data_dir, [field])
    dfu = F.concat_ws("_", F.col("salesorg"), F.col("plant"), F.coalesce(F.col(field), F.lit("NA")))
    return rows.groupBy(dfu.alias("dfu"), "calmonth").agg(F.sum("demnd_qty").alias("q"))


def level_sales(spark: SparkSession, data_dir: str, level: str = "prdh1_tmd", scale: float = 1000.0,
                like: dict[str, str] | None = None, not_like: dict[str, str] | None = None) -> DataFrame:
    """Scaled monthly volume by level label, organisation and promotion flag.

    ``like`` and ``not_like`` map material-master columns to case-sensitive
    regular expressions (for example ``{"prdh2_tmd": "Bread"}`` to sum the
    level labels under the bread groups only); they filter the master before
    it meets the fact.
    """
    t = Tables(spark, data_dir)
    cond = label_filter(like, not_like) if (like or not_like) else None
    rows = actuals_with_materials(spark, data_dir, [level], cond)
    promo = t.material_sales.select("material", "salesorg", "prat7").dropDuplicates(["material", "salesorg"])
    rows = rows.join(promo, ["material", "salesorg"], "left")
    return rows.groupBy(F.col(level).alias("label"), "salesorg", "prat7", "calmonth").agg(
        (F.sum("demnd_qty") / scale).alias("q"))


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, missing-or-null months and zero months per monthly series."""
    m = monthly_actuals(Tables(spark, data_dir).demand_snapshots)
    agg = m.groupBy(*SERIES).agg(F.min("calmonth").alias("first_cm"), F.max("calmonth").alias("last_cm"),
                                 F.count("q").alias("_nn"), F.count(F.when(F.col("q") == 0, 1)).alias("n_zero"))
    n_months = (months_diff("last_cm", "first_cm") + 1).cast("bigint")
    return agg.select(*SERIES, "first_cm", "last_cm", n_months.alias("n_months"),
                      (n_months - F.col("_nn")).cast("bigint").alias("n_null"),
                      F.col("n_zero").cast("bigint").alias("n_zero"))


def unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per base unit of the material master: materials, rows, volume, conversion and share."""
    t = Tables(spark, data_dir)
    mats = t.materials.select("material", F.col("base_uom").alias("_uom"), "bu2_ea")
    rows = actual_rows(t.demand_snapshots).select("material", "demnd_qty").join(mats, "material")
    per_unit = rows.groupBy(F.col("_uom").alias("base_uom")).agg(
        F.count_distinct("material").alias("materials"), F.count(F.lit(1)).alias("rows"),
        F.sum("demnd_qty").alias("q"), F.avg("bu2_ea").alias("mean_ea"))
    per_unit = with_grand_total(per_unit, "q", "_all")
    q_ea = F.when(F.col("mean_ea") > 0, F.col("q") / F.col("mean_ea")).otherwise(F.lit(0.0))
    return per_unit.select("base_uom", "materials", "rows", "q", "mean_ea", q_ea.alias("q_ea"),
                           F.try_divide(100 * F.col("q"), F.col("_all")).alias("share"))


def level_aggregates(spark: SparkSession, data_dir: str, levels: Sequence[str] = ("prdh1", "prdh2", "prdh3", "prdh4")) -> DataFrame:
    """Leaf rows plus one sum per ancestor level, labelled, without a grand total."""
    levels = list(levels)
    cols = levels + ["material"]
    rows = actuals_with_materials(spark, data_dir, levels)
    sets = [cols] + [levels[:i] for i in range(len(levels), 0, -1)]
    agg = rows.groupingSets([[*s, "calmonth"] for s in sets], *cols, "calmonth").agg(
        F.sum("demnd_qty").alias("q"), F.grouping_id(*cols, "calmonth").alias("_gid"))
    label = F.lit(None).cast("string")
    for s in sets:
        name = "material" if s == cols else s[-1]
        gid = _grouping_id([*cols, "calmonth"], [*s, "calmonth"])
        label = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(label)
    return agg.select(label.alias("level"), *cols, "calmonth", "q")


def nested_rollup(spark: SparkSession, data_dir: str, levels: Sequence[str] = tuple(PRODUCT_LEVELS)) -> DataFrame:
    """Every prefix of the product hierarchy per month, grand total included."""
    levels = list(levels)
    rows = actuals_with_materials(spark, data_dir, levels)
    sets = [levels[:i] + ["calmonth"] for i in range(len(levels) + 1)]
    agg = rows.groupingSets(sets, *levels, "calmonth").agg(F.sum("demnd_qty").alias("q"), depth_of(levels).alias("depth"))
    return agg.select("depth", *levels, "calmonth", "q")


def crossed_rollup(spark: SparkSession, data_dir: str, product: Sequence[str] = ("prdh1", "prdh2", "material"),
                   customer: Sequence[str] = ("cust_hie01", "cust_hie02", "cust_hie03")) -> DataFrame:
    """Every product prefix crossed with every customer prefix, per month."""
    product, customer = list(product), list(customer)
    rows = actuals_with_materials(spark, data_dir, product)
    sets = [product[:i] + customer[:j] + ["calmonth"] for i in range(len(product) + 1) for j in range(len(customer) + 1)]
    agg = rows.groupingSets(sets, *product, *customer, "calmonth").agg(
        F.sum("demnd_qty").alias("q"), depth_of(product).alias("pdepth"), depth_of(customer).alias("cdepth"))
    return agg.select("pdepth", "cdepth", *product, *customer, "calmonth", "q")


def level_pair_matrix(spark: SparkSession, data_dir: str, m_cols: Sequence[str] = ("prdh1", "prdh2", "material"),
                      c_cols: Sequence[str] = ("cust_hie01", "cust_hie02", "cust_hie03"),
                      agg: Column | None = None) -> DataFrame:
    """One aggregate per value pair of one product column and one customer column."""
    m_cols, c_cols = list(m_cols), list(c_cols)
    allc = m_cols + c_cols
    rows = actuals_with_materials(spark, data_dir, m_cols)
    pairs = [(m, c) for m in m_cols for c in c_cols]
    measure = agg if agg is not None else F.sum("demnd_qty")
    res = rows.groupingSets([[m, c] for m, c in pairs], *allc).agg(
        measure.alias("q"), F.grouping_id(*allc).alias("_gid"))
    m_name = c_name = m_val = c_val = F.lit(None).cast("string")
    for m, c in pairs:
        hit = F.col("_gid") == _grouping_id(allc, [m, c])
        m_name, c_name = F.when(hit, F.lit(m)).otherwise(m_name), F.when(hit, F.lit(c)).otherwise(c_name)
        m_val, c_val = F.when(hit, F.col(m)).otherwise(m_val), F.when(hit, F.col(c)).otherwise(c_val)
    return res.select(F.concat(m_name, F.lit("|"), c_name).alias("combination"), m_name.alias("m_column"),
                      c_name.alias("c_column"), m_val.alias("m_value"), c_val.alias("c_value"), "q")


def snapshot_pivot(spark: SparkSession, data_dir: str, material: str = "000000000005000001",
                   year: int = 2024) -> DataFrame:
    """Forecast versions of one material by target month of one year."""
    rows = forecast_rows(Tables(spark, data_dir).demand_snapshots).where((F.col("material") == material) & (F.substring("calmonth", 1, 4) == str(year)))
    rows = rows.withColumn("_month", F.substring("calmonth", 5, 2).cast("int"))
    return pivot_months(rows, ["versmon"], "_month", "demnd_qty", fill=0.0)


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume share of each material within its brand and of the grand total."""
    rows = actuals_with_materials(spark, data_dir, ["prdh1"])
    per_mat = rows.groupBy("material", "prdh1").agg(F.sum("demnd_qty").alias("q"))
    per_mat = with_grand_total(per_mat, "q", "_all")
    brand = Window.partitionBy("prdh1")
    return per_mat.select("material", "prdh1", "q",
                          F.try_divide(100 * F.col("q"), F.sum("q").over(brand)).alias("pct_group"),
                          F.try_divide(100 * F.col("q"), F.col("_all")).alias("pct_total"))


def series_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``round(sqrt(sq / max sq), 2)`` per series; NULL for negative sq or a non-positive max."""
    snap = Tables(spark, data_dir).demand_snapshots
    sq = actual_rows(snap).groupBy(*SERIES).agg(F.sum("demnd_qty").alias("sq"))
    top = sq.agg(F.max("sq").alias("_max")).withColumn("_one", F.lit(1))
    sq = sq.withColumn("_one", F.lit(1)).join(F.broadcast(top), "_one")
    w = F.when((F.col("sq") >= 0) & (F.col("_max") > 0), F.round(F.sqrt(F.col("sq") / F.col("_max")), 2))
    return sq.select(*SERIES, w.alias("weight"))


def volume_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows per series, version and month with the series' volume weight."""
    snap = Tables(spark, data_dir).demand_snapshots
    fct = forecast_rows(snap).groupBy(*SERIES, "versmon", "calmonth").agg(F.sum("demnd_qty").alias("fct"))
    return fct.join(series_weights(spark, data_dir), SERIES, "left").select(
        *SERIES, "versmon", "calmonth", "fct", "weight")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-month grid of each series' actual demand."""
    rows = actual_rows(Tables(spark, data_dir).demand_snapshots)
    rows = rows.withColumns({"year": F.substring("calmonth", 1, 4).cast("int"),
                             "_month": F.substring("calmonth", 5, 2).cast("int")})
    return pivot_months(rows, [*SERIES, "year"], "_month", "demnd_qty")


def history_filter(spark: SparkSession, data_dir: str, min_periods: int = 36, positive_only: bool = True) -> DataFrame:
    """Series months of the series with at least ``min_periods`` qualifying months."""
    m = monthly_actuals(Tables(spark, data_dir).demand_snapshots)
    ok = (F.col("q") > 0) if positive_only else F.col("q").isNotNull()
    per_series = Window.partitionBy(*SERIES)
    return (m.withColumn("_n", F.count(F.when(ok, 1)).over(per_series))
            .where(F.col("_n") >= min_periods).select(*SERIES, "calmonth", "q"))


def pareto_top(spark: SparkSession, data_dir: str, k: int = 20, max_share: float = 0.5) -> DataFrame:
    """Top ``k`` materials by volume whose cumulative share stays below ``max_share``."""
    rows = actual_rows(Tables(spark, data_dir).demand_snapshots)
    totals = rows.groupBy("material").agg(F.sum("demnd_qty").alias("total"))
    grand = totals.agg(F.sum("total").alias("_all")).withColumn("_one", F.lit(1))
    head = top_k(totals, k, [F.col("total").desc(), F.col("material").asc()])
    cum = F.sum("total").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    head = (head.withColumn("_cum", cum).withColumn("_one", F.lit(1)).join(F.broadcast(grand), "_one")
            .where(F.try_divide(F.col("_cum"), F.col("_all")) < max_share).select("material", "rank"))
    monthly = rows.groupBy("material", "calmonth").agg(F.sum("demnd_qty").alias("q"))
    return monthly.join(F.broadcast(head), "material").select(
        "material", F.col("rank").cast("int").alias("rank"), "calmonth", "q")


def drill_down(spark: SparkSession, data_dir: str, brand: str = "B00", k_materials: int = 3,
               k_customers: int = 6) -> DataFrame:
    """Top materials of a brand, then the top customers of the leading material."""
    t = Tables(spark, data_dir)
    d = t.daily_sales.where(F.col("customer").isNotNull()).select(
        material_id("material").alias("material"), customer_id("customer").alias("soldto"),
        sales_value().alias("value"))
    d = d.join(t.materials.where(F.col("prdh1") == brand).select("material"), "material", "left_semi")
    mats = top_k(d.groupBy("material").agg(F.sum("value").alias("value")), k_materials,
                 [F.col("value").desc(), F.col("material").asc()])
    leader = mats.where(F.col("rank") == 1).select("material")
    custs = top_k(d.join(leader, "material", "left_semi").groupBy("material", "soldto")
                  .agg(F.sum("value").alias("value")), k_customers, [F.col("value").desc(), F.col("soldto").asc()])
    return (mats.select(F.lit("material").alias("level"), F.col("rank").cast("int").alias("rank"), "material",
                        F.lit(None).cast("string").alias("soldto"), "value")
            .unionByName(custs.select(F.lit("customer").alias("level"), F.col("rank").cast("int").alias("rank"),
                                      "material", "soldto", "value")))


def abc_by_row(spark: SparkSession, data_dir: str, threshold_a: float = 0.80, band_b: float = 0.15,
               year: int = 2024) -> DataFrame:
    """ABC class per series row of a value table, with running value and share."""
    rows = actual_rows(Tables(spark, data_dir).demand_snapshots).where(
        F.substring("calmonth", 1, 4) == str(year))
    per = rows.groupBy(*SERIES).agg(F.sum("demnd_qty").alias("q"))
    ranked = running_share(per, "q", SERIES, cum_out="cumq", share_out="_share", total_out="_tot")
    positive = F.col("_tot") > 0
    fracq = F.when(positive, F.col("_share"))
    return ranked.select(*SERIES, "q", "cumq", fracq.alias("fracq"),
                         abc_label(F.col("_share"), F.col("_tot"), threshold_a, threshold_a + band_b).alias("abc"))

