"""Scoped queries, filters and dimension joins over the raw tables.

These are the everyday extracts of a planning team: scoped demand sums by
version, monthly sales measures, master-data reads, stock history, exclusion
and activity filters, and the joins that attach hierarchy levels and
promotion flags. Facts are aggregated before they meet a dimension, so the
joins see one row per key and month instead of one per raw line; dimension
joins are left to adaptive execution, which broadcasts a side only after
measuring it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import months_diff, yyyymm
from ..functions.keys import customer_id, material_id
from ..functions.quantities import parse_signed_text
from ..operators.relational import is_blank, isin_or_all, not_in_keep_null
from ..sources.sales import current_sales_rows, sales_value
from ..sources.schemas import SALES_QUANTITIES
from ..sources.snapshots import actual_rows
from ..sources.tables import Tables


def demand_query(spark: SparkSession, data_dir: str,
                 vtypes: Sequence[str] | None = ("010", "060"), ftypes: Sequence[str] | None = ("1", "2"),
                 brands: Sequence[str] | None = ("B00", "B01", "B02"), salesorgs: Sequence[str] | None = None,
                 materials: Sequence[str] | None = None,
                 cm_min: str | None = "202301", cm_max: str | None = "202412",
                 step_min: int = 1, step_max: int = 24, lag_min: int = -999, lag_max: int = 999,
                 sort: bool = True) -> DataFrame:
    """Scoped demand: ``q = SUM(demnd_qty)`` by the nine version keys.

    Filters are pushed into the Parquet scan; the brand scope is a semi-join
    on the material master. Forecast rows must lie in the step range and
    actual rows in the lag range. Every load of a version counts.
    """
    t = Tables(spark, data_dir)
    snap = t.demand_snapshots
    cond = isin_or_all("vtype", vtypes) & isin_or_all("ftype", ftypes) & isin_or_all("salesorg", salesorgs)
    if materials:
        cond &= F.col("material").isin([m if len(m) >= 18 or not m.isdigit() else m.zfill(18) for m in materials])
    if cm_min:
        cond &= F.col("calmonth") >= cm_min
    if cm_max:
        cond &= F.col("calmonth") <= cm_max
    step = months_diff("calmonth", "versmon").cast("int")
    rows = snap.where(cond).withColumn("step", step)
    rows = rows.where(((F.col("vtype") == "060") & F.col("step").between(step_min, step_max))
                      | ((F.col("vtype") == "010") & F.col("step").between(lag_min, lag_max)))
    if brands:
        scope = t.materials.where(F.col("prdh1").isin(list(brands))).select("material")
        rows = rows.join(scope, "material", "left_semi")
    keys = ["salesorg", "plant", "material", "calmonth", "versmon", "ftype", "vtype", "base_uom", "step"]
    out = rows.groupBy(*keys).agg(F.sum("demnd_qty").alias("q"))
    return out.orderBy(*keys, "q") if sort else out


def sales_query(spark: SparkSession, data_dir: str, cm_min: str = "202401", cm_max: str = "202412") -> DataFrame:
    """Monthly sales measures per material, customer, plant and organisation."""
    rows = current_sales_rows(Tables(spark, data_dir).daily_sales)
    lo = dt.date(int(cm_min[:4]), int(cm_min[4:]), 1)
    hi_next = dt.date(int(cm_max[:4]) + int(cm_max[4:]) // 12, int(cm_max[4:]) % 12 + 1, 1)
    rows = rows.where((F.col("calday") >= F.lit(lo)) & (F.col("calday") < F.lit(hi_next)))
    keyed = rows.select(material_id("material").alias("material"), customer_id("customer").alias("soldto"),
                        "plant", "salesorg", yyyymm("calday").alias("calmonth"),
                        sales_value().alias("_q"), *SALES_QUANTITIES)
    return keyed.groupBy("material", "soldto", "plant", "salesorg", "calmonth").agg(
        F.sum("_q").alias("q"), F.sum("sls_qt_so").alias("sls"), F.sum("sls_qt_ret").alias("ret"),
        F.sum("sls_qt_foc").alias("foc"), F.sum("sls_qt_dir").alias("dir"),
        F.sum("sls_qt_ic").alias("ics"), F.sum("msqtbuo").alias("msl"))


def master_query(spark: SparkSession, data_dir: str, brands: Sequence[str] | None = ("B00", "B03"),
                 salesorgs: Sequence[str] | None = ("S100", "S300")) -> DataFrame:
    """Material sales view rows of the chosen brands and sales organisations."""
    t = Tables(spark, data_dir)
    rows = t.material_sales.where(isin_or_all("salesorg", salesorgs))
    if brands:
        rows = rows.join(t.materials.where(F.col("prdh1").isin(list(brands))).select("material"),
                         "material", "left_semi")
    return rows.select(*t.material_sales.columns)


def stock_query(spark: SparkSession, data_dir: str, material: str = "000000000005000001",
                plant: str = "P110") -> DataFrame:
    """Stock history of one material at one plant, by date (pushed to the scan)."""
    mat = material.strip()
    if mat.isdigit() and len(mat) < 18:
        mat = mat.zfill(18)
    s = Tables(spark, data_dir).stock_levels
    return (s.where((F.col("material") == mat) & (F.col("plant") == plant))
            .select("material", "plant", "calday", "end_q", "receipt_q", "issued_q", "unres_q", "blocked_q")
            .orderBy("calday"))


def exclusion_filter(spark: SparkSession, data_dir: str, plants: Sequence[str] = ("P330",),
                     salesorgs: Sequence[str] = ("S200",)) -> DataFrame:
    """Drop excluded plants and organisations (NULL keys kept) and blank level-2 labels."""
    snap = Tables(spark, data_dir).demand_snapshots
    rows = snap.where(not_in_keep_null("plant", plants) & not_in_keep_null("salesorg", salesorgs)
                      & ~is_blank("cust_hie02"))
    return rows.select("material", "salesorg", "plant", "cust_hie02", "calmonth", "versmon", "vtype",
                       "ftype", "demnd_qty")


def activity_filter(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 12, 31),
                    years: int = 2) -> DataFrame:
    """Recent daily sales with at least one non-zero quantity."""
    first = dt.date(as_of.year - years, as_of.month, 1)
    d = Tables(spark, data_dir).daily_sales
    active = F.lit(False)
    for q in SALES_QUANTITIES:
        active = active | (F.col(q).isNotNull() & (F.col(q) != 0))
    return d.where((F.col("calday") >= F.lit(first)) & active).select(
        "material", "customer", "plant", "salesorg", "calday", "sls_qt_so", "sls_qt_foc", "src_file")


def constant_columns(df: DataFrame) -> list[str]:
    """Columns holding one distinct value, NULL counting as a value.

    One pass of min, max and non-null counts per column; only one row of
    statistics reaches the driver.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"), F.count(c).alias(f"nn_{c}")]
    stats = df.agg(*aggs).first()
    out = []
    for c in df.columns:
        nn, rows = stats[f"nn_{c}"], stats["_rows"]
        if nn == 0 or (nn == rows and stats[f"min_{c}"] == stats[f"max_{c}"]):
            out.append(c)
    return out


def drop_constant(df: DataFrame) -> DataFrame:
    """The frame without its constant columns, column order kept."""
    return df.drop(*constant_columns(df))


def drop_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept columns of the material master with their 1-based positions."""
    m = Tables(spark, data_dir).materials
    kept = drop_constant(m).columns
    pos = {c: i + 1 for i, c in enumerate(m.columns)}
    return spark.createDataFrame([(c, pos[c]) for c in kept], "column_name string, position int")


def hierarchy_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer hierarchy rows with padded keys; subtotal rows dropped."""
    c = Tables(spark, data_dir).customer_master.where(~is_blank("cust_hie03"))
    cust1 = F.trim(F.expr("substring(cust_hie01, instr(cust_hie01, '_') + 1)"))
    return c.select("salesorg", customer_id("soldto").alias("soldto"), cust1.alias("cust1"),
                    F.trim("cust_hie02").alias("cust2"), F.trim("cust_hie03").alias("cust3")).distinct()


def _shortest_text(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def column_profile(spark: SparkSession, data_dir: str, table: str = "demand_snapshots") -> DataFrame:
    """Per column: distinct count (NULL one value), rows per value, ten smallest values.

    All columns are stacked into one long ``(column, value)`` table, made
    distinct with one shuffle, and the ten smallest values per column are
    taken with a rank filter that Spark applies before the shuffle.
    """
    df = getattr(Tables(spark, data_dir), table)
    shortest = F.pandas_udf(_shortest_text, "string")
    parts = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        col = F.col(f.name)
        if kind in ("double", "float"):
            # -0.0 and 0.0 are one value: count and print it once, as 0.0.
            col = F.when(col == 0, F.lit(0.0).cast(f.dataType)).otherwise(col)
        num = col.cast("double") if kind in ("double", "float", "integer", "long") else F.lit(None).cast("double")
        txt = col.cast("string")
        parts.append(df.select(F.lit(f.name).alias("name"), F.lit(kind).alias("kind"),
                               num.alias("num"), txt.alias("txt")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    distinct = long.distinct()
    counts = distinct.groupBy("name").agg(F.count(F.lit(1)).alias("ucount"))
    rows = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("_one", F.lit(1))
    rank = Window.partitionBy("name").orderBy("num", "txt")
    smallest = (distinct.where(F.col("txt").isNotNull())
                .withColumn("rn", F.row_number().over(rank)).where(F.col("rn") <= 10))
    smallest = smallest.withColumn("txt", F.when(F.col("kind").isin("double", "float"), shortest("num"))
                                   .otherwise(F.col("txt")))
    ex = smallest.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("rn", "txt"))).alias("_ex"))
    ex = ex.select("name", F.array_join(F.transform("_ex", lambda s: s["txt"]), "/").alias("examp"))
    out = counts.join(ex, "name", "left").withColumn("_one", F.lit(1)).join(F.broadcast(rows), "_one")
    examp = F.when(F.col("examp").startswith("/"), F.concat(F.lit("#"), F.col("examp"))).otherwise(F.col("examp"))
    return out.select(F.upper("name").alias("fldnm"), F.col("ucount").cast("bigint").alias("ucount"),
                      F.round(F.col("rows") / F.col("ucount")).cast("bigint").alias("ratio"),
                      F.coalesce(examp, F.lit("")).alias("examp"))


def component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose demand differs from baseline plus promotion."""
    s = Tables(spark, data_dir).demand_snapshots
    gap = F.round(F.col("demnd_qty") - F.col("bseln_qty") - F.coalesce(F.col("promo_qty"), F.lit(0.0)), 2)
    return (s.withColumn("gap", gap).where(F.col("gap") != 0)
            .select("material", "plant", "calmonth", "versmon", "vtype", "ftype", "demnd_qty",
                    "bseln_qty", "promo_qty", "gap"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension keyed by padded ``soldto`` and ``salesorg``."""
    c = Tables(spark, data_dir).customer_master
    return c.withColumn("soldto", customer_id("soldto")).dropDuplicates(["soldto", "salesorg"])


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales whose customer is unknown or has no level-3 parent."""
    d = Tables(spark, data_dir).daily_sales.withColumn("soldto", customer_id("customer"))
    parents = customers(spark, data_dir).where(~is_blank("cust_hie03")).select("soldto", "salesorg")
    return d.join(parents, ["soldto", "salesorg"], "left_anti").select(
        "material", "soldto", "plant", "salesorg", "calday", "sls_qt_so")


CUSTOMER_MEASURES = {"so": "sls_qt_so", "ret": "sls_qt_ret", "foc": "sls_qt_foc", "dir": "sls_qt_dir",
                     "pro": "sls_qt_pro", "ic": "sls_qt_ic", "msl": "msqtbuo"}


def customer_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven measures and demand per level-3 customer group, organisation and month.

    Daily rows are first summed per customer and month, so the customer join
    and the final regrouping see one row per customer-month.
    """
    d = Tables(spark, data_dir).daily_sales
    per_cust = (d.select(customer_id("customer").alias("soldto"), "salesorg", yyyymm("calday").alias("calmonth"),
                         *SALES_QUANTITIES)
                .groupBy("soldto", "salesorg", "calmonth")
                .agg(*[F.sum(src).alias(name) for name, src in CUSTOMER_MEASURES.items()]))
    cust = customers(spark, data_dir).select("soldto", "salesorg", "cust_hie03")
    joined = per_cust.join(cust, ["soldto", "salesorg"], "left")
    out = joined.groupBy("salesorg", "cust_hie03", "calmonth").agg(
        *[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in CUSTOMER_MEASURES])
    return out.withColumn("demand", F.col("so") + F.col("foc") + F.col("dir") + F.col("ic"))


def enrich_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with product levels, customer levels and the promotion flag."""
    t = Tables(spark, data_dir)
    monthly = (t.daily_sales.select(material_id("material").alias("material"), customer_id("customer").alias("soldto"),
                                    "plant", "salesorg", yyyymm("calday").alias("calmonth"), sales_value().alias("q"))
               .groupBy("material", "soldto", "plant", "salesorg", "calmonth").agg(F.sum("q").alias("q")))
    mats = t.materials.select("material", "prdh1", "prdh2", "prdh3", "prdh4").dropDuplicates(["material"])
    cust = customers(spark, data_dir).select("soldto", "salesorg", "cust_hie01", "cust_hie02", "cust_hie03")
    promo = t.material_sales.select("material", "salesorg", "prat7").dropDuplicates(["material", "salesorg"])
    return (monthly.join(mats, "material", "left").join(cust, ["soldto", "salesorg"], "left")
            .join(promo, ["material", "salesorg"], "left")
            .select("material", "soldto", "plant", "salesorg", "calmonth", "q", "prdh1", "prdh2", "prdh3",
                    "prdh4", "cust_hie01", "cust_hie02", "cust_hie03", "prat7"))


def scope_plants(spark: SparkSession, data_dir: str, salesorgs: Sequence[str] | None = ("S100", "S300")) -> DataFrame:
    """Distinct plants that carry actual demand in the given sales organisations (all when None)."""
    rows = actual_rows(Tables(spark, data_dir).demand_snapshots).where(isin_or_all("salesorg", salesorgs))
    return rows.select("salesorg", "plant").distinct()


def bom_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct materials that head a bill of materials."""
    return Tables(spark, data_dir).bom_links.select("material").distinct()


def material_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per material, organisation and plant with unit, promotion flag and BOM head flag."""
    t = Tables(spark, data_dir)
    mp = t.material_plants.select("material", "plant")
    view = (mp.join(t.plants.select("plant", "salesorg"), "plant")
            .join(t.material_sales.select("material", "salesorg", "prat7"), ["material", "salesorg"])
            .join(t.materials.select("material", "base_uom"), "material"))
    heads = bom_heads(spark, data_dir).withColumn("has_bom", F.lit(True))
    return (view.join(heads, "material", "left")
            .select("material", "salesorg", "plant", "base_uom", "prat7",
                    F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom")))


def valid_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material sales view rows that are not promotion articles (flag set and not '1')."""
    ms = Tables(spark, data_dir).material_sales
    return ms.where(F.col("prat7").isNotNull() & (F.col("prat7") != "1")).select("material", "salesorg")


FACT_COLUMNS = ["material", "salesorg", "plant", "calmonth", "versmon", "vtype", "ftype", "demnd_qty"]


def exclude_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows whose material is not a promotion article in its organisation."""
    snap = Tables(spark, data_dir).demand_snapshots
    return snap.join(valid_sales_view(spark, data_dir), ["material", "salesorg"], "left_semi").select(*FACT_COLUMNS)


def bom_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows with a valid sales view whose material heads no bill of materials."""
    snap = Tables(spark, data_dir).demand_snapshots
    rows = snap.join(valid_sales_view(spark, data_dir), ["material", "salesorg"], "left_semi")
    return rows.join(bom_heads(spark, data_dir), "material", "left_anti").select(*FACT_COLUMNS)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gaps between the two daily feeds per material and plant.

    Both feeds are tagged and unioned, then summed in one aggregation, so a key
    present in only one feed gets 0 on the other side without a full join.
    """
    t = Tables(spark, data_dir)
    a = current_sales_rows(t.daily_sales).select(
        material_id("material").alias("material"), "plant", yyyymm("calday").alias("calmonth"),
        sales_value().alias("qa"), F.lit(None).cast("double").alias("qb"))
    inv = t.invoice_sales
    b = inv.select(
        material_id("material").alias("material"), "plant",
        F.substring(F.trim("period"), 1, 6).alias("calmonth"), F.lit(None).cast("double").alias("qa"),
        (F.coalesce(parse_signed_text("is_qt_so"), F.lit(0.0))
         + F.coalesce(parse_signed_text("is_qt_foc"), F.lit(0.0))).alias("qb"))
    sums = a.unionByName(b).groupBy("material", "plant", "calmonth").agg(
        F.coalesce(F.sum("qa"), F.lit(0.0)).alias("qa"), F.coalesce(F.sum("qb"), F.lit(0.0)).alias("qb"))
    out = sums.withColumn("diff", F.col("qa") - F.col("qb")).withColumn(
        "whole", (F.col("qa") == F.floor("qa")) & (F.col("qb") == F.floor("qb")))
    return out.where(F.round("diff") != 0)

