"""Demand classification jobs over the raw daily sales feed.

``classify_demand`` answers "which products matter, and which can be
forecast?": it rolls current daily sales up to months, profiles every series
over its non-zero months and labels it with ABC, XYZ and demand-pattern
classes. The other jobs summarise that class table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import customer_id, material_id
from ..operators.classify import PATTERNS, abc_by_key, class_table
from ..sources.sales import current_sales_rows, sales_value
from ..sources.tables import Tables

SERIES_KEYS = ["material", "soldto", "plant", "salesorg"]
CLASS_COLUMNS = ["mincm", "maxcm", "slen", "n", "q", "mu", "sigma", "min", "q05", "q25", "q50",
                 "q75", "q95", "max", "adi", "cv", "cv2", "abc", "xyz", "sbc"]


def keyed_sales(rows: DataFrame) -> DataFrame:
    """Daily rows with normalised ids, the month start and the sales value ``q``."""
    return rows.select(
        material_id("material").alias("material"), customer_id("customer").alias("soldto"),
        "plant", "salesorg", "calday", F.trunc("calday", "month").alias("month"),
        sales_value().alias("q"))


def monthly_sales(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``keys, month, q``: monthly sales volume (orders plus free of charge)."""
    return keyed_sales(rows).groupBy(*keys, "month").agg(F.sum("q").alias("q"))


def demand_classes(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Class table of current daily rows at the given grain."""
    return class_table(monthly_sales(rows, keys), keys).select(*keys, *CLASS_COLUMNS)


def classify_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class row per material, customer, plant and sales organisation."""
    rows = current_sales_rows(Tables(spark, data_dir).daily_sales)
    return demand_classes(rows, SERIES_KEYS)


def write_class_table(classes: DataFrame, path: str) -> None:
    """Persist the class table for the scoping and forecasting stages."""
    classes.write.mode("overwrite").parquet(path)


def abc_multi_level(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """ABC class of each material-customer series at four levels of aggregation.

    One aggregate at the finest grain is reused for the coarser levels, so the
    raw feed is scanned and shuffled once.
    """
    daily = Tables(spark, data_dir).daily_sales.where(F.year("calday") == year)
    base = keyed_sales(daily).groupBy(*SERIES_KEYS).agg(F.sum("q").alias("q"))
    levels = {"abc_salesorg": ["salesorg"], "abc_plant": ["plant"], "abc_material": ["material"],
              "abc_matcust": ["material", "soldto"]}
    out = base.select(*SERIES_KEYS)
    for name, keys in levels.items():
        totals = base.groupBy(*keys).agg(F.sum("q").alias("q"))
        classes = abc_by_key(totals, keys, "q", name).select(*keys, name)
        out = out.join(classes, [out[k].eqNullSafe(classes[k]) for k in keys], "left") \
                 .select(*[out[c] for c in out.columns], classes[name])
    return out


def material_grain_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = current_sales_rows(Tables(spark, data_dir).daily_sales)
    return demand_classes(rows, ["material", "plant", "salesorg"])


def pattern_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern shares per series length, weighted by non-zero months."""
    classes = material_grain_classes(spark, data_dir)
    grid = classes.groupBy("slen", "sbc").agg(F.count(F.lit(1)).alias("series"), F.sum("n").alias("months"))
    by_len = Window.partitionBy("slen")
    # One row per (length, pattern): at most a few hundred rows, so the global
    # windows below run on a bounded input.
    allw = Window.partitionBy()
    ordered = Window.orderBy("slen", "sbc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pct_all = 100 * F.col("series") / F.sum("series").over(allw)
    return grid.select(
        "slen", "sbc", "series", F.col("months").cast("bigint").alias("months"),
        (100 * F.col("months") / F.sum("months").over(by_len)).alias("pct_len"),
        pct_all.alias("pct_all"),
        F.sum(pct_all).over(ordered).alias("cum_pct"))


def pattern_length_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series length with, for each demand pattern, its share of all series and its series count.

    Columns ``pot_<pattern>`` (percent of all series) and ``cnt_<pattern>``
    (series), zero where a length has no series of that pattern. The pivot
    values are fixed, so Spark plans it without a pass to find them.
    """
    grid = pattern_by_length(spark, data_dir)
    wide = grid.groupBy("slen").pivot("sbc", PATTERNS).agg(F.sum("pct_all").alias("pot"),
                                                          F.sum("series").alias("cnt"))
    cols = [F.coalesce(F.col(f"{p}_{m}"), F.lit(0)).cast(t).alias(f"{m}_{p.lower()}")
            for m, t in (("pot", "double"), ("cnt", "bigint")) for p in PATTERNS]
    return wide.select("slen", *cols)


def _pct_text(value):
    """Percent rounded to one decimal, without a trailing ``.0``."""
    r = F.round(value, 1)
    return F.regexp_replace(F.format_string("%.1f", r), r"\.0$", "")


def class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC by pattern grid; each cell lists the X, Y and Z percents of its series."""
    classes = material_grain_classes(spark, data_dir)
    counts = classes.groupBy("abc", "sbc").agg(
        *[F.count(F.when(F.col("xyz") == x, 1)).alias(x) for x in "XYZ"])
    totals = classes.groupBy("abc").agg(*[F.count(F.when(F.col("xyz") == x, 1)).alias(x) for x in "XYZ"]) \
        .withColumn("sbc", F.lit("total"))
    cells = counts.unionByName(totals)
    n = F.col("X") + F.col("Y") + F.col("Z")
    text = F.concat(F.lit("("), F.concat_ws(", ", *[
        F.concat(F.when(n > 0, _pct_text(100 * F.col(x) / n)).otherwise(F.lit("0")), F.lit("%")) for x in "XYZ"]),
        F.lit(")"))
    grid = cells.select("abc", "sbc", text.alias("cell"))
    labels = {p: p.lower() for p in PATTERNS} | {"total": "total"}
    piv = grid.groupBy("abc").pivot("sbc", list(labels)).agg(F.first("cell"))
    empty = F.lit("(0%, 0%, 0%)")
    return piv.select("abc", *[F.coalesce(F.col(p), empty).alias(name) for p, name in labels.items()])


def pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the share of series in each demand pattern at the finest grain."""
    rows = current_sales_rows(Tables(spark, data_dir).daily_sales)
    classes = demand_classes(rows, SERIES_KEYS)
    agg = classes.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.count(F.when(F.col("sbc") == p, 1)).alias(p) for p in PATTERNS])
    parts = [F.format_string("%.1f", F.round(100 * F.col(p) / F.col("_n"), 1)) for p in PATTERNS]
    return agg.select(F.lit("MATERIAL").alias("math"), F.lit("SOLDTO").alias("cush"),
                      F.concat_ws(" / ", *parts).alias("siel"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct materials and customers and raw row count per calendar year."""
    d = Tables(spark, data_dir).daily_sales
    keyed = d.select(F.year("calday").alias("year"), material_id("material").alias("material"),
                     customer_id("customer").alias("soldto"))
    return keyed.groupBy("year").agg(
        F.count_distinct("material").alias("materials"),
        F.count_distinct("soldto").alias("customers"),
        F.count(F.lit(1)).alias("rows"))
