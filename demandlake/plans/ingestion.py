"""Ingestion: raw tables to typed, partitioned tables.

Each ``ingest_*`` job returns the typed DataFrame; the matching ``write_*``
function persists it. Writes use dynamic partition overwrite, so reloading a
month (or a version) replaces exactly its own partitions and leaves the rest
of the table untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import months_diff, yyyymm
from ..functions.keys import customer_id, material_id
from ..sources.rules import apply_rules, identity_rules, load_rules, overlay_rules
from ..sources.sales import current_sales_rows, invoice_parse_errors, typed_daily_sales, typed_invoice_sales
from ..sources.schemas import STOCK_QUANTITIES
from ..sources.tables import Tables


def write_partitioned(df: DataFrame, path: str, *partitions: str) -> None:
    """Write ``df`` partitioned by ``partitions``, replacing only the partitions it holds.

    Rows are clustered by the partition columns with a rebalance, not a plain
    repartition: adaptive execution splits a large partition value (a month
    holding a big share of the rows) over several tasks of the advisory size
    and merges small ones, so no task writes a whole month and few small files
    are made. Read the result back with its schema: partition discovery would
    otherwise type ``yyyyMM`` folder values as integers.
    """
    (df.hint("rebalance", *partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def ingest_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the first daily feed in the versioned daily layout (ftype '5')."""
    return typed_daily_sales(current_sales_rows(Tables(spark, data_dir).daily_sales), ftype="5")


def write_daily_sales(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, "calmonth")


def ingest_invoice_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the second daily feed in the same layout (ftype '6')."""
    return typed_invoice_sales(Tables(spark, data_dir).invoice_sales, ftype="6")


def invoice_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the second feed: quantity texts that do not parse."""
    return invoice_parse_errors(Tables(spark, data_dir).invoice_sales)


def write_invoice_sales(spark: SparkSession, data_dir: str, path: str, rejects_path: str) -> None:
    write_partitioned(ingest_invoice_sales(spark, data_dir), path, "calmonth")
    invoice_rejects(spark, data_dir).write.mode("overwrite").parquet(rejects_path)


SNAPSHOT_COLUMNS = ["material", "salesorg", "plant", "cust_hie01", "cust_hie02", "cust_hie03", "calmonth",
                    "versmon", "step", "vtype", "ftype", "base_uom", "upd_date", "demnd_qty", "bseln_qty",
                    "promo_qty"]


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed snapshot fact: live records of the latest load of each version, with step."""
    from ..sources.snapshots import latest_loads
    snap = Tables(spark, data_dir).demand_snapshots
    rows = latest_loads(snap).where(F.col("recordmode").isNull() | (F.col("recordmode") != "X"))
    rows = rows.withColumns({"step": months_diff("calmonth", "versmon").cast("int"),
                             "material": material_id("material")})
    actual_lag = (F.col("vtype") == "010") & F.col("ftype").isin("1", "2")
    rows = rows.where(~actual_lag | (F.col("step") == -1))
    return rows.select(*SNAPSHOT_COLUMNS)


def write_snapshots(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, "vtype", "ftype", "versmon")


def ingest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly stock rows with padded material and their month."""
    s = Tables(spark, data_dir).stock_levels
    return s.select(material_id("material").alias("material"), "plant", "calday",
                    yyyymm("calday").alias("calmonth"), *STOCK_QUANTITIES)


def write_stock(df: DataFrame, path: str) -> None:
    write_partitioned(df, path, "calmonth")


MATERIAL_COLUMNS = ["prdh1", "prdh2", "prdh3", "prdh4", "prdh1_tmd", "prdh2_tmd", "prdh3_tmd", "prdh4_tmd",
                    "base_uom", "matl_type", "matl_group"]


def ingest_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material dimension keyed by the padded material id."""
    m = Tables(spark, data_dir).materials
    return m.select(material_id("material").alias("material"), *MATERIAL_COLUMNS,
                    F.coalesce(F.col("lvorm") == "X", F.lit(False)).alias("deleted"),
                    "bu2_pal", "bu2_cs", "bu2_ea")


def master_side_tables(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Sales view, plant view, BOM links and customers with padded keys, and their keys."""
    t = Tables(spark, data_dir)
    return {
        "material_sales": (t.material_sales.withColumn("material", material_id("material")),
                           ["material", "salesorg"]),
        "material_plants": (t.material_plants.withColumn("material", material_id("material")),
                            ["material", "plant"]),
        "bom_links": (t.bom_links.withColumns({"material": material_id("material"), "idnrk": material_id("idnrk")}),
                      ["material", "idnrk", "datefrom"]),
        "customers": (t.customer_master.withColumn("soldto", customer_id("soldto")).dropDuplicates(),
                      ["soldto", "salesorg"]),
    }


def duplicate_keys(df: DataFrame, keys: list[str]) -> int:
    """Number of key values that occur more than once."""
    return df.groupBy(*keys).count().where(F.col("count") > 1).count()


def write_master_data(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the material dimension and side tables; fail on a repeated key."""
    tables = {"materials": (ingest_master_data(spark, data_dir), ["material"]), **master_side_tables(spark, data_dir)}
    for name, (df, keys) in tables.items():
        dup = duplicate_keys(df, keys)
        if dup and name != "bom_links":
            raise ValueError(f"{name}: {dup} repeated keys on {keys}")
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")


def rule_transform(spark: SparkSession, data_dir: str, ohdest: str = "daily_sales") -> DataFrame:
    """Apply the stored rule set named after a raw table to that table."""
    t = Tables(spark, data_dir)
    rules = load_rules(t.transform_rules, ohdest)
    return apply_rules(getattr(t, ohdest), rules)


RAW_TABLES = ["daily_sales", "invoice_sales", "demand_snapshots", "stock_levels"]


def rules_overlay(spark: SparkSession, data_dir: str, tables: list[str] = RAW_TABLES) -> DataFrame:
    """Full rule set per raw table: identity rules overlaid with the stored rules."""
    t = Tables(spark, data_dir)
    generated = identity_rules(spark, {name: getattr(t, name).columns for name in tables})
    return overlay_rules(generated, t.transform_rules)

