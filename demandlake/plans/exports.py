"""Exports for reporting and planning tools, and reading an export back.

The reporting layout has 16 fixed columns: version, model code in ``vtype``,
forecast type, display material id, three customer levels, plant, sales
organisation, month, five quantities as three-decimal numbers (negatives set
to zero) and the base unit. Files are ``;``-separated, unquoted, with a header
and no exponent notation, and carry a timestamp in their name.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from ..functions.calendar import month_start, months_diff
from ..functions.keys import material_id, strip_zeros
from ..session import checkpoint_dir
from ..sources.snapshots import actual_rows, latest_loads
from ..sources.tables import Tables

EXPORT_COLUMNS = ["versmon", "vtype", "ftype", "material", "cl3", "cl2", "cl1", "plant", "salesorg", "calmonth",
                  "demnd_qty", "bseln_qty", "promo_qty", "dmdcp_qty", "prmcp_qty", "buom"]
QTY = "decimal(17,3)"


def export_layout(fct: DataFrame, model_code: str, date_from: str, date_to: str) -> DataFrame:
    """Forecast rows of a month range in the 16-column export layout, sorted by all columns."""
    rows = fct.where(F.col("calmonth").between(date_from, date_to))

    def qty(c):
        return F.round(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)), 3).cast(QTY)

    out = rows.select(
        "versmon", F.lit(model_code).alias("vtype"), "ftype", strip_zeros("material").alias("material"),
        F.col("cust_hie03").alias("cl3"), F.col("cust_hie02").alias("cl2"), F.col("cust_hie01").alias("cl1"),
        "plant", "salesorg", "calmonth", qty("demnd_qty").alias("demnd_qty"), qty("bseln_qty").alias("bseln_qty"),
        qty("promo_qty").alias("promo_qty"), F.lit(0).cast(QTY).alias("dmdcp_qty"),
        F.lit(0).cast(QTY).alias("prmcp_qty"), F.col("base_uom").alias("buom"))
    return out.orderBy(*EXPORT_COLUMNS)


def forecast_export(spark: SparkSession, data_dir: str, date_from: str = "202401", date_to: str = "202412",
                    model_code: str = "210", ftype: str = "1") -> DataFrame:
    """Stored forecasts of one forecast type in the export layout."""
    snap = Tables(spark, data_dir).demand_snapshots
    fct = latest_loads(snap).where((F.col("vtype") == "060") & (F.col("ftype") == ftype))
    return export_layout(fct, model_code, date_from, date_to)


def write_export(df: DataFrame, folder: str, name: str = "demand_forecasts", now: dt.datetime | None = None) -> str:
    """Write one ``;``-separated file with header and a timestamp in its name into ``folder``; return its path.

    The file gets its name once it is complete. An existing file of that name
    raises an error.
    """
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/{(now or dt.datetime.now()).strftime('%Y%m%d_%H%M%S')}_{name}.csv"
    parts = f"{folder.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    (df.coalesce(1).write.option("sep", ";").option("header", True).option("quote", "").option("emptyValue", "").csv(parts))
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    files = hadoop(parts).getFileSystem(spark._jsc.hadoopConfiguration())
    written = files.globStatus(hadoop(f"{parts}/part-*"))[0].getPath()
    done = not files.exists(hadoop(path)) and files.rename(written, hadoop(path))
    files.delete(hadoop(parts), True)
    if not done:
        raise FileExistsError(path)
    return path


EXPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS])


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back into the versioned fact layout (model code moved to ``model``)."""
    raw = spark.read.schema(EXPORT_SCHEMA).option("sep", ";").option("header", True).option("quote", "").csv(path)
    return import_layout(raw)


def import_layout(raw: DataFrame) -> DataFrame:
    return raw.select(
        material_id("material").alias("material"), "salesorg", "plant",
        F.col("cl1").alias("cust_hie01"), F.col("cl2").alias("cust_hie02"), F.col("cl3").alias("cust_hie03"),
        "calmonth", "versmon", months_diff("calmonth", "versmon").cast("int").alias("step"),
        F.lit("060").alias("vtype"), "ftype", F.col("vtype").alias("model"),
        *[F.col(c).cast("double").alias(c) for c in ["demnd_qty", "bseln_qty", "promo_qty"]])


def forecast_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored forecasts to a file in the shared checkpoint folder and read it back into the fact layout."""
    return read_export(spark, write_export(forecast_export(spark, data_dir), f"{checkpoint_dir(spark).rstrip('/')}/export-{uuid.uuid4().hex}"))


def series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actuals as ``(unique_id = plant_material, ds, y)``."""
    rows = actual_rows(Tables(spark, data_dir).demand_snapshots)
    return rows.groupBy(F.concat_ws("_", "plant", "material").alias("unique_id"),
                        month_start("calmonth").alias("ds")).agg(F.sum("demnd_qty").alias("y"))


def write_series(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_scope(scope: DataFrame, folder: str, name: str = "SCOPE") -> tuple[str, str]:
    """Write the distinct scope rows and the distinct scope materials as ``;``-separated files with header.

    Returns the two folder paths (``<name>_ROWS`` and ``<name>_MATERIALS``).
    Each list is written by as many tasks as it has partitions.
    """
    rows_path = os.path.join(folder, f"{name}_ROWS")
    mats_path = os.path.join(folder, f"{name}_MATERIALS")
    for df, path in ((scope.distinct(), rows_path), (scope.select("material").distinct(), mats_path)):
        df.write.mode("overwrite").option("sep", ";").option("header", True).csv(path)
    return rows_path, mats_path
