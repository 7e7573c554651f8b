"""Incremental ingestion of daily sales files with Structured Streaming.

Files land in a folder as they are delivered (``sales_day_YYYYMM.csv`` and
restatements ``sales_day_YYYYMM_rN.csv``, here already typed as Parquet). A
file stream picks them up; every micro-batch is merged into a table
partitioned by ``calmonth``:

* rows of a month that a later restatement has already replaced are left out; a
  new restatement replaces the month's rows (see :mod:`demandlake.sources.sales`);
  other rows are added to the month, unless they repeat rows of the same file
  that it already holds. So a few late rows never rewrite a month;
* the new rows are written as new folders beside the old ones, and one small
  version file then names the current folders of every month. It appears in a
  single rename, so a reader, or a run stopped between any two steps, sees a
  month either before or after a batch and never in between.

The merge is idempotent: replaying a batch after a failure gives the same
table. Together with the stream checkpoint, which records the files already
taken, a stop and restart neither loses nor repeats a file. One stream at a time
may write a table. Folders that no version names any more stay for readers that
still use them; :func:`superseded` lists them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.calendar import yyyymm
from ..functions.keys import customer_id, material_id
from ..sources.sales import current_sales_rows, restatement_level
from ..sources.schemas import SCHEMAS

RAW_SCHEMA = SCHEMAS["daily_sales"]
RAW_COLUMNS = RAW_SCHEMA.fieldNames()
# The raw columns plus the month as text.
TABLE_SCHEMA = StructType([*RAW_SCHEMA.fields, StructField("calmonth", StringType(), True)])
OUTPUT_COLUMNS = ["material", "soldto", "plant", "salesorg", "calday", "calmonth", "sls_qt_so", "sls_qt_foc", "src_file"]


def _folder(spark: SparkSession, path: str):
    """Hadoop file system and path object of a folder, whatever storage holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, folder = _folder(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []


def _versions(spark: SparkSession, table_path: str) -> list[str]:
    return [n for n in _names(spark, f"{table_path}/versions") if n.endswith(".json")]


#: By month: the restatement level of its rows and the folders that hold them.
Months = dict[str, dict]


def current_months(spark: SparkSession, table_path: str) -> Months:
    """``level`` and data ``folders`` of each month, by the latest version; empty before the first."""
    versions = _versions(spark, table_path)
    if not versions:
        return {}
    return json.loads(spark.read.text(f"{table_path}/versions/{versions[-1]}", wholetext=True).first()[0])


def publish(spark: SparkSession, table_path: str, months: Months) -> None:
    """Make ``months`` the current version: written under a hidden name, then renamed."""
    versions = _versions(spark, table_path)
    number = int(versions[-1].partition(".")[0]) + 1 if versions else 1
    fs, hidden = _folder(spark, f"{table_path}/versions/_{uuid.uuid4().hex}")
    out = fs.create(hidden)
    out.write(bytearray(json.dumps(months, sort_keys=True), "utf-8"))
    out.close()
    if not fs.rename(hidden, _folder(spark, f"{table_path}/versions/{number:012d}.json")[1]):
        raise RuntimeError(f"version {number} of {table_path} was published by another writer")


def superseded(spark: SparkSession, table_path: str) -> list[str]:
    """Month folders that the current version doesn't use: replaced ones and leftovers of stopped runs."""
    used = {f for month in current_months(spark, table_path).values() for f in month["folders"]}
    found = [f"{load}/{month}" for load in _names(spark, f"{table_path}/data")
             for month in _names(spark, f"{table_path}/data/{load}") if month.startswith("calmonth=")]
    return [f for f in found if f not in used]


def _stored(spark: SparkSession, table_path: str, months: Months) -> DataFrame:
    """Rows of the given months; only their folders are listed and read."""
    if not months:
        return spark.createDataFrame([], TABLE_SCHEMA)
    # Months come from the days, since each folder is read as a root of its own.
    paths = [f"{table_path}/data/{f}" for _, month in sorted(months.items()) for f in month["folders"]]
    return spark.read.schema(RAW_SCHEMA).parquet(*paths).withColumn("calmonth", yyyymm("calday"))


def merge_batch(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of raw rows into the month-partitioned table; rows without a day belong to no month and are left out."""
    spark = batch.sparkSession
    batch = batch.select(*RAW_COLUMNS).withColumn("calmonth", yyyymm("calday"))
    # A few rows for each delivered file, which holds one month and late rows of some others.
    parts = batch.select("calmonth", "src_file", restatement_level().alias("level")).where("calmonth is not null and level is not null").distinct().collect()
    current, levels = current_months(spark, table_path), {}
    for part in parts:
        levels[part.calmonth] = max(levels.get(part.calmonth, 0), part.level)
    levels = {m: level for m, level in levels.items() if m not in current or level >= current[m]["level"]}
    if not levels:
        return
    rows = current_sales_rows(batch.where(F.col("calmonth").isin(*levels)).drop("calmonth"))
    added_to = {m: current[m] for m, level in levels.items() if m in current and level == current[m]["level"]}
    known = _stored(spark, table_path, added_to).where(F.col("src_file").isin(*{p.src_file for p in parts})).select(*RAW_COLUMNS)
    if known.limit(1).count():
        rows = rows.subtract(known)
    load = uuid.uuid4().hex
    # Rebalanced, not repartitioned, so a large month is written by several tasks.
    (rows.withColumn("calmonth", yyyymm("calday")).hint("rebalance", "calmonth")
     .write.partitionBy("calmonth").parquet(f"{table_path}/data/{load}"))
    written = [n.partition("=")[2] for n in _names(spark, f"{table_path}/data/{load}") if n.startswith("calmonth=")]
    new = {m: {"level": levels[m], "folders": [*(added_to[m]["folders"] if m in added_to else []), f"{load}/calmonth={m}"]} for m in written}
    if new:
        publish(spark, table_path, current | new)


def run_stream(spark: SparkSession, landing_dir: str, table_path: str, progress_dir: str,
               files_per_batch: int = 1) -> None:
    """Take every file that has landed so far, in arrival order, and stop."""
    stream = (spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda df, _epoch: merge_batch(df, table_path))
             .option("checkpointLocation", progress_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested daily sales with padded ids, as the downstream jobs read them."""
    t = _stored(spark, table_path, current_months(spark, table_path))
    return t.select(material_id("material").alias("material"), customer_id("customer").alias("soldto"),
                    "plant", "salesorg", "calday", "calmonth",
                    "sls_qt_so", "sls_qt_foc", "src_file")
