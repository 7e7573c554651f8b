"""Reading delivered delimited text files.

Source systems deliver headerless, ``;``-separated text files, for example one
daily-sales file per month (``sales_day_YYYYMM.csv``, restatements
``sales_day_YYYYMM_rN.csv``). Columns are named by position from a declared
schema, so ids stay text and keep their leading zeros, and dates are read as
ISO dates. All files of a folder whose names match a pattern are stacked into
one DataFrame, each row tagged with the file it came in; Spark splits the
files across tasks, so the read scales with the number and size of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .schemas import SCHEMAS

# Names of the monthly daily-sales deliveries: month, then an optional restatement number.
DAILY_SALES_FILES = r"^sales_day_[0-9]{6}(_r[0-9]+)?\.csv$"

# Columns delivered in a daily-sales file; the load columns are added when it is loaded.
DAILY_SALES_DELIVERY = StructType([f for f in SCHEMAS["daily_sales"].fields
                                   if f.name not in ("src_file", "load_id", "loaded_at")])


def read_delimited(spark: SparkSession, path: str, schema: StructType, name_pattern: str | None = None,
                   sep: str = ";", encoding: str = "UTF-8", date_format: str = "yyyy-MM-dd",
                   file_column: str = "src_file", line_breaks: bool = False) -> DataFrame:
    """Headerless delimited files in ``path`` and its subfolders whose names match ``name_pattern``.

    ``encoding`` covers deliveries that are not UTF-8 (for example
    ``ISO-8859-1``). Empty fields are NULL, quotes inside quoted texts are
    doubled, and blanks at either end of a text are kept. The file name of each
    row is put in ``file_column``. ``line_breaks`` reads quoted texts that hold
    line breaks; each file is then read by one task.
    """
    df = (spark.read.schema(schema)
          .option("sep", sep).option("header", False).option("encoding", encoding)
          .option("dateFormat", date_format).option("mode", "PERMISSIVE").option("escape", '"')
          .option("multiLine", line_breaks).option("recursiveFileLookup", True)
          .csv(path)
          .withColumn(file_column, F.col("_metadata.file_name")))
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in schema.fields if isinstance(f.dataType, StringType)}
    df = df.withColumns(texts)
    if name_pattern:
        df = df.where(F.col(file_column).rlike(name_pattern))
    return df


def read_daily_sales_files(spark: SparkSession, path: str, encoding: str = "UTF-8", line_breaks: bool = False) -> DataFrame:
    """All monthly daily-sales deliveries (originals and restatements) under ``path``."""
    return read_delimited(spark, path, DAILY_SALES_DELIVERY, DAILY_SALES_FILES, encoding=encoding, line_breaks=line_breaks)


def load_daily_sales_files(spark: SparkSession, path: str, table: str, encoding: str = "UTF-8") -> DataFrame:
    """Write all daily-sales deliveries under ``path`` as one typed table and return it.

    Every delivered row is kept, with the name of its file. Months or years
    without a file are simply absent.
    """
    rows = read_daily_sales_files(spark, path, encoding, line_breaks=True)
    rows.write.mode("overwrite").parquet(table)
    return spark.read.schema(rows.schema).parquet(table)
