"""Reading the raw tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers declare the schema, so filters and projections applied afterwards are
pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).daily_sales``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def extract(df: DataFrame, where: str | Column | None = None, fields: Sequence[str] | None = None,
            source: str | None = None) -> DataFrame:
    """A filtered, projected extract of any Spark source, tagged with where it came from.

    No ``fields`` keeps every column; every matching row is kept. The filter and
    projection reach the scan of a file source.
    """
    out = df if where is None else df.where(where)
    if fields:
        out = out.select(*fields)
    if source is not None:
        out = out.withColumn("source", F.lit(source))
    return out

