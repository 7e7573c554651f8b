"""Intermediate tables in the shared checkpoint folder.

A written table cuts lineage, survives lost executors and gives the planner the
real size of what it joins next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared checkpoint folder that nothing uses yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back."""
    path = path or new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_order() -> list[Column]:
    """Sorts a table read from Parquet files as it was when written; reading alone doesn't keep that order."""
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete an intermediate folder that this run made and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by key over all shuffle partitions.

    The explicit count keeps adaptive execution from merging rows that are few
    in bytes but costly to process into one task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *[F.col(k) for k in keys])

