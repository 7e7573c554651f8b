"""Exact running totals over a global order, without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row to one task. Here the
rows are range-partitioned by the full sort order (value and key, so heavy ties
in the value are split across ranges by key), the running sum is computed
inside each range, and each range adds the total of all ranges before it. The
per-range totals are one row per range, so broadcasting them is bounded by the
range count, not by the data.

The range id is stored as a column and the ranged table is checkpointed to the
session's shared checkpoint folder before it is read twice (range totals and
in-range sums). Physical partition ids are not stable across plan branches:
adaptive execution may read a shuffle with another layout (a local read under
a broadcast join), and a recomputed sample may move the boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

UNBOUNDED = Window.unboundedPreceding


def running_total(df: DataFrame, value: str, order: Sequence[Column], out: str = "cum",
                  total_out: str | None = None, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to this one in ``order``.

    ``order`` must be a total order (end it with the key columns). NULL values
    count as 0. ``total_out`` optionally adds the grand total.
    """
    spark = df.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    ranged = (df.withColumn("_v", v)
              .repartitionByRange(n, *order)
              .withColumn("_range", F.spark_partition_id()))
    checkpoint_dir(spark)
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    ranged, cached = ranged.checkpoint(eager=True), ranged
    cached.unpersist()
    per_range = ranged.groupBy("_range").agg(F.sum("_v").alias("_rsum"))
    before = Window.orderBy("_range").rowsBetween(UNBOUNDED, -1)
    everything = Window.orderBy("_range").rowsBetween(UNBOUNDED, Window.unboundedFollowing)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_rsum").over(before), F.lit(0.0)).alias("_offset"),
        F.sum("_rsum").over(everything).alias("_total"))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(UNBOUNDED, Window.currentRow)
    res = (ranged.join(F.broadcast(offsets), "_range")
           .withColumn(out, F.col("_offset") + F.sum("_v").over(inside)))
    if total_out:
        res = res.withColumnRenamed("_total", total_out)
    return res.drop("_range", "_offset", "_total", "_v")


def running_share(df: DataFrame, value: str, keys: Sequence[str], cum_out: str = "cumq",
                  share_out: str = "fracq", total_out: str = "_grand") -> DataFrame:
    """Running total and share in descending ``value`` order, ties by ``keys`` ascending."""
    order = [F.col(value).desc(), *[F.col(k).asc() for k in keys]]
    res = running_total(df, value, order, out=cum_out, total_out=total_out)
    return res.withColumn(share_out, F.try_divide(F.col(cum_out), F.col(total_out)))
