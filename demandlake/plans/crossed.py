"""Forecasts made coherent over the product hierarchy crossed with the customer hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.crossed import crossed_least_squares, crossed_sums
from ..sources.snapshots import latest_loads
from ..sources.tables import Tables

PRODUCT = ["prdh1", "prdh2", "material"]
CUSTOMER = ["cust_hie01", "cust_hie02", "cust_hie03"]
VERSION = ["versmon", "calmonth"]


def reconcile_crossed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node of both hierarchies, per version and month, by least squares.

    Leaves start from their unreviewed forecasts, all other nodes from the sum
    of their reviewed ones, so the two reviews pull at each other until the
    nodes add up. Nodes of different depths count apart even if they hold the
    same leaves.
    """
    t = Tables(spark, data_dir)
    rows = latest_loads(t.demand_snapshots).where((F.col("vtype") == "060") & F.col("ftype").isin("1", "2"))
    qty = lambda ftype: F.coalesce(F.sum(F.when(F.col("ftype") == ftype, F.col("demnd_qty"))), F.lit(0.0))
    leaves = (rows.groupBy(*VERSION, "material", *CUSTOMER).agg(qty("1").alias("before_review"), qty("2").alias("after_review"))
              .join(t.materials.select("material", "prdh1", "prdh2"), "material"))
    solved = crossed_least_squares(leaves, PRODUCT, CUSTOMER, VERSION, "before_review", "after_review", out="q")
    return crossed_sums(solved, PRODUCT, CUSTOMER, VERSION, "q", depths=("pdepth", "cdepth")).select("pdepth", "cdepth", *PRODUCT, *CUSTOMER, *VERSION, "q")
