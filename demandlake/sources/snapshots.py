"""The versioned demand fact: latest loads, steps and monthly series.

Each version month (``versmon``) holds last month's actuals (``vtype '010'``)
and forecasts for the following months (``vtype '060'``), before (``ftype
'1'``) and after (``ftype '2'``) demand review. A version loaded twice keeps
only its later load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import months_diff

SERIES = ["material", "plant", "salesorg"]


def latest_loads(snap: DataFrame) -> DataFrame:
    """Rows whose ``upd_date`` is the latest load date of their version.

    The per-version maximum is one row per version month, so it is broadcast
    instead of shuffling the fact by its few, heavy version keys.
    """
    latest = snap.groupBy("versmon").agg(F.max("upd_date").alias("upd_date"))
    return snap.join(F.broadcast(latest), ["versmon", "upd_date"], "left_semi")


def with_step(df: DataFrame) -> DataFrame:
    """Add ``step``: target month minus version month, in whole months."""
    return df.withColumn("step", months_diff("calmonth", "versmon").cast("int"))


def actual_rows(snap: DataFrame, ftype: str = "1") -> DataFrame:
    """Latest-load actuals of one ``ftype`` at lag -1 (last month's actual)."""
    rows = latest_loads(snap).where((F.col("vtype") == "010") & (F.col("ftype") == ftype))
    return rows.where(months_diff("calmonth", "versmon") == -1)


def forecast_rows(snap: DataFrame, ftype: str = "1") -> DataFrame:
    """Latest-load forecasts of one ``ftype``, with ``step``."""
    rows = latest_loads(snap).where((F.col("vtype") == "060") & (F.col("ftype") == ftype))
    return with_step(rows)


def monthly_actuals(snap: DataFrame, keys: Sequence[str] = SERIES, ftype: str = "1",
                    value: str = "q") -> DataFrame:
    """``keys, calmonth, q``: summed latest-load actuals per series and month.

    ``q`` is NULL when every contributing quantity is NULL.
    """
    rows = actual_rows(snap, ftype)
    return rows.groupBy(*keys, "calmonth").agg(F.sum("demnd_qty").alias(value))


def monthly_forecasts(snap: DataFrame, keys: Sequence[str] = SERIES, ftype: str = "1",
                      value: str = "fct") -> DataFrame:
    """``keys, versmon, calmonth, fct``: summed latest-load forecasts."""
    rows = latest_loads(snap).where((F.col("vtype") == "060") & (F.col("ftype") == ftype))
    return rows.groupBy(*keys, "versmon", "calmonth").agg(F.sum("demnd_qty").alias(value))
