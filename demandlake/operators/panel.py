"""Monthly panels of many series: gap filling, windows and splits.

A panel is a long frame ``(keys..., idx, value)`` with ``idx`` the integer
month index (see :mod:`demandlake.functions.calendar`). Every operation is
partitioned by the series keys, so a series (a few dozen months) is the unit
of work and no step sorts the whole panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import index_to_yyyymm, month_index


def with_index(df: DataFrame, month: str = "calmonth") -> DataFrame:
    return df.withColumn("idx", month_index(month))


def fill_gaps(panel: DataFrame, keys: Sequence[str], value: str = "q", fill: float | None = 0.0,
              full: bool = False, end_idx: int | None = None) -> DataFrame:
    """Add the missing months of each series; existing NULL values stay NULL.

    The span is the series' own first to last month, or the whole panel's span
    with ``full``; ``end_idx`` extends every series to a fixed last month.
    Expects ``idx``; returns ``keys, idx, calmonth, value``.
    """
    keys = list(keys)
    span = panel.groupBy(*keys).agg(F.min("idx").alias("_lo"), F.max("idx").alias("_hi"))
    if full:
        bounds = panel.agg(F.min("idx").alias("_plo"), F.max("idx").alias("_phi")).withColumn("_one", F.lit(1))
        span = (span.withColumn("_one", F.lit(1)).join(F.broadcast(bounds), "_one")
                .select(*keys, F.col("_plo").alias("_lo"), F.col("_phi").alias("_hi")))
    if end_idx is not None:
        span = span.withColumn("_hi", F.greatest("_hi", F.lit(end_idx)))
    grid = span.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("idx"))
    present = panel.select(*keys, "idx", value).withColumn("_here", F.lit(True))
    out = grid.join(present, [*keys, "idx"], "left")
    v = F.when(F.col("_here"), F.col(value)).otherwise(F.lit(fill).cast("double"))
    return out.select(*keys, "idx", index_to_yyyymm("idx").alias("calmonth"), v.alias(value))


def origin_copies(panel: DataFrame, first_origin: int, last_origin: int) -> DataFrame:
    """One copy of each series' history per forecast origin (``versmon``).

    Each month row is emitted once for every origin at or after it, so no join
    against an origin table is needed.
    """
    lo = F.greatest(F.col("idx"), F.lit(first_origin))
    rows = panel.where(F.col("idx") <= last_origin)
    return rows.withColumn("_origin", F.explode(F.sequence(lo, F.lit(last_origin)))) \
        .withColumn("versmon", index_to_yyyymm("_origin")).drop("_origin")


def last_distinct_months(panel: DataFrame, n: int, month: str = "calmonth") -> list[str]:
    """The ``n`` latest distinct months of a panel (a calendar-bounded list)."""
    months = [r[0] for r in panel.select(month).distinct().orderBy(F.col(month).desc()).limit(n + 1).collect()]
    if len(months) <= n:
        raise ValueError(f"a holdout of {n} months needs at least {n + 1} distinct months, found {len(months)}")
    return months[:n]
