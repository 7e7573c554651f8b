"""Exact order statistics per group without collecting a group into one task.

Rows are ranked inside their group by a global running count over
``(group, value, tie-break keys)`` (see :mod:`.cumulative`), minus the number of
rows in earlier groups. Any order statistic is then a filter on the rank, so
medians and hinges of huge groups need no per-group sort in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cumulative import running_total


def rank_in_group(df: DataFrame, group: Sequence[str], value: str, tie: Sequence[str],
                  out: str = "_rank") -> DataFrame:
    """Add the 1-based rank of each row within its group, ascending ``value``."""
    order = [*[F.col(g).asc() for g in group], F.col(value).asc(), *[F.col(t).asc() for t in tie]]
    counted = running_total(df.withColumn("_one", F.lit(1.0)), "_one", order, out="_cnt")
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    # One row per group: bounded by the group count.
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (counted.join(F.broadcast(sizes), list(group))
            .withColumn(out, (F.col("_cnt") - F.col("_before")).cast("long"))
            .drop("_one", "_cnt", "_before"))


def _median_positions(lo: F.Column, hi: F.Column) -> tuple[F.Column, F.Column]:
    """The one or two positions whose mean is the median of positions lo..hi."""
    m = lo + hi
    return F.floor(m / 2).cast("long"), F.ceil(m / 2).cast("long")


def tukey_five_numbers(df: DataFrame, group: Sequence[str], value: str, tie: Sequence[str]) -> DataFrame:
    """``n, min, lower_hinge, median, upper_hinge, max`` per group (Tukey's hinges).

    The hinges are the medians of the lower and upper halves; with an odd count
    the middle value belongs to both halves.
    """
    ranked = rank_in_group(df, group, value, tie)
    n = F.col("_n")
    half = F.ceil(n / 2).cast("long")
    med = _median_positions(F.lit(1), n)
    low = _median_positions(F.lit(1), half)
    up = _median_positions(n - half + 1, n)
    wanted = {"min": (F.lit(1), F.lit(1)), "median": med, "lower_hinge": low, "upper_hinge": up, "max": (n, n)}
    picks = ranked.where(F.col("_rank").isin(F.lit(1), n, *med, *low, *up))
    aggs = []
    for name, (a, b) in wanted.items():
        hit = (F.col("_rank") == a) | (F.col("_rank") == b)
        aggs.append(F.avg(F.when(hit, F.col(value))).alias(name))
    return picks.groupBy(*group).agg(F.first("_n").cast("bigint").alias("n"), *aggs).select(
        *group, "n", "min", "lower_hinge", "median", "upper_hinge", "max")
