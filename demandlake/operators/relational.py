"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_grand_total(df: DataFrame, value: str, out: str = "_grand") -> DataFrame:
    """Attach the column total of ``value`` to every row.

    The total is a one-row aggregate joined back by broadcast on a constant
    key, so no row has to move and no single-partition window is needed.
    """
    total = df.agg(F.sum(value).alias(out)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def isin_or_all(c: str | Column, values: Sequence | None) -> Column:
    """``c IN values``; a NULL or empty list means no filter."""
    col = F.col(c) if isinstance(c, str) else c
    if not values:
        return F.lit(True)
    return col.isin(list(values))


def not_in_keep_null(c: str, values: Sequence | None) -> Column:
    """Exclusion filter that keeps rows whose key is NULL."""
    if not values:
        return F.lit(True)
    return F.col(c).isNull() | ~F.col(c).isin(list(values))


def matches(c: str | Column, pattern: str) -> Column:
    """Case-sensitive regular-expression search; a NULL value does not match."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(pattern), F.lit(False))


def label_filter(like: dict[str, str] | None = None, not_like: dict[str, str] | None = None) -> Column:
    """Rows whose columns match every pattern of ``like`` and none of ``not_like``.

    As with a NULL never matching, a NULL value fails ``like`` and passes
    ``not_like``.
    """
    cond = F.lit(True)
    for c, p in (like or {}).items():
        cond &= matches(c, p)
    for c, p in (not_like or {}).items():
        cond &= ~matches(c, p)
    return cond


def present_in(left: DataFrame, right: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Rows of ``left`` that have a row in ``right``, on keys named differently on each side.

    ``keys`` maps left column names to right column names (one to three keys
    in practice). A semi-join: a key repeated in ``right`` never repeats a
    ``left`` row.
    """
    cond = [left[a] == right[b] for a, b in keys.items()]
    return left.join(right, cond, "left_semi")


def apply_per_group(df: DataFrame, keys: Sequence[str], fn, schema) -> DataFrame:
    """``df.groupBy(keys).applyInPandas(fn, schema)`` with the groups spread over every shuffle partition.

    Adaptive execution merges small shuffle partitions by their bytes. Grouped
    model fits are small in bytes but heavy in compute, so merged partitions
    would run many fits in one task. The groups are hashed to a bucket and
    repartitioned to the configured count on it; a repartition with an explicit
    count is not merged, and grouping by bucket and keys reuses it without
    another shuffle. ``fn`` sees an extra ``_bucket`` column.
    """
    keys = list(keys)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(n))
    spread = df.withColumn("_bucket", bucket).repartition(n, "_bucket")
    return spread.groupBy("_bucket", *keys).applyInPandas(fn, schema)


def is_blank(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == "")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_out: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit(k)`` plans as a distributed partial top-k; the rank is
    then numbered on at most ``k`` rows.
    """
    from pyspark.sql import Window
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_out, F.row_number().over(Window.orderBy(*order)))


def pivot_months(df: DataFrame, keys: Sequence[str], month_col: str, value: str,
                 months: Sequence[int] = tuple(range(1, 13)), fill: float | None = None) -> DataFrame:
    """Pivot a month number (1-12) into columns ``m01..m12`` holding sums of ``value``."""
    labels = [f"m{m:02d}" for m in months]
    piv = (df.withColumn("_m", F.format_string("m%02d", F.col(month_col)))
           .groupBy(*keys).pivot("_m", labels).agg(F.sum(value)))
    cols = [F.coalesce(F.col(m), F.lit(fill)).alias(m) if fill is not None else F.col(m) for m in labels]
    return piv.select(*keys, *cols)
