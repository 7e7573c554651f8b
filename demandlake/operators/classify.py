"""Demand classification: series profile, ABC, XYZ and demand patterns.

* ABC ranks series by volume: A while the inclusive running share of the total
  is at most 0.8, B while at most 0.95, else C. A total of zero or less gives C.
* XYZ grades variability by the coefficient of variation ``cv``: X below 0.5,
  Y below 1, else Z.
* The demand pattern (Syntetos-Boylan-Croston) combines the average demand
  interval ``adi`` and ``cv^2``: Smooth, Erratic, Intermittent or Lumpy at the
  cut-offs 1.32 and 0.49.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cumulative import running_share

ABC_A, ABC_B = 0.8, 0.95
XYZ_X, XYZ_Y = 0.5, 1.0
ADI_CUT, CV2_CUT = 1.32, 0.49
PATTERNS = ["Smooth", "Erratic", "Intermittent", "Lumpy"]
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def abc_label(share: Column, total: Column, a: float = ABC_A, b: float = ABC_B) -> Column:
    return (F.when(total.isNull() | (total <= 0), "C")
            .when(share <= a, "A").when(share <= b, "B").otherwise("C"))


def abc_by_key(totals: DataFrame, keys: Sequence[str], value: str = "q", out: str = "abc",
               a: float = ABC_A, b: float = ABC_B) -> DataFrame:
    """Class each row of a one-row-per-key table by its inclusive running share."""
    ranked = running_share(totals, value, keys, cum_out="_cum", share_out="_share", total_out="_tot")
    return ranked.withColumn(out, abc_label(F.col("_share"), F.col("_tot"), a, b)).drop("_cum", "_share", "_tot")


def series_profile(monthly: DataFrame, keys: Sequence[str], month: str = "month", value: str = "q") -> DataFrame:
    """One row per series over its non-zero months.

    ``mincm, maxcm`` first and last month, ``slen`` months between them (no +1),
    ``n`` count, ``q`` sum, ``mu`` mean, ``sigma`` sample sd, ``min``, ``max`` and
    linearly interpolated quantiles ``q05 .. q95``. All-zero series give no row.
    """
    nz = monthly.where(F.col(value) != 0)
    qs = F.percentile(F.col(value), F.array(*[F.lit(p) for p in QUANTILES]))
    # A series has one value per month, so its values form a small, bounded
    # array; the sample sd is taken in two passes over the sorted values, which
    # is exact for evenly spread data and independent of merge order (class
    # cut-offs such as cv = 0.5 are hit exactly).
    prof = nz.groupBy(*keys).agg(
        F.min(month).alias("mincm"), F.max(month).alias("maxcm"),
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("q"),
        F.avg(value).alias("mu"), F.array_sort(F.collect_list(value)).alias("_vals"),
        F.min(value).alias("min"), qs.alias("_qs"), F.max(value).alias("max"))
    mean = F.aggregate("_vals", F.lit(0.0), lambda acc, x: acc + x) / F.size("_vals")
    ss = F.aggregate("_vals", F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    prof = prof.withColumn("sigma", F.when(F.col("n") > 1, F.sqrt(ss / (F.col("n") - 1))))
    slen = (F.year("maxcm") * 12 + F.month("maxcm")) - (F.year("mincm") * 12 + F.month("mincm"))
    return prof.select(
        *keys, "mincm", "maxcm", slen.cast("bigint").alias("slen"), "n", "q", "mu", "sigma", "min",
        *[F.col("_qs")[i].alias(name) for i, name in enumerate(["q05", "q25", "q50", "q75", "q95"])],
        "max")


def with_variability(profile: DataFrame) -> DataFrame:
    """Add ``adi, cv, cv2, xyz, sbc`` to a series profile."""
    sigma = F.coalesce(F.col("sigma"), F.lit(0.0))
    mu = F.when(F.col("mu").isNull() | (F.col("mu") == 0), F.lit(1.0)).otherwise(F.col("mu"))
    out = profile.withColumns({
        "adi": F.col("slen") / F.col("n"),
        "cv": sigma / mu,
    }).withColumn("cv2", F.col("cv") * F.col("cv"))
    return out.withColumns({"xyz": xyz_label(F.col("cv")), "sbc": pattern_label(F.col("adi"), F.col("cv2"))})


def xyz_label(cv: Column) -> Column:
    return F.when(cv.isNull(), "U").when(cv < XYZ_X, "X").when(cv < XYZ_Y, "Y").otherwise("Z")


def pattern_label(adi: Column, cv2: Column) -> Column:
    dense, stable = adi <= ADI_CUT, cv2 <= CV2_CUT
    return (F.when(adi.isNull() | cv2.isNull(), "U")
            .when(dense & stable, "Smooth").when(dense, "Erratic")
            .when(stable, "Intermittent").otherwise("Lumpy"))


def class_table(monthly: DataFrame, keys: Sequence[str], month: str = "month", value: str = "q") -> DataFrame:
    """Profile, ABC, XYZ and pattern of every series of a monthly table."""
    prof = with_variability(series_profile(monthly, keys, month, value))
    return abc_by_key(prof, keys, "q", "abc")
