"""Simple forecasting models as window expressions over every series at once.

For a training history ``y_1..y_n`` ending at an origin:

* 100 mean: mean of the non-null values.
* 110 naive: ``y_n``.
* 120 seasonal naive: the value of the same month one season back,
  ``y`` at ``target - 12 * ceil(h / 12)``.
* 130 drift: ``y_n + h (y_n - y_1) / (n - 1)``.
* 150 linear trend: least-squares line on ``t = 1..n`` evaluated at ``n + h``.
* 200 + k moving average: mean of the non-null values among the last ``k``
  months (fewer when the history is shorter).

Every panel row is treated as an origin; all the frames are computed on one
sort of each series, so the backtest needs no copy of the history per origin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import index_to_yyyymm

MA_WINDOWS = list(range(1, 25)) + [48]
MEAN, NAIVE, SNAIVE, DRIFT, ETS, TREND, ARIMA = 100, 110, 120, 130, 140, 150, 160
SEASON = 12


def _frames(keys: Sequence[str]):
    base = Window.partitionBy(*keys).orderBy("idx")
    return base, base.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def origin_statistics(panel: DataFrame, keys: Sequence[str], value: str = "y",
                      moving: Sequence[int] = (), lags: int = 0) -> DataFrame:
    """Per series and origin month: the expanding statistics the simple models need."""
    base, upto = _frames(keys)
    y = F.col(value)
    t = F.row_number().over(base).cast("double")
    cols = {
        "_n": F.count(F.lit(1)).over(upto).cast("double"),
        "_mean": F.avg(y).over(upto),
        "_y1": F.first(y, ignorenulls=False).over(upto),
        "_yn": y,
        "_sy": F.sum(y).over(upto),
        "_t": t,
    }
    out = panel.withColumns(cols).withColumn("_sty", F.sum(F.col("_t") * y).over(upto))
    for k in moving:
        out = out.withColumn(f"_ma{k}", F.avg(y).over(base.rowsBetween(1 - k, Window.currentRow)))
    for lag in range(lags):
        out = out.withColumn(f"_lag{lag}", F.lag(y, lag).over(base))
    return out


def trend_at(h: Column) -> Column:
    """Least-squares line through ``(t, y)``, ``t = 1..n``, evaluated at ``n + h``."""
    n, sy, sty = F.col("_n"), F.col("_sy"), F.col("_sty")
    st = n * (n + 1) / 2
    stt = n * (n + 1) * (2 * n + 1) / 6
    slope = F.try_divide(n * sty - st * sy, n * stt - st * st)
    intercept = (sy - slope * st) / n
    return F.when(n > 1, intercept + slope * (n + h))


def simple_forecasts(stats: DataFrame, keys: Sequence[str], horizon: int = 12,
                     models: Sequence[int] = (NAIVE, SNAIVE, DRIFT, TREND)) -> DataFrame:
    """``keys, versmon, model, step, calmonth, mean`` for every origin row of ``stats``."""
    h = F.col("step").cast("double")
    n = F.col("_n")
    snaive = F.lit(None).cast("double")
    for step in range(1, horizon + 1):
        back = SEASON * ((step + SEASON - 1) // SEASON) - step  # months before the origin
        snaive = F.when(F.col("step") == step, F.col(f"_lag{back}")).otherwise(snaive)
    formulas = {
        MEAN: F.col("_mean"),
        NAIVE: F.col("_yn"),
        SNAIVE: snaive,
        DRIFT: F.when(n > 1, F.col("_yn") + h * (F.col("_yn") - F.col("_y1")) / (n - 1)),
        TREND: trend_at(h),
    }
    steps = stats.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    per_model = F.array(*[F.struct(F.lit(m).alias("model"), formulas[m].alias("mean")) for m in models])
    out = steps.select(*keys, "idx", "step", F.explode(per_model).alias("_m"))
    return out.select(*keys, index_to_yyyymm("idx").alias("versmon"), F.col("_m.model").alias("model"),
                      F.col("step").cast("int").alias("step"),
                      index_to_yyyymm(F.col("idx") + F.col("step")).alias("calmonth"),
                      F.col("_m.mean").alias("mean"))


def lag_count(horizon: int = 12) -> int:
    """Number of lag columns the seasonal naive model needs for a horizon."""
    return max(SEASON * ((s + SEASON - 1) // SEASON) - s for s in range(1, horizon + 1)) + 1


def moving_average_forecasts(stats: DataFrame, keys: Sequence[str], windows: Sequence[int] = MA_WINDOWS,
                             horizon: int = 12) -> DataFrame:
    """Mean (100) and moving averages (200 + k): flat forecasts for steps 1..horizon."""
    per_model = F.array(F.struct(F.lit(MEAN).alias("model"), F.col("_mean").alias("fct")),
                        *[F.struct(F.lit(200 + k).alias("model"), F.col(f"_ma{k}").alias("fct")) for k in windows])
    models = stats.select(*keys, "idx", F.explode(per_model).alias("_m")).where(F.col("_m.fct").isNotNull())
    steps = models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(*keys, index_to_yyyymm("idx").alias("versmon"),
                        index_to_yyyymm(F.col("idx") + F.col("step")).alias("calmonth"),
                        F.col("_m.model").alias("model"), F.col("step").cast("int").alias("step"),
                        F.col("_m.fct").alias("fct"))
