"""Monthly panels, simple models, backtests and series features.

The actual series of the demand fact (latest-load actuals per material,
plant and sales organisation) are the input of every job here. Series are
the unit of parallelism: each job partitions by the series keys and works on
one series' months at a time, so a series with four years of history is a
few dozen rows in one task however large the panel grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import week_start
from ..functions.errors import ERROR_COLUMNS, error_columns
from ..functions.keys import material_id
from ..operators.models import (MA_WINDOWS, MEAN, NAIVE, SNAIVE, DRIFT, TREND, lag_count, moving_average_forecasts,
                                origin_statistics, simple_forecasts)
from ..operators.panel import fill_gaps, last_distinct_months, origin_copies, with_index
from ..sources.sales import current_sales_rows, sales_value
from ..sources.snapshots import SERIES, actual_rows, forecast_rows, monthly_actuals
from ..sources.tables import Tables


def _idx(yyyymm: str) -> int:
    return int(yyyymm[:4]) * 12 + int(yyyymm[4:]) - 1


def actual_panel(spark: SparkSession, data_dir: str, keys: Sequence[str] = SERIES, fill: float | None = 0.0,
                 full: bool = False, end: str | None = None, value: str = "y") -> DataFrame:
    """Monthly actual series, gaps filled with ``fill`` over each series' span."""
    m = with_index(monthly_actuals(Tables(spark, data_dir).demand_snapshots, keys, value=value))
    return fill_gaps(m, keys, value, fill=fill, full=full, end_idx=_idx(end) if end else None)


def fill_gaps_query(spark: SparkSession, data_dir: str, value: float = 0.0, full: bool = False) -> DataFrame:
    """Monthly actuals with missing months added as ``value``."""
    p = actual_panel(spark, data_dir, fill=value, full=full, value="q")
    return p.select(*SERIES, "calmonth", "q")


def to_panel(spark: SparkSession, data_dir: str, frequency: str = "week") -> DataFrame:
    """Current daily sales indexed as weekly (or monthly, daily) series per material and plant."""
    rows = current_sales_rows(Tables(spark, data_dir).daily_sales)
    period = {"week": week_start("calday"), "month": F.trunc("calday", "month"),
              "day": F.col("calday").cast("date")}[frequency]
    keyed = rows.select(material_id("material").alias("material"), "plant", period.alias("period"),
                        sales_value().alias("q"))
    return keyed.groupBy("material", "plant", "period").agg(F.sum("q").alias("q"))


def key_period_duplicates(panel: DataFrame, keys: Sequence[str], period: str = "period") -> DataFrame:
    """Key and period combinations that occur more than once (an empty frame for a valid panel)."""
    return panel.groupBy(*keys, period).count().where(F.col("count") > 1)


def holdout_split(spark: SparkSession, data_dir: str, test_periods: int = 6) -> DataFrame:
    """Training and test rows: the test months are the panel's latest distinct months."""
    m = monthly_actuals(Tables(spark, data_dir).demand_snapshots)
    test = last_distinct_months(m, test_periods)
    cut = min(test)
    return m.select(*SERIES, "calmonth", "q",
                    F.when(F.col("calmonth") >= cut, "test").otherwise("train").alias("part"))


def calendar_windows(spark: SparkSession, data_dir: str, start: str = "202101", forecast_start: str = "202401",
                     forecast_end: str = "202412", horizon: int = 12) -> DataFrame:
    """One copy of each series' history per forecast origin."""
    first, last = _idx(forecast_start) - horizon, _idx(forecast_end) - 1
    m = with_index(monthly_actuals(Tables(spark, data_dir).demand_snapshots)).where(F.col("idx") >= _idx(start))
    copies = origin_copies(m, first, last)
    return copies.select("versmon", *SERIES, "calmonth", "q")


def forecast_simple_models(spark: SparkSession, data_dir: str, first_origin: str = "202301",
                           last_origin: str = "202411", horizon: int = 12) -> DataFrame:
    """Naive, seasonal naive, drift and linear-trend forecasts from every series and origin."""
    panel = actual_panel(spark, data_dir, end=last_origin)
    stats = origin_statistics(panel, SERIES, "y", lags=lag_count(horizon))
    stats = stats.where(F.col("idx").between(_idx(first_origin), _idx(last_origin)))
    return simple_forecasts(stats, SERIES, horizon, (NAIVE, SNAIVE, DRIFT, TREND))


def dfu_panel(spark: SparkSession, data_dir: str, fill: float | None, end: str) -> DataFrame:
    """Actual series keyed ``dfu = salesorg_plant_material``."""
    rows = actual_rows(Tables(spark, data_dir).demand_snapshots)
    m = rows.groupBy(F.concat_ws("_", "salesorg", "plant", "material").alias("dfu"), "calmonth") \
        .agg(F.sum("demnd_qty").alias("y"))
    return fill_gaps(with_index(m), ["dfu"], "y", fill=fill, end_idx=_idx(end))


def backtest_moving_average(spark: SparkSession, data_dir: str, first_origin: str = "202301",
                            last_origin: str = "202411", year: int = 2024, horizon: int = 12,
                            windows: Sequence[int] = tuple(MA_WINDOWS)) -> DataFrame:
    """Rolling-origin backtest of the mean and moving-average models, scored on one year."""
    rows = actual_rows(Tables(spark, data_dir).demand_snapshots)
    monthly = rows.groupBy(F.concat_ws("_", "salesorg", "plant", "material").alias("dfu"), "calmonth") \
        .agg(F.sum("demnd_qty").alias("y"))
    panel = fill_gaps(with_index(monthly), ["dfu"], "y", fill=None, end_idx=_idx(last_origin))
    stats = origin_statistics(panel, ["dfu"], "y", moving=windows)
    stats = stats.where(F.col("idx").between(_idx(first_origin), _idx(last_origin)))
    fc = moving_average_forecasts(stats, ["dfu"], windows, horizon)
    fc = fc.where(F.substring("calmonth", 1, 4) == str(year))
    act = monthly.where(F.substring("calmonth", 1, 4) == str(year))
    both = fc.join(act, ["dfu", "calmonth"], "full").select(
        "dfu", "versmon", "calmonth", "model", "step",
        F.coalesce("y", F.lit(0.0)).alias("act"), F.coalesce("fct", F.lit(0.0)).alias("fct"))
    return both.withColumns(error_columns()).select(
        "dfu", "versmon", "calmonth", "model", "step", "act", "fct", *ERROR_COLUMNS)


def model_step_matrix(errors: DataFrame, measure: str = "epa", horizon: int = 12) -> DataFrame:
    """Mean of a measure by model, one column per step ``st_01..``."""
    labelled = errors.where(F.col("step").between(1, horizon)).withColumn("_st", F.format_string("st_%02d", "step"))
    cols = [f"st_{s:02d}" for s in range(1, horizon + 1)]
    return labelled.groupBy("model").pivot("_st", cols).agg(F.avg(measure)).orderBy("model")


def compare_with_stored(spark: SparkSession, data_dir: str, first_origin: str = "202301", last_origin: str = "202411",
                        year: int = 2024, horizon: int = 12) -> DataFrame:
    """Mean accuracy by model and step: candidate models beside the stored forecasts before (F1) and after (F2) review.

    Forecasts below a thousandth count as zero and have no accuracy. A month
    without actuals counts as zero demand.
    """
    snap = Tables(spark, data_dir).demand_snapshots
    span = F.col("versmon").between(first_origin, last_origin) & F.col("calmonth").between(f"{year}01", f"{year}12")
    monthly = with_index(monthly_actuals(snap, value="y").withColumn("y", F.coalesce("y", F.lit(0.0))))
    panel = fill_gaps(monthly, SERIES, "y", end_idx=_idx(last_origin))
    stats = origin_statistics(panel, SERIES, "y", moving=(12,), lags=lag_count(horizon))
    stats = stats.where(F.col("idx").between(_idx(first_origin), _idx(last_origin)))
    keys = [*SERIES, "versmon", "calmonth", "model", "step"]
    candidates = (simple_forecasts(stats, SERIES, horizon, (MEAN, NAIVE, SNAIVE, DRIFT, TREND)).withColumnRenamed("mean", "fct")
                  .unionByName(moving_average_forecasts(stats, SERIES, (12,), horizon).where(F.col("model") != MEAN))
                  .withColumn("model", F.col("model").cast("string")))
    stored = [forecast_rows(snap, ftype).where(span & F.col("step").between(1, horizon))
              .groupBy(*SERIES, "versmon", "calmonth", "step").agg(F.sum("demnd_qty").alias("fct"))
              .withColumn("model", F.lit(f"F{ftype}")) for ftype in ("1", "2")]
    forecasts = candidates.where(span).select(*keys, "fct")
    for part in stored:
        forecasts = forecasts.unionByName(part.select(*keys, "fct"))
    fct = F.when(F.abs("fct") < 0.001, F.lit(0.0)).otherwise(F.col("fct"))
    scored = forecasts.join(monthly.select(*SERIES, "calmonth", "y"), [*SERIES, "calmonth"], "left")
    return model_step_matrix(scored.select("model", "step", error_columns(F.coalesce("y", F.lit(0.0)), fct)["epa"].alias("epa")),
                             horizon=horizon)


def write_backtest(errors: DataFrame, path: str, matrix_path: str) -> None:
    """Persist the error table and its model-by-step side table."""
    errors.write.mode("overwrite").parquet(path)
    model_step_matrix(errors).write.mode("overwrite").parquet(matrix_path)


def fitted_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample one-step fits of the mean (100) and naive (110) models per series."""
    panel = actual_panel(spark, data_dir)
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy("idx")
    fits = panel.select(*SERIES, "calmonth", "y", F.avg("y").over(series).alias("f100"),
                        F.lag("y").over(ordered).alias("f110"))
    long = fits.select(*SERIES, "calmonth", "y", F.explode(F.array(
        F.struct(F.lit(100).alias("model"), F.col("f100").alias("fitted")),
        F.struct(F.lit(110).alias("model"), F.col("f110").alias("fitted")))).alias("_f"))
    return long.select(*SERIES, "calmonth", F.col("_f.model").alias("model"), "y",
                       F.col("_f.fitted").alias("fitted"), (F.col("y") - F.col("_f.fitted")).alias("resid"))


def prediction_intervals(spark: SparkSession, data_dir: str, level: float = 80.0, end: str = "202412",
                         horizon: int = 12) -> DataFrame:
    """Naive forecasts from the last month with normal bounds at ``level`` percent."""
    z = NormalDist().inv_cdf(0.5 + level / 200.0)
    panel = actual_panel(spark, data_dir, end=end).where(F.col("idx") <= _idx(end))
    ordered = Window.partitionBy(*SERIES).orderBy("idx")
    resid = panel.withColumn("_r", F.col("y") - F.lag("y").over(ordered))
    per = resid.groupBy(*SERIES).agg(
        F.max_by("y", "idx").alias("mean"), F.sqrt(F.avg(F.col("_r") * F.col("_r"))).alias("_sigma"),
        F.count(F.lit(1)).alias("_n"))
    steps = per.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    sd = F.when(F.col("_n") >= 2, F.col("_sigma") * F.sqrt(F.col("step").cast("double")))
    return steps.select(*SERIES, F.col("step").cast("int").alias("step"), "mean", sd.alias("sd"),
                        (F.col("mean") - z * sd).alias("lower_bound"), (F.col("mean") + z * sd).alias("upper_bound"))


def _acf(panel: DataFrame, keys: Sequence[str], value: str, lags: Sequence[int], prefix: str) -> DataFrame:
    """Autocorrelations ``r_k`` per series: ``sum (y_t - m)(y_t+k - m) / sum (y_t - m)^2``."""
    series = Window.partitionBy(*keys)
    ordered = series.orderBy("idx")
    dev = panel.withColumn("_d", F.col(value) - F.avg(value).over(series))
    dev = dev.withColumns({f"_p{k}": F.col("_d") * F.lead("_d", k).over(ordered) for k in lags})
    aggs = [F.sum(F.col("_d") * F.col("_d")).alias("_ss")] + [F.sum(f"_p{k}").alias(f"_s{k}") for k in lags]
    sums = dev.groupBy(*keys).agg(*aggs)
    return sums.select(*keys, *[F.try_divide(F.col(f"_s{k}"), F.col("_ss")).alias(f"{prefix}{k}") for k in lags])


def acf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag-1, seasonal and summed squared autocorrelations of each series and its differences."""
    panel = actual_panel(spark, data_dir)
    ordered = Window.partitionBy(*SERIES).orderBy("idx")
    d1 = panel.withColumn("y", F.col("y") - F.lag("y").over(ordered)).where(F.col("y").isNotNull())
    d2 = d1.withColumn("y", F.col("y") - F.lag("y").over(ordered)).where(F.col("y").isNotNull())
    ten = list(range(1, 11))
    x = _acf(panel, SERIES, "y", ten + [12], "x")
    a1 = _acf(d1, SERIES, "y", ten, "a")
    a2 = _acf(d2, SERIES, "y", ten, "b")

    def sumsq(prefix):
        return sum(F.col(f"{prefix}{k}") * F.col(f"{prefix}{k}") for k in ten)

    out = x.join(a1, SERIES, "left").join(a2, SERIES, "left")
    return out.select(*SERIES, F.col("x1").alias("x_acf1"), sumsq("x").alias("x_acf10"),
                      F.col("a1").alias("diff1_acf1"), sumsq("a").alias("diff1_acf10"),
                      F.col("b1").alias("diff2_acf1"), sumsq("b").alias("diff2_acf10"),
                      F.col("x12").alias("seas_acf1"))

