"""One forecasting model per series, chosen by its errors in a rolling-origin backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reconcile as rec
from ..operators.models import DRIFT, MEAN, NAIVE, SNAIVE, TREND, lag_count, moving_average_forecasts, origin_statistics, simple_forecasts
from ..operators.panel import fill_gaps, with_index
from ..sources.snapshots import SERIES, monthly_actuals
from ..sources.tables import Tables
from .panels import _idx

YEAR = 12


def champion_forecast(spark: SparkSession, data_dir: str, first_origin: str = "202301", year: int = 2024, horizon: int = 12) -> DataFrame:
    """``SERIES, calmonth, model, rmse, forecast``: each series' best model and its forecast for the year after ``year``.

    Mean, naive, seasonal naive, drift, trend and twelve-month average are
    scored on the months of ``year`` from every origin since ``first_origin``.
    Models that can't forecast as often as the mean don't compete; equal errors
    go to the lowest code. A series too new for a backtest gets its mean.
    """
    actual = monthly_actuals(Tables(spark, data_dir).demand_snapshots, value="y").where(F.col("calmonth") <= f"{year}12")
    end = _idx(f"{year}12")
    panel = rec.cut(fill_gaps(with_index(actual.withColumn("y", F.coalesce("y", F.lit(0.0)))), SERIES, "y", end_idx=end))
    stats = origin_statistics(panel, SERIES, "y", moving=(YEAR,), lags=lag_count(horizon)).where(F.col("idx") >= _idx(first_origin))

    def forecasts(origins: DataFrame) -> DataFrame:
        average = moving_average_forecasts(origins, SERIES, (YEAR,), horizon).where(F.col("model") != MEAN)
        simple = simple_forecasts(origins, SERIES, horizon, (MEAN, NAIVE, SNAIVE, DRIFT, TREND)).withColumnRenamed("mean", "fct")
        columns = [*SERIES, "calmonth", "model", "fct"]
        return simple.where("fct is not null").select(columns).unionByName(average.select(columns))

    scored = forecasts(stats.where(F.col("idx") < end)).where(F.col("calmonth").between(f"{year}01", f"{year}12"))
    errors = (scored.join(panel.select(*SERIES, "calmonth", "y"), [*SERIES, "calmonth"]).groupBy(*SERIES, "model")
              .agg(F.count("*").alias("n"), F.round(F.sqrt(F.avg((F.col("y") - F.col("fct")) * (F.col("y") - F.col("fct")))), 6).alias("rmse")))
    wanted = F.max(F.when(F.col("model") == MEAN, F.col("n")))
    entries = F.collect_list(F.struct("rmse", "model", "n"))  # at most one per model
    best = (errors.groupBy(*SERIES).agg(wanted.alias("wanted"), entries.alias("entries"))
            .select(*SERIES, F.array_min(F.filter("entries", lambda e: e["n"] == F.col("wanted"))).alias("best")))
    latest = forecasts(stats.where(F.col("idx") == end))
    model = F.coalesce("best.model", F.lit(MEAN))
    return (latest.join(best, SERIES, "left").where(F.col("model") == model)
            .select(*SERIES, "calmonth", F.col("model").cast("string").alias("model"), F.col("best.rmse").alias("rmse"), F.col("fct").alias("forecast")))
