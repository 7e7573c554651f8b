"""Feature engineering on the material master: one-hot levels and principal components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import index_to_yyyymm
from ..sources.snapshots import SERIES
from ..sources.tables import Tables
from .accuracy import filled_actuals

MAX_LEVELS = 1000


def levels_of(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Distinct non-null values per text column, in code-point order.

    One-hot encoding needs its level list up front; a column with more than
    ``MAX_LEVELS`` values is not a categorical attribute and is refused.
    """
    out = {}
    for c in columns:
        vals = [r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct().limit(MAX_LEVELS + 1).collect()]
        if len(vals) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels")
        out[c] = sorted(vals)
    return out


def one_hot_wide(df: DataFrame, columns: Sequence[str], levels: dict[str, list[str]] | None = None) -> DataFrame:
    """Add one 0/1 column ``<col>_<level>`` per level of each column; none dropped, NULL is 0 everywhere."""
    levels = levels or levels_of(df, columns)
    return df.withColumns({f"{c}_{v}": F.coalesce((F.col(c) == v).cast("int"), F.lit(0))
                           for c in columns for v in levels[c]})


def one_hot(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("base_uom", "matl_type")) -> DataFrame:
    """One-hot levels of the material master in long form: material, column, level, 0/1."""
    m = Tables(spark, data_dir).materials
    own = m.select("material", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("own")) for c in columns])).alias("_c"))
    own = own.select("material", "_c.*")
    levels = own.where("own is not null").select("column_name", F.col("own").alias("level")).distinct()
    return own.join(levels, "column_name").select("material", "column_name", "level", F.coalesce((F.col("own") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def shift_features(spark: SparkSession, data_dir: str, width: int = 12) -> DataFrame:
    """Largest shift in level and in variance of each monthly series, and its month.

    Every month with ``width`` months before it and ``width`` from it on is a
    candidate; the earliest of equal shifts (to six decimals) wins. Shorter
    series have nulls.
    """
    series = Window.partitionBy(*SERIES).orderBy("idx")
    before, after = series.rowsBetween(-width, -1), series.rowsBetween(0, width - 1)
    whole = (F.count("y").over(before) == width) & (F.count("y").over(after) == width)

    def shift(measure):
        size = F.round(F.abs(measure("y").over(after) - measure("y").over(before)), 6)
        return F.when(whole, F.struct(size.alias("size"), (-F.col("idx")).alias("first")))

    found = (filled_actuals(Tables(spark, data_dir).demand_snapshots).select(*SERIES, shift(F.avg).alias("level"), shift(F.var_samp).alias("var"))
             .groupBy(*SERIES).agg(F.max("level").alias("level"), F.max("var").alias("var")))
    month = lambda c: F.when(F.col(c).isNotNull(), index_to_yyyymm(-F.col(f"{c}.first")))
    return found.select(*SERIES, F.col("level.size").alias("level_shift"), month("level").alias("level_month"),
                        F.col("var.size").alias("var_shift"), month("var").alias("var_month"))


NUMERIC = ["bu2_pal", "bu2_cs", "bu2_lay", "bu2_kg"]


def pca_loadings(spark: SparkSession, data_dir: str, numeric: Sequence[str] = tuple(NUMERIC),
                 categorical: Sequence[str] = ("base_uom", "matl_type"), top: int = 5) -> DataFrame:
    """Principal-component loadings of the standardised material attributes, top ``top`` per component.

    The covariance is computed by Spark ML over all rows; only the variable by
    component loading matrix (a few dozen numbers) reaches the driver.
    """
    m = Tables(spark, data_dir).materials.dropna(subset=list(numeric))
    wide = one_hot_wide(m, categorical)
    candidates = list(numeric) + [c for c in wide.columns if any(c.startswith(f"{k}_") for k in categorical)]
    sds = wide.agg(*[F.stddev_samp(c).alias(c) for c in candidates]).first()
    variables = [c for c in candidates if sds[c] is not None and sds[c] > 0]
    assembled = VectorAssembler(inputCols=variables, outputCol="_x").transform(wide.select(*variables))
    scaled = StandardScaler(inputCol="_x", outputCol="_z", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = PCA(k=len(variables), inputCol="_z", outputCol="_pc").fit(scaled)
    pc = model.pc.toArray()
    rows = []
    for k in range(pc.shape[1]):
        vec = pc[:, k]
        if vec[abs(vec).argmax()] < 0:
            vec = -vec
        order = sorted(range(len(vec)), key=lambda i: (-vec[i], variables[i]))[:top]
        rows += [(k + 1, r + 1, variables[i], float(vec[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "component int, rank int, variable string, loading double")
