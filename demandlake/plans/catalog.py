"""Jobs driven by the source system's field catalog: what a field means and which fields to extract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import present_in
from ..sources.tables import Tables


def catalog_text_join(spark: SparkSession, data_dir: str, areas: Sequence[str] = ("SALES", "MASTER"), language: str = "EN") -> DataFrame:
    """Catalog fields of the chosen areas with their texts in one language, null where there is none."""
    t = Tables(spark, data_dir)
    texts = t.field_texts.where(F.col("langu") == language).select("tabname", "fieldnm", "txtsh", "txtlg")
    return (t.field_catalog.where(F.col("infoarea").isin(list(areas))).join(texts, ["tabname", "fieldnm"], "left")
            .select("tabname", "posit", "fieldnm", "txtsh", "txtlg", "infoarea", "keyflag", "datatype", "leng")
            .orderBy("tabname", "posit", "fieldnm"))


def relevant_columns(df: DataFrame, catalog: DataFrame, table: str) -> list[str]:
    """Columns of ``df`` that the catalog marks as relevant for ``table``; names match but for case.

    At most one name per column of ``df`` reaches the driver.
    """
    marked = (catalog.where((F.col("tabname") == table) & (F.col("relevant") == "YES"))
              .select(F.upper("fieldnm").alias("name")).where(F.col("name").isin([c.upper() for c in df.columns])).distinct())
    names = {r.name for r in marked.collect()}
    return [c for c in df.columns if c.upper() in names]


def catalog_projection(spark: SparkSession, data_dir: str, table: str = "customer_master", keys: Sequence[str] = ("soldto", "salesorg")) -> DataFrame:
    """Relevant fields of a table in long form: one row per table row and field, named by ``keys``."""
    t = Tables(spark, data_dir)
    rows = getattr(t, table)
    fields = [F.struct(F.lit(c.upper()).alias("fieldnm"), F.col(c).cast("string").alias("value")) for c in relevant_columns(rows, t.field_catalog, table)]
    cells = F.array(*fields).cast("array<struct<fieldnm:string,value:string>>") if fields else F.expr("cast(null as array<struct<fieldnm:string,value:string>>)")
    return rows.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.*")


def valid_master_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales views of materials that the material master and at least one plant hold as well."""
    t = Tables(spark, data_dir)
    return present_in(present_in(t.material_sales, t.materials, {"material": "material"}), t.material_plants, {"material": "material"})
