"""The daily sales feeds: current rows and typed columns.

Daily sales arrive as monthly files ``sales_day_YYYYMM.csv``. A month can be
delivered again as a restatement, ``sales_day_YYYYMM_rN.csv``, and the
restatement mirrors the original delivery: its late rows arrive in later
restatement files (``sales_day_<later month>_rN.csv``) just as the original's
late rows arrived in later regular files. The current rows of a calendar month
are therefore the rows of the highest restatement level present for that
month. Batches appended twice give rows repeated in every column; they count
once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import next_yyyymm, yyyymm
from ..functions.keys import customer_id, material_id
from ..functions.quantities import parse_signed_text
from .schemas import INVOICE_QUANTITIES, SALES_QUANTITIES

#: Daily rows that one task sorts to find repeats, about 150 MB.
ROWS_IN_TASK = 500_000


def restatement_level(src_file: str | Column = "src_file") -> Column:
    """``N`` of a ``..._rN.csv`` file name, 0 for a regular file."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    n = F.regexp_extract(c, r"_r([0-9]+)\.[A-Za-z]+$", 1)
    return F.when(n == "", F.lit(0)).otherwise(n.cast("int"))


def current_sales_rows(daily: DataFrame) -> DataFrame:
    """Keep the current rows of the raw daily feed (all raw columns kept).

    The highest restatement level per calendar month comes from a tiny aggregate
    (one row per month) that is broadcast back; replaced rows go before
    anything is shuffled. Exact repeats are then dropped within shuffle
    partitions, by a sort: hardly any row repeats, so ``dropDuplicates`` would
    hold all rows of a partition in two hash tables, a sort holds them once. The
    number of partitions follows the number of rows, so a task's memory, here and
    in the sums that callers take over its rows, doesn't grow with the feed.
    """
    placed = daily.withColumns({"_cm": yyyymm("calday"), "_rlevel": restatement_level()})
    levels = placed.groupBy("_cm").agg(F.max("_rlevel").alias("_rlevel"))
    # One row per calendar month: bounded by the calendar, safe to broadcast.
    current = placed.join(F.broadcast(levels), ["_cm", "_rlevel"], "left_semi").select(*daily.columns)
    # Spark groups by normalised floating-point numbers, so only a deal by other columns spares it a second shuffle.
    exact = [c for c, kind in daily.dtypes if kind not in ("double", "float")]
    # Rows that differ only in the sign of a zero are repeats; adding 0.0 makes -0.0 a plain zero.
    plain = {c: (F.col(c) + F.lit(0.0)).cast(kind) for c, kind in daily.dtypes if c not in exact}
    # The hash comes first so that the sort compares numbers; the columns decide what is a repeat.
    same = Window.partitionBy(F.xxhash64(*exact), *daily.columns).orderBy(exact[0])
    tasks = max(daily.sparkSession.sparkContext.defaultParallelism, math.ceil(daily.count() / ROWS_IN_TASK))
    dealt = current.withColumns(plain).repartition(tasks, *exact)
    return dealt.withColumn("_nth", F.row_number().over(same)).where("_nth = 1").drop("_nth")


def sales_value(so: str = "sls_qt_so", foc: str = "sls_qt_foc") -> Column:
    """Sales volume of a row: orders plus free-of-charge, NULL counted as 0."""
    return F.coalesce(F.col(so), F.lit(0.0)) + F.coalesce(F.col(foc), F.lit(0.0))


def typed_daily_sales(rows: DataFrame, ftype: str = "5") -> DataFrame:
    """Versioned daily sales layout of the first feed."""
    return rows.select(
        material_id("material").alias("material"),
        customer_id("customer").alias("soldto"),
        "plant", "salesorg", "calday",
        yyyymm("calday").alias("calmonth"),
        next_yyyymm("calday").alias("versmon"),
        F.lit(-1).cast("int").alias("step"),
        F.lit("010").alias("vtype"),
        F.lit(ftype).alias("ftype"),
        *[F.col(q).cast("double").alias(q) for q in SALES_QUANTITIES],
    )


# Second-feed quantity columns and their names in the common layout.
INVOICE_TO_SALES = {
    "is_qt_so": "sls_qt_so", "is_qt_ret": "sls_qt_ret", "is_qt_foc": "sls_qt_foc",
    "is_qt_dir": "sls_qt_dir", "is_qt_pro": "sls_qt_pro", "is_qt_ic": "sls_qt_ic",
    "msqtbuo": "msqtbuo",
}


def typed_invoice_sales(rows: DataFrame, ftype: str = "6") -> DataFrame:
    """Second feed in the layout of the first: parsed text quantities, typed period."""
    calday = F.to_date(F.trim(F.col("period")), "yyyyMMdd")
    return rows.select(
        material_id("material").alias("material"),
        customer_id("customer").alias("soldto"),
        "plant", "salesorg",
        calday.alias("calday"),
        yyyymm(calday).alias("calmonth"),
        next_yyyymm(calday).alias("versmon"),
        F.lit(-1).cast("int").alias("step"),
        F.lit("010").alias("vtype"),
        F.lit(ftype).alias("ftype"),
        *[parse_signed_text(src).alias(dst) for src, dst in INVOICE_TO_SALES.items()],
    )


def invoice_parse_errors(rows: DataFrame) -> DataFrame:
    """Side output: one row per second-feed row and quantity whose text does not parse."""
    checks = [F.struct(F.lit(q).alias("column"), F.col(q).alias("text")) for q in INVOICE_QUANTITIES]
    bad = (rows.select("material", "customer", "plant", "salesorg", "period", "load_id",
                       F.explode(F.array(*checks)).alias("_q"))
           .select("material", "customer", "plant", "salesorg", "period", "load_id",
                   F.col("_q.column").alias("column"), F.col("_q.text").alias("text")))
    return bad.where(F.col("text").isNotNull() & parse_signed_text("text").isNull())
