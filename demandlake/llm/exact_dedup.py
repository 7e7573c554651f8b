"""Exact duplicates of texts by a distributed content sort.

Rows are range-partitioned by their normalised bytes at sampled splitters and
sorted there, so equal texts lie next to each other and neighbours are compared
in full. Splitters pass through the driver, so they hold the first characters of
a text and its hash rather than all of it. A text with more rows than a task should hold is cut into
parts that may lie in several ranges; only those few texts need one more
aggregate, over their parts.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import written

PARTS = 64
SPLITTER_LENGTH = 16


def ascii_lower(text: Column) -> Column:
    """Lower-case only ``A-Z``; texts of ASCII characters alone take the faster built-in."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _frequent(texts: DataFrame, ranges: int) -> DataFrame:
    """Hashes of texts that fill more than a quarter of an average range; at most four per range."""
    counts = texts.groupBy(F.xxhash64(F.lower("text")).alias("hash")).count()
    least = texts.count() / (4 * ranges)
    return counts.where(F.col("count") > F.greatest(F.lit(least), F.lit(PARTS))).select("hash")


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` per row.

    Texts are equal if they are identical after lower-casing ``A-Z``; a null
    text counts as empty. Of equal texts the row with the smallest id stays, or
    with the largest if ``keep`` says so. Of rows that repeat that id as well,
    one stays; a row without an id stays only if no equal text has one.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    best = F.min if keep == "smallest" else F.max
    first = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()

    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    frequent = [row.hash for row in _frequent(texts, ranges).collect()]
    part = F.when(F.xxhash64(F.lower("text")).isin(frequent), F.pmod(F.xxhash64("id"), F.lit(PARTS))).cast("long")
    rows = (texts.select("id", ascii_lower(F.col("text")).alias("text"), part.alias("part"))
            .withColumns({"start": F.substring("text", 1, SPLITTER_LENGTH), "hash": F.xxhash64("text")}))

    splitters = ["start", "hash", *(["part"] if frequent else [])]
    equal = Window.partitionBy(*splitters, "text").orderBy(first)
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = written(rows.repartitionByRange(ranges, *splitters).select(
        "id", "part", F.sha2("text", 256).alias("text_sha256"), F.row_number().over(equal).alias("place"),
        F.first("id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size")), "compared")

    cut = compared.where("part is not null")
    joined = cut.where("place = 1").groupBy("text_sha256").agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    cut = cut.drop("keep_id", "group_size").join(F.broadcast(joined), "text_sha256")  # at most four texts per range
    stays = (F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))
    return (compared.where("part is null").unionByName(cut)
            .select("id", "keep_id", "group_size", stays.alias("kept"), "text_sha256"))
