"""Mix sources to target weights along a time-varying curriculum.

Each source gets a token target from its weight. Its weight changes linearly
over training; the integral of that schedule is the source's cumulative demand,
and inverting it gives the moment at which each document is due. Sorting by that
moment yields the training order. Everything is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scratch import written

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, repeats: int, slopes: Sequence[float]) -> DataFrame:
    """Token target per source from ``(source, source_size)``.

    Sources take ``weights`` and ``slopes`` in turn, in code-point order with
    null last. Together they get ``budget`` times all tokens; none gets more
    than ``repeats`` times its own, and what it can't use is shared by weight
    among the others: a target is the smaller of cap and weight times a common
    level, and that level is the highest one found when sources are capped in
    the order in which they fill up.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    pick = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), turn.cast("int"))
    everything = Window.partitionBy()
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sizes.select("source", "source_size", pick(weights).alias("weight"), pick(slopes).alias("slope"),
                         (F.col("source_size") * float(repeats)).alias("cap"),
                         (F.sum("source_size").over(everything) * budget).alias("total"))
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "slope", F.least("cap", F.col("weight") * F.col("level")).alias("target")))


def curriculum(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), slopes: Sequence[float] = (0.5, 0.0, -0.5),
               budget: float = 1.5, repeats: int = 2, id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """What the mix takes of each document, and when.

    Returns ``(id, text_key, source, size, source_size, target, taken, copies)``
    per row; ``copies`` lists ``(position, words)`` of each time the document is
    taken, with positions from 0 to 1. ``slopes`` say how each source's weight
    changes from start to end of training (0.5: from half to one and a half
    times its mean). A source's documents are taken in hash order until its
    target is met to the word, so the last one may be taken in part. Null texts
    have size 0 and are never taken; a null source is a source of its own;
    repeated rows count each time.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    rows = written(docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("text_key"), F.col(source).alias("source"),
                               size.alias("size")).withColumn("_at", F.xxhash64("id", "text_key")), "sizes")
    buckets = max(1, rows.count() // ROWS_PER_BUCKET)
    rows = rows.withColumn("_bucket", F.floor((F.shiftrightunsigned("_at", 32) / F.lit(2.0**32)) * buckets))
    filled = rows.groupBy("source", "_bucket").agg(F.sum("size").alias("n"))
    targets = source_targets(filled.groupBy("source").agg(F.sum("n").alias("source_size")), weights, budget, repeats, slopes)
    earlier = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (filled.withColumn("_offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("f")
               .join(targets.alias("t"), F.col("f.source").eqNullSafe(F.col("t.source")))
               .select(F.col("f.source").alias("_source"), F.col("_bucket").alias("_b"), "_offset", "source_size", "slope", "target"))
    within = Window.partitionBy("source", "_bucket").orderBy("_at", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("_upto", F.sum("size").over(within))
              .join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
              .withColumn("_start", F.col("_offset") + F.col("_upto") - F.col("size")))

    def copy(number):
        start = F.col("_start") + number * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - start)).cast("long")
        demand = F.try_divide(start + words / 2, F.col("target"))
        flat = 1 - F.col("slope")
        return F.struct((2 * demand / (flat + F.sqrt(flat * flat + 4 * F.col("slope") * demand))).alias("position"), words.alias("words"))

    copies = F.filter(F.array(*[copy(k) for k in range(repeats)]), lambda c: c["words"] > 0)
    return (placed.withColumn("copies", copies)
            .withColumn("taken", F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["words"]))
            .select("id", "text_key", "source", "size", "source_size", "target", "taken", "copies"))


def mixed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """The documents in training order, each as often as the mix takes it.

    Texts stay whole: a copy is part of the result if the mix takes at least
    half of it.
    """
    taken = (curriculum(docs, id=id, text=text, **settings).dropDuplicates(["id", "text_key"])
             .select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), "size", F.explode("copies").alias("_copy"))
             .where(F.col("_copy.words") * 2 >= F.col("size")).select("_id", "_key", F.col("_copy.position").alias("_position")))
    return (docs.join(taken, F.col(id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key")))
            .orderBy("_position", "_id").select(*[docs[c] for c in docs.columns]))
