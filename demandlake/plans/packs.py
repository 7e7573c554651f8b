"""Demand for the articles inside displays and packs, through all levels of the bill of materials.

Links are dated, so everything is worked out on ranges of days. The bill of
materials is flattened first, into the articles that each pack ends in; the far
larger sales are then joined once. Days are counted from 1970, because the last
day of open links has no successor as a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import yyyymm
from ..functions.keys import material_id
from ..session import checkpoint_dir
from ..sources.sales import current_sales_rows, sales_value
from ..sources.tables import Tables

#: Before and after every date.
FIRST_DAY, LAST_DAY = -1_000_000, 4_000_000


def _days_back(links: DataFrame) -> DataFrame:
    """``(material, part, start, stop)``: days on which ``part`` leads back to ``material``."""
    days = ["start", "stop"]
    steps = links.select("material", "part", *days).distinct().checkpoint()
    onward = steps.select(F.col("material").alias("at"), F.col("part").alias("next"), F.col("start").alias("_start"), F.col("stop").alias("_stop"))
    walk = seen = steps.withColumn("at", F.col("part"))
    while True:
        both = walk.where("at <> material").join(onward, "at").select("material", "part", F.col("next").alias("at"), F.greatest("start", "_start").alias("start"), F.least("stop", "_stop").alias("stop"))
        # Only ways not seen before go on, so circles that don't hold the material end as well.
        walk = both.where("start <= stop").distinct().join(seen, ["material", "part", "at", *days], "left_anti").checkpoint()
        if walk.isEmpty():
            return seen.where("at = material").select("material", "part", *days)
        seen = seen.unionByName(walk)


def _pieces(*cuts: Column) -> Column:
    """Ranges of days between neighbouring cuts."""
    points = F.array_sort(F.array_distinct(F.concat(*cuts)))
    return F.zip_with(F.slice(points, 1, F.size(points) - 1), F.slice(points, 2, F.size(points) - 1), lambda a, b: F.struct(a.alias("start"), (b - 1).alias("stop")))


def _cuts(ranges: Column) -> list[Column]:
    return [F.transform(ranges, lambda r: r["start"]), F.transform(ranges, lambda r: r["stop"] + 1)]


def contents(links: DataFrame) -> DataFrame:
    """``(material, part, start, stop, pieces, packed)``: what each material with links ends in, by range of days.

    ``links`` holds ``material, part, start, stop, quantity``; several links of a
    pair add up. A link doesn't count on days when its part leads back to its
    material. On days without links a material ends in itself (not packed).
    """
    checkpoint_dir(links.sparkSession)
    back = _days_back(links).groupBy("material", "part").agg(F.collect_set(F.struct("start", "stop")).alias("back"))
    own = F.array(F.struct("start", "stop"))
    back_days = F.coalesce("back", F.slice(own, 1, 0))
    inside = lambda piece, r: (r["start"] <= piece["start"]) & (r["stop"] >= piece["stop"])
    alive = F.filter(_pieces(*_cuts(own), *_cuts(back_days)), lambda p: F.exists(own, lambda r: inside(p, r)) & ~F.exists(back_days, lambda r: inside(p, r)))
    live = links.join(back, ["material", "part"], "left").select("material", "part", "quantity", F.explode(alive).alias("days")).select("material", "part", "quantity", "days.*")

    held = live.groupBy("material").agg(F.collect_list(F.struct("part", "quantity", "start", "stop")).alias("held"))
    always = F.array(F.lit(FIRST_DAY), F.lit(LAST_DAY + 1))
    periods = (held.select("material", "held", F.explode(_pieces(always, *_cuts(F.col("held")))).alias("days"))
               .select(F.col("material").alias("at"), F.col("days.start").alias("_start"), F.col("days.stop").alias("_stop"), F.filter("held", lambda r: inside(F.col("days"), r)).alias("held"))
               .checkpoint())

    open_ = periods.select(F.col("at").alias("material"), "at").distinct().select("*", F.lit(FIRST_DAY).alias("start"), F.lit(LAST_DAY).alias("stop"), F.lit(1.0).alias("pieces"), F.lit(False).alias("packed"))
    ended = None
    while True:
        now = open_.alias("o").join(periods.alias("p"), (F.col("o.at") == F.col("p.at")) & (F.col("start") <= F.col("_stop")) & (F.col("stop") >= F.col("_start")), "left")
        now = now.select("material", "o.at", F.greatest("start", "_start").alias("start"), F.least("stop", "_stop").alias("stop"), "pieces", "packed", F.coalesce(F.size("held"), F.lit(0)).alias("n"), "held").checkpoint()
        done = now.where("n <= 0").select("material", F.col("at").alias("part"), "start", "stop", "pieces", "packed")
        ended = done if ended is None else ended.unionByName(done)
        rest = now.where("n > 0")
        if rest.isEmpty():
            return ended
        open_ = (rest.select("material", "start", "stop", "pieces", F.explode("held").alias("r")).groupBy("material", F.col("r.part").alias("at"), "start", "stop")
                 .agg(F.sum(F.col("pieces") * F.col("r.quantity")).alias("pieces")).withColumn("packed", F.lit(True)))


def component_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand per article, plant and organisation: sold as such, and inside displays and packs."""
    t = Tables(spark, data_dir)
    links = t.bom_links.distinct().select(material_id("material").alias("material"), material_id("idnrk").alias("part"), F.unix_date("datefrom").alias("start"),
                                          F.unix_date("dateto").alias("stop"), "quantity").where("start <= stop")
    sold = (current_sales_rows(t.daily_sales).groupBy(material_id("material").alias("material"), "plant", "salesorg", "calday").agg(F.sum(sales_value()).alias("qty")))
    held = contents(links).withColumnRenamed("material", "pack")
    day = F.unix_date("calday")
    found = sold.join(held, (F.col("material") == F.col("pack")) & day.between(F.col("start"), F.col("stop")), "left")
    packed = F.coalesce("packed", F.lit(False))
    amount = lambda counts, q: F.sum(F.when(counts, q).otherwise(0.0))
    return (found.groupBy(F.coalesce("part", "material").alias("material"), "plant", "salesorg", yyyymm("calday").alias("calmonth"))
            .agg(amount(~packed, F.col("qty")).alias("direct_qty"), amount(packed, F.col("qty") * F.col("pieces")).alias("packed_qty"))
            .withColumn("demand", F.col("direct_qty") + F.col("packed_qty")))
