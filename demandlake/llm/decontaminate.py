"""Benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders,
the rest into lower-case words. Windows of template tokens are matched by hash.
A document holds an item if windows on neighbouring alignments cover enough of
it and each alignment fills the slots consistently: what is one value in the
item must be one value in the document. Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 8
#: A document holds an item from this share of its tokens on, or from a passage of
#: this many: ordinary texts hardly ever share 13 words in a row.
COVERED, PASSAGE = 0.5, 13
#: A broadcast of this many windows takes about 100 MB; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

NUMBER, NAME, UNIT = "ᴺ", "ᴬ", "ᵁ"
_NUMBERS = r"\p{N}+(?:[.,:/]\p{N}+)*"
#: A capitalised word. That at the start of a sentence may be a name as well, and a
#: copy within another sentence must give the same template.
_NAMES = r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?!\p{L})"
#: Units of measure and money that follow a number.
_UNITS = (f"(?<={NUMBER} {{1,3}})(?:mm|cm|m|km|inches|feet|miles|mg|g|kg|tons|pounds|ml|l|litres|liters|seconds|minutes|hours|days|weeks|months|years|"
          r"dollars|euros|cents|percent|degrees)\b")
_TOKEN = r"[\p{L}\p{M}]+|" + _NUMBERS


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def template(text: Column) -> Column:
    """Template tokens of a text, one for each of its words and numbers.

    A placeholder stands exactly where its word or number does: numbers are set
    apart from letters that touch them, as in 'mp3', which is two tokens.
    """
    typed = F.lower(F.regexp_replace(F.regexp_replace(text, _NAMES, NAME), _NUMBERS, f" {NUMBER} "))
    return _tokens(F.regexp_replace(typed, _UNITS, UNIT))


def _is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def windows(texts: DataFrame, id: str, text: str) -> DataFrame:
    """``(id, at, window, words)`` for each run of ``WINDOW`` template tokens.

    Where more than half of a window is placeholders, its own words count
    instead, so lists of numbers and titles match word for word only. Texts with
    fewer tokens have no window.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = texts.select(F.col(id).alias("id"), template(whole).alias("tokens"), _tokens(whole).alias("raw")).where(F.size("tokens") >= WINDOW)
    keyed = rows.select("id", "raw", F.transform("tokens", lambda t: F.xxhash64(t)).alias("keys"), F.transform("tokens", lambda t: _is_slot(t).cast("int")).alias("slots"))
    places = [F.col("at") + k for k in range(WINDOW)]
    filled = sum((F.get("slots", p) for p in places[1:]), F.get("slots", places[0]))
    window = F.when(filled <= WINDOW // 2, F.xxhash64(*[F.get("keys", p) for p in places])).otherwise(F.xxhash64(*[F.lower(F.get("raw", p)) for p in places]))
    return (keyed.select("id", "raw", "keys", "slots", F.explode(F.sequence(F.lit(0), F.size("keys") - WINDOW)).alias("at"))
            .select("id", "at", window.alias("window"), F.slice("raw", F.col("at") + 1, WINDOW).alias("words")))


def _tokens_of(starts: Column) -> Column:
    """Places of the tokens that windows with these starts cover, each once."""
    return F.array_distinct(F.flatten(F.transform(starts, lambda at: F.sequence(at, at + (WINDOW - 1)))))


def contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id, item, covered)``: documents that hold a benchmark item or a long passage of one.

    ``covered`` is the largest share of the item's tokens that matching windows
    cover at one place of the document. Words put in, left out or changed shift
    or interrupt the match, so alignments at most ``WINDOW`` tokens apart count
    together; slots are checked on each. Items of fewer than ``WINDOW`` tokens
    are too short to be told from ordinary text and never match. Null texts and rows without an id match nothing.
    """
    items = windows(benchmark.where(F.col(item).isNotNull()), item, item_text)
    slots = benchmark.select(F.col(item).alias("id"), template(F.coalesce(F.col(item_text).cast("string"), F.lit(""))).alias("tokens"))
    items = (items.join(slots, "id").withColumn("slots", F.transform(F.slice("tokens", F.col("at") + 1, WINDOW), _is_slot))
             .select("window", F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("words").alias("item_words"), "slots").distinct())
    sizes = items.groupBy("item").agg(F.size(_tokens_of(F.collect_set("item_at"))).alias("n_tokens"))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    values = F.transform(F.filter(F.arrays_zip("slots", "item_words", "words"), lambda z: z["slots"]),
                         lambda z: F.struct(z["item_words"].alias("item"), z["words"].alias("doc")))
    found = (windows(docs.where(F.col(id).isNotNull()), id, text).join(items, "window")
             .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set("item_at").alias("starts"), F.array_distinct(F.flatten(F.collect_set(values))).alias("values")))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["item"])))
    by_shift = Window.partitionBy("id", "item").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(by_shift) > WINDOW, F.lit(False))
    places = (found.where(consistent).select("id", "item", "shift", "starts", apart.cast("int").alias("apart"))
              .withColumn("place", F.sum("apart").over(by_shift))
              .groupBy("id", "item", "place").agg(F.size(_tokens_of(F.array_distinct(F.flatten(F.collect_set("starts"))))).alias("n")))
    covered = F.col("n") / F.col("n_tokens")
    return (places.join(sizes, "item").where((covered >= COVERED) | (F.col("n") >= PASSAGE))
            .groupBy(F.col("id").alias(id), F.col("item").alias(item)).agg(F.max(covered).alias("covered")))


def decontaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    return docs.join(contaminated(docs, benchmark, id, text).select(id).distinct(), id, "left_anti").select(*docs.columns)
