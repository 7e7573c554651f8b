"""Boilerplate lines, found as recurring templates of a fixed-depth parse tree.

A line's leaf is given by its number of tokens and its first ``DEPTH`` tokens,
with tokens that hold digits generalised. Within a leaf, the template keeps at
each place the token that most lines share and leaves the other places open.
Lines that do not fit it branch by the most frequent token that sets them apart,
and each branch has a template again, until no token recurs. Lines whose template
is seen in enough documents are boilerplate and are dropped everywhere.

Short lines such as ``else:`` or a word of thanks recur in ordinary texts too. A
recurring line of at most ``DEPTH`` tokens is dropped only right before or after a
longer one that is dropped. Lines below ``LONG`` tokens need more documents in a
larger corpus, since more of them recur by chance. Everything is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import written

DEPTH = 4
#: A template is boilerplate when this many documents hold it.
DOCUMENTS = 5
#: Templates of fewer tokens than this must also be held by this share of all documents.
LONG, SHARE = 12, 1e-4
#: Share of the lines of a branch that fixes a token, and of the tokens after the first ``DEPTH`` that a line must share.
FIXED, FITS = 0.5, 0.6
FIELD = "<*>"
#: A broadcast of this many leaves takes about 50 MB; more are joined by a shuffle.
BROADCAST_LEAVES = 1_000_000


def _templates(kinds: DataFrame, documents: int) -> DataFrame:
    """``(leaf, same, template, size)`` for the distinct lines ``(leaf, branch, lines, same, n, tokens)`` that fit one.

    A template needs at least as many fixed words as numbers and open places,
    so rows of numbers are none.
    """
    found = None
    while True:
        own = kinds.select("branch", "lines", "same", "n", F.size("tokens").alias("size"), F.posexplode("tokens").alias("place", "token"))
        counts = (own.groupBy("branch", "lines", "place", "token").agg(F.sum("n").alias("shared"))
                  .where((F.col("shared") >= documents) | (F.col("shared") >= FIXED * F.col("lines"))).drop("lines"))
        fixed, later = F.col("shared") >= FIXED * F.col("lines"), F.col("place") >= DEPTH
        apart = F.when((F.col("shared") >= documents) & (F.col("shared") < F.col("lines")), F.struct("shared", "place", "token"))
        judged = (own.join(counts, ["branch", "place", "token"]).groupBy("branch", "same", "size")
                  .agg(F.count_if(fixed & later).alias("fitting"), F.count_if(fixed & F.col("token").rlike(r"\p{L}")).alias("words"),
                       F.count_if(fixed & (F.col("token") != FIELD)).alias("plain"), F.max(apart).alias("next")))
        fits = (F.col("fitting") >= FITS * (F.col("size") - DEPTH)) & (F.col("words") >= F.col("size") - F.col("plain"))
        judged = written(kinds.join(judged.select("branch", "same", "next", fits.alias("fits")), ["branch", "same"]), "judged")
        fitting = judged.where("fits").select("leaf", "same", F.col("branch").alias("template"), F.size("tokens").alias("size"))
        found = fitting if found is None else found.unionByName(fitting)

        rest = judged.where("not fits and next is not null").withColumn("branch", F.xxhash64("branch", "next.place", "next.token")).drop("lines", "next", "fits")
        branches = written(rest.groupBy("branch").agg(F.sum("n").alias("lines")).where(F.col("lines") >= documents), "branches")
        if not (n := branches.count()):
            return found
        kinds = written(rest.join(F.broadcast(branches) if n <= BROADCAST_LEAVES else branches, "branch"), "kinds")


def without_boilerplate(docs: DataFrame, id: str = "doc_id", text: str = "text", documents: int = DOCUMENTS) -> DataFrame:
    """All rows with ``text`` stripped of boilerplate lines, plus ``n_lines`` and ``n_dropped``.

    Null texts stay null with 0 lines; blank lines are never dropped. Lines of
    rows without an id count for no template and stay.
    """
    common = documents + SHARE * docs.count()
    lines = (docs.where(F.col(id).isNotNull()).select(F.col(id).alias("_id"), F.posexplode(F.split(text, "\n")).alias("_at", "line"))
             .withColumn("tokens", F.split(F.regexp_replace(F.trim("line"), r"\S*\p{N}\S*", FIELD), r"\s+")).where("trim(line) <> ''"))
    leaf = F.xxhash64(F.size("tokens"), F.slice("tokens", 1, DEPTH))
    keyed = lines.select("_id", "_at", leaf.alias("leaf"), F.xxhash64("tokens").alias("same"), "tokens")

    # Only hashes of all lines are shuffled; tokens follow for leaves that several documents share.
    keys = written(keyed.select("_id", "_at", "leaf", "same"), "lines")
    seen = written(keys.groupBy("leaf").agg(F.count("*").alias("lines"), F.min("_id").alias("low"), F.max("_id").alias("high"))
                   .where(f"lines >= {documents} and low <> high").select("leaf", "lines"), "leaves")
    leaves = F.broadcast(seen) if seen.count() <= BROADCAST_LEAVES else seen
    shared = written(keyed.join(leaves, "leaf").groupBy("leaf", "lines", "same").agg(F.count("*").alias("n"), F.first("tokens").alias("tokens")), "kinds")
    kinds = _templates(shared.withColumn("branch", F.col("leaf")), documents)
    places = written(keys.join(kinds, ["leaf", "same"]).select("template", "size", "_id", "_at"), "places")
    templates = (places.select("template", "size", "_id").distinct().groupBy("template", "size").count()
                 .where(F.col("count") >= F.when(F.col("size") < LONG, common).otherwise(documents)).select("template"))
    short = F.col("size") <= DEPTH
    recurring = places.join(templates, "template").groupBy("_id").agg(F.collect_set(F.when(~short, F.col("_at"))).alias("long"), F.collect_set(F.when(short, F.col("_at"))).alias("short"))
    beside = F.array_union(F.transform("long", lambda at: at - 1), F.transform("long", lambda at: at + 1))
    dropped = recurring.select("_id", F.array_union("long", F.array_intersect("short", beside)).alias("_drop"))

    found = docs.join(dropped, docs[id] == F.col("_id"), "left")
    drop = F.coalesce("_drop", F.array().cast("array<int>"))
    all_lines = F.split(text, "\n")
    # The kept places are found at once and looked up in lines that are split once, so long texts cost in proportion.
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), drop)
    cleaned = F.transform(F.array(F.struct(all_lines.alias("lines"), kept.alias("kept"))),
                          lambda own: F.array_join(F.transform(own["kept"], lambda at: own["lines"][at]), "\n"))[0]
    counts = {"n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.size(all_lines)), "n_dropped": F.size(drop)}
    return found.select(*[(F.when(F.size(drop) > 0, cleaned).otherwise(F.col(text)).alias(c) if c == text else docs[c]) for c in docs.columns if c not in counts],
                        *[v.alias(k) for k, v in counts.items()])
