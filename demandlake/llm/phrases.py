"""Phrases whose words occur together more often than apart.

A phrase of ``k`` words is a prefix of the text suffixes that start where it
occurs, so sorting suffixes counts phrases:

1. words and pairs of words are counted over the whole table by their hashes;
2. suffixes are cut where a pair is rare, since no frequent phrase holds it,
   and equal ones are added up before they leave a task;
3. what is left is dealt in blocks by its leading words, and each task sorts pointers
   to its suffixes by three-way partitioning, one word deeper each time. A partition of
   equal words is a phrase and its size the count; rare partitions are left.

Joins of the resulting table with itself score every phrase. The table of
frequent words and pairs that tasks read is a bit table of fixed size. As it
fills up, more suffixes pass than needed, but counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .scratch import written
from .shingles import WordHasher, mix, text_chunks

LONGEST = 5
WORDS_AT_ONCE, TEXTS_AT_ONCE = 1_000_000, 1_000
ROUTES_PER_PARTITION = 4
TABLE_BITS = 27
UNKNOWN = "und"

_BREAK, _BLANK = 10, 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9] = _BLANK
_FOLD[list(b".,;:!?\n\v\f\r")] = _BREAK
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)
_PLACES = np.random.default_rng(3).integers(0, 2**63, LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Words:
    """Hashed words of a run of texts of one language."""

    def __init__(self, hasher: WordHasher, lang: str, data: np.ndarray, ends: np.ndarray) -> None:
        self.lang, self.data = lang, np.insert(_FOLD[data], ends, _BREAK)
        stops = np.flatnonzero(self.data == _BREAK) + 1
        self.words, counts = hasher(self.data, stops)
        piece = np.repeat(np.arange(len(stops)), counts)
        self.joined = piece[1:] == piece[:-1]
        seed = np.uint64(int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little"))
        self.keys = mix(self.words ^ seed)
        self.pair_keys = mix(self.keys[:-1] * _PAIR + self.words[1:])

    def spelled(self, places: np.ndarray) -> list[str]:
        inside = np.concatenate([[False], (self.data != _BREAK) & (self.data != _BLANK), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return [self.data[a:b].tobytes().decode() for a, b in zip(edges[::2][places].tolist(), edges[1::2][places].tolist())]


def _word_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    hasher = WordHasher()
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            langs = batch.column("lang")
            for lang in pc.unique(langs).to_pylist():
                for _, _, data, ends in text_chunks(batch.column("text").filter(pc.equal(langs, lang))):
                    yield _Words(hasher, lang, data, ends)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by the first half of the hash: enough to tell what is rare, at half the shuffle."""
    def added() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int32)), pa.array(n.astype(np.int32))], names=["key", "n"])

    held: list[np.ndarray] = []
    for run in _word_runs(batches):
        held += [(keys >> np.uint64(32)).astype(np.uint32) for keys in (run.keys, run.pair_keys[run.joined])]
        if sum(map(len, held)) > 2 * WORDS_AT_ONCE:
            yield added()
            held = []
    if held:
        yield added()


def _bit_table(texts: DataFrame, least: int) -> np.ndarray:
    """Bits set at the hashes of all words and pairs that occur ``least`` times in a language."""
    counts = texts.mapInArrow(_count_keys, "key int, n int").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slots = counts.select(F.shiftrightunsigned("key", 32 - TABLE_BITS).alias("slot"))
    bits = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("bits")).toPandas()
    table = np.zeros(2 ** (TABLE_BITS - 6), dtype=np.int64)
    table[bits["word"].to_numpy(dtype=np.int64)] = bits["bits"]
    return table


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[slots >> 6] >> (slots & 63)) & 1 == 1


BLOCK = "lang string, route long, words array<long>, n array<long>, spelling array<string>"


def _block(lang: str, route: int | None, words: np.ndarray, n: np.ndarray, spelling: list[str] | None = None) -> pa.RecordBatch:
    """One row that holds many suffixes: all first words, then all second ones and so on, 0 after the last word."""
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), pa.array([route], pa.int64()), pa.ListArray.from_arrays([0, words.size], pa.array(words.T.ravel().view(np.int64))),
         pa.ListArray.from_arrays([0, len(n)], pa.array(n, pa.int64())), pa.array([spelling], pa.list_(pa.string()))],
        names=["lang", "route", "words", "n", "spelling"])


def _added(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of a matrix of hashes, and how often each occurs."""
    words = words[(words * _PLACES).sum(axis=1).argsort()]
    first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]).any(axis=1)])[:len(words)])
    return words[first], np.diff(np.append(first, len(words)))


class _Suffixes:
    """Frequent words, pairs and longer suffixes of one language, added up until they are sent on."""

    def __init__(self, lang: str, table: np.ndarray, routes: int) -> None:
        self.lang, self.table, self.routes, self.known = lang, table, routes, np.zeros(0, dtype=np.uint64)
        self.clear()

    def clear(self) -> None:
        self.total, self.single, self.cut, self.names = 0, [], [], {}

    def add(self, run: _Words) -> None:
        words, m = run.words, len(run.words)
        self.total += m
        if not m:
            return
        self.single.append(words[_has(self.table, run.keys)])
        goes_on = np.append(_has(self.table, run.pair_keys) & run.joined, np.zeros(LONGEST, dtype=bool))
        at = np.flatnonzero(goes_on)
        rows, alive = np.zeros((len(at), LONGEST), dtype=np.uint64), np.ones(len(at), dtype=bool)
        rows[:, 0] = words[at]
        for k in range(1, LONGEST):
            alive &= goes_on[at + k - 1]
            rows[alive, k] = words[at[alive] + k]
        self.cut.append(rows)
        used = np.unique(np.concatenate([at, at + 1]))
        found, first = np.unique(words[used], return_index=True)
        new = ~np.isin(found, self.known, assume_unique=True)
        if new.any():
            self.names.update(zip(found[new].tolist(), run.spelled(used[first[new]])))
            self.known = np.union1d(self.known, found[new])

    def send(self) -> Iterator[pa.RecordBatch]:
        """The number of words, the spelling of new words, and a block per route.

        Words and pairs are sent apart from longer suffixes, which go by their
        first three words: a very frequent pair adds one entry to one task, and
        what follows it is spread.
        """
        yield _block(self.lang, None, np.zeros(0, np.uint64), np.array([self.total]))
        if self.names:
            yield _block(self.lang, None, np.array(list(self.names), dtype=np.uint64), np.zeros(0), list(self.names.values()))
        if self.single:
            cut = np.concatenate(self.cut)
            single, pairs = np.zeros((sum(map(len, self.single)), LONGEST), dtype=np.uint64), np.zeros_like(cut)
            single[:, 0], pairs[:, :2] = np.concatenate(self.single), cut[:, :2]
            words, n = map(np.concatenate, zip(_added(single), _added(pairs), _added(cut[cut[:, 2] != 0])))
            route = (mix((words[:, :3] * _PLACES[:3]).sum(axis=1)) % np.uint64(self.routes)).astype(np.int64)
            order = np.lexsort((words[:, 2], words[:, 1], words[:, 0], route))  # equal words side by side compress well
            words, n, route = words[order], n[order], route[order]
            starts = np.flatnonzero(np.diff(route, prepend=-1))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(route)]):
                yield _block(self.lang, int(route[a]), words[a:b], n[a:b])
        self.clear()


def _cut_suffixes(table: np.ndarray, routes: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, _Suffixes] = {}
        for run in _word_runs(batches):
            if run.lang not in held:
                held[run.lang] = _Suffixes(run.lang, table, routes)
            held[run.lang].add(run)
            if sum(s.total for s in held.values()) > WORDS_AT_ONCE:
                for s in held.values():
                    yield from s.send()
        for s in held.values():
            yield from s.send()

    return work


def sorted_phrases(words: np.ndarray, n: np.ndarray, least: int, shortest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Prefixes of at least ``shortest`` words that ``least`` suffixes share, and their counts.

    ``words`` holds a suffix per row, 0 after its last word, and ``n`` how often
    it occurs. Pointers to rows are split by one word into less, equal and more;
    the equal part goes on with the next word.
    """
    found, counts = [], []
    stack = [(np.arange(len(n)), 0)]
    while stack:
        rows, depth = stack.pop()
        if not len(rows) or n[rows].sum() < least:
            continue
        keys = words[rows, depth]
        pivot = keys[len(keys) // 2]
        equal, less = keys == pivot, keys < pivot
        stack += [(rows[less], depth), (rows[~(less | equal)], depth)]
        if pivot == 0:
            continue
        rows = rows[equal]
        total = n[rows].sum()
        if total >= least:
            if depth + 1 >= shortest:
                phrase = np.zeros(words.shape[1], dtype=words.dtype)
                phrase[:depth + 1] = words[rows[0], :depth + 1]
                found.append(phrase)
                counts.append(total)
            if depth + 1 < words.shape[1]:
                stack.append((rows, depth + 1))
    return np.array(found, dtype=words.dtype).reshape(-1, words.shape[1]), np.array(counts, dtype=np.int64)


def _sort_routes(least: int):
    """Frequent phrases of blocks that arrive in order of route and language, one route at a time."""
    def phrases(blocks: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, n = map(np.concatenate, zip(*blocks))
        size = (words != 0).sum(axis=1)
        for shortest, longest in ((1, 1), (2, 2), (3, LONGEST)):
            part = (size >= shortest) & (size <= longest)
            yield sorted_phrases(words[part, :longest], n[part], least, shortest)

    def rows(lang: str, blocks: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for words, n in phrases(blocks):
            used = words != 0
            starts = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(n), pa.string()), pa.ListArray.from_arrays(starts, pa.array(words[used].view(np.int64))), pa.array(n)], names=["lang", "words", "n"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            for i, key in enumerate(zip(batch.column("route").to_pylist(), batch.column("lang").to_pylist())):
                if key != last and held:
                    yield from rows(last[1], held)
                    held = []
                last = key
                words, n = (batch.column(c)[i].values.to_numpy() for c in ("words", "n"))
                held.append((words.view(np.uint64).reshape(LONGEST, -1).T, n))
        if held:
            yield from rows(last[1], held)

    return work


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, n)`` of all frequent phrases of up to five words, as hashes, and ``(word, spelling)``.

    ``texts`` has the columns ``lang`` and ``text`` without nulls. The phrase
    without words counts all words of a language.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = written(texts.mapInArrow(_cut_suffixes(_bit_table(texts, least), ROUTES_PER_PARTITION * partitions), BLOCK), "suffixes")
    totals = (blocks.where("route is null and spelling is null").groupBy("lang").agg(F.sum(F.get("n", F.lit(0))).alias("n"))
              .select("lang", F.array().cast("array<long>").alias("words"), "n"))
    sorted_ = (blocks.where("route is not null").select("lang", "route", "words", "n").repartition(partitions, "route")
               .sortWithinPartitions("route", "lang").mapInArrow(_sort_routes(least), "lang string, words array<long>, n long"))
    names = (blocks.where("spelling is not null").select(F.inline(F.arrays_zip("words", "spelling"))).withColumnRenamed("words", "word")
             .groupBy("word").agg(F.min("spelling").alias("spelling")))
    return written(totals.unionByName(sorted_), "phrases"), names


def _top(phrases: DataFrame, limit: int) -> DataFrame:
    """Best phrases per language; a language's phrases are ranked in parts first, so no task sees them all."""
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]

    def ranked(rows: DataFrame, *by: str | Column) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*best)).cast("long")).where(F.col("rank") <= limit)

    return ranked(ranked(phrases, "lang", F.pmod(F.xxhash64("phrase"), F.lit(64))), "lang")


def collocations(docs: DataFrame, least: int = 100, limit: int = 2000, inside_percent: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``limit`` best phrases of two to five words per language.

    Words are separated by blanks and tabs, phrases end at ``. , ; : ! ?`` and
    line breaks, ``A-Z`` are lower-cased. ``a`` counts a phrase, ``n`` all words
    of its language, ``l`` and ``r`` the two parts of the cut with the lowest
    score ``floor(1000 a n / (l r))``. Phrases that occur fewer than ``least``
    times are left out, and those of whose occurrences ``inside_percent`` lie in
    one longer phrase. A null language counts as ``und``; null texts and texts
    without words add nothing. Rows that repeat a text count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    phrases, names = phrase_counts(texts, least)
    size = F.size("words")
    count = lambda name, words: phrases.select("lang", F.col("words").alias(words), F.col("n").alias(name))

    longer = (phrases.where(size > 2).select("lang", "n", F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"))
              .groupBy("lang", "words").agg(F.max("n").alias("inside")))
    open_ = (phrases.where(size > 1).join(longer, ["lang", "words"], "left")
             .where(F.col("inside").isNull() | (100 * F.col("inside") < inside_percent * F.col("n"))).withColumnRenamed("n", "a"))
    cuts = (open_.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
            .join(count("l", "first"), ["lang", "first"]).join(count("r", "rest"), ["lang", "rest"])
            .join(phrases.where(size == 0).groupBy("lang").agg(F.sum("n").alias("n")), "lang"))
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "words", "a", "n")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "words", "a", "n", "cut.score", "cut.l", "cut.r"))
    spelled = (scored.withColumns({"place": F.sequence(F.lit(1), size)}).withColumn("at", F.explode("place")).withColumn("word", F.element_at("words", F.col("at")))
               .join(names, "word").groupBy("lang", "words", "a", "l", "r", "n", "score")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "spelling"))), lambda w: w["spelling"]), " ").alias("phrase")))
    return _top(spelled, limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
