"""Near-duplicate embeddings by an inverted multi-index, verified exactly.

Each half of the normalised vectors gets a codebook of its own; a pair of
centroids is a cell of the product grid. A vector is stored in its nearest cell
and searches the cells whose summed distance is within a margin of the nearest
one. The margin is measured: made-up neighbours at exactly the wanted cosine,
in random directions around sampled vectors, must land in searched cells at the
target recall.

Vectors are written once, in blocks of neighbouring cells. A task reads two
blocks from the shared folder and compares, in double precision, the vectors of
one with those in searched cells of the other. So what is stored grows with the
table alone, however many cells a vector searches. Tasks return one row per
linked vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merge_labels
from .scratch import written

SAMPLE = 20_000
VECTORS_PER_CELL, MOST_CENTROIDS = 100, 256
TARGET_RECALL = 0.999
QUERIES_AT_ONCE = 512
# A block is what one side of a task holds; small tables are cut finer, so that all cores have pairs of blocks.
LARGEST_BLOCK, SMALLEST_BLOCK, FEWEST_BLOCKS = 20_000, 2_000, 8
MOST_TASKS = 2_000


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ centroids.T + (centroids**2).sum(axis=1), 0)


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centroids = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = _distances(x, centroids).argmin(axis=1)
        sums, n = np.zeros_like(centroids), np.bincount(near, minlength=k)
        np.add.at(sums, near, x)
        centroids = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centroids)
    return centroids


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class MultiIndex:
    """Two codebooks and the search margin over the nearest cell's distance."""

    left: np.ndarray
    right: np.ndarray
    margin: float = 0.0

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, cosine: float, recall: float = TARGET_RECALL) -> MultiIndex:
        rng = np.random.default_rng(5)
        x, half = unit(sample), sample.shape[1] // 2
        k = int(np.clip(round((rows / VECTORS_PER_CELL) ** 0.5), 1, min(MOST_CENTROIDS, len(x))))
        index = cls(_k_means(x[:, :half], k, rng), _k_means(x[:, half:], k, rng))
        x = x[rng.integers(0, len(x), 5_000)]
        away = rng.standard_normal(x.shape)
        away -= (away * x).sum(axis=1, keepdims=True) * x
        neighbours = cosine * x + (1 - cosine**2) ** 0.5 * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        a, b = index.distances(x)
        i, j = index.cell(neighbours)
        rows_ = np.arange(len(x))
        index.margin = float(np.quantile(a[rows_, i] + b[rows_, j] - a.min(axis=1) - b.min(axis=1), recall))
        return index

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return _distances(x[:, :half], self.left), _distances(x[:, half:], self.right)

    def cell(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.distances(x)
        return a.argmin(axis=1), b.argmin(axis=1)

    def searched(self, x: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which of the cells ``(left, right)`` at least one of the vectors ``x`` may search."""
        a, b = ((d - d.min(axis=1, keepdims=True)).min(axis=0) for d in self.distances(x))
        return a[left] + b[right] <= self.margin


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of numbers; a single number is doubled, so that every row has two halves."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy().reshape(len(column), -1)
    return x if x.shape[1] > 1 else np.repeat(x, 2, axis=1)


def _with_cell(vectors: DataFrame, index: MultiIndex) -> DataFrame:
    """Adds the nearest cell of every ``vector``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                i, j = index.cell(unit(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([pa.array((i * len(index.right) + j).astype(np.int64)), *batch.columns], names=["cell", *batch.schema.names])

    return vectors.mapInArrow(work, "cell long, " + ", ".join(f"{c} {kind}" for c, kind in vectors.dtypes))


class _Block:
    """Vectors of one file, ordered by cell."""

    def __init__(self, file: str, index: MultiIndex) -> None:
        files, path = fs.FileSystem.from_uri(file)
        with files.open_input_file(path) as source:
            rows = pq.read_table(source, columns=["cell", "id", "copies", "vector"])
        cell, ids, copies = (rows.column(c).to_numpy() for c in ("cell", "id", "copies"))
        order = np.lexsort((ids, cell))
        self.ids, self.copies, self.x = ids[order], copies[order], unit(_matrix(rows.column("vector")))[order]
        self.left, self.right = np.divmod(cell[order], len(index.right))


def _links(a: _Block, b: _Block, index: MultiIndex, cosine: float) -> pa.RecordBatch:
    """``(id, links, other)`` per linked vector of two blocks: its links between them and one vector that they lead to."""
    same = a is b
    ids, after = (a.ids, 0) if same else (np.concatenate([a.ids, b.ids]), len(a.ids))
    links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
    for at in range(0, len(a.ids), QUERIES_AT_ONCE):
        x = a.x[at:at + QUERIES_AT_ONCE]
        stored = np.flatnonzero(index.searched(x, b.left, b.right))
        if same:
            stored = stored[stored > at]
        q, s = np.nonzero(x @ b.x[stored].T >= cosine)
        q, s = q + at, stored[s]
        if same:
            q, s = q[s > q], s[s > q]
        if len(q):
            links += np.bincount(q, b.copies[s], len(ids)).astype(np.int64) + np.bincount(s + after, a.copies[q], len(ids)).astype(np.int64)
            labels = merge_labels(labels, q, s + after)
    linked = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[labels[linked]])], names=["id", "links", "other"])


def _block_links(blocks: DataFrame, index: MultiIndex, cosine: float) -> DataFrame:
    """:func:`_links` of every pair of blocks, a block with itself included."""
    names = sorted(blocks.inputFiles())
    pairs = len(names) * (len(names) + 1) // 2

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = np.triu_indices(len(names))
        held = {}
        for batch in batches:
            for pair in batch.column(0).to_pylist():
                wanted = first[pair], second[pair]
                held = {k: held[k] if k in held else _Block(names[k], index) for k in wanted}
                yield _links(*[held[k] for k in wanted], index, cosine)

    return blocks.sparkSession.range(0, pairs, 1, min(pairs, MOST_TASKS)).mapInArrow(work, "id long, links long, other long")


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row: links of at least ``cosine``.

    Null and zero vectors, and those with null or non-finite components, link
    with nothing. Vectors are compared with all others of their length, each
    length by an index of its own. Equal vectors are compared once and all count
    as links of each other. A row without an id has a null component and is
    kept. ``component_id`` is the smallest id reachable. ``table`` is read
    several times.
    """
    kind = "float" if "float" in dict(table.dtypes)[vector] else "double"
    # Adding zero turns -0.0 into 0.0, so that equal vectors also have equal texts.
    numbers = F.transform(F.col(vector).cast(f"array<{kind}>"), lambda v: v + F.lit(0).cast(kind))
    rows = table.select(F.col(id).cast("long").alias("id"), numbers.alias("vector"))
    finite = lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)
    sound = F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)
    # A table holds few lengths: one for each model that made its vectors.
    lengths = (rows.where(sound).groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.approx_count_distinct(F.xxhash64("vector")).alias("different"))
               .where("rows > 1").orderBy("n").collect())
    known = [_classes(rows.where(sound & (F.size("vector") == length["n"])), length["different"], cosine) for length in lengths]
    if known:
        keyed = rows.select("id", F.when(sound, _content("vector")).alias("content"))
        out = keyed.join(reduce(DataFrame.unionByName, known), "content", "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    else:
        out = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _content(vector: str) -> Column:
    """Short key of a vector's numbers, which moves through joins in its place."""
    return F.unhex(F.sha2(F.col(vector).cast("string").cast("binary"), 256))


def _classes(sound: DataFrame, different: int, cosine: float) -> DataFrame:
    """``(content, n_links, component_id)`` of the ``different`` sound vectors, about so many, of one length."""
    share = min(1.0, SAMPLE / different)
    sample = sound.select("vector").where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < share * 1_000_000).distinct()
    sample = sample.orderBy("vector").toPandas()["vector"]
    index = MultiIndex.fit(np.array([[*v] * (2 if len(v) == 1 else 1) for v in sample]), different, cosine)

    distinct = sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("content", _content("vector"))
    size = min(LARGEST_BLOCK, max(SMALLEST_BLOCK, different / FEWEST_BLOCKS))
    blocks = written(_with_cell(distinct, index).repartitionByRange(math.ceil(different / size), "cell", F.xxhash64("id")), "blocks")
    found = written(_block_links(blocks, index, cosine), "found")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found.where("id <> other"), "id", "other")
    return blocks.select("id", "copies", "content").join(links, "id", "left").join(component, "id", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
