"""Whitened principal components of embeddings.

Entries are put on a grid of whole numbers, so sums are exact whatever the
order of tasks. The distinct vectors are the fit list: one pass sums them, one
adds up centred products, and the driver decomposes that matrix, whose size
depends on the vector length alone. All rows are then projected in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import written
from .symmetric import leading_vectors

GRID, ROWS_AT_ONCE = 256, 10_000


@dataclass
class Whitening:
    """Fit of the vectors of one length."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array(self.sums, dtype=np.float64) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.vectors / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Exact squared distance of ``n x`` from the sum of all fitted vectors."""
        reach = self.n * max(int(x.max()), -int(x.min())) + max(map(abs, self.sums))
        exact = np.int64 if len(self.sums) * reach**2 < 2**63 else object
        away = x.astype(exact) * self.n - np.array(self.sums, dtype=exact)
        total = (away * away).sum(axis=1)
        return pa.array(total.tolist(), pa.decimal128(38, 0))


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Batches cut into runs of vectors (column ``x``) of one length, as matrices."""
    for whole in batches:
        sizes = np.asarray(whole.column("x").value_lengths())
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            for at in range(0, len(rows), ROWS_AT_ONCE):
                part = whole.take(pa.array(rows[at:at + ROWS_AT_ONCE]))
                yield size, part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(fit: DataFrame, products: Callable[[int, np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """Sums over the fit list of a matrix that ``products`` makes from each batch, per vector length.

    Tasks add up their own rows first; Spark adds up the tasks' matrices entry by entry.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for size, _, x in _by_length(batches):
            part = products(size, x)
            totals[size] = totals[size] + part if size in totals else part
        for size, total in totals.items():
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_pylist([{"size": size, "i": i, "row": row.tolist()}])

    parts = fit.mapInArrow(work, f"size long, i long, row array<{kind}>")
    sums = parts.select("size", "i", F.posexplode("row").alias("j", "v")).groupBy("size", "i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = {}
    for size, rows in sums.groupby("size"):
        out[size] = np.zeros((rows["i"].max() + 1, rows["j"].max() + 1), dtype=rows["v"].dtype)
        out[size][rows["i"], rows["j"]] = rows["v"]
    return out


def fit_whitening(fit: DataFrame, components: int) -> dict[int, Whitening]:
    """Fits per vector length from a table of distinct vectors ``x`` of whole numbers.

    Directions without variance are left out.
    """
    totals = _summed(fit, lambda size, x: np.append(x.sum(axis=0), len(x))[None, :], "long")
    models = {size: Whitening(int(t[0, -1]), t[0, :-1].tolist(), np.zeros((size, 0)), np.zeros(0), 0.0) for size, t in totals.items()}

    def covariance(size: int, x: np.ndarray) -> np.ndarray:
        centred = models[size].centred(x)
        return centred.T @ centred

    for size, total in _summed(fit, covariance, "double").items():
        model = models[size]
        matrix = (total + total.T) / 2 / model.n
        values, vectors = leading_vectors(matrix, components)
        sound = values > size * np.finfo(np.float64).eps * max(values[0], 0)
        signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
        model.values, model.vectors, model.trace = values[sound], (vectors * signs)[:, sound], float(np.trace(matrix))

    def whitened(size: int, x: np.ndarray) -> np.ndarray:
        w = models[size].project(x)
        return w.T @ w

    for size, total in _summed(fit, whitened, "double").items():
        models[size].identity_error = float(np.abs(total / models[size].n - np.eye(len(total))).max(initial=0))
    return models


def whiten(table: DataFrame, components: int = 4, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)`` per row and component.

    Entries become ``floor(256 c)``. Null vectors and those with null or
    non-finite entries are dropped, empty ones have no component. Vectors of
    different lengths are fitted apart. Rows that repeat a vector count once in
    the fit and all get its result. Components run from 1 by falling variance;
    those without variance are left out, so equal vectors alone give no row.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = (table.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("vector").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
            .select("id", F.transform("vector", lambda c: F.floor(c * GRID)).alias("x")))
    models = fit_whitening(written(rows.select("x").distinct(), "fit"), components)
    kind = dict(rows.dtypes)["id"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, batch, x in _by_length(batches):
            model = models[size]
            k = len(model.values)
            row = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, model.n)),
                 model.deviation(x).take(row), pa.array(model.project(x).ravel()), pa.array(np.tile(model.values / model.trace, len(x)) if k else np.zeros(0)),
                 pa.array(np.full(len(x) * k, model.identity_error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(work, f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
