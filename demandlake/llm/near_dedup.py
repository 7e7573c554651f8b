"""Near-duplicate documents by b-bit MinHash, exact in its links.

1. Every text becomes its set of word shingles; texts with equal sets are
   folded into one representative before anything is compared.
2. ``HASHES`` minima per set give ``BANDS`` band keys and a packed signature of
   the low ``BITS`` bits of every minimum (32 bytes). Documents that share a
   band key are candidates; their similarity is estimated by counting equal bit
   groups, corrected for chance matches.
3. Candidates form clusters. Within a cluster the full shingle sets decide each
   link, so no link rests on an estimate.

Pairs are never listed: a task returns at most one row per document it saw,
which keeps the components. Buckets and clusters too large for one task are cut
into blocks, and pairs of blocks are compared in separate tasks.

A link of exactly the threshold similarity 0.75 is missed with a probability of
about 5e-6 by the bands and 1e-5 by the estimate's margin.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merge_labels
from .scratch import spread, written
from .shingles import mix, shingle_sets

BANDS, BAND_ROWS, BITS = 32, 4, 2
HASHES = BANDS * BAND_ROWS
SIMILARITY = 0.75
#: Below the threshold by more than four standard deviations of the estimate.
MARGIN = 0.2
BUCKET_BLOCK = 4096
CLUSTER_BLOCK_SHINGLES = 2_000_000

_RNG = np.random.default_rng(77)
_FACTOR = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFT = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32)
_BAND = _RNG.integers(0, 2**64, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
_PAIRS = np.uint64(0x5555555555555555)

SIGNATURES = "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def minima(flat: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``HASHES`` minima of each non-empty set (rows of ``counts`` above zero)."""
    high = (flat >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.empty((HASHES, len(starts)), dtype=np.uint32)
    for k in range(HASHES if len(starts) else 0):
        out[k] = np.minimum.reduceat(high * _FACTOR[k] + _SHIFT[k], starts)
    return out.T


def pack(low: np.ndarray) -> np.ndarray:
    """Pack the low ``BITS`` bits of the minima of each row into 64-bit words."""
    per = 64 // BITS
    bits = (low & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(len(low), -1, per)
    return np.bitwise_or.reduce(bits << (np.arange(per, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, corrected for matches by chance."""
    x = a ^ b
    differ = np.bitwise_count((x | (x >> np.uint64(1))) & _PAIRS).sum(axis=-1, dtype=np.int64)
    chance = 2.0**-BITS
    return (1 - differ / HASHES - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])
    lists = lambda rows: pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.view(np.int64).ravel())
    for batch in batches:
        for at, to, flat, counts in shingle_sets(batch.column(1)):
            full = counts > 0
            low = minima(flat, counts)
            bands, sketch = np.zeros((len(counts), BANDS), np.uint64), np.zeros((len(counts), HASHES * BITS // 64), np.uint64)
            bands[full] = mix((low.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64) * _BAND).sum(axis=2))
            sketch[full] = pack(low)
            sums = np.zeros((2, len(counts)), np.uint64)
            if full.any():
                starts = (np.cumsum(counts) - counts)[full]
                sums[0, full] = np.add.reduceat(flat, starts)
                sums[1, full] = np.add.reduceat(mix(flat + np.uint64(1)), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, to - at), pa.array(counts), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)), lists(bands), lists(sketch)], schema=schema)


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Re-cut sorted batches so that rows with equal first ``keys`` columns stay together."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        new = np.zeros(batch.num_rows, dtype=bool)
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is not None and last != tuple(c[0] for c in cols)
        last = tuple(c[-1] for c in cols)
        cuts = np.flatnonzero(new)
        if len(cuts):
            held.append(batch.slice(0, int(cuts[-1])))
            yield pa.Table.from_batches(held)
            held = [batch.slice(int(cuts[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _stars(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    own = labels != np.arange(len(labels))
    return pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[labels[own]])], names=["a", "b"])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links by estimate inside each bucket (or pair of its blocks), as stars."""
    for rows in _whole_groups(batches, 2):
        key, pair = (rows.column(k).to_numpy() for k in (0, 1))
        ids = rows.column("id").to_numpy()
        sketch = np.stack([rows.column(f"s{k}").to_numpy() for k in range(HASHES * BITS // 64)], axis=1).view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])]))
        sizes = np.diff(np.append(starts, len(ids)))
        left = np.repeat(starts + sizes, sizes) - np.arange(len(ids)) - 1
        labels = np.arange(len(ids))
        small = np.repeat(sizes <= 32, sizes)
        found = []
        for step in range(1, 32):
            i = np.flatnonzero(small & (left >= step))
            if not len(i):
                break
            i = i[estimate(sketch[i], sketch[i + step]) >= SIMILARITY - MARGIN]
            found.append(np.stack([i, i + step]))
        if found:
            labels = merge_labels(labels, *np.concatenate(found, axis=1))
        for at, n in zip(starts[sizes > 32].tolist(), sizes[sizes > 32].tolist()):
            own, bits = np.arange(n), sketch[at:at + n]
            for i in range(n - 1):
                j = i + 1 + np.flatnonzero(own[i + 1:] != own[i])
                j = j[estimate(bits[j], bits[i]) >= SIMILARITY - MARGIN]
                if len(j):
                    own = merge_labels(own, np.full(len(j), i), j)
            labels[at:at + n] = own + at
        yield _stars(ids, labels)


def exact_links(sets: list[np.ndarray]) -> np.ndarray:
    """Labels of sets linked by an exact similarity of at least ``SIMILARITY``.

    Each set is compared with all sets it is not yet joined to, by marking its
    members in a table over the group's own vocabulary.
    """
    n = len(sets)
    labels, sizes = np.arange(n), np.array([len(s) for s in sets])
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return labels if 4 * both < 3 * (sizes.sum() - both) else np.zeros(2, dtype=np.int64)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    starts, marked = ends - sizes, np.zeros(len(flat) and int(flat.max()) + 1, dtype=np.uint8)
    for i in range(n - 1):
        other = np.flatnonzero(labels[i + 1:] != labels[i]) + i + 1
        other = other[4 * np.minimum(sizes[other], sizes[i]) >= 3 * np.maximum(sizes[other], sizes[i])]
        if not len(other):
            continue
        mine = flat[starts[i]:ends[i]]
        marked[mine] = 1
        if 4 * len(other) > n:
            both = np.add.reduceat(marked[flat], starts, dtype=np.int64)[other]
        else:
            both = np.array([np.count_nonzero(marked[flat[starts[j]:ends[j]]]) for j in other])
        marked[mine] = 0
        other = other[4 * both >= 3 * (sizes[i] + sizes[other] - both)]
        labels = merge_labels(labels, np.full(len(other), i), other)
    return labels


def _cluster_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links inside each cluster (or pair of its blocks), as stars."""
    def hashed() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, flat, counts in shingle_sets(batch.column("text")):
                sets = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]), flat.view(np.int64))
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], sets], names=["cluster", "pair", "id", "set"])

    for rows in _whole_groups(hashed(), 2):
        rows = rows.combine_chunks()
        key, pair, ids = (rows.column(k).to_numpy() for k in range(3))
        sets = rows.column("set").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((key[1:] != key[:-1]) | (pair[1:] != pair[:-1])) + 1
        labels = np.arange(len(ids))
        for at, to in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
            if to - at > 1:
                labels[at:to] = exact_links([s.view(np.uint64) for s in sets[at:to]]) + at
        yield _stars(ids, labels)


def _block_pairs(blocks: Column, id: Column) -> Column:
    """Numbers of the block pairs that a row belongs to when its group is cut into ``blocks``."""
    own = F.pmod(F.xxhash64(id), blocks)
    return F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                       lambda other: F.least(own, other) * blocks + F.greatest(own, other))


def _linked(df: DataFrame, work: Callable) -> DataFrame:
    return df.mapInArrow(work, "a long, b long")


def signatures(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shingle count, set fingerprint, band keys and packed signature per row."""
    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(_signatures, SIGNATURES)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of near-duplicate texts: ``(id, n_shingles, component_id, kept)``.

    One row per input row. ``component_id`` is the smallest id reachable over
    links, ``kept`` marks the rows that carry it. Empty and null texts link with
    nothing. A row without an id links with nothing, has a null component and is
    kept. Rows that repeat an id count as one document with several texts.
    """
    signed = written(signatures(docs, id, text), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    same_set = written(usable.groupBy("set_a", "set_b").agg(F.min("id").alias("rep")), "sets")

    reps = usable.join(same_set.select(F.col("rep").alias("id")).distinct(), "id", "left_semi")
    keys = reps.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BUCKET_BLOCK)
    members = (keys.join(shared, "key")
               .select("key", F.explode(_block_pairs(blocks, F.col("id"))).alias("pair"), "id")
               .join(reps.select("id", *[F.col("sketch")[k].alias(f"s{k}") for k in range(HASHES * BITS // 64)]), "id")
               .select("key", "pair", "id", *[f"s{k}" for k in range(HASHES * BITS // 64)]))
    near = connected_components(_linked(spread(members, "key", "pair").sortWithinPartitions("key", "pair"), _bucket_links))

    cluster = near.unionByName(near.select(F.col("component").alias("id"), "component").distinct())
    sized = cluster.join(reps.groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
    blocks = F.ceil(F.sum("n").cast("double") / CLUSTER_BLOCK_SHINGLES).alias("blocks")
    placed = written(sized.join(sized.groupBy("component").agg(blocks), "component")
                     .select("id", F.col("component").alias("cluster"), F.explode(_block_pairs(F.col("blocks"), F.col("id"))).alias("pair")), "clusters")
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    members = spread(placed.join(texts, "id").select("cluster", "pair", "id", "text"), "cluster", "pair")
    linked = connected_components(_linked(members.sortWithinPartitions("cluster", "pair"), _cluster_links))

    classes = same_set.join(linked, F.col("rep") == F.col("id"), "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component"))
    found = signed.select("id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return found.select("id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
