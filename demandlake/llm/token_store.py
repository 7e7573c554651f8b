"""Token ids of documents in binary shards with a minimal perfect hash index.

A store is a folder with, per shard,

* ``<name>.ids``: the ids of its documents one after another, little-endian
  unsigned integers of 2 bytes (4 if the vocabulary needs them), each document
  closed by the end id;
* ``<name>.index``: a NumPy archive with the document keys, the start of every
  document, and a minimal perfect hash from key to document with an 8-bit
  fingerprint per slot that turns away nearly all foreign keys unread.

``manifest`` is a Parquet table with one row per shard. Shards are ranges of
the key, or of another order such as that of training, in ascending order, so
the whole store reads as one sequence.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shingles import mix
from .word_ids import word_encoder

SLOTS_PER_KEY = 1.3


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys in rounds of shrinking bit tables.

    In each round the keys that share a slot with no other key are placed; the
    rest go on to the next round. A key's number is its slot's rank among all
    taken slots.
    """

    def __init__(self, taken: np.ndarray, sizes: np.ndarray) -> None:
        self.taken, self.sizes = taken, sizes
        self.rank = np.concatenate([[0], np.cumsum(taken)])

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            slots = cls._slots(keys, len(levels), size := int(len(keys) * SLOTS_PER_KEY) + 1)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, bool), np.array([len(x) for x in levels], dtype=np.int64))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key, -1 for keys that fall through every round."""
        out, open_, base = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = self._slots(keys[open_], level, size) + base
            hit = self.taken[at]
            out[open_[hit]] = self.rank[at[hit]]
            open_, base = open_[~hit], base + size
        return out


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys + np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype(np.uint8)


def index_bytes(keys: np.ndarray, known: np.ndarray, starts: np.ndarray, width: int) -> bytes:
    """Index of a shard from its documents' keys (``known``: not null) and starts."""
    distinct, first = np.unique(keys[known].view(np.uint64), return_index=True)
    table = PerfectHash.build(distinct)
    place = table.find(distinct)
    row, mark = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.uint8)
    row[place], mark[place] = np.flatnonzero(known)[first], _fingerprint(distinct)
    out = BytesIO()
    np.savez(out, keys=keys, known=known, starts=starts, taken=np.packbits(table.taken), sizes=table.sizes, row=row, mark=mark, width=width)
    return out.getvalue()


class Shard:
    """Keyed access to one shard."""

    def __init__(self, folder: str, name: str) -> None:
        self.files, self.path = fs.FileSystem.from_uri(folder)
        self.name = f"{self.path}/{name}"
        with self.files.open_input_stream(f"{self.name}.index") as f:
            index = np.load(BytesIO(f.read()))
        self.keys, self.known, self.starts, self.row, self.mark = (index[k] for k in ("keys", "known", "starts", "row", "mark"))
        self.dtype = np.dtype(f"<u{int(index['width'])}")
        self.hash = PerfectHash(np.unpackbits(index["taken"], count=int(index["sizes"].sum())).astype(bool), index["sizes"])

    def find(self, key: int) -> int | None:
        """First document with this key, or None."""
        k = np.array([key], dtype=np.int64)
        slot = int(self.hash.find(k.view(np.uint64))[0])
        if slot < 0 or self.mark[slot] != _fingerprint(k.view(np.uint64))[0] or self.keys[self.row[slot]] != key:
            return None
        return int(self.row[slot])

    def ids(self, key: int) -> np.ndarray | None:
        """Token ids of the document with this key, read from its place in the file."""
        row = self.find(key)
        if row is None:
            return None
        with self.files.open_input_file(f"{self.name}.ids") as f:
            f.seek(int(self.starts[row]) * self.dtype.itemsize)
            return np.frombuffer(f.read(int(self.starts[row + 1] - self.starts[row]) * self.dtype.itemsize), self.dtype)

    def documents(self) -> Iterator[np.ndarray]:
        """Token ids of all documents in order, without holding the whole file."""
        with self.files.open_input_stream(f"{self.name}.ids", buffer_size=1 << 20) as f:
            for n in np.diff(self.starts).tolist():
                yield np.frombuffer(f.read(n * self.dtype.itemsize), self.dtype)


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id: str = "doc_id", text: str = "text",
                order: Sequence[Column] = ()) -> DataFrame:
    """Encode whole texts and write them as a store into the new ``folder``.

    Returns the manifest. Documents follow one another by ``order``, or by key
    with nulls first if there is none; the index is by key either way. Null and
    empty texts hold the end id only. Rows that repeat a key are all written;
    the index leads to the first of them. Rows with a null key can't be looked up. A task writes under a
    name of its own and then renames, so a repeated task leaves whole files.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = encoder.dtype.itemsize
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"shard-{TaskContext.get().partitionId():06d}"
        own = f"{path}/_{name}-{uuid.uuid4().hex}"
        keys, sizes = [], []
        with files.open_output_stream(f"{own}.ids", buffer_size=1 << 20) as out:
            for batch in batches:
                keys.append(batch.column(0))
                for ids, ends in encoder.encode(batch.column(1)):
                    out.write(np.insert(ids, ends, end_id).tobytes())
                    sizes.append(np.diff(ends, prepend=0) + 1)
        if not sizes:
            files.delete_file(f"{own}.ids")
            return
        keys = pa.chunked_array(keys).combine_chunks()
        known = ~np.asarray(keys.is_null())
        starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        numbers = np.asarray(keys.fill_null(0))
        with files.open_output_stream(f"{own}.index") as out:
            out.write(index_bytes(numbers, known, starts, width))
        for kind in ("ids", "index"):
            files.move(f"{own}.{kind}", f"{path}/{name}.{kind}")
        low, high = (int(end(numbers[known])) if known.any() else None for end in (np.min, np.max))
        yield pa.RecordBatch.from_pylist([{"shard": name, "first_key": low, "last_key": high, "documents": len(keys), "ids": int(starts[-1])}])

    key = F.col(id).cast("long")
    places = {f"place_{k}": c for k, c in enumerate(order or [key])}
    by = [F.col(c).asc_nulls_first() for c in places]
    rows = docs.select(key.alias("key"), F.col(text).cast("string").alias("text"), *[c.alias(name) for name, c in places.items()])
    ranged = rows.repartitionByRange(shards, *by).sortWithinPartitions(*by).select("key", "text")
    manifest = ranged.mapInArrow(work, "shard string, first_key long, last_key long, documents long, ids long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32)`` per document, read from the files.

    ``start`` counts the ids of all documents before it; the checksum is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.select("shard", before.alias("base")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(folder, name)
                sums = np.fromiter((zlib.crc32(ids.astype("<u4")) for ids in shard.documents()), dtype=np.int64, count=len(shard.keys))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys, mask=~shard.known), pa.array(shard.starts[:-1] + base), pa.array(np.diff(shard.starts)), pa.array(sums)],
                    names=["key", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(work, "key long, start long, n_tokens long, ids_crc32 long")


def lookup(spark: SparkSession, folder: str, key: int) -> np.ndarray | None:
    """Token ids of one document, or None if the store doesn't hold its key."""
    for row in spark.read.parquet(f"{folder}/manifest").where((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        ids = Shard(folder, row.shard).ids(key)
        if ids is not None:
            return ids
    return None
