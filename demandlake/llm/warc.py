"""WARC archives with revisit records for payloads that repeat.

Records are matched by payload digest before anything is written: only digests
and ids are shuffled for that. The smallest id of a digest is written as a
response, the others as revisits that name it, each with fresh headers. Every
record is a gzip member of its own, so archives can be read from any record.
"""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 100
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:record:"
_READ = 1 << 20


def resolve_revisits(pages: DataFrame, id: str = "page_id", payload: str = "html", url: str = "url") -> DataFrame:
    """``(id, url, payload, digest, refers_to)``: which earlier record each row repeats.

    Payloads under ``LEAST_BYTES`` bytes are never revisits. Rows that repeat
    the smallest id of their payload are all responses. Null payloads are
    empty; a null id is a response.
    """
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(payload).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    headers = rows.select("id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("n")).where(f"n >= {LEAST_BYTES} and id is not null")
    first = headers.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = headers.join(first, "digest").where("id > refers_to").select("id", F.col("digest").alias("of"), "refers_to").distinct()
    with_digest = rows.withColumn("digest", F.sha2("payload", 256))
    return (with_digest.join(revisits, (with_digest.id == revisits.id) & (F.col("digest") == F.col("of")), "left")
            .select(with_digest.id, "url", "payload", "digest", "refers_to"))


def _header_value(value: str) -> str:
    """A value on one line: control characters and blanks are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def record(id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit holds the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{'' if id is None else id}>",
             f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, **columns: str) -> DataFrame:
    """Write rows as ``part-*.warc.gz`` into the new ``folder``; returns file names and record counts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        own, count = f"{path}/_{name}-{uuid.uuid4().hex}", 0
        with files.open_output_stream(own, compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    out.write(gzip.compress(record(*[v.as_py() for v in row]), 6, mtime=0))
                    count += 1
        if not count:
            files.delete_file(own)
            return
        files.move(own, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist([{"file": name, "records": count}])

    resolve_revisits(pages, **columns).mapInArrow(work, "file string, records long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def _members(files: fs.FileSystem, path: str) -> Iterator[bytes]:
    """The gzip members of an archive, one at a time."""
    with files.open_input_stream(path, compression=None) as f:
        data = f.read(_READ)
        while data:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                parts.append(member.decompress(data))
                data = member.unused_data or (b"" if member.eof else f.read(_READ))
                if not data and not member.eof:
                    raise EOFError(f"{path} ends within a record")
            yield b"".join(parts)
            data = data or f.read(_READ)


def parse_record(data: bytes) -> dict:
    """Fields of a record; ``payload`` is None for revisits."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(v) if (v := fields.get(name, "")[len(RECORD_ID) + 1:-1]) else None
    kind = fields["WARC-Type"]
    return {"id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "refers_to": number("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """One row per record of all archives in ``folder``, with or without payloads."""
    wanted = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), *([("payload", pa.binary())] if payload else [])])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                for data in _members(files, f"{path}/{name}"):
                    rows.append(parse_record(data))
                    size += len(data) if payload else 200
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=wanted)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=wanted)

    names = spark.read.parquet(f"{folder}/manifest").select("file")
    spread = names.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file")
    return spread.mapInArrow(work, "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long" + ", payload binary" * payload)
