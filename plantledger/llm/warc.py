"""Web archives: pages written as WARC records and read back as a table of payload chunks.

A record may be larger than a task's memory, so neither side holds one whole:
the writer compresses a payload piece by piece, and the reader returns rows of
``(record_id, chunk)`` with up to a chunk of data each, the bytes so far and the
digest so far.  A record's last chunk thus carries the size and the digest of
its full payload.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as files
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table, stored
from plantledger.session import run_dir

CHUNK_BYTES = 1 << 20
#: Payloads from this size on are stored once; later ones with the same digest refer to the first.
REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"


def _file_system(uri: str) -> tuple[files.FileSystem, str]:
    return files.FileSystem.from_uri(uri)


def _lines(*fields: tuple[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None).encode()


def _write_record(out: pa.NativeFile, row: dict, date: str) -> None:
    """One gzip member with a response, or a revisit that has the response's headers only."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", row["size"])) + b"\r\n"
    revisit = row["refers_to"] is not None
    url = None if row["url"] is None else quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")
    head = b"WARC/1.1\r\n" + _lines(
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{_ID}{row['id']}>"), ("WARC-Date", date),
        ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Refers-To", f"<{_ID}{row['refers_to']}>" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(http) + (0 if revisit else row["size"])))
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    out.write(pack.compress(head + b"\r\n" + http))
    if not revisit:
        payload = memoryview(row["payload"])
        for at in range(0, len(payload), CHUNK_BYTES):
            out.write(pack.compress(payload[at:at + CHUNK_BYTES]))
    out.write(pack.compress(b"\r\n\r\n") + pack.flush())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write every row of ``pages`` as a WARC record below ``folder``; returns ``path, records`` of each archive.

    Of payloads that are equal and have :data:`REVISIT_BYTES` or more, the row
    with the smallest id becomes a response and the others become revisits.  A
    NULL payload is empty.  Each partition becomes one archive, which appears
    under its name only when it is complete, so a task may run again.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    size, digest = F.octet_length("payload").cast("long").alias("size"), F.sha2("payload", 256).alias("digest")
    repeated = stored(rows.select("id", size, digest).where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                      .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-repeated")
    refers_to = F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to")
    records = rows.select("id", "url", "payload", size, digest).join(repeated, "digest", "left").select(
        "id", "url", "size", "digest", refers_to, F.when(refers_to.isNull(), F.col("payload")).alias("payload"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get(), 0
        store, base = _file_system(folder)
        store.create_dir(base, recursive=True)
        final, partial = f"{folder}/part-{task.partitionId():06d}.warc.gz", f"{base}/.part-{task.partitionId():06d}-{task.taskAttemptId()}"
        with store.open_output_stream(partial, compression=None) as out:
            for batch in batches:
                for at in range(batch.num_rows):
                    _write_record(out, {name: batch.column(k)[at].as_py() for k, name in enumerate(batch.schema.names)}, date)
                n += batch.num_rows
        store.move(partial, f"{base}/part-{task.partitionId():06d}.warc.gz")
        yield pa.RecordBatch.from_arrays([pa.array([final]), pa.array([n], pa.int64())], ["path", "records"])

    return stored(records.mapInArrow(work, "path string, records long"), "warc-files")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _chunks(stream: gzip.GzipFile, chunk_bytes: int) -> Iterator[dict]:
    """The rows of all records in an open archive."""
    while (line := stream.readline()):
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        head = _fields(stream)
        left = int(head["content-length"])
        if head["warc-type"] in ("response", "revisit"):
            start = stream.tell()
            stream.readline()
            http = _fields(stream)
            left -= stream.tell() - start
            row = {"record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"], "url": head.get("warc-target-uri"),
                   "refers_to": (head.get("warc-refers-to") or "").strip("<>") or None,
                   "declared_bytes": int(http.get("content-length", left)),
                   "declared_digest": head.get("warc-payload-digest", "").removeprefix("sha256:")}
            seen, chunk, digest = 0, 0, hashlib.sha256()
            while True:
                data = stream.read(min(chunk_bytes, left))
                if left and not data:
                    raise EOFError(f"record {row['record_id']} ends early")
                left, seen = left - len(data), seen + len(data)
                digest.update(data)
                yield row | {"chunk": chunk, "data": data, "bytes_so_far": seen, "digest_so_far": digest.copy().hexdigest(), "last": not left}
                if not left:
                    break
                chunk += 1
        while left:
            left -= len(stream.read(min(chunk_bytes, left))) or left


_CHUNK = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                    ("declared_bytes", pa.int64()), ("declared_digest", pa.string()), ("chunk", pa.int64()), ("data", pa.binary()),
                    ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of all records in the archives that column ``path`` lists, as rows of one chunk each.

    An empty payload, and that of a revisit, is one empty chunk.  The declared
    size and digest are those of the full payload for revisits too.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            store, base = _file_system(path)
            rows, size = [], 0
            with store.open_input_stream(base, compression=None) as raw, gzip.open(raw) as stream:
                for row in _chunks(stream, chunk_bytes):
                    rows.append(row)
                    size += len(row["data"]) + 500
                    if size >= 8 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _CHUNK)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _CHUNK)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(work, "record_id string, record_type string, url string, refers_to string, declared_bytes long, declared_digest "
                                   "string, chunk long, data binary, bytes_so_far long, digest_so_far string, last boolean")


def record_number(name: str) -> Column:
    """The id a record was written under."""
    return F.substring_index(name, ":", -1).cast("long")


def run_archive_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page archived and read back, with the size and digest of its payload and the response a revisit refers to."""
    archives = write_archives(read_table(spark, data_dir, "pages"), run_dir(spark, "warc"))
    last, response = read_archives(archives).where("last"), F.col("record_type") == "response"
    return last.select(record_number("record_id").alias("page_id"),
                       F.when(response, F.col("bytes_so_far")).otherwise(F.col("declared_bytes")).alias("payload_bytes"),
                       F.when(response, F.col("digest_so_far")).otherwise(F.col("declared_digest")).alias("payload_digest"),
                       "record_type", record_number("refers_to").alias("refers_to"))


#: The same table without archives, for comparison in tests.
ARCHIVE_ROUNDTRIP_SQL = """
WITH p AS (SELECT page_id, strlen(coalesce(html, '')) AS n, sha256(coalesce(html, '')) AS digest FROM pages),
f AS (SELECT *, CASE WHEN n >= 100 THEN min(page_id) OVER (PARTITION BY digest) ELSE page_id END AS first FROM p)
SELECT page_id, n AS payload_bytes, digest AS payload_digest,
       CASE WHEN page_id = first THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> first THEN first END AS refers_to FROM f
"""
