"""Write pages as WARC archives and read such archives back.

Every record is a gzip member of its own, so a reader can start at any record
and a damaged one costs no other.  Of pages with equal payloads the one with
the smallest id is stored as a response; the others become revisit records
that name it and carry only their HTTP headers.

Archives go to a folder that all executors share, through the file system its
URI names.  A finished task reports its files; those of a lost attempt are not
in that list and are never read.  The reader works through an archive from
front to back, unpacks it piece by piece, takes as many bytes as each record
declares, and checks the digests of what it got.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.sources.files import cut_lineage, read_table, shared_folder, spread

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 18
RECORD_ID = "urn:page:"
_END = b"\r\n\r\n"

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, digest_ok boolean, payload binary"
)


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record, not yet compressed."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + _END


def unpacked_members(stream, size: int = READ_BYTES) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as the pieces it unpacks to.

    A member has to be read to its end before the next one.
    """
    rest = stream.read(size)

    def pieces() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            data = rest or stream.read(size)
            if not data:
                raise ValueError("the archive ends within a record")
            piece = member.decompress(data, size)
            rest = member.unused_data if member.eof else member.unconsumed_tail
            if piece:
                yield piece
        rest = rest or stream.read(size)

    while rest:
        yield pieces()


@dataclass
class Record:
    """A record's headers by lower-case name, its block, and whether the block's digest is right."""

    headers: dict[str, str]
    block: bytes
    digest_ok: bool


def _headers(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_records(stream) -> Iterator[Record]:
    """The records of an archive in order, each framed by its declared length."""
    for pieces in unpacked_members(stream):
        data = bytearray()
        while (end := data.find(_END)) < 0:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("a record without the end of its headers")
            data += piece
        if not data.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = _headers(bytes(data[:end]))
        length = int(headers["content-length"])
        del data[: end + len(_END)]
        for piece in pieces:
            data += piece
        if data[length:] != _END:
            raise ValueError(f"{headers.get('warc-record-id')}: the block is not {length} bytes long")
        block = bytes(data[:length])
        expected = headers.get("warc-block-digest")
        yield Record(headers, block, expected is None or expected == f"sha1:{digest(block)}")


def _page_row(found: Record) -> dict:
    head, _, payload = found.block.partition(_END)
    revisit = found.headers["warc-type"] == "revisit"
    declared = found.headers["warc-payload-digest"].removeprefix("sha1:")
    number = lambda name: int(found.headers[name].strip("<>").removeprefix(RECORD_ID))
    return {
        "page_id": number("warc-record-id"),
        "url": found.headers.get("warc-target-uri"),
        "record_type": found.headers["warc-type"],
        "refers_to": number("warc-refers-to") if revisit else None,
        "payload_bytes": int(_headers(head)["content-length"]) if revisit else len(payload),
        "payload_digest": declared,
        "digest_ok": found.digest_ok and (revisit or declared == digest(payload)),
        "payload": None if revisit else payload,
    }


def write_archives(
    pages: DataFrame, folder: str, *, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES, date: str = "2020-01-01T00:00:00Z"
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to new archives in ``folder``.

    Payloads are the pages' UTF-8 bytes; a null page is empty.  Payloads of
    fewer than ``min_bytes`` are always stored.  Rows without a ``page_id``
    cannot be named and are left out; rows that repeat an id become revisits
    of it if their payload is the same.  Returns the written files: ``path``,
    ``records`` and ``bytes``.
    """
    pages = pages.filter("page_id is not null").select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    keyed = spread(pages).withColumn("key", F.sha1(F.col("html").cast("binary")))
    copies = keyed.filter(F.octet_length("html") >= min_bytes).groupBy("key").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1").drop("n")
    named = keyed.join(copies, "key", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        task = TaskContext.get()
        files, out = [], None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to")), strict=True):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                if out is None or files[-1][2] >= archive_bytes:
                    if out:
                        out.close()
                    name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{len(files):03d}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    files.append([f"{folder}/{name}", 0, 0])
                member = zlib.compressobj(level=5, wbits=31)
                data = member.compress(record(page_id, url, html.encode(), refers_to, date)) + member.flush()
                out.write(data)
                files[-1][1] += 1
                files[-1][2] += len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*files, strict=True)], names=["path", "records", "bytes"])

    return cut_lineage(named.mapInArrow(write, "path string, records bigint, bytes bigint"))


def read_archives(files: DataFrame) -> DataFrame:
    """The records of the archives named in the column ``path``, one row each.

    ``payload`` is null for revisits, whose length and digest are those their
    headers declare.  ``digest_ok`` is false where a digest does not match
    the bytes; an archive that breaks off or has no WARC records is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("digest_ok", pa.bool_()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as stream:
                    for found in read_records(stream):
                        rows.append(_page_row(found))
                        size += len(found.block) + 500
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=kind)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=kind)

    paths = files.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD_SCHEMA)


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    folder = f"{shared_folder(spark)}/spendscope/page_archives/{uuid.uuid4().hex}"
    files = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "digest_ok"
    )
