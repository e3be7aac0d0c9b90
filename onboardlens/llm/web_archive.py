"""Web archives (WARC) written by Spark tasks, with a two-level capture index to read them by.

Each task writes one archive file with a gzip member for each record, so any
record can be read alone.  The index sorts captures by their URL key, whose
host is reversed (``org,example)/path``), into compressed blocks, and keeps the
first key of each block in a sparse directory.  A lookup searches the
directory, then one block, and reads only the bytes of its captures.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onboardlens.llm.tables import stored
from onboardlens.session import work_dir

#: Captures in a block of the index.
BLOCK = 2000
_CAPTURE = pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_BLOCK = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("captures", pa.int32()), ("block", pa.binary())])
_PAGE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                   ("refers_to", pa.int64())])
_EMPTY_DATE = "1970-01-01T00:00:00Z"


def url_key(url: str | None) -> str:
    """A URL's sort key: its host reversed and lower-cased, then path and query."""
    text = url or ""
    try:
        parts = urlsplit(text if "://" in text else f"//{text}")
        host, port = (parts.hostname or "").lower(), parts.port
    except ValueError:
        return text
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
    return key + (f"?{parts.query}" if parts.query else "")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """A response record with the payload, or a revisit record that refers to page ``first``."""
    kind = "response" if first is None else "revisit"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>",
            f"WARC-Date: {_EMPTY_DATE}", f"WARC-Target-URI: {''.join((url or '').splitlines())}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(first))}>", f"X-Payload-Length: {len(payload)}",
                 f"X-Refers-To-Page: {first}"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record and its payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    return headers, rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def _system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    return pafs.FileSystem.from_uri(folder.removeprefix("file://").removeprefix("file:"))


def _written(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _system(folder)
        name, offset = f"{path}/{uuid.uuid4().hex}.warc.gz", 0  # a repeated task writes a new file, and only its rows count
        system.create_dir(path)
        with system.open_output_stream(name, compression=None) as file:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    member = gzip.compress(_record(page["page_id"], page["url"], (page["html"] or "").encode(), page["first"]), 1, mtime=0)
                    file.write(member)
                    rows.append({"key": url_key(page["url"]), "page_id": page["page_id"], "file": name, "offset": offset, "length": len(member)})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, _CAPTURE)
    return run


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted captures into compressed blocks of one line each."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = [[c[n] for n in _CAPTURE.names] for c in batch.slice(at, BLOCK).to_pylist()]
            yield pa.RecordBatch.from_pylist([{"first_key": part[0][0], "last_key": part[-1][0], "captures": len(part),
                                               "block": zlib.compress("\n".join(map(json.dumps, part)).encode())}], _BLOCK)


def write_archives(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the index blocks.

    Of pages whose payloads (the html in UTF-8; null: empty) are equal and have
    at least ``least`` bytes, the one with the smallest page_id is a response
    and the others are revisits of it.  Rows that share that page_id, or have
    none, are responses as well.  Files go to a new folder under the session's
    shared checkpoint folder.
    """
    folder = work_dir(pages.sparkSession, "archives")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn(
        "digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    first = pages.where(F.octet_length(F.coalesce("html", F.lit(""))) >= least).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    typed = pages.join(first, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") > F.col("first"), F.col("first")).alias("first"))
    captures = stored(typed.mapInArrow(_written(folder),
                                        "key string, page_id long, file string, offset long, length long"), "captures")
    return stored(captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                  .mapInArrow(_blocks, "first_key string, last_key string, captures int, block binary"), "capture-index")


def _entries(block: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = _system(folder)
        for batch in batches:
            for block in batch.column("block").to_pylist():
                rows, name, file = [], None, None
                for _, page_id, path, offset, length in sorted(_entries(block), key=lambda e: (e[2], e[3])):
                    if path != name:
                        name, file = path, system.open_input_file(path)
                    headers, payload = parse_record(file.read_at(length, offset))
                    first = headers.get("X-Refers-To-Page")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if first is None and digest != _digest(payload):
                        raise ValueError(f"{path} at {offset}: the payload does not match its digest")
                    rows.append((page_id, int(headers.get("X-Payload-Length", len(payload))), digest, headers["WARC-Type"],
                                 None if first is None else int(first)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PAGE)], schema=_PAGE)
    return run


def read_archives(index: DataFrame) -> DataFrame:
    """Read every indexed capture back: (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Responses are checked against their digests.
    """
    return index.select("block").mapInArrow(
        _read(work_dir(index.sparkSession, "archives")),
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def find_captures(index: DataFrame, urls: list[str]) -> list[tuple[str, int | None, dict[str, str], bytes]]:
    """The captures of a few URLs: (url, page_id, headers, payload), in order of page_id.

    Only the blocks whose key range has a URL are read, and of the archives
    only the captures' own bytes.
    """
    (system, _), out = _system(work_dir(index.sparkSession, "archives")), []
    for url in urls:
        key = url_key(url)
        for row in index.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).select("block").toLocalIterator():
            entries = _entries(row.block)
            for _, page_id, path, offset, length in entries[bisect.bisect_left(entries, key, key=lambda e: e[0]):
                                                           bisect.bisect_right(entries, key, key=lambda e: e[0])]:
                out.append((url, page_id, *parse_record(system.open_input_file(path).read_at(length, offset))))
    return out
