"""Web archives with a two-level capture index.

An archive is a folder in storage that every executor reaches:

- ``warc/*.warc.gz``: one WARC record per page, each a gzip member of its own.
- ``index/*.cdx.gz``: capture lines sorted by reversed-host URL key, cut into
  gzip blocks of a few thousand lines.
- ``directory``: a sparse Parquet table with the first key, file and byte range of every block.

A look-up searches the directory in memory, reads the few blocks that can hold
a key by byte range, and then the records by theirs.

Files are named by task attempt, and only those a finished attempt reports are
listed in the tables, so a repeated task leaves unused files and no wrong ones.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.config import shared_dir

BLOCK_LINES = 3000
# Bytes of records that one task reads in a look-up.
READ_BYTES = 16 << 20
CAPTURES_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)
_STORED_SCHEMA = "key string, line string"
_BLOCK_SCHEMA = "first_key string, last_key string, file string, offset long, length long, record_bytes long"


def _storage(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """File system and path of a Hadoop-style location (``file:/x`` has one slash there)."""
    local = re.match(r"(?:file:)?/+(?=[^/])", uri)
    if local:
        return pa.fs.LocalFileSystem(), "/" + uri[local.end() :]
    return pa.fs.FileSystem.from_uri(uri)


def url_key(url: str | None) -> str:
    """Sortable form of a URL: host labels reversed, then path and query, without scheme, www, port or fragment.

    Null and unparsable URLs are kept as they are (null: empty), so they sort together.
    """
    try:
        parts = urlsplit(url or "")
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case Base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that names the capture holding it."""
    kind = "response" if refers_to is None else "revisit"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    target = re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "")
    fields = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(fields).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def _parse_record(raw: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) to an archive folder, storing equal payloads once.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest page_id is a response and the others revisit it. A null html is an
    empty payload, a null url an empty key. Repeated rows (equal page_id) are each
    written as a response or revisit like their first; null page_ids never hold a
    payload for others unless no page with that payload has an id, when each is a
    response. Other columns are ignored; an empty table gives an empty archive.
    """
    spark = pages.sparkSession
    chosen = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    hashed = chosen.withColumn("sha", F.sha1("payload"))
    holders = hashed.groupBy("sha").agg(F.max("page_id").alias("holder"))
    shared = (F.octet_length("payload") >= least_bytes) & (F.col("page_id").isNull() | (F.col("page_id") < F.col("holder")))
    # Payloads travel once, to the holders of equal ones; a frequent payload is split by the skew join.
    planned = hashed.join(holders, "sha").select("page_id", "url", "payload", F.when(shared, F.col("holder")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, folder = _storage(f"{path}/warc")
        storage.create_dir(folder, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                keys, lines = [], []
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out = out or storage.open_output_stream(f"{folder}/{name}", compression=None)
                    digest = payload_digest(payload)
                    record = _record(page_id, url, payload, digest, refers_to)
                    out.write(record)
                    keys.append(url_key(url))
                    lines.append(json.dumps([page_id, url, len(payload), digest, refers_to, name, at, len(record)]))
                    at += len(record)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(lines, pa.string())], names=["key", "line"])
        finally:
            if out:
                out.close()

    planned.mapInArrow(write, _STORED_SCHEMA).write.parquet(f"{path}/captures")
    _write_index(spark.read.parquet(f"{path}/captures"), path)


def _write_index(captures: DataFrame, path: str) -> None:
    """Sort capture lines by key and line into compressed blocks, and list the blocks in the directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, folder = _storage(f"{path}/index")
        storage.create_dir(folder, recursive=True)
        name, at, out, held, blocks = f"{uuid.uuid4().hex}.cdx.gz", 0, None, [], []

        def close_block() -> None:
            nonlocal at, out, held
            out = out or storage.open_output_stream(f"{folder}/{name}", compression=None)
            raw = gzip.compress("\n".join(json.dumps(pair) for pair in held).encode(), 6, mtime=0)
            out.write(raw)
            record_bytes = sum(json.loads(line)[-1] for _, line in held)
            blocks.append(
                {"first_key": held[0][0], "last_key": held[-1][0], "file": name, "offset": at, "length": len(raw), "record_bytes": record_bytes}
            )
            at, held = at + len(raw), []

        try:
            for batch in batches:
                for pair in zip(*(c.to_pylist() for c in batch.columns)):
                    held.append(pair)
                    if len(held) == BLOCK_LINES:
                        close_block()
            if held:
                close_block()
        finally:
            if out:
                out.close()
        types = [("first_key", pa.string()), ("last_key", pa.string()), ("file", pa.string()), *((n, pa.int64()) for n in ("offset", "length", "record_bytes"))]
        yield pa.RecordBatch.from_pylist(blocks, schema=pa.schema(types))

    captures.repartitionByRange("key", "line").sortWithinPartitions("key", "line").mapInArrow(write, _BLOCK_SCHEMA).write.parquet(f"{path}/directory")


def find_captures(spark: SparkSession, path: str, urls: DataFrame) -> DataFrame:
    """All captures in the archive at ``path`` of the URLs in column ``url``, with their payloads (see CAPTURES_SCHEMA).

    URLs match by key: scheme, www, port and fragment do not count, and repeated
    or equivalent URLs give each capture once. A revisit has the payload length and
    digest of the capture it refers to, and no payload.

    The directory, about one row per 3,000 captures, is loaded by every task.
    """

    @F.arrow_udf("string")
    def key_of(column: pa.Array) -> pa.Array:
        return pa.array([url_key(u) for u in column.to_pylist()], pa.string())

    keys = urls.select(key_of("url").alias("key")).distinct()
    directory = sorted(tuple(row) for row in spark.read.parquet(f"{path}/directory").collect())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_keys = [block[0] for block in directory]
        for batch in batches:
            at, asked, sizes = [], [], []
            for key in batch.column(0).to_pylist():
                # The block before the first one that starts with the key can end with it.
                i = max(0, bisect.bisect_left(first_keys, key) - 1)
                while i < len(directory) and first_keys[i] <= key:
                    if directory[i][1] >= key:
                        at.append(i)
                        asked.append(key)
                        sizes.append(directory[i][5])
                    i += 1
            columns = [pa.array(at, pa.int32()), pa.array(asked, pa.string()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "key", "record_bytes"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, folder = _storage(path)
        block, files, entries = None, {}, {}

        def fetch(file: str, offset: int, length: int) -> bytes:
            if file not in files:
                if len(files) >= 100:
                    files.pop(next(iter(files))).close()
                files[file] = storage.open_input_file(f"{folder}/{file}")
            return files[file].read_at(length, offset)

        for batch in batches:
            rows = []
            for at, key in zip(*(c.to_pylist() for c in batch.columns)):
                if at != block:
                    block, entries = at, {}
                    _, _, file, offset, length, _ = directory[at]
                    for k, line in map(json.loads, gzip.decompress(fetch(f"index/{file}", offset, length)).splitlines()):
                        entries.setdefault(k, []).append(line)
                for line in entries.get(key, ()):
                    page_id, url, size, _, refers_to, file, offset, length = json.loads(line)
                    fields, payload = _parse_record(fetch(f"warc/{file}", offset, length))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    revisit = fields["WARC-Type"] == "revisit"
                    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"damaged record at {offset} of {file}")
                    rows.append((page_id, url, size, digest, fields["WARC-Type"], refers_to, None if revisit else payload))
                    if len(rows) >= 500:
                        yield _captures(rows)
                        rows = []
            yield _captures(rows)

    # Keys are small and what they lead to is not, so the number of tasks follows from the records to read.
    shared_dir(spark)
    found = keys.mapInArrow(search, "block int, key string, record_bytes long").checkpoint()
    to_read = found.groupBy("block").agg(F.max("record_bytes").alias("n")).agg(F.sum("n")).first()[0] or 0
    spread = found.select("block", "key").repartition(1 + to_read // READ_BYTES, "block")
    return spread.sortWithinPartitions("block").mapInArrow(read, CAPTURES_SCHEMA)


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    types = [
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ]
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], schema=pa.schema(types))
