"""WARC archives with a two-level capture index.

Every task writes one archive file, each record compressed by itself. The index
sorts all captures by URL with the host reversed, so that a site's pages stand
together, and keeps them in compressed blocks. A small directory holds each
block's first key. A look-up searches the directory, reads one block, and then
only the bytes of the records it wants.

Archives and index lie under the session's shared checkpoint folder, in any
store that Arrow's file systems reach.
"""

from __future__ import annotations

import json
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from hashlib import sha1
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StringType

from hirelens.llm.storage import limit_batches, stored
from hirelens.session import new_workspace
from hirelens.sources.tables import table_path

BLOCK_LINES = 1000
FILE_BYTES = 1 << 30
#: Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0

_PAGE, _REFERS = "X-Page-Id", "X-Refers-To-Page"


def url_key(url: str | None) -> str:
    """``http://m.example.com/a?b`` as ``com,example,m)/a?b``; what is no URL stays as it is."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return url or ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"


@F.arrow_udf(StringType())
def url_keys(urls: pa.Array) -> pa.Array:
    return pa.array(map(url_key, urls.to_pylist()), pa.string())


@F.arrow_udf(BinaryType())
def payload_sha1(pages: pa.Array) -> pa.Array:
    return pa.array([sha1((page or "").encode()).digest() for page in pages.to_pylist()], pa.binary())


def _record(url: str | None, page_id: int | None, payload: bytes, digest: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One record in a gzip member of its own. Revisits hold the HTTP header alone."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"
    headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name, "WARC-Date": date,
               "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else "about:blank",
               "WARC-Payload-Digest": f"sha1:{b32encode(digest).decode()}", "Content-Type": "application/http; msgtype=response"}
    if page_id is not None:
        headers[_PAGE] = str(page_id)
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>"
        headers[_REFERS] = str(refers_to)
    headers["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> tuple[dict[str, str], bytes, int]:
    """A record's headers, its payload (empty for revisits) and the full payload's length."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, payload, int(http.rpartition(b"Content-Length: ")[2])


_CAPTURE_DDL = "url_key string, file string, offset long, length long"


def _write_archives(batches: Iterable[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(folder)
    out, offset = None, 0
    try:
        for batch in batches:
            rows = defaultdict(list)
            for row in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    # A repeated attempt of a task writes another file; the index names those of the last.
                    name, offset = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                refers_to = row["refers_to"]
                packed = _record(row["url"], row["page_id"], (row["html"] or "").encode(), row["digest"], refers_to, refers_to is not None, date)
                out.write(packed)
                for column, value in (("url_key", url_key(row["url"])), ("file", name), ("offset", offset), ("length", len(packed))):
                    rows[column].append(value)
                offset += len(packed)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(rows["url_key"], pa.string()), pa.array(rows["file"], pa.string()), pa.array(rows["offset"], pa.int64()),
                                                  pa.array(rows["length"], pa.int64())], ["url_key", "file", "offset", "length"])
    finally:
        if out:
            out.close()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a WARC record for every row of ``pages`` and return the captures.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty
    payload. Of equal payloads of at least ``min_revisit_bytes`` the row with
    the largest id is stored, and the others refer to it. Rows that repeat that
    id are all stored; where all ids are null there is nothing to refer to.
    """
    limit_batches(pages.sparkSession)
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    hashed = pages.select("page_id", "url", "html", payload_sha1("html").alias("digest"))
    narrow = pages.select("page_id", payload_sha1("html").alias("digest"), F.coalesce(F.octet_length("html"), F.lit(0)).alias("size"))
    repeated = stored(narrow.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "warc-repeated")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")).alias("refers_to")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = hashed.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers_to)
    return stored(records.mapInArrow(partial(_write_archives, folder=folder, date=date), _CAPTURE_DDL), "warc-captures")


def _write_index(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """One sorted part of the index: blocks of lines, then the directory of their first keys."""
    store, root = FileSystem.from_uri(folder)
    name, directory, lines, last = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}", [], [], None
    with store.open_output_stream(f"{root}/{name}.blocks", compression=None) as out:

        def close_block() -> None:
            packed = zlib.compress("\n".join(map(json.dumps, lines)).encode(), 6)
            directory.append((lines[0][0], out.tell(), len(packed)))
            out.write(packed)
            lines.clear()

        for batch in batches:
            for line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lines.append(line)
                last = line[0]
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
    if directory:
        with store.open_output_stream(f"{root}/{name}.directory", compression=None) as out:
            out.write(zlib.compress(json.dumps(directory).encode()))
        yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "last_key": [last], "name": [name]})


def build_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str]]:
    """Sort the captures into index parts; returns each part's first key, last key and name."""
    order = ["url_key", "file", "offset"]
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.select(*order, "length").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    rows = ordered.mapInArrow(partial(_write_index, folder=folder), "first_key string, last_key string, name string").collect()
    return sorted(tuple(row) for row in rows)


def _find_blocks(batches: Iterable[pa.RecordBatch], folder: str, parts) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(folder)

    @lru_cache(maxsize=16)
    def directory(name: str) -> list[list]:
        with store.open_input_stream(f"{root}/{name}.directory", compression=None) as file:
            return json.loads(zlib.decompress(file.read()))

    first_keys, last_keys = [p[0] for p in parts.value], [p[1] for p in parts.value]
    for batch in batches:
        rows = []
        for key in batch.column(0).to_pylist():
            for _, _, name in parts.value[bisect_left(last_keys, key):bisect_right(first_keys, key)]:
                blocks = directory(name)
                # The key may begin in the block before the first one that starts with it.
                first = max(0, bisect_left(blocks, key, key=lambda b: b[0]) - 1)
                rows += [(key, name, *block[1:]) for block in blocks[first:bisect_right(blocks, key, key=lambda b: b[0])]]
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        types = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["url_key", "name", "offset", "length"])


def _search_blocks(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Where the records of the wanted keys lie. Rows come block by block."""
    store, root = FileSystem.from_uri(folder)

    @lru_cache(maxsize=2)
    def block(name: str, offset: int, length: int) -> dict[str, list]:
        lines = defaultdict(list)
        with store.open_input_file(f"{root}/{name}.blocks") as file:
            for key, *place in map(json.loads, zlib.decompress(file.read_at(length, offset)).split(b"\n")):
                lines[key].append(place)
        return lines

    for batch in batches:
        found = [place for key, *where in zip(*(c.to_pylist() for c in batch.columns), strict=True) for place in block(*where).get(key, ())]
        columns = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)], ["file", "offset", "length"])


_PAGE_DDL = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _read_records(batches: Iterable[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    store, root = FileSystem.from_uri(folder)
    file, opened = None, None
    for batch in batches:
        rows = []
        for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if name != opened:
                file, opened = store.open_input_file(f"{root}/{name}"), name
            headers, payload, size = parse_record(file.read_at(length, offset))
            digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if headers["WARC-Type"] == "response" and b32encode(sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{name} is damaged at {offset}")
            page, refers_to = headers.get(_PAGE), headers.get(_REFERS)
            rows.append({"page_id": page and int(page), "payload_bytes": size, "payload_digest": digest, "record_type": headers["WARC-Type"],
                         "refers_to": refers_to and int(refers_to)} | ({"html": payload.decode()} if with_payload else {}))
        fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields + [("html", pa.string())] * with_payload))


def read_captures(keys: DataFrame, folder: str, parts: list[tuple[str, str, str]], with_payload: bool = True) -> DataFrame:
    """All captures of the URLs whose keys stand in column ``url_key``.

    A key that is not in the index finds nothing; repeated keys count once.
    Revisits have no payload of their own.
    """
    shared = keys.sparkSession.sparkContext.broadcast(parts)  # one entry for each part of the index
    blocks = keys.select("url_key").distinct().mapInArrow(partial(_find_blocks, folder=folder, parts=shared), "url_key string, name string, offset long, length long")
    found = blocks.repartition("name", "offset").sortWithinPartitions("name", "offset").mapInArrow(partial(_search_blocks, folder=folder), "file string, offset long, length long")
    in_order = found.repartition("file").sortWithinPartitions("file", "offset")
    return in_order.mapInArrow(partial(_read_records, folder=folder, with_payload=with_payload), _PAGE_DDL + ", html string" * with_payload)


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read all of them back through the index."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    folder = new_workspace(spark, "warc")
    parts = build_index(write_archives(pages, folder), folder)
    return read_captures(pages.select(url_keys("url").alias("url_key")), folder, parts, with_payload=False)
