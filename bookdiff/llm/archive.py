"""Web pages in WARC archives, with a two-level index of their captures.

Archives hold one compressed record per page. Pages with the same content are
stored once; the others refer to it. The index lists every capture by its URL with
the host reversed, so that pages of a site stand together, in sorted blocks that
are compressed one by one. Each index file ends with a directory of its blocks'
first keys, and ``files`` lists the index files' first keys. A lookup searches both
by halving, reads one block, and then only the records it needs.

Everything lies in one folder that all executors share. Tasks write files under new
names and hand on the names that count, so a task that is run again does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bookdiff.llm.common import cut

BLOCK_CAPTURES = 2048
BATCH_ROWS = 4096
FILE_BYTES = 1 << 30
DATE = "2000-01-01T00:00:00Z"
CAPTURE = "key string, page_id long, url string, file string, start long, size long"
BLOCK = "key string, url string, file string, start long, size long"
INDEX_FILE = "first_key string, file string, start long, size long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Archive every row of ``pages(page_id, url, html)`` in ``folder``, a new shared folder.

    Null pages are empty. Of pages with equal content of at least
    ``min_revisit_bytes`` bytes, the one with the largest id is a response and the
    others revisit it; smaller ones are all responses. Rows that repeat an id and its
    content are archived each. Other columns are ignored.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    shared = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
        .where("n > 1")
    )
    records = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("kept"), F.col("kept")).alias("refers_to")
    )
    captures = cut(records.mapInArrow(lambda batches: _write_records(batches, folder), CAPTURE))
    captures.orderBy("key", "page_id").mapInArrow(lambda batches: _write_index(batches, folder), INDEX_FILE).write.parquet(
        f"{folder}/files"
    )


def look_up(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """Where the captures of each distinct ``url`` lie: ``page_id``, ``url``, ``file``, ``start`` and ``size``.

    URLs that were never archived have no row. A null URL finds the pages without one.
    """
    # One row per index file, as many as the sort had partitions.
    files = sorted(tuple(row) for row in spark.read.parquet(f"{folder}/files").collect())
    wanted = urls.select("url").distinct().withColumn("key", _url_keys("url"))
    wanted = wanted.repartitionByRange(_tasks(spark), "key").sortWithinPartitions("key")
    blocks = wanted.mapInArrow(lambda batches: _find_blocks(batches, folder, files), BLOCK)
    # A URL with very many captures fills many blocks, which are dealt to all tasks.
    blocks = blocks.repartition(_tasks(spark), "file", "start").sortWithinPartitions("file", "start")
    return blocks.mapInArrow(lambda batches: _read_blocks(batches, folder), CAPTURE).drop("key")


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places; ``payload`` is null for revisits.

    One task reads each archive, from front to back.
    """
    places = captures.select("file", "start", "size").repartition(_tasks(captures.sparkSession), "file")
    places = places.sortWithinPartitions("file", "start")
    return places.mapInArrow(lambda batches: _read_records(batches, folder), RECORD)


def _tasks(spark: SparkSession) -> int:
    """A fixed number, since rows that name places are too small to tell how much there is to read."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def url_key(url: str | None) -> str:
    """``https://www.example.com:80/a?b#c`` becomes ``com,example,www:80)/a?b``; text that is no URL stays as it is."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        host = None
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


@F.arrow_udf(StringType())
def _url_keys(urls: pa.Array) -> pa.Array:
    return pa.array([url_key(url.as_py()) for url in urls], pa.string())


def _write_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/records")
    out, name = None, ""
    for batch in batches:
        rows = []
        for row in _rows(batch):
            if out is None or out.tell() >= FILE_BYTES:
                if out:
                    out.close()
                name = f"records/{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            start = out.tell()
            out.write(_gzip(_record(**row)))
            rows.append((url_key(row["url"]), row["page_id"], row["url"], name, start, out.tell() - start))
        yield _batch(rows, CAPTURE)
    if out:
        out.close()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None) -> bytes:
    """A response or revisit record. Both hold the HTTP header, which tells the full payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        # A header is one line.
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: {_urn(refers_to)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _gzip(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write this task's sorted captures as blocks, then the directory of the blocks."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{root}/index")
    name, out, blocks, lines = f"index/{uuid.uuid4().hex}.cdx.gz", None, [], []

    def write(lines: list[list]) -> None:
        start = out.tell()
        out.write(_gzip("\n".join(map(json.dumps, lines)).encode()))
        blocks.append([lines[0][0], start, out.tell() - start])

    for batch in batches:
        out = out or store.open_output_stream(f"{root}/{name}", compression=None)
        for row in _rows(batch):
            lines.append(list(row.values()))
            if len(lines) == BLOCK_CAPTURES:
                write(lines)
                lines = []
    if lines:
        write(lines)
    if blocks:
        start = out.tell()
        out.write(_gzip(json.dumps(blocks).encode()))
        yield _batch([(blocks[0][0], name, start, out.tell() - start)], INDEX_FILE)
    if out:
        out.close()


def _find_blocks(batches: Iterator[pa.RecordBatch], folder: str, files: list[tuple]) -> Iterator[pa.RecordBatch]:
    """The index blocks that can hold each URL, by the first keys of files and blocks."""
    reader = _Reader(folder)

    # Keys come in order, so the last few directories serve many of them.
    @lru_cache(maxsize=4)
    def directory(file: int) -> list[list]:
        _, name, start, size = files[file]
        return json.loads(reader.read(name, start, size))

    def places(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in _rows(batch):
            for file in _may_hold(files, row["key"]):
                blocks = directory(file)
                for i in _may_hold(blocks, row["key"]):
                    yield row["key"], row["url"], files[file][1], *blocks[i][1:]

    for batch in batches:
        yield from _batches(places(batch), BLOCK)


def _may_hold(starts: list, key: str) -> range:
    """Which of the sorted parts, listed by their first keys, can hold ``key``."""
    # Captures of one key can begin in the part before the first that starts with it.
    return range(max(0, bisect_left(starts, key, key=itemgetter(0)) - 1), bisect_right(starts, key, key=itemgetter(0)))


def _read_blocks(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """The captures of each URL in the block named beside it."""
    reader = _Reader(folder)

    # Rows come in the order of the blocks, so each block is read once.
    @lru_cache(maxsize=1)
    def block(name: str, start: int, size: int) -> list[list]:
        return [json.loads(line) for line in reader.read(name, start, size).decode().split("\n")]

    def captures(batch: pa.RecordBatch) -> Iterator[list]:
        for row in _rows(batch):
            lines = block(row["file"], row["start"], row["size"])
            low = bisect_left(lines, row["key"], key=itemgetter(0))
            high = bisect_right(lines, row["key"], low, key=itemgetter(0))
            yield from (c for c in lines[low:high] if c[2] == row["url"])

    for batch in batches:
        yield from _batches(captures(batch), CAPTURE)


def _batches(rows: Iterator, kind: str) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH_ROWS)):
        yield _batch(some, kind)


def _read_records(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    reader = _Reader(folder)
    for batch in batches:
        rows, size = [], 0
        for place in _rows(batch):
            rows.append(_parse(reader.read(place["file"], place["start"], place["size"])))
            size += len(rows[-1][-1] or b"")
            if size >= 16 << 20:
                yield _batch(rows, RECORD)
                rows, size = [], 0
        yield _batch(rows, RECORD)


def _parse(record: bytes) -> tuple:
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    kind = fields["WARC-Type"]
    return (
        _page_id(fields["WARC-Record-ID"]),
        fields.get("WARC-Target-URI"),
        int(http.decode().rsplit("Content-Length: ", 1)[1]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        kind,
        _page_id(fields.get("WARC-Refers-To")),
        payload if kind == "response" else None,
    )


class _Reader:
    """Reads compressed ranges; the file read last stays open."""

    def __init__(self, folder: str):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.name, self.file = "", None

    def read(self, name: str, start: int, size: int) -> bytes:
        if name != self.name:
            self.name, self.file = name, self.store.open_input_file(f"{self.root}/{name}")
        self.file.seek(start)
        return zlib.decompress(self.file.read(size), 31)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for values in zip(*batch.columns):
        yield {name: value.as_py() for name, value in zip(batch.schema.names, values)}


TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list, kind: str) -> pa.RecordBatch:
    fields = [column.split() for column in kind.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.record_batch([pa.array(c, TYPES[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])
