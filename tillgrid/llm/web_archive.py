"""WARC archives with a two-level capture index.

Writing: pages become records of compressed WARC files in a shared folder. Of
pages with the same payload, the one with the largest page_id is stored in full
(a response record); the others point to it (revisit records).

Index: captures are sorted by URL key (host name reversed, then path) and
written as compressed blocks of entries. A sparse directory at the end of each
index file keeps the first key and the place of each block.

Reading: a lookup finds the index file of a key from the files' first keys,
searches its directory by bisection, reads the blocks that can hold the key, and
then only the byte ranges of the records found.

Every task attempt writes files of its own and reports them in its result, so a
repeated or lost attempt leaves files that nothing points to, never wrong ones.

A null page is an empty payload and a null URL the empty key. Pages with a null
id are kept; repeated page_ids with equal payloads are all responses if they are
the largest.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import time
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgrid.llm.common import open_store, stored, text_slices
from tillgrid.plans.workspace import new_run_dir

#: Entries in one compressed block of the index.
BLOCK_ENTRIES = 1000

ENTRY = "url_key string, page_id long, url string, file string, offset long, length long"
ENTRY_SCHEMA = pa.schema([("url_key", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
                          ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
#: A block of the index that can hold a key.
PLACE = "url_key string, file string, offset long, length long"
PLACE_SCHEMA = pa.schema([("url_key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
CAPTURE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
CAPTURE_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host name without www, port, path and query, in lower case.

    What is no URL with a host is its own key.
    """
    plain = (url or "").strip().lower()
    try:
        parts = urlsplit(plain)
    except ValueError:
        return plain
    if not parts.netloc or "[" in parts.netloc:
        return plain
    host, _, port = parts.netloc.rpartition("@")[2].partition(":")
    names = host.removeprefix("www.").split(".")
    return ",".join(reversed(names)) + (f":{port}" if port else "") + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    """Base-32 SHA-1, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, revisit: bool, date: str) -> bytes:
    """One compressed WARC record; a revisit leaves the payload out and names the page that has it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "" if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = name(original)
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_record(record: bytes) -> dict:
    """Page, payload size and digest, type and reference of a compressed record; a stored payload is checked."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(body) != size or payload_digest(body) != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    page = lambda name: int(name[10:-1]) if len(name) > 11 else None
    return {
        "page_id": page(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"], "payload_bytes": size,
        "payload_digest": digest, "record_type": headers["WARC-Type"], "refers_to": page(headers.get("WARC-Refers-To", "")),
    }


def _archive_writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, out, offset = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for part in text_slices(batches, 2):
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            entries = []
            for row in part.to_pylist():
                payload = (row["html"] or "").encode("utf-8", "surrogatepass")
                record = write_record(row["page_id"], row["url"], payload, row["original"], row["revisit"], date)
                out.write(record)
                entries.append({"url_key": url_key(row["url"]), "page_id": row["page_id"], "url": row["url"],
                                "file": name, "offset": offset, "length": len(record)})
                offset += len(record)
            yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)
        if out:
            out.close()

    return write


def _index_writer(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, directory, offset, pending, out = f"captures-{uuid.uuid4().hex}.idx", [], 0, [], None

        def close_block(size: int) -> None:
            nonlocal offset, pending
            block = zlib.compress("\n".join(map(json.dumps, pending[:size])).encode())
            out.write(block)
            directory.append([pending[0][0], offset, len(block)])
            offset, pending = offset + len(block), pending[size:]

        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            pending += [list(row.values()) for row in batch.to_pylist()]
            while len(pending) >= BLOCK_ENTRIES:
                close_block(BLOCK_ENTRIES)
        if out:
            if pending:
                close_block(len(pending))
            sparse = zlib.compress(json.dumps(directory).encode())
            out.write(sparse + len(sparse).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_pydict({"first_key": [directory[0][0]], "file": [name]})

    return write


@dataclass(frozen=True)
class Archive:
    """A folder of WARC files and the index over them; ``shards`` are (first key, file) in order of keys."""

    folder: str
    shards: tuple[tuple[str, str], ...]

    def find(self, url_keys: DataFrame) -> DataFrame:
        """The index entries of all captures of the distinct keys in column ``url_key``.

        The directories tell which blocks can hold a key. These blocks are then spread over
        all tasks, so that a URL with very many captures is not looked up by one of them.
        """
        folder, names = self.folder, [name for _, name in self.shards]
        if not names:
            return url_keys.sparkSession.createDataFrame([], ENTRY)
        firsts = [key for key, _ in self.shards]

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = open_store(folder)
            loaded, starts, blocks = -1, [], []
            for batch in batches:
                found = []
                for key in batch.column(0).to_pylist():
                    # a key may begin in the file and block before the first one that starts with it
                    shard = max(bisect.bisect_left(firsts, key) - 1, 0)
                    while shard < len(names) and firsts[shard] <= key:
                        if loaded != shard:
                            starts, blocks = _read_directory(store, f"{root}/{names[shard]}")
                            loaded = shard
                        block = max(bisect.bisect_left(starts, key) - 1, 0)
                        while block < len(starts) and starts[block] <= key:
                            found.append((key, names[shard], *blocks[block]))
                            block += 1
                        shard += 1
                    if len(found) >= 10_000:
                        yield _batch(found, PLACE_SCHEMA)
                        found = []
                yield _batch(found, PLACE_SCHEMA)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = open_store(folder)
            place, entries = None, {}
            for batch in batches:
                found = []
                for key, file, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if place != (file, offset):
                        with store.open_input_file(f"{root}/{file}") as source:
                            place, entries = (file, offset), _read_block(source, offset, length)
                    found += entries.get(key, ())
                    if len(found) >= 10_000:
                        yield _batch(found, ENTRY_SCHEMA)
                        found = []
                yield _batch(found, ENTRY_SCHEMA)

        ordered = url_keys.select("url_key").distinct().repartitionByRange("url_key").sortWithinPartitions("url_key")
        # a place is a short row but stands for a block to read: a fixed number keeps places from being put together by size
        tasks = int(url_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        places = ordered.mapInArrow(locate, PLACE).repartition(tasks, "file", "offset").sortWithinPartitions("file", "offset")
        return places.mapInArrow(search, ENTRY)

    def read(self, entries: DataFrame) -> DataFrame:
        """The records of index entries, each read from its byte range."""
        folder = self.folder

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, root = open_store(folder)
            name, source = None, None
            for batch in batches:
                rows = []
                for file, offset, length in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    if file != name:
                        if source:
                            source.close()
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    source.seek(offset)
                    rows.append(read_record(source.read(length)))
                yield pa.RecordBatch.from_pylist(rows, CAPTURE_SCHEMA)
            if source:
                source.close()

        places = entries.select("file", "offset", "length")
        tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # fixed, as in find
        return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(fetch, CAPTURE)


def _read_directory(store: fs.FileSystem, path: str) -> tuple[list[str], list[tuple[int, int]]]:
    """First keys and places of the blocks of an index file."""
    with store.open_input_file(path) as source:
        end = source.size()
        source.seek(end - 8)
        size = int.from_bytes(source.read(8), "big")
        source.seek(end - 8 - size)
        directory = json.loads(zlib.decompress(source.read(size)))
    return [key for key, _, _ in directory], [(offset, length) for _, offset, length in directory]


def _read_block(source: pa.NativeFile, offset: int, length: int) -> dict[str, list]:
    source.seek(offset)
    entries: dict[str, list] = {}
    for line in zlib.decompress(source.read(length)).decode().split("\n"):
        entry = json.loads(line)
        entries.setdefault(entry[0], []).append(entry)
    return entries


def _batch(rows: list[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def create_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one archive, under the session's shared folder."""
    folder = new_run_dir(spark, job)
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    return folder


def write_archive(pages: DataFrame, min_revisit_bytes: int = 0, date: str | None = None) -> Archive:
    """Stores ``pages`` (page_id, url, html) as WARC files with an index.

    Payloads under ``min_revisit_bytes`` are always stored in full.
    """
    folder = create_folder(pages.sparkSession, "web-archive")
    date = date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    content = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", "html", F.sha1(content).alias("digest"), F.octet_length(content).alias("size"))
    repeated = digested.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    repeated = repeated.agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1 and original is not null")
    repeated = stored(repeated.select("digest", "original"), "web-archive-repeated")
    rows = digested.join(repeated.hint("shuffle_hash"), "digest", "left").select(
        "page_id", "url", "html", "original",
        (F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))).alias("revisit"),
    )
    captures = stored(rows.mapInArrow(_archive_writer(folder, date), ENTRY), "web-archive-captures")
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    shards = stored(ordered.mapInArrow(_index_writer(folder), "first_key string, file string"), "web-archive-shards")
    return Archive(folder, tuple(sorted((row.first_key, row.file) for row in shards.collect())))  # one row per index file


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Writes all pages to an archive, looks every URL up in its index and returns the records read back."""
    archive = write_archive(pages)
    wanted = F.udf(url_key, "string", useArrow=True)("url").alias("url_key")
    entries = stored(archive.find(pages.select("url").distinct().select(wanted)), "web-archive-found")
    return archive.read(entries).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
