"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own; a page whose payload another record
already holds becomes a revisit that refers to it. The index has a line for each record, sorted by
the reversed host and path of its URL, in compressed blocks. A sparse directory holds each block's
first key. A lookup searches the directory by bisection, reads one range of an index file and then
one range of an archive.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.common import read_table, shared_folder, stored

LEAST_REVISIT = 1000  # bytes; smaller payloads are cheaper to store again
BLOCK_LINES = 3000
URL = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", re.I)
CAPTURE = "url_key string, page_id long, file string, offset long, length long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that pages of a site and its subdomains sort together."""
    found = URL.match((url or "").strip())
    if not found:
        return (url or "").strip().lower()
    host, port, path = found.groups()
    return ",".join(reversed(host.lower().split("."))) + (port or "") + ")" + (path or "/").lower()


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def parse_record(data: bytes) -> dict:
    """A record's headers, and its payload (None for a revisit) with the full payload's size."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return {
        "page_id": int(fields["WARC-Record-ID"][10:-1]),
        "payload_bytes": size,
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if "WARC-Refers-To" in fields else None,
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) as WARC files in ``folder``, which all executors share.

    Of payloads that are equal and have ``LEAST_REVISIT`` bytes or more, the one with the largest
    page_id is kept and the others refer to it. NULL html is an empty payload. Page ids are unique
    and not NULL. Returns the captures (url_key, page_id, file, offset, length).
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= LEAST_REVISIT)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = rows.join(kept.select("digest", "kept"), "digest", "left")
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"  # each attempt of a task has its own
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                captures = []
                for page_id, url, payload, digest, other in batch.itertuples(index=False, name=None):
                    record = _record(page_id, url, payload, digest, None if pd.isna(other) else int(other), date)
                    captures.append((url_key(url), page_id, name, out.tell(), len(record)))
                    out.write(record)
                yield pd.DataFrame(captures, columns=["url_key", "page_id", "file", "offset", "length"])

    rows = rows.select("page_id", "url", "payload", "digest", refers_to.cast("string").alias("refers_to"))
    return stored(rows.mapInPandas(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures by key into compressed blocks. Returns the directory: (first_key, last_key,
    file, offset, length), one row for each block of up to ``BLOCK_LINES`` lines."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"index-{uuid.uuid4().hex}.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                blocks = []
                for at in range(0, len(batch), BLOCK_LINES):
                    part = batch.iloc[at : at + BLOCK_LINES]
                    lines = [json.dumps(row) for row in part.itertuples(index=False, name=None)]
                    data = gzip.compress("\n".join(lines).encode(), 5, mtime=0)
                    keys = part["url_key"]
                    blocks.append((keys.iloc[0], keys.iloc[-1], name, out.tell(), len(data)))
                    out.write(data)
                yield pd.DataFrame(blocks, columns=["first_key", "last_key", "file", "offset", "length"])

    columns = [c.split()[0] for c in CAPTURE.split(", ")]
    ordered = captures.select(columns).repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    schema = "first_key string, last_key string, file string, offset long, length long"
    return stored(ordered.mapInPandas(write, schema), "directory")


def _range(folder: str, file: str, offset: int, length: int) -> bytes:
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/{file}") as source:
        source.seek(offset)
        return source.read(length)


def lookup(directory: list[tuple], archives: str, index: str, url: str) -> list[dict]:
    """All captures of a URL, as parsed records. ``directory`` holds the directory's rows, sorted."""
    key, found = url_key(url), []
    at = bisect_left(directory, key, key=lambda block: block[1])  # the first block that ends at the key or later
    while at < len(directory) and directory[at][0] <= key:
        lines = gzip.decompress(_range(index, *directory[at][2:])).decode().split("\n")
        captures = [json.loads(line) for line in lines]
        start = bisect_left(captures, key, key=lambda capture: capture[0])
        for capture in captures[start:]:
            if capture[0] != key:
                return found
            found.append(parse_record(_range(archives, *capture[2:])))
        at += 1
    return found


def read_captures(directory: DataFrame, archives: str, index: str) -> DataFrame:
    """Every record that the index lists, without its payload: the index blocks tell where records
    lie, and each archive is then read from front to back by ranges."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False, name=None):
                rows = map(json.loads, gzip.decompress(_range(index, *block)).decode().split("\n"))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in CAPTURE.split(", ")])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(archives)
        for batch in batches:
            for file, part in batch.groupby("file", sort=False):
                with store.open_input_file(f"{root}/{file}") as source:
                    yield pd.DataFrame(_parsed(source, zip(part["offset"], part["length"])), columns=names)

    def _parsed(source, ranges: Iterable[tuple[int, int]]) -> Iterator[tuple]:
        for offset, length in ranges:
            source.seek(offset)
            record = parse_record(source.read(length))
            yield tuple(record[n] if record[n] is None else str(record[n]) for n in names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    captures = directory.select("file", "offset", "length").mapInPandas(lines, CAPTURE)
    ordered = captures.repartition("file", F.floor(F.col("offset") / (1 << 26))).sortWithinPartitions("file", "offset")
    found = ordered.mapInPandas(read, ", ".join(f"{n} string" for n in names))
    return found.select(*[F.col(n).cast("long") if n in ("page_id", "payload_bytes", "refers_to") else n for n in names])


def archived_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, index them, and report each record as read back."""
    archives, index = shared_folder(spark, "archives"), shared_folder(spark, "index")
    directory = write_index(write_archives(read_table(spark, base_dir, "pages"), archives), index)
    return read_captures(directory, archives, index).drop("url")
