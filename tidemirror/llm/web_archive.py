"""Web archives packed in ZIP files, written and read in parallel.

An archive is a ZIP file (the WACZ layout) whose members are stored without
compression: ``archive/data.warc`` with the records and ``indexes/index.cdxj``
with their offsets.  A reader therefore needs no extraction.  It parses the
ZIP and ZIP64 directories at the end of the file, locates the members, reads
the index, and then fetches ranges of records, which many tasks share.

Pages with equal payloads are stored once: the one with the largest id is a
``response`` record, the others are ``revisit`` records that refer to it.

Tasks write archives of bounded size under names of their own, in the shared
folder.  Only the names of tasks that succeeded are passed on, so a repeated
or lost task leaves no trace in the result.

A null payload counts as empty, and empty payloads are equal.  Pages without
an id are always responses.  A missing URL gives a record without one.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from tidemirror.session import new_run_dir

DATA, INDEX = "archive/data.warc", "indexes/index.cdxj"
RECORD_TYPES = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _page_id(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn.startswith("<urn:page:") else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit with the HTTP headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_urn(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_urn(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Stream:
    """The part of a file that ``zipfile`` needs to write without seeking."""

    def __init__(self, target: pa.NativeFile):
        self.write, self.flush = target.write, target.flush


class ArchiveWriter:
    """Writes one archive; ``add`` takes finished records."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.target = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(_Stream(self.target), "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA, "w", force_zip64=True)
        self.offset, self.index, self.digest = 0, [], hashlib.sha256()

    def add(self, url: str | None, record: bytes) -> None:
        place = {"url": url, "filename": "data.warc", "offset": self.offset, "length": len(record)}
        self.index.append(f"{url or '-'}".replace(" ", "%20") + f" 19700101000000 {json.dumps(place)}\n")
        self.data.write(record)
        self.digest.update(record)
        self.offset += len(record)

    def close(self) -> None:
        self.data.close()
        self.zip.writestr(INDEX, "".join(sorted(self.index)))
        resource = {"name": "data.warc", "path": DATA, "bytes": self.offset, "hash": f"sha256:{self.digest.hexdigest()}"}
        self.zip.writestr("datapackage.json", json.dumps({"profile": "data-package", "resources": [resource]}))
        self.zip.close()
        self.target.close()


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", archive_bytes: int = 256 << 20) -> DataFrame:
    """Write all pages below ``folder`` (a new shared folder by default); returns the archives' paths."""
    folder = folder or new_run_dir(pages.sparkSession, "web-archives")
    rows = pages.select(pages[id_col].cast("bigint").alias("id"), pages[url_col].alias("url"),
                        F.coalesce(pages[html_col], F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (rows.groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "original"))
    # Written first, so that Spark knows its size and moves the payloads only if it is large.
    copies.write.parquet(f"{folder}/repeated-payloads")
    copies = pages.sparkSession.read.parquet(f"{folder}/repeated-payloads")
    stored = rows.join(copies, "digest", "left").select(
        "id", "url", "payload", F.when(F.col("id") != F.col("original"), F.col("original")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        paths, archive = [], None
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive is None:
                    paths.append(f"{uuid.uuid4().hex}.wacz")
                    archive = ArchiveWriter(files, f"{root}/{paths[-1]}")
                archive.add(url, warc_record(page_id, url, payload, refers_to))
                if archive.offset >= archive_bytes:
                    archive.close()
                    archive = None
        if archive:
            archive.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["archive"])

    return stored.mapInArrow(write, "archive string").checkpoint()


def member_range(file: pa.NativeFile, name: str) -> tuple[int, int]:
    """Start and length of a stored member's bytes within its ZIP file."""
    with zipfile.ZipFile(file) as directory:
        entry = directory.getinfo(name)
        if entry.compress_type != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed and cannot be read in ranges")
    file.seek(entry.header_offset + 26)
    name_length, extra_length = struct.unpack("<HH", file.read(4))
    return entry.header_offset + 30 + name_length + extra_length, entry.file_size


def _open(path: str) -> pa.NativeFile:
    files, inner = fs.FileSystem.from_uri(path)
    return files.open_input_file(inner)


def record_ranges(archives: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """Cut each archive (column ``archive``) into ranges of whole records by its index."""
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    at, length = member_range(file, INDEX)
                    lines = file.read_at(length, at).decode().splitlines()
                with _open(path) as file:
                    base, _ = member_range(file, DATA)
                places = [json.loads(line.split(" ", 2)[2]) for line in lines]
                starts, ends = [], []
                for place in sorted(places, key=lambda p: int(p["offset"])):
                    start, end = int(place["offset"]), int(place["offset"]) + int(place["length"])
                    if starts and end - starts[-1] <= range_bytes and start == ends[-1]:
                        ends[-1] = end
                    else:
                        starts.append(start)
                        ends.append(end)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(starts), pa.string()), pa.array([base + s for s in starts], pa.int64()),
                     pa.array([e - s for s, e in zip(starts, ends, strict=True)], pa.int64())],
                    ["archive", "start", "length"])

    return archives.select("archive").mapInArrow(plan, "archive string, start long, length long")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (with lower-case names) and block of each record."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = end + 4
        stop = start + int(headers["content-length"])
        yield headers, data[start:stop]
        at = stop + 4


def _page(headers: dict[str, str], block: bytes) -> tuple[tuple, bytes]:
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response":
        size, digest = len(payload), payload_digest(payload)
        if digest != stated:
            raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
    else:
        size = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
        digest = stated
    return (_page_id(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
            _page_id(headers.get("warc-refers-to")), size, digest), payload


def read_records(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """One row per record of the archives, with its ``payload`` if asked for.

    The size and digest of a response come from the payload that was read, and
    those of a revisit from its headers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with _open(path) as file:
                    data = file.read_at(length, start)
                rows = [_page(*record) for record in parse_records(data)]
                columns = [pa.array(c, t) for c, t in zip(zip(*(r[0] for r in rows), strict=True), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)]
                if payloads:
                    columns.append(pa.array([r[1] for r in rows], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = RECORD_TYPES + ", payload binary" * payloads
    names = [field.split()[0] for field in schema.split(", ")]
    ranges = record_ranges(archives)
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks).mapInArrow(read, schema)
