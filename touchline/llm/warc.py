"""Web pages as WARC records in seekable Zstandard bundles, and reading them back.

Every task writes its own bundles into the shared folder. Records are grouped into independent
Zstandard frames; a seek table in a skippable frame at the end of the file (the public seekable
format) tells where each frame begins, so any standard tool can unpack the whole file and a reader
can fetch one frame. The index maps each record to its bundle, frame and offset within the frame.
Of records with equal payloads one holds the payload, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.joins import broadcast_if_small, saved
from touchline.session import job_folder
from touchline.sources.raw import read_raw

#: Uncompressed bytes after which a frame, and compressed bytes after which a bundle, is closed.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Frames that one reading task takes.
FRAMES_PER_TASK = 32

SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Bundle:
    """A file of independent Zstandard frames that ends with their seek table."""

    def __init__(self, folder: str) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.buffer = bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and offset within it of the record."""
        if self.buffer and len(self.buffer) + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.sizes), len(self.buffer)
        self.buffer += record
        return place

    def flush(self) -> None:
        frame = self.packer.compress(bytes(self.buffer))
        self.out.write(frame)
        self.sizes.append((len(frame), len(self.buffer)))
        self.buffer.clear()

    @property
    def full(self) -> bool:
        return sum(s for s, _ in self.sizes[-4096:]) >= BUNDLE_BYTES or len(self.sizes) >= 4096

    def close(self) -> None:
        if self.buffer:
            self.flush()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class BundleReader:
    """Random access to the frames of a bundle through its seek table."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        end = self.file.size()
        frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * frames, end - 9 - 8 * frames)))
        self.begin, self.sizes, at = [], sizes, 0
        for packed, _ in sizes:
            self.begin.append(at)
            at += packed

    def frame(self, number: int) -> bytes:
        packed, plain = self.sizes[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, self.begin[number]), max_output_size=plain)


def _record(page: int | None, url: str | None, payload: bytes, size: int, sha1: str, refers: int | None, date: str) -> bytes:
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Offset, WARC headers, HTTP headers and payload of each record."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = fields(data[at:end])
        block = data[end + 4 : end + 4 + int(headers["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield at, headers, fields(http), payload
        at = end + 4 + len(block) + 4


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page, url, html, size, sha1, refers in zip(*(batch.column(c) for c in ("id", "url", "payload", "size", "sha1", "refers")), strict=True):
                bundle = bundle or Bundle(folder)
                record = _record(page.as_py(), url.as_py(), (html.as_py() or "").encode(), size.as_py(), sha1.as_py(), refers.as_py(), date)
                rows.append((page.as_py(), bundle.name, *bundle.add(record), len(record)))
                if bundle.full:
                    bundle.close()
                    bundle = None
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["id", "bundle", "frame", "offset", "bytes"])
        if bundle:
            bundle.close()

    return write


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one record per row of `pages` and return the saved index: id, bundle, frame, offset, bytes.

    Among records with equal payloads of at least `min_bytes`, the one with the largest id holds
    the payload; rows that repeat that id hold it too. Null html is an empty payload. Rows with
    null ids are written as responses of their own, without an id. Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("payload")
    )
    rows = rows.select("*", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1"))
    equal = rows.where(F.col("size") >= min_bytes).groupBy("sha1", "size").agg(F.max("id").alias("last"), F.count("*").alias("n")).where("n > 1 AND last IS NOT NULL")
    rows = rows.join(broadcast_if_small(saved(equal.drop("n"), "equal-payloads")), ["sha1", "size"], "left")
    refers = F.when(F.col("id") < F.col("last"), F.col("last"))
    records = rows.select("id", "url", "size", "sha1", refers.alias("refers"), F.when(refers.isNull(), F.col("payload")).alias("payload"))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return saved(records.mapInArrow(_write(folder, date), "id bigint, bundle string, frame int, offset bigint, bytes bigint"), "archive-index")


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def page(urn: str | None) -> int | None:
        number = urn[len("<urn:page:") : -1] if urn else ""
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reader, name = None, None
            for bundle, frame in sorted(zip(batch.column("bundle").to_pylist(), batch.column("frame").to_pylist(), strict=True)):
                if bundle != name:
                    reader, name = BundleReader(folder, bundle), bundle
                rows = []
                for _, headers, http, payload in parse_records(reader.frame(frame)):
                    digest, size = headers["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
                    kind = headers["WARC-Type"]
                    if kind == "response":
                        found = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                        if found != (digest, size):
                            raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {bundle}")
                    rows.append((page(headers["WARC-Record-ID"]), size, digest, kind, page(headers.get("WARC-Refers-To")), payload.decode() if kind == "response" else None))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
                names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    return read


def read_archive(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the bundles in `index`: id, payload_bytes, payload_digest, record_type, refers_to, payload."""
    frames = index.select("bundle", "frame").distinct()
    tasks = max(1, -(-frames.count() // FRAMES_PER_TASK))
    kinds = "id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, payload string"
    records = frames.repartition(tasks, "bundle", "frame").mapInArrow(_read(folder), kinds)
    return records if with_payload else records.drop("payload")


def read_record(index: DataFrame, folder: str, page: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, reading only its frame."""
    row = index.where(F.col("id") == page).first()
    if row is None:
        raise KeyError(page)
    frame = BundleReader(folder, row["bundle"]).frame(row["frame"])
    _, headers, _, payload = next(parse_records(frame[row["offset"] : row["offset"] + row["bytes"]]))
    return headers, payload


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then describe every record as read back."""
    folder = job_folder(spark, "warc")
    folder = folder if ":/" in folder else f"file://{folder}"
    index = write_archive(read_raw(spark, source_dir, "pages"), folder)
    return read_archive(index, folder, with_payload=False).withColumnRenamed("id", "page_id")
