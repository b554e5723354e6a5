"""Web archives as seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each holding whole WARC
records, closed by a seek table in a skippable frame: plain Zstandard tools
decompress the file, and a reader that knows the table fetches one frame. The
index maps each record to its bundle, frame and offset inside the frame.

A page whose payload equals that of a page with a smaller id is archived as a
``revisit`` record: the HTTP headers and the digest, without the payload.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.tables import dealt, file_system, saved
from tidings.session import fresh_folder

# The seekable format's skippable-frame and seek-table magic numbers.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
INDEX_SCHEMA = "page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
    "url string, payload binary"
)
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


class BundleWriter:
    """Writes records to one bundle, closing a frame whenever it holds ``frame_bytes``."""

    def __init__(self, folder: str, frame_bytes: int):
        import zstandard

        self.name = f"bundle-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        system, path = file_system(folder)
        self.file = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.zstd = zstandard.ZstdCompressor(level=3)
        self.frame_bytes = frame_bytes
        self.frame, self.filled, self.sizes, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Append one record; returns its bundle, frame number, offset in the frame and length."""
        place = self.name, len(self.sizes), self.filled, len(record)
        self.frame.append(record)
        self.filled += len(record)
        if self.filled >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self.zstd.compress(b"".join(self.frame))
        self.file.write(packed)
        self.sizes.append((len(packed), self.filled))
        self.written += len(packed)
        self.frame, self.filled = [], 0

    def close(self) -> None:
        if self.frame:
            self._end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.file.close()


def _record(page_id, url: str | None, payload: bytes, digest: str, first, date: str) -> bytes:
    revisit = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    target = _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", url or "") or "about:blank"
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{sha1}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: <urn:page:{first}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 64 << 20,
    date: str = "2020-01-01T00:00:00Z",
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``; returns the record index.

    Among pages of equal payload of at least ``min_revisit_bytes``, the one with
    the smallest id is the response and the others revisit it. A null html is an
    empty payload; a page without an id is archived but never referred to; rows
    that repeat the smallest id are responses too. Other columns are ignored.

    Tasks name their bundles afresh on each attempt and the returned index is
    stored, so it lists the bundles of successful attempts only.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        for batch in batches:
            index = []
            for page_id, url, payload, digest, first in zip(*(batch[c] for c in batch.columns)):
                bundle = bundle or BundleWriter(folder, frame_bytes)
                page_id = None if pd.isna(page_id) else int(page_id)
                first = None if pd.isna(first) else int(first)
                index.append((page_id, *bundle.add(_record(page_id, url, payload, digest, first, date))))
                if bundle.written >= bundle_bytes:
                    bundle.close()
                    bundle = None
            out = pd.DataFrame(index, columns=["page_id", "bundle", "frame", "offset", "length"])
            yield out.astype({"page_id": "Int64"})
        if bundle:
            bundle.close()

    marked = pages.join(saved(repeated, "repeated-payloads"), "digest", "left")
    return saved(marked.select("page_id", "url", "payload", "digest", "first").mapInPandas(write, INDEX_SCHEMA), "warc-index")


def seek_table(file, size: int) -> list[tuple[int, int, int]]:
    """Start, compressed and decompressed length of each frame, from the table at the end of a bundle."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    file.seek(size - 9 - 8 * count)
    sizes = list(struct.iter_unpack("<II", file.read(8 * count)))
    starts = accumulate((packed for packed, _ in sizes), initial=0)
    return [(start, *size) for start, size in zip(starts, sizes)]


def read_frame(file, start: int, packed: int, size: int) -> bytes:
    import zstandard

    file.seek(start)
    return zstandard.ZstdDecompressor().decompress(file.read(packed), max_output_size=size)


def parse_records(frame: bytes) -> Iterator[dict]:
    """The WARC records of one decompressed frame: headers, HTTP headers and payload."""
    at = 0
    while at < len(frame):
        end = frame.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in frame[at:end].decode().split("\r\n")[1:])
        block = end + 4
        at = block + int(fields["Content-Length"])
        body = frame.index(b"\r\n\r\n", block) + 4
        http = dict(line.split(": ", 1) for line in frame[block : body - 4].decode().split("\r\n")[1:])
        yield {"fields": fields, "http": http, "payload": frame[body:at]}
        at += 4


def _page(value: str | None) -> int | None:
    number = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _row(record: dict, payloads: bool) -> tuple:
    import hashlib

    fields, payload = record["fields"], record["payload"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        if digest != (found := base64.b32encode(hashlib.sha1(payload).digest()).decode()):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} has digest {found}, not {digest}")
    return (
        _page(fields["WARC-Record-ID"]), int(record["http"]["Content-Length"]), digest, fields["WARC-Type"],
        _page(fields.get("WARC-Refers-To")), fields["WARC-Target-URI"], payload if payloads else None,
    )


def read_archives(index: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the bundles that ``index`` names, one frame in memory at a time.

    A response whose payload does not match its digest raises an error. The
    payload column is null unless ``payloads`` is set, and empty for revisits.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        for batch in batches:
            for name in batch["bundle"]:
                info = system.get_file_info(f"{path}/{name}")
                with system.open_input_file(info.path) as file:
                    for place in seek_table(file, info.size):
                        yield _frame_rows(_row(r, payloads) for r in parse_records(read_frame(file, *place)))

    return dealt(index.select("bundle").distinct()).mapInPandas(read, RECORD_SCHEMA)


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """The records of the given index rows, decompressing only the frames that hold them."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = file_system(folder)
        for batch in batches:
            for (name, frame), wanted in batch.groupby(["bundle", "frame"]):
                info = system.get_file_info(f"{path}/{name}")
                with system.open_input_file(info.path) as file:
                    data = read_frame(file, *seek_table(file, info.size)[frame])
                spans = zip(wanted["offset"], wanted["length"])
                yield _frame_rows(_row(next(parse_records(data[o : o + n])), True) for o, n in spans)

    return index.select("bundle", "frame", "offset", "length").mapInPandas(fetch, RECORD_SCHEMA)


def _frame_rows(rows) -> pd.DataFrame:
    columns = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def run_page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page, read the bundles back and report each record's payload and type."""
    folder = fresh_folder(spark, "warc")
    index = write_archives(spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet"), folder)
    return read_archives(index, folder).drop("url", "payload")
