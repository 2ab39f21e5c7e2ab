"""Web captures as WARC records in ZIP packages, written and range-read in place."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.tables import held, join_held, prepared
from quiver.session import job_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
MIN_REVISIT_BYTES = 1000
# Payload bytes after which a writer starts its next package.
PACKAGE_BYTES = 256 << 20
# Archive bytes that one read task fetches at a time.
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 8


class Member(NamedTuple):
    """A member of a ZIP file, as its central directory tells."""

    name: str
    method: int
    compressed: int
    size: int
    header: int


def _open(path: str) -> BinaryIO:
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def members(file: BinaryIO, length: int) -> list[Member]:
    """The central directory of a ZIP or ZIP64 file, read from its end."""
    tail_at = max(0, length - 22 - 0xFFFF)
    file.seek(tail_at)
    tail = file.read(length - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory: the file is cut short or no ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        record = file.read(56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("the ZIP64 directory record is missing")
        count, size, start = struct.unpack_from("<QQQ", record, 32)
    file.seek(start)
    directory, at, found = file.read(size), 0, []
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the ZIP directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        compressed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, at = at + 46 + n_name, at + 46 + n_name + n_extra + n_comment
        stop = extra + n_extra
        while extra + 4 <= stop:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:
                # 64-bit values stand in this order, only for the fields that overflowed.
                place = extra + 4
                wide = []
                for value in (plain, compressed, header):
                    if value == 0xFFFFFFFF:
                        value = struct.unpack_from("<Q", directory, place)[0]
                        place += 8
                    wide.append(value)
                plain, compressed, header = wide
            extra += 4 + n
        found.append(Member(name, method, compressed, plain, header))
    return found


def data_start(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin; its local header has own name and extra lengths."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed by the ZIP file, so it has no readable ranges")
    file.seek(member.header)
    local = file.read(30)
    if local[:4] != b"PK\x03\x04":
        raise ValueError(f"{member.name} has no local header")
    return member.header + 30 + sum(struct.unpack_from("<HH", local, 26))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit that names the response with the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.insert(3, "WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_number(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse_record(raw: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload) of a record.

    A revisit's payload is None; its length and digest are those of the payload it stands for.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    noted = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page_id, url, kind = _page_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"]
    if kind == "revisit":
        length = int(http.decode().rpartition("Content-Length: ")[2])
        return page_id, url, kind, _page_number(fields["WARC-Refers-To"]), length, noted, None
    digest = hashlib.sha1(payload).hexdigest()
    if digest != noted:
        raise ValueError(f"the payload of page {page_id} does not match its digest")
    return page_id, url, kind, None, len(payload), digest, payload


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record; return the packages (path, n_records).

    A package is a ZIP file with two stored members: the gzipped records, and
    an index with a line for each of them. Of records with equal payloads of
    ``min_revisit_bytes`` or more, the one with the largest page_id holds the
    payload and the others are revisits of it. Null html is an empty payload.
    A row without a page_id is always a response. Rows that repeat a page_id
    are written as often as they occur. Only packages of finished tasks are
    returned, so a repeated attempt leaves no record twice.
    """
    prepared(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), html.alias("html"))
    digest = F.when(F.octet_length("html") >= min_revisit_bytes, F.unhex(F.sha1("html")))
    keyed = rows.withColumn("digest", digest)
    first = held(keyed.where("digest is not null").groupBy("digest").agg(
        F.count("*").alias("n"), F.max("page_id").alias("response_id")).where("n > 1").drop("n"), "equal-payloads")
    linked = join_held(keyed, first, ["digest"], "left", ("digest",)).select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("response_id"), F.col("response_id")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = fs.FileSystem.from_uri(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name, index, at, room = f"{uuid.uuid4().hex}.wacz", [], 0, PACKAGE_BYTES
            with system.open_output_stream(f"{inner}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                    while row is not None and room > 0:
                        raw = gzip.compress(record(*row, date), 3, mtime=0)
                        archive.write(raw)
                        index.append(f"{'' if row[0] is None else row[0]} {at} {len(raw)}\n")
                        at, room, row = at + len(raw), room - len(row[2]) - 1, next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

    return held(linked.mapInArrow(write, "path string, n_records bigint"), "packages")


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of ZIP packages (column path): page_id, url, record_type,
    refers_to, payload_bytes, payload_digest and, if wanted, payload.

    First the directory and the index of each package are read, which gives
    ranges of neighbouring records. The ranges are then dealt over all
    executors, and each is fetched and unpacked without the rest of its file.
    A damaged package or record fails the job and names the fault.
    """
    prepared(packages.sparkSession)

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with _open(path) as file:
                    found = {m.name: m for m in members(file, file.size())}
                    base = data_start(file, found[ARCHIVE])
                    file.seek(data_start(file, found[INDEX]))
                    lines = [line.split(" ") for line in file.read(found[INDEX].size).decode().splitlines()]
                ranges, start, stop = [], 0, 0
                for _, at, length in lines:
                    stop = int(at) + int(length)
                    if stop - start >= RANGE_BYTES:
                        ranges.append((start, stop))
                        start = stop
                if stop > start:
                    ranges.append((start, stop))
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * len(ranges), "start": pa.array([base + a for a, _ in ranges], pa.int64()),
                    "stop": pa.array([base + b for _, b in ranges], pa.int64())})

    schema = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string" + ", payload binary" * payloads)
    names = [x.split(" ")[0] for x in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(path) as file:
                    file.seek(start)
                    raw = file.read(stop - start)
                rows = []
                while raw:
                    unpack = zlib.decompressobj(31)
                    rows.append(parse_record(unpack.decompress(raw)))
                    raw = unpack.unused_data
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)][:len(names)], names)

    spread = packages.sparkSession.sparkContext.defaultParallelism
    ranges = held(packages.select("path").repartition(spread).mapInArrow(
        locate, "path string, start bigint, stop bigint"), "archive-ranges")
    # The rows are tiny but stand for much work, so their bytes must not decide the number of tasks.
    tasks = max(spread, ranges.count() // RANGES_PER_TASK)
    return ranges.repartition(tasks, "path", "start").mapInArrow(fetch, schema)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for packages under the cluster's shared folder."""
    return os.path.join(job_dir(pages.sparkSession, "web-archives"))
