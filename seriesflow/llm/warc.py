"""Web archives packed in ZIP files, read in place.

``write_archives`` stores pages as WARC records.  Each task writes ZIP files that hold
an archive of gzipped records and a CDXJ index of them, both stored without further
compression.  So a record can be read by its place: the reader parses the ZIP's central
directory (ZIP64 too), finds the members, and reads the records that the indexes name,
without extracting anything.  It reads files of other tools in this layout too: with several
archives and indexes, gzipped indexes, and records of other types, which it passes over.

Pages with equal payloads are kept once; the others are ``revisit`` records that refer
to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.common import partitions, stored
from seriesflow.session import fresh_folder
from seriesflow.sources.storage import open_storage, qualified

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE, INDEX = "data.warc.gz", "index.cdxj"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A task starts a new file when one has this many bytes.
FILE_BYTES = 256 << 20
#: Bytes read at once from an archive; neighbouring records share a read.
READ_BYTES = 4 << 20
#: Index lines that are put in the order of the archives at once.
INDEX_LINES = 500_000


def payload_of(html: Column) -> Column:
    """A page's payload: its text in UTF-8, nothing for null."""
    return F.coalesce(html.cast("binary"), F.lit(b""))


def mark_revisits(pages: DataFrame, smallest: int = 100) -> DataFrame:
    """``pages (page_id, url, html)`` with ``digest`` and ``refers_to``, the page whose payload a page repeats.

    Of equal payloads of at least ``smallest`` bytes, the page with the smallest id has
    the payload; rows that repeat that id have it too.
    """
    hashed = pages.withColumn("digest", F.sha2(payload_of(F.col("html")), 256))
    first = stored(hashed.where(F.octet_length(payload_of(F.col("html"))) >= smallest).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    return hashed.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))


def escaped(url: str) -> str:
    """A URL without characters that would end its header line."""
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]")


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzipped WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", escaped(url)))
    if refers_to is not None:
        fields += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    header = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def header_fields(header: bytes) -> dict[str, str]:
    """The fields of a WARC or HTTP header by lower-case name."""
    lines = (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def page_number(record_id: str | None) -> int | None:
    """The page id in the id of a record written here; none for other records."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None


def parse_record(data: bytes) -> tuple | None:
    """The columns of ``RECORD`` for a response or a revisit; none for records of other types."""
    text = zlib.decompress(data, wbits=31) if data[:2] == b"\x1f\x8b" else data
    header, _, rest = text.partition(b"\r\n\r\n")
    fields = header_fields(header)
    kind, record_id = fields["warc-type"], fields.get("warc-record-id")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    http_fields, digest = header_fields(http), fields.get("warc-payload-digest")
    named = digest.removeprefix("sha256:") if digest else None
    if kind == "revisit":
        length = http_fields.get("content-length")
        payload, length = None, int(length) if length else None
    else:
        found, length = hashlib.sha256(payload).hexdigest(), len(payload)
        if digest and digest.startswith("sha256:") and named != found and "transfer-encoding" not in http_fields:
            raise ValueError(f"damaged payload in record {record_id}")
        named = found
    return (page_number(record_id), kind, page_number(fields.get("warc-refers-to")), named, length, payload,
            record_id, fields.get("warc-target-uri"))


def index_key(url: str) -> str:
    """A URL as indexes sort it: the host's parts from last to first, then the path."""
    try:
        parts = urlsplit(url.lower())
        host = parts.hostname or ""
    except ValueError:  # such as a bracket that isn't closed
        return url.lower()
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


class ArchiveWriter:
    """A ZIP file with one archive of records and their index."""

    def __init__(self, root: str) -> None:
        system, base = open_storage(root)
        system.create_dir(base, recursive=True)
        self.name = f"{uuid.uuid4().hex}.zip"
        self.out = system.open_output_stream(f"{base}/{self.name}")
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVES + ARCHIVE, "w", force_zip64=True)
        self.index: list[str] = []
        self.size = 0

    def add(self, record: bytes, url: str | None, digest: str) -> None:
        self.member.write(record)
        url = escaped(url or "")
        place = {"url": url, "mime": "text/html", "status": "200", "digest": f"sha256:{digest}",
                 "length": str(len(record)), "offset": str(self.size), "filename": ARCHIVE}
        self.index.append(f"{index_key(url)} 19700101000000 {json.dumps(place)}")
        self.size += len(record)

    def close(self) -> str:
        self.member.close()
        self.zip.writestr(INDEXES + INDEX, "\n".join(sorted(self.index)))
        self.zip.close()
        self.out.close()
        return self.name


def write_archives(pages: DataFrame, root: str) -> DataFrame:
    """Write ``pages (page_id, url, html, digest, refers_to)`` below ``root``; returns ``(path, records)``.

    File names are unique to an attempt: the returned table names only files of
    attempts that succeeded.
    """
    root = qualified(pages.sparkSession, root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, html, digest, refers_to = (v.as_py() for v in row)
                writer = writer or ArchiveWriter(root)
                writer.add(make_record(page_id, url, html or b"", digest, refers_to), url, digest)
                if writer.size >= FILE_BYTES:
                    done.append((writer.close(), len(writer.index)))
                    writer = None
        if writer:
            done.append((writer.close(), len(writer.index)))
        yield pa.RecordBatch.from_arrays([pa.array([f"{root}/{n}" for n, _ in done], pa.string()),
                                          pa.array([n for _, n in done], pa.int64())], names=["path", "records"])

    rows = pages.select("page_id", "url", payload_of(F.col("html")).alias("html"), "digest", "refers_to")
    return stored(rows.mapInArrow(write, "path string, records long"), "archive-list")


@dataclass
class Member:
    """A stored member of a ZIP file: where its bytes begin, and how many there are."""

    start: int
    length: int


def zip_members(file, size: int) -> dict[str, Member]:
    """The stored members of a ZIP file, from its central directory.

    ``file`` needs ``seek`` and ``read``.  Compressed members can't be read in place and are left out.
    """

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no central directory: not a whole ZIP file")
    entries, length, start = struct.unpack("<HII", tail[end + 10:end + 20])
    if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
        pointer = struct.unpack("<Q", read(tail_at + end - 12, 8))[0]
        entries, length, start = struct.unpack("<QQQ", read(pointer + 32, 24))
    directory, at, members = read(start, length), 0, {}
    for _ in range(entries):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, whole, name_length, extra_length, note_length = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # only the values that don't fit their 32 bits, in this order
                large = iter(struct.unpack(f"<{width // 8}Q", extra[4:4 + width // 8 * 8]))
                whole = next(large) if whole == 0xFFFFFFFF else whole
                packed = next(large) if packed == 0xFFFFFFFF else packed
                offset = next(large) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + width:]
        if method == 0:
            before = struct.unpack("<HH", read(offset + 26, 4))
            members[name] = Member(offset + 30 + sum(before), packed)
        at += 46 + name_length + extra_length + note_length
    return members


class StoredPart(io.RawIOBase):
    """A stored member as a file of its own, which doesn't mind other reads of the ZIP file in between."""

    def __init__(self, file, member: Member) -> None:
        self.file, self.at, self.end = file, member.start, member.start + member.length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self.file.seek(self.at)
        data = self.file.read(min(len(buffer), self.end - self.at))
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)


def index_entries(file, members: dict[str, Member]) -> Iterator[tuple[str, int, int]]:
    """``(archive, offset, length)`` of every record that the indexes name, in their order."""
    for name, member in members.items():
        if not name.startswith(INDEXES) or not name.removesuffix(".gz").endswith((".cdx", ".cdxj")):
            continue
        lines = io.BufferedReader(StoredPart(file, member), 1 << 16)
        for line in gzip.GzipFile(fileobj=lines) if name.endswith(".gz") else lines:
            at = line.find(b"{")
            if at >= 0 and not line.startswith(b"!"):  # such lines describe the index
                place = json.loads(line[at:])
                yield ARCHIVES + place["filename"].removeprefix(ARCHIVES), int(place["offset"]), int(place["length"])


def read_records(file, size: int) -> Iterator[bytes]:
    """The records of all archives in a ZIP file, each read by its place in an index."""
    members = zip_members(file, size)
    if not any(name.startswith(INDEXES) for name in members):
        raise ValueError("no index that is stored without compression")
    entries, held, held_at = index_entries(file, members), b"", 0
    while block := sorted((members[name].start + offset, length) for name, offset, length in islice(entries, INDEX_LINES)):
        for at, length in block:
            if not held_at <= at <= at + length <= held_at + len(held):
                file.seek(at)
                held, held_at = file.read(max(READ_BYTES, length)), at
            yield held[at - held_at:at - held_at + length]


#: Columns of a record.  ``page_id`` and ``refers_to`` are null in archives of other tools, whose ids aren't page numbers.
RECORD = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
                    ("record_id", pa.string()), ("url", pa.string())])


def read_archives(archives: DataFrame) -> DataFrame:
    """The responses and revisits in the files of ``archives (path)``, with the columns of ``RECORD``.

    ``payload`` is as it was sent, and null for a revisit.  ``payload_digest`` is the payload's SHA-256, or what a
    revisit states.  A damaged file or payload fails the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inside = open_storage(path)
                with system.open_input_file(inside) as file:
                    rows, held = [], 0
                    for row in filter(None, map(parse_record, read_records(file, file.size()))):
                        rows.append(row)
                        held += len(row[5] or b"") + 1000
                        if held >= READ_BYTES:
                            yield as_batch(rows)
                            rows, held = [], 0
                    yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(RECORD), RECORD)], schema=RECORD)

    # The number keeps Spark from giving all the short paths to one task.
    return archives.select("path").repartition(partitions(archives.sparkSession), "path").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, "
              "record_id string, url string")


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write pages as archives in the shared work folder and return the records read back from them.

    Null pages are empty payloads, null urls are left out, and a null id stays null.
    Repeated rows give a record each.  Other columns are ignored.
    """
    named = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return read_archives(write_archives(mark_revisits(named), fresh_folder(pages.sparkSession, "archives")))
