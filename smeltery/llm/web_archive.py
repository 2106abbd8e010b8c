"""Web archives: WARC records in ZIP packages, written once and read by range.

Every package holds one stored member with gzipped WARC records and one with
their index. The reader takes the package's directory from its end, ZIP64 fields
included, finds where the stored members lie, and reads single records from there by
their offsets; nothing is unpacked to disk and no member is read whole.
"""

from __future__ import annotations

import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.session import checkpoint, fresh_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# Payloads of at least this size are stored once; equal ones become revisits. At 0 that holds for all.
LEAST_SHARED_BYTES = 0
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_TAIL = 1 << 16


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: eight groups of 20 bits, four digits each."""
    hexed = F.sha1(payload)
    groups = [F.conv(F.substring(hexed, 1 + 5 * i, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*[F.substring(F.lit(_ALPHABET), F.shiftright(g, shift).bitwiseAND(F.lit(31)) + 1, F.lit(1)) for g in groups for shift in (15, 10, 5, 0)])


def planned(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the largest page_id with an equal payload, null for that page itself."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    shared = pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    return pages.join(shared, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first")


def record(page_id: int, url: str, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit names the page that has the payload instead of repeating it."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html) + (html if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {''.join(url.splitlines())}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write(pages: DataFrame, folder: str) -> DataFrame:
    """Write one package per task below ``folder``, which all executors share; returns their paths.

    A repeated task writes a package under a new name, and only those of tasks that succeeded are
    returned, so a lost executor leaves no record twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        while batch is not None and not len(batch):
            batch = next(batches, None)
        if batch is None:
            return
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
        with files.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                while batch is not None:
                    for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        data = gzip.compress(record(page_id, url, html, digest, refers_to), 1, mtime=0)
                        index.append(json.dumps({"page_id": page_id, "offset": offset, "length": len(data)}))
                        offset += member.write(data)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    return checkpoint(pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "digest", "refers_to").mapInArrow(run, "path string"))


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member, from the directory at the end of a ZIP package."""
    file.seek(max(0, size - _TAIL - 22))
    tail = file.read()
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package: it has no directory")
    count, length, start = struct.unpack("<HLL", tail[at + 10:at + 20])
    if at >= 20 and tail[at - 20:at - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<Q", tail[at - 12:at - 4])[0])
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, place, found = file.read(length), 0, {}
    for _ in range(count):
        flags, method = struct.unpack("<HH", directory[place + 8:place + 12])
        packed, full, name_size, extra_size, note_size = struct.unpack("<LLHHH", directory[place + 20:place + 34])
        offset = struct.unpack("<L", directory[place + 42:place + 46])[0]
        name = directory[place + 46:place + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra, end = place + 46 + name_size, place + 46 + name_size + extra_size
        while extra + 4 <= end:
            kind, length_ = struct.unpack("<HH", directory[extra:extra + 4])
            if kind == 1:  # 64-bit values stand here in this order, each only if its short field is full
                wide = iter(struct.unpack(f"<{length_ // 8}Q", directory[extra + 4:extra + 4 + length_ // 8 * 8]))
                full, packed, offset = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, offset))
            extra += 4 + length_
        if method == 0:
            file.seek(offset + 26)
            found[name] = (offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        place = end + note_size
    return found


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one gzipped record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def read(packages: DataFrame) -> DataFrame:
    """Every record of the packages in ``path``: page, url, type, digest, page referred to, and payload (null for revisits)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            files, place = fs.FileSystem.from_uri(path)
            with files.open_input_file(place) as file:
                found = members(file, file.size())
                begin, length = found[INDEX]
                file.seek(begin)
                entries, rows, size = [json.loads(x) for x in file.read(length).splitlines()], [], 0
                for i, entry in enumerate(entries, 1):
                    file.seek(found[RECORDS][0] + entry["offset"])
                    fields, payload = parse(file.read(entry["length"]))
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append((entry["page_id"], fields["WARC-Target-URI"], fields["WARC-Type"], fields["WARC-Payload-Digest"][5:], int(fields["WARC-Refers-To"][10:-1]) if revisit else None, None if revisit else payload))
                    size += len(payload)
                    if size > 1 << 23 or i == len(entries):
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)
                        rows, size = [], 0

    return packages.repartition(max(1, packages.count()), "path").mapInArrow(run, "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary")


_NAMES = ["page_id", "url", "record_type", "payload_digest", "refers_to", "payload"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and describe each record as read back; a revisit has the size of the payload it refers to."""
    packages = write(planned(spark.read.parquet(f"{base_dir}/pages.parquet")), fresh_dir(spark, "web-archive"))
    found = checkpoint(read(packages).select("page_id", F.octet_length("payload").cast("long").alias("bytes"), "payload_digest", "record_type", "refers_to"))
    sizes = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("first_bytes")).join(found.select("refers_to").distinct(), "refers_to").dropDuplicates(["refers_to"])
    return found.join(sizes, "refers_to", "left").select("page_id", F.coalesce("bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
