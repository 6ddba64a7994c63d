"""Web archives in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each with some WARC
records, and ends in a seek table with every frame's size (the Zstandard
Seekable Format; ordinary readers skip the table).  The manifest maps each
record to its bundle, frame and place in the frame, so one record is read by
decompressing one frame.

Pages with equal payloads are stored once: the one with the smallest page_id
as a response, the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.settings import materialize

# Records are gathered into frames of about this many bytes before compression ...
FRAME_BYTES = 1 << 20
# ... and frames into bundles of about this many bytes after it.
BUNDLE_BYTES = 1 << 28

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_RECORD = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit without payload if `refers_to` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_RECORD}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_RECORD}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record."""
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:head_end].decode().split("\r\n")[1:])
        begin, end = head_end + 4, head_end + 4 + int(head["Content-Length"])
        http_end = data.index(b"\r\n\r\n", begin)
        http = dict(line.split(": ", 1) for line in data[begin:http_end].decode().split("\r\n")[1:])
        yield head, http, data[http_end + 4:end]
        at = end + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and original size of every frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Position and compressed size of every frame, from the end of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - 9 - 8 * count)
    found, at = [], 0
    for compressed, _ in struct.iter_unpack("<II", file.read(8 * count)):
        found.append((at, compressed))
        at += compressed
    return found


def mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add refers_to: the smallest page_id with an equal payload, or NULL where that is the page itself.

    Payloads are compared by digest and length, so only these are grouped and
    a payload that a third of all pages share is no burden to one task.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.length(payload).alias("size"))
    first = (digests.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
             .groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
             .where("pages > 1").drop("pages"))
    revisits = (digests.join(first, ["digest", "size"]).where("page_id <> refers_to")
                .groupBy("page_id", "digest").agg(F.min("refers_to").alias("refers_to")))
    return (pages.withColumn("digest", F.sha1(payload)).join(revisits, ["page_id", "digest"], "left")
            .select("page_id", "url", "html", "refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, level: int = 1,
                   date: str = "2024-04-29T00:00:00Z") -> DataFrame:
    """Write a record per page into bundles under `folder`, and return the manifest.

    The manifest has page_id, bundle, frame, position and length (in the
    frame's original bytes).  A task that is run again writes new bundles; the
    manifest only names those of the run that counted.  `folder` may be any
    place that pyarrow reads (a path, file:, hdfs:, s3: or gs:).  Payloads
    under `min_bytes` are always stored.  A NULL html is an empty payload, a
    NULL page_id is never a revisit, and repeated rows of the smallest
    page_id are all responses.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        compressor = zstandard.ZstdCompressor(level=level)
        frames: list[tuple[int, int]] = []
        records: list[bytes] = []
        places: list[tuple] = []
        bundle, out, size = "", None, 0

        def close_frame() -> None:
            data = b"".join(records)
            packed = compressor.compress(data)
            out.write(packed)
            frames.append((len(packed), len(data)))
            records.clear()

        def close_bundle() -> pa.RecordBatch:
            if records:
                close_frame()
            out.write(seek_table(frames))
            out.close()
            frames.clear()
            columns = [pa.array(column, kind) for column, kind in
                       zip(zip(*places), (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))]
            places.clear()
            return pa.record_batch(columns, names=["page_id", "bundle", "frame", "position", "length"])

        for batch in batches:
            for row in zip(*(batch.column(name) for name in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                if out is None:
                    bundle = f"pages-{uuid.uuid4().hex}.warc.zst"
                    out = files.open_output_stream(f"{root}/{bundle}", compression=None)
                record = warc_record(page_id, url, (html or "").encode(), refers_to, date)
                places.append((page_id, bundle, len(frames), size, len(record)))
                records.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    close_frame()
                    size = 0
                    if sum(packed for packed, _ in frames) >= BUNDLE_BYTES:
                        yield close_bundle()
                        out = None
        if out is not None:
            yield close_bundle()

    marked = mark_revisits(pages.select(F.col("page_id").cast("long").alias("page_id"),
                                        F.col("url").cast("string").alias("url"),
                                        F.col("html").cast("string").alias("html")), min_bytes)
    return materialize(marked.mapInArrow(write, "page_id long, bundle string, frame int, position long, length long"),
                       "archive-manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """All records of the manifest's bundles: page_id, url, payload facts, record_type, refers_to and payload.

    A response's digest is taken anew from its payload, and a payload that
    doesn't match its record stops the job.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        open_name, file, frames = None, None, []
        for batch in batches:
            for name, number in zip(batch.column("bundle").to_pylist(), batch.column("frame").to_pylist()):
                if name != open_name:
                    file, open_name = files.open_input_file(f"{root}/{name}"), name
                    frames = read_seek_table(file)
                file.seek(frames[number][0])
                rows = []
                for head, http, payload in parse_records(zstandard.ZstdDecompressor().decompress(
                        file.read(frames[number][1]))):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = head["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"a payload in {name} differs from its digest")
                    page, refers_to = (head.get(key, "").removeprefix(f"<{_RECORD}").removesuffix(">")
                                       for key in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append({"page_id": int(page) if page else None, "url": head["WARC-Target-URI"],
                                 "payload_bytes": int(http["Content-Length"]), "payload_digest": digest,
                                 "record_type": kind, "refers_to": int(refers_to) if refers_to else None,
                                 "payload": payload if kind == "response" else None})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    frames = manifest.select("bundle", "frame").distinct().repartition("bundle", F.floor(F.col("frame") / 16))
    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, payload binary")
