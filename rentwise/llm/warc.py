"""Web archives in Zstandard-compressed WARC files (.warc.zst).

A file starts with a skippable frame that holds the compression dictionary,
followed by one frame per record, so any record can be decoded alone.  A page
whose content equals that of an earlier page is written as a revisit record
without the content.  Files are written and read through Arrow's file systems,
so the folder may be on local, HDFS, S3 or GCS storage that all executors share.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

DICTIONARY_FRAME = 0x184D2A5D
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


class ArchiveError(ValueError):
    """An archive that breaks the format: the message names the file and what is wrong."""


@dataclass(frozen=True)
class ArchiveRules:
    """The dictionary is made from the first records of each file, at most ``sample_records``."""

    min_revisit_bytes: int = 0
    sample_records: int = 200
    dictionary_bytes: int = 32_768


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: object) -> str:
    return f"<urn:page:{page_id}>"


def _record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~-._"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": page_urn(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int):
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    import zstandard

    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:size].ljust(8, b" "))


def write_archive(out: BinaryIO, records: Iterator[bytes], rules: ArchiveRules = ArchiveRules()) -> int:
    """Write the dictionary frame and one frame per record; returns the number of records."""
    import zstandard

    samples = [r for _, r in zip(range(rules.sample_records), records)]
    dictionary = _dictionary(samples, rules.dictionary_bytes)
    data = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    written = 0
    for record in chain(samples, records):
        out.write(compressor.compress(record))
        written += 1
    return written


def write_archives(pages: DataFrame, folder: str, rules: ArchiveRules = ArchiveRules()) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as one archive per partition under ``folder``.

    Of pages with equal content of at least ``min_revisit_bytes``, the one with
    the smallest page_id is written in full and the others refer to it.  Null
    content is empty.  Returns (archive, records) of the files that count: a
    task that is run again writes a new file, and only the finished one is listed.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.unhex(F.sha1(payload)).alias("digest"), F.octet_length(payload).alias("bytes"))
    digests = digests.where(F.col("bytes") >= rules.min_revisit_bytes)
    firsts = digests.groupBy("digest", "bytes").agg(F.min("page_id").alias("refers_to"))
    revisits = digests.join(firsts, ["digest", "bytes"]).where("page_id != refers_to").select("page_id", "refers_to")
    records = pages.select("page_id", "url", payload.alias("payload")).join(revisits.distinct(), "page_id", "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in _small_batches(batch) for row in part.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            made = (_record(r["page_id"], r["url"], r["payload"], r["refers_to"], date) for r in chain([first], rows))
            count = write_archive(out, made, rules)
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": pa.array([count], pa.int64())})

    return materialize(records.mapInArrow(write, "archive string, records bigint"))


def _small_batches(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def read_frames(stream: BinaryIO, name: str = "archive") -> Iterator[bytes]:
    """The content of each frame after the dictionary frame."""
    import zstandard

    waiting = stream.read(1 << 20)
    options = {}
    if len(waiting) >= 8 and struct.unpack_from("<I", waiting)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", waiting, 4)[0]
        while len(waiting) < 8 + size:
            more = stream.read(1 << 20)
            if not more:
                raise ArchiveError(f"{name}: the dictionary frame is cut short")
            waiting += more
        data, waiting = waiting[8 : 8 + size], waiting[8 + size :]
        if data[:4] == b"\x28\xb5\x2f\xfd":
            data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
        options["dict_data"] = zstandard.ZstdCompressionDict(data)
    decompressor = zstandard.ZstdDecompressor(**options)
    while waiting or (waiting := stream.read(1 << 20)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not waiting and not (waiting := stream.read(1 << 20)):
                raise ArchiveError(f"{name}: the last frame is cut short")
            try:
                parts.append(frame.decompress(waiting))
            except zstandard.ZstdError as broken:
                raise ArchiveError(f"{name}: a frame can't be decoded ({broken})") from broken
            waiting = frame.unused_data
        yield b"".join(parts)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes, name: str = "archive") -> dict[str, object]:
    """Check one record's headers, lengths and digest, and return its columns."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    headers = _headers(lines)
    if not found or not version.startswith(b"WARC/1."):
        raise ArchiveError(f"{name}: a frame doesn't start with a record header")
    if absent := {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys():
        raise ArchiveError(f"{name}: a record has no {', '.join(sorted(absent))}")
    length = headers["content-length"]
    if not length.isdigit() or rest[int(length) :] != b"\r\n\r\n":
        raise ArchiveError(f"{name}: {headers['warc-record-id']} doesn't have the length it states")
    http, _, payload = rest[: int(length)].partition(b"\r\n\r\n")
    stated = _headers(http.partition(b"\r\n")[2]).get("content-length", str(len(payload)))
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if headers["warc-type"] == "response":
        if int(stated) != len(payload):
            raise ArchiveError(f"{name}: {headers['warc-record-id']} has {len(payload)} bytes of content, not {stated}")
        if digest and digest != payload_digest(payload):
            raise ArchiveError(f"{name}: {headers['warc-record-id']} doesn't match its digest")
    return {
        "archive": name,
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": int(stated),
        "payload": payload if headers["warc-type"] == "response" else None,
    }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the files named in ``archives.archive``, one task per few files.

    A broken file fails the read with an ``ArchiveError``; it never yields
    part of its records silently.  Revisits have the length and digest of the
    full content, but no payload.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
            system, path = fs.FileSystem.from_uri(archive)
            rows, size = [], 0
            with system.open_input_stream(path, compression=None) as stream:
                for record in read_frames(stream, archive):
                    rows.append(parse_record(record, archive))
                    if not with_payload:
                        rows[-1]["payload"] = None
                    size += len(record)
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").mapInArrow(read, RECORDS)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archive files in a folder, for reading collections that were written elsewhere."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select(F.col("path").alias("archive"))
