"""Web pages as WARC archives with a shared Zstandard dictionary, and back.

An archive starts with its dictionary in a skippable frame; then every record
is a frame of its own, so records can be read one by one.  The dictionary is
built from the archive's own first records.  Pages whose payload is already
archived become revisit records that refer to the one that holds it.

Archives are written by the tasks to a folder that all machines share.  The
list of archives is a table of its own: files of tasks that were lost and run
again are not on it and are never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portcullis.operators.iterate import materialize

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
SAMPLE_BYTES = 1 << 22
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "archive string, records long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record_id(page_id: int | None, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>"


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP headers only."""
    payload = page["payload"] or b""
    url = quote(page["url"] or f"urn:page:{page['page_id']}", safe="!#$%&'()*+,/:;=?@[]~")
    kind = "revisit" if page["refers_to"] is not None else "response"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(page['page_id'], url)}", f"WARC-Date: {date}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page["page_id"] is not None:
        head.append(f"Page-ID: {page['page_id']}")
    if kind == "revisit":
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"Refers-To-Page-ID: {page['refers_to']}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records; of a few small ones, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES].ljust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class _Archive:
    """Writes records to one file; the first ones wait until the dictionary is built."""

    def __init__(self, uri: str):
        self.uri, self.records, self.size = uri, 0, 0
        system, path = fs.FileSystem.from_uri(uri)
        self._out, self._compressor, self._first = system.open_output_stream(path), None, []

    def add(self, record: bytes) -> None:
        self.records += 1
        self.size += len(record)
        if self._compressor:
            self._out.write(self._compressor.compress(record))
        else:
            self._first.append(record)
            if self.size >= SAMPLE_BYTES:
                self._start()

    def _start(self) -> None:
        dictionary = build_dictionary(self._first)
        content = dictionary.as_bytes()
        self._out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self._compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        for record in self._first:
            self._out.write(self._compressor.compress(record))
        self._first = []

    def close(self) -> None:
        if not self._compressor:
            self._start()
        self._out.close()


def _with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Payload, digest, and the page that holds an equal payload if it isn't this one."""
    pages = pages.withColumn("digest", F.sha1("payload"))
    held = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1 and holder is not null").drop("n"))
    return (pages.join(held, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))).drop("holder"))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 1000, archive_bytes: int = 1 << 28, date: str | None = None) -> DataFrame:
    """Write a record per page and return the table of archives: ``archive``, ``records``.

    ``folder`` is a new folder that all machines reach by the same address.  Of
    pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id holds the payload and the others are revisits; smaller payloads
    are always written.  Each archive holds about ``archive_bytes`` before
    compression.

    Null and empty html is an empty payload.  Rows that repeat the id and the
    payload of the holder hold the payload too.  A null id takes part like any
    other but is never referred to.  Other columns are ignored.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, written = None, []
        for batch in batches:
            for at in range(len(batch)):
                page = {name: batch[name][at].as_py() for name in ("page_id", "url", "payload", "digest", "refers_to")}
                archive = archive or _Archive(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                archive.add(_record(page, date))
                if archive.size >= archive_bytes:
                    archive.close()
                    written.append(archive)
                    archive = None
        if archive:
            archive.close()
            written.append(archive)
        yield pa.RecordBatch.from_arrays([pa.array([a.uri for a in written], pa.string()), pa.array([a.records for a in written], pa.int64())], ["archive", "records"])

    plain = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
                         F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    return materialize(_with_revisits(plain, least_bytes).mapInArrow(write, ARCHIVES), "archives")


def _headers(stream, start: bytes = b"") -> tuple[bytes, dict[str, str]]:
    """The first line and the named fields up to the next empty line."""
    lines = iter(stream.readline, b"\r\n")
    first = start or next(lines)
    fields = (line.decode("utf-8").rstrip("\r\n").partition(": ") for line in lines)
    return first, {name.lower(): value for name, _, value in fields}


def read_records(uri: str) -> Iterator[dict]:
    """All records of one archive, in order; each payload is checked against its digest."""
    import io

    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_stream(path) as raw:
        magic, size = struct.unpack("<II", raw.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{uri} does not start with a dictionary")
        dictionary = zstandard.ZstdCompressionDict(raw.read(size))
        stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(raw, read_across_frames=True), 1 << 16)
        while first := stream.readline():
            _, fields = _headers(stream, first)
            block = io.BytesIO(stream.read(int(fields["content-length"])))
            stream.read(4)
            _, http = _headers(block)
            digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
            payload = block.read() if fields["warc-type"] == "response" else None
            if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{uri}: the payload of {fields['warc-record-id']} does not match its digest")
            yield {"page_id": int(fields["page-id"]) if "page-id" in fields else None, "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
                   "refers_to": int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None,
                   "payload_bytes": int(http["content-length"]) if payload is None else len(payload), "payload_digest": digest, "payload": payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of a table of archives; ``payload`` is null for revisits, or always if not asked for."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["archive"].to_pylist():
                rows, size = [], 0
                for row in read_records(uri):
                    rows.append(row if payloads else row | {"payload": None})
                    size += 500 + len(rows[-1]["payload"] or b"")
                    if size > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("archive").repartition(archives.sparkSession.sparkContext.defaultParallelism).mapInArrow(read, RECORDS)
