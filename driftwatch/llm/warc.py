"""Web pages as WARC archives: one gzip member per record, read back sequentially.

Pages with equal payloads are stored once.  The page with the smallest id is a
``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm import storage
from driftwatch.llm.workspace import Workspace

_CHUNK = 1 << 18
_PAGE = "<urn:page:{}>"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema(
    [("page", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("valid", pa.bool_()), ("payload", pa.binary())]
)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member.  Control characters and spaces of the address are percent-encoded."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _PAGE.format(page),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + _digest(payload),
        "WARC-Block-Digest": "sha1:" + _digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _PAGE.format(refers_to), "WARC-Profile": _PROFILE}
    text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + text.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Members:
    """Reads a stream of gzip members one after another, decompressing as far as is asked for."""

    def __init__(self, stream):
        self._stream, self._raw, self._text, self._unpacker = stream, b"", bytearray(), None

    def next_member(self) -> bool:
        self._raw = self._raw or self._stream.read(_CHUNK)
        self._unpacker = zlib.decompressobj(31)
        self._text.clear()
        return bool(self._raw)

    def _more(self) -> bool:
        if self._unpacker.eof:
            return False
        data = self._unpacker.unconsumed_tail or self._raw or self._stream.read(_CHUNK)
        text = self._unpacker.decompress(data, _CHUNK) if data else self._unpacker.flush()
        if not data and not text:
            raise ValueError("the archive ends within a record")
        self._text += text
        self._raw = self._unpacker.unused_data
        return True

    def until(self, mark: bytes) -> bytes:
        seen = 0
        while (at := self._text.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self._text)
            if not self._more():
                raise ValueError("a record has no end of header")
        found = bytes(self._text[:at])
        del self._text[: at + len(mark)]
        return found

    def exactly(self, size: int) -> bytes:
        while len(self._text) < size:
            if not self._more():
                raise ValueError("a record is shorter than its Content-Length")
        found = bytes(self._text[:size])
        del self._text[:size]
        return found


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_records(stream) -> Iterator[dict]:
    """The records of an archive in order; ``valid`` tells whether block and payload match their digests."""
    members = _Members(stream)
    while members.next_member():
        fields = _fields(members.until(b"\r\n\r\n"))
        block = members.exactly(int(fields["content-length"]))
        if members.exactly(4) != b"\r\n\r\n":
            raise ValueError("a record does not end after its Content-Length")
        while members._more():
            pass
        head, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        said = fields["warc-payload-digest"].removeprefix("sha1:")
        valid = fields["warc-block-digest"] == "sha1:" + _digest(block) and (revisit or said == _digest(payload))
        name = lambda key: fields[key][len("<urn:page:") : -1] if key in fields else None
        yield {
            "page": name("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": name("warc-refers-to"), "payload_bytes": int(_fields(head)["content-length"]),
            "payload_digest": said, "valid": valid, "payload": None if revisit else payload,
        }


def write_archives(
    pages: DataFrame, least_bytes: int = 0, archive_bytes: int = 1 << 30,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """Write every page and return ``archive``, ``records`` for each file.

    Payloads shorter than ``least_bytes`` are all stored as responses.  A null
    html is an empty payload; a page without an id is stored under an empty id
    and never chosen as response before one with an id.  Rows that repeat the
    response's id are responses too.
    """
    work = Workspace(pages.sparkSession)
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("page"), F.col(url_column).cast("string").alias("url"), html.alias("html"), F.unhex(F.sha1(html)).alias("digest")
    )
    shared = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
    shared = work.store(shared.where("n > 1").select(F.col("digest").alias("of"), "first"), "shared")
    again = F.col("of").isNotNull() & (F.octet_length("html") >= least_bytes) & ~F.col("page").eqNullSafe(F.col("first"))
    named = rows.join(shared, F.col("digest") == F.col("of"), "left").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", "html",
        F.when(again, F.col("first").cast("string")).alias("refers_to"),
    )
    folder, date = f"{work.path}/warc", datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, size, count = None, "", 0, 0
        closed = lambda: pa.RecordBatch.from_pydict({"archive": [uri], "records": [count]})
        for batch in batches:
            bodies = batch.column(2).cast(pa.binary())
            for page, url, body, refers_to in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), bodies, batch.column(3).to_pylist()):
                if out is None:
                    uri, out = storage.create(folder, ".warc.gz")
                    size = count = 0
                record = encode_record(page, url, body.as_py(), refers_to, date)
                out.write(record)
                size, count = size + len(record), count + 1
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield closed()
        if out is not None:
            out.close()
            yield closed()

    return work.store(named.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """The records of the archives, each archive read by one task in one pass."""
    batch_bytes = 16 << 20

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                records, size = [], 0
                with storage.open_stream(uri) as stream:
                    for record in read_records(stream):
                        if not payload:
                            record["payload"] = None
                        records.append(record)
                        size += 500 + len(record["payload"] or b"")
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(records, _RECORD)
                            records, size = [], 0
                if records:
                    yield pa.RecordBatch.from_pylist(records, _RECORD)

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        read,
        "page string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, valid boolean, payload binary",
    )
