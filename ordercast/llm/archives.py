"""WARC archives: written, normalised to one gzip member per record, and read back by offset.

Crawlers often leave archives that are one gzip stream from end to end, in which no record can be read
without all that stand before it. ``normalise`` inflates such a stream once, in pieces of fixed size,
writes every record as a gzip member of its own, and puts an index of offsets beside the new archive.

Archives live in a folder that all executors share, under any scheme that Arrow's file systems know.
A task writes under a name of its own and reports it when the file is complete. So a task that is run
again, or twice at once, leaves at most an archive that nobody reads.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

ARCHIVE_BYTES = 256_000_000
PIECE = 1 << 20
LEVEL = 4
_GZIP = 31


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes) -> bytes:
    """A response record that holds ``payload`` behind a minimal HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = "" if page_id is None else page_id
    target = re.sub(r"[\r\n]", " ", url or "")
    head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{name}>\r\nWARC-Target-URI: {target}\r\n"
            f"WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:{payload_digest(payload)}\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http) + len(payload)}\r\n\r\n")
    return head.encode() + http + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archives of one gzip stream each, with a record for every page; returns their ``archive`` paths.

    A null text is an empty payload. A new archive begins after ``archive_bytes`` of records.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        out = packer = None
        size, name = 0, ""

        def close() -> pa.RecordBatch:
            out.write(packer.flush())
            out.close()
            return pa.record_batch({"archive": pa.array([f"{folder}/{name}"])})

        for batch in batches:
            for k in range(len(batch)):
                page_id, url, text = (batch.column(c)[k].as_py() for c in ("id", "url", "text"))
                if out is None:
                    system.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, packer, size = system.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(LEVEL, zlib.DEFLATED, _GZIP), 0
                data = record(page_id, url, (text or "").encode())
                out.write(packer.compress(data))
                size += len(data)
                if size >= archive_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.col(text_col).alias("text"))
    return cut_lineage(rows.mapInArrow(write, "archive string"))


class _Inflated:
    """Bytes of a gzip stream (or of several, one after another), a piece at a time."""

    def __init__(self, source):
        self.source, self.rest, self.held = source, zlib.decompressobj(_GZIP), bytearray()

    def _more(self) -> bool:
        data = self.rest.unused_data if self.rest.eof else self.rest.unconsumed_tail
        if self.rest.eof:
            self.rest = zlib.decompressobj(_GZIP)
        data = data or self.source.read(PIECE)
        if not data:
            return False
        self.held += self.rest.decompress(data, PIECE)
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Bytes up to and with ``mark``, or None at the end of the stream."""
        begin = 0
        while (at := self.held.find(mark, begin)) < 0:
            begin = max(0, len(self.held) - len(mark))
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends inside a record header")
                return None
        out = bytes(self.held[: at + len(mark)])
        del self.held[: at + len(mark)]
        return out

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            while not self.held:
                if not self._more():
                    raise ValueError("the archive ends inside a record")
            piece = bytes(self.held[:size])
            del self.held[: len(piece)]
            size -= len(piece)
            yield piece


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


_INDEX = "archive string, offset bigint, length bigint, record_id string, record_type string, target string"


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of ``archives`` as a gzip member of its own; returns the index of all members.

    Beside each new archive in ``folder``, a file that ends in ``.index`` has one JSON line per record.
    Memory doesn't grow with an archive or a record. Archives that are members already stay right.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                source_system, source_path = fs.FileSystem.from_uri(path)
                system.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                index = []
                with (source_system.open_input_stream(source_path, compression=None) as source,
                      system.open_output_stream(f"{base}/{name}", compression=None) as out):
                    stream = _Inflated(source)
                    while (head := stream.until(b"\r\n\r\n")) is not None:
                        head = head.lstrip(b"\r\n")
                        if not head:
                            continue
                        fields = _headers(head)
                        packer, offset = zlib.compressobj(LEVEL, zlib.DEFLATED, _GZIP), out.tell()
                        out.write(packer.compress(head))
                        for piece in stream.pieces(int(fields["content-length"])):
                            out.write(packer.compress(piece))
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                        index.append({"archive": f"{folder}/{name}", "offset": offset, "length": out.tell() - offset,
                                      "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
                                      "target": fields.get("warc-target-uri")})
                with system.open_output_stream(f"{base}/{name}.index", compression=None) as beside:
                    for row in index:
                        beside.write((json.dumps(row) + "\n").encode())
                if index:
                    yield pa.RecordBatch.from_pylist(index, pa.schema([
                        ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()),
                        ("record_type", pa.string()), ("target", pa.string())]))

    # one task for each archive: paths are so short that Spark would otherwise give them all to one
    paths = cut_lineage(archives.select("archive").distinct())
    return cut_lineage(paths.repartitionByRange(max(paths.count(), 1), "archive").mapInArrow(rewrite, _INDEX))


def read_payloads(index: DataFrame) -> DataFrame:
    """Every indexed record, read by its offset alone: page id, payload size and digest."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened, source = None, None
            rows = []
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))):
                if path != opened:
                    system, at = fs.FileSystem.from_uri(path)
                    opened, source = path, system.open_input_file(at)
                data = zlib.decompress(source.read_at(length, offset), _GZIP)
                head, _, block = data.partition(b"\r\n\r\n")
                fields = _headers(head)
                payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
                digest = payload_digest(payload)
                if fields["warc-payload-digest"] != f"sha1:{digest}":
                    raise ValueError(f"damaged record {fields['warc-record-id']} in {path}")
                page = fields["warc-record-id"].removeprefix("<urn:page:").removesuffix(">")
                rows.append({"page_id": int(page) if page else None, "payload_bytes": len(payload), "payload_digest": digest})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]))

    return index.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string")
