"""WARC archives as a Spark data source, written and read with ``format("warc")``.

Reading plans a partition for each file, parses a record's headers first and steps over
its payload unless a query wants it. Any archive can be read, compressed or not. A folder
written here holds one ``.warc.gz`` file for each task, and a list of the files of finished
jobs; others are not read. Its records say in their gzip headers how long they are, so that
unwanted payloads need not be unpacked. In other compressed archives they have to be.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from cubeflow.llm.tables import stored

#: Columns and the record headers that hold them.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
DATE = "WARC-Date: 1970-01-01T00:00:00Z"
REVISIT = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LISTS = "_finished"
BATCH_BYTES = 8 << 20


def _record(values: dict[str, object]) -> bytes:
    """A record; a revisit has the HTTP head of its page, but no payload."""
    payload = values["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {values['payload_bytes']}\r\n\r\n".encode()
    lines = ["WARC/1.1", DATE, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    # A line break inside a value would end its header.
    lines += [f"{name}: " + str(values[c]).replace("\r", "%0D").replace("\n", "%0A") for c, name in HEADERS.items() if values[c] is not None]
    lines += [REVISIT] * (values["record_type"] == "revisit")
    return "\r\n".join([*lines, "", ""]).encode() + http + payload + b"\r\n\r\n"


#: A gzip header with the extra field "sl", the compressed and plain sizes of the record.
_MEMBER = struct.Struct("<4sIHH2sHII")
_GZIP = b"\x1f\x8b"


def _compressed(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    data = packer.compress(record) + packer.flush()
    head = _MEMBER.pack(b"\x1f\x8b\x08\x04", 0, 0xFF00, 12, b"sl", 8, _MEMBER.size + len(data) + 8, len(record))
    return head + data + struct.pack("<II", zlib.crc32(record), len(record))


@dataclass
class _Written(WriterCommitMessage):
    file: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, folder = FileSystem.from_uri(self.path)
        # From here on, only the files of finished jobs count.
        files.create_dir(f"{folder}/{_LISTS}", recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with files.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for values in batch.to_pylist():
                    out.write(_compressed(_record(values)))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        files, folder = FileSystem.from_uri(self.path)
        files.create_dir(f"{folder}/{_LISTS}", recursive=True)
        with files.open_output_stream(f"{folder}/{_LISTS}/{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([m.file for m in messages if m]).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        files, folder = FileSystem.from_uri(self.path)
        for message in messages:
            if message:
                files.delete_file(f"{folder}/{message.file}")


@dataclass
class _File(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.columns = path, schema.names
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes comparisons of one header with given values; Spark applies the rest."""
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) else None
            if column in HEADERS:
                values = {item.value} if isinstance(item, EqualTo) else set(item.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield item

    def partitions(self) -> list[InputPartition]:
        files, path = FileSystem.from_uri(self.path)
        if files.get_file_info(path).type == FileType.File:
            return [_File(path)]
        if files.get_file_info(f"{path}/{_LISTS}").type == FileType.Directory:
            found = []
            for entry in files.get_file_info(FileSelector(f"{path}/{_LISTS}")):
                with files.open_input_stream(entry.path) as file:
                    found += [_File(f"{path}/{name}") for name in json.loads(file.read())]
            return found or [_File("")]
        inside = files.get_file_info(FileSelector(path, recursive=True))
        found = [_File(entry.path) for entry in inside if entry.path.endswith((".warc", ".warc.gz"))]
        if not found:
            raise ValueError(f"no WARC archives in {self.path}")
        return found

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, _ = FileSystem.from_uri(self.path)
        rows, size = [], 0
        with files.open_input_file(partition.path) as raw, io.BufferedReader(raw, 1 << 16) as file:
            for head, block in _records(file):
                values = {c: head.get(name.lower()) for c, name in HEADERS.items()}
                if not all(values[c] in allowed for c, allowed in self.wanted.items()):
                    continue
                length, http = int(head["content-length"]), {}
                if head.get("content-type", "").startswith("application/http"):
                    length -= len(block.readline(length))
                    http, used = _headers(block, length)
                    length -= used
                if values["record_type"] == "revisit":
                    stated = http.get("content-length", "")
                    values["payload_bytes"] = int(stated) if stated.isdecimal() else None
                else:
                    values["payload_bytes"] = length
                    if "payload" in self.columns:
                        values["payload"] = block.read(length)
                        size += length
                        if len(values["payload"]) < length:
                            raise EOFError(f"{partition.path} ends inside a record")
                rows.append([values.get(c) for c in self.columns])
                if size > BATCH_BYTES or len(rows) == 10_000:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[list[object]]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(c, pa.string())) for c, v in zip(self.columns, zip(*rows))], self.columns)


class _Inflated(io.RawIOBase):
    """The text of one compressed record, unpacked as far as someone reads it."""

    def __init__(self, file: BinaryIO, end: int) -> None:
        self.file, self.end, self.unpacker = file, end, zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        text = b""
        while not text and not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.file.read(min(max(1024, len(buffer) // 4), self.end - self.file.tell()))
            text = self.unpacker.decompress(packed, len(buffer))
            if not packed and not text and not self.unpacker.eof:
                raise EOFError("the archive ends inside a record")
        buffer[: len(text)] = text
        return len(text)


def _records(file: BinaryIO) -> Iterator[tuple[dict[str, str], BinaryIO]]:
    """The headers of each record, and a stream that stands at the start of its block.

    Whatever is not read of a block is stepped over."""
    while lead := file.read(_MEMBER.size):
        sizes = _MEMBER.unpack(lead) if len(lead) == _MEMBER.size else [b""]
        if sizes[0] != _GZIP + b"\x08\x04" or sizes[3:6] != (12, b"sl", 8):
            break
        end = file.tell() - _MEMBER.size + sizes[6]
        text = io.BufferedReader(_Inflated(file, end - 8), 2048)
        text.readline()
        yield _headers(text)[0], text
        file.seek(end)
    file.seek(-len(lead), io.SEEK_CUR)
    text = gzip.GzipFile(fileobj=file) if lead.startswith(_GZIP) else file
    while line := text.readline():
        if line.startswith(b"WARC/"):
            head, _ = _headers(text)
            end = text.tell() + int(head["content-length"])
            yield head, text
            text.seek(end)
        elif line.strip():
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")


def _headers(file: BinaryIO, room: int = 1 << 30) -> tuple[dict[str, str], int]:
    """The lines up to the next empty one, by lower-case name, and how many of the next ``room`` bytes they take."""
    found, used = {}, 0
    while line := file.readline(room - used):
        used += len(line)
        if not line.strip(b"\r\n"):
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found, used


class WarcSource(DataSource):
    """``path`` is an archive or a folder of them; a folder without any is an error.

    ``schema`` may name fewer columns than :data:`SCHEMA`; without ``payload``, none is decoded.
    The payload is the block of a record, without the HTTP headers of requests and responses."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Makes ``format("warc")`` known to the session, with filters pushed into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 100, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Writes a record for each page. Of equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id is stored (a null id comes last; of equal ids, one), and the others refer to it.

    Record ids are ``urn:page:`` with the page's id, empty for null. A null page is an empty payload.
    A table without rows gives an archive without records. Further columns are not archived.
    """
    use_warc(pages.sparkSession)
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    named = pages.select(F.col(id_column).cast("string").alias("text_id"), F.col(id_column).alias("id"), F.col(url_column).alias("target_uri"), payload.alias("payload"))
    named = named.withColumns({"row": F.monotonically_increasing_id(), "payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    named = stored(named, "numbered-pages")
    small = named.where(F.col("payload_bytes") >= min_revisit_bytes).select("id", "text_id", "row", "digest")
    first = small.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull(), "id", "row", "text_id")).alias("first"), F.count("*").alias("pages"))
    copies = small.join(first.where("pages > 1"), "digest").where("row != first.row").select("row", F.col("first.text_id").alias("original"), F.lit(True).alias("copy"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column), F.lit("")), F.lit(">"))
    named.join(copies, "row", "left").select(
        F.when(F.col("copy"), "revisit").otherwise("response").alias("record_type"),
        urn("text_id").alias("record_id"),
        F.when(F.col("copy"), urn("original")).alias("refers_to"),
        "target_uri",
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(F.col("copy").isNull(), F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)
