"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Each record is a gzip member of its own that states its compressed length in
the header's ``sl`` field.  The reader unpacks a record's headers first.  When
the record is not wanted, or the payload is not asked for, it jumps to the next
one.  A member without that field is unpacked whole.
"""

from __future__ import annotations

import base64
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)

from satlake.llm.text import stage
from satlake.session import scratch_path, ship_package

SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_BYTES = 4096


def _record(row: dict, date: str) -> bytes:
    """One record: WARC headers, then an HTTP response whose body a revisit leaves out."""
    revisit, payload = row["refers_to"] is not None, row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    body = http if revisit else http + payload
    heads = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
             "WARC-Payload-Digest": f"sha1:{row['payload_digest']}", "Content-Type": "application/http; msgtype=response"}
    if row["target_uri"] is not None:
        heads["WARC-Target-URI"] = quote(row["target_uri"], safe="".join(map(chr, range(33, 127))))
    if revisit:
        heads |= {"WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": _PROFILE}
    heads["Content-Length"] = len(body)
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in heads.items()).encode() + b"\r\n" + body + b"\r\n\r\n"


def _member(data: bytes) -> bytes:
    """``data`` as a gzip member with its compressed and plain length in the extra field ``sl``."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(data) + packer.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(packed) + 32, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", len(extra)) + extra + packed
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _fields(warc: dict[str, str], http: dict[str, str], rest: int) -> dict:
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    return {"record_type": warc.get("warc-type"), "record_id": bare("warc-record-id"), "target_uri": warc.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(http["content-length"]) if http.get("content-length", "").isdigit() else rest}


class _Text:
    """The plain bytes of a file from one place on: as they are, or those of one gzip member."""

    def __init__(self, file, head: bytes):
        self.file, self.waiting, self.taken, self.plain = file, head, len(head), b""
        self.unpacker = zlib.decompressobj(31) if head[:2] == b"\x1f\x8b" else None

    def next(self, most: int) -> bytes:
        """About ``most`` more bytes, none at the end."""
        while not (self.unpacker and self.unpacker.eof):
            if not self.waiting:
                self.waiting = self.file.read(most)
                self.taken += len(self.waiting)
                if not self.waiting:
                    break
            if self.unpacker is None:
                out, self.waiting = self.waiting, b""
            else:
                out = self.unpacker.decompress(self.waiting, most)
                self.waiting = self.unpacker.unconsumed_tail
            if out:
                return out
        return b""

    def find_blank_line(self, start: int) -> int:
        """Where the next blank line after ``start`` begins; the end of the bytes if there is none."""
        while (at := self.plain.find(b"\r\n\r\n", start)) < 0:
            more = self.next(_HEAD_BYTES)
            if not more:
                return len(self.plain)
            self.plain += more
        return at


def read_records(file, with_payload: bool, wanted=lambda fields: True) -> Iterator[dict]:
    """The wanted records of a file opened for reading at random places, packed record by record or not at all.

    The payload of an HTTP record is what follows its HTTP headers; that of
    any other record is everything after the record's own headers.
    """
    at = 0
    while True:
        file.seek(at)
        head = file.read(_HEAD_BYTES)
        if not head:
            return
        text = _Text(file, head)
        start = text.find_blank_line(0) + 4
        warc = _headers(text.plain[:start - 4])
        if "content-length" not in warc:
            raise ValueError(f"the record at byte {at} has no length")
        end, http = start + int(warc["content-length"]), {}
        if warc.get("content-type", "").startswith("application/http"):
            blank = text.find_blank_line(start)
            http, start = _headers(text.plain[start:blank]), min(end, blank + 4)
        fields = _fields(warc, http, end - start)
        length = end + 4 if text.unpacker is None else None
        if head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"sl":
            length = struct.unpack_from("<I", head, 16)[0]
        use = wanted(fields)
        if length is None or (use and with_payload):
            parts, size = [text.plain], len(text.plain)
            while (size < end or text.unpacker) and (more := text.next(1 << 20)):
                parts.append(more)
                size += len(more)
            if size < end or (text.unpacker and not text.unpacker.eof):
                raise ValueError(f"the record at byte {at} is cut off")
            if text.unpacker:
                if size > end + 4:
                    raise ValueError(f"the gzip member at byte {at} holds more than one record")
                length = text.taken - len(text.unpacker.unused_data)
            fields["payload"] = b"".join(parts)[start:end]
        if use:
            yield fields
        at += length


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """One partition per archive; equality on header fields is tested before a payload is unpacked."""

    def __init__(self, uri: str, columns: list[str]):
        self.uri, self.columns, self.tests = uri, columns, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] != "payload":
                self.tests.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self):
        files, path = fs.FileSystem.from_uri(self.uri)
        found = files.get_file_info(fs.FileSelector(path))
        return [_File(x.path) for x in found if x.is_file and not x.base_name.startswith((".", "_"))]

    def read(self, partition):
        if partition is None:
            return
        files, _ = fs.FileSystem.from_uri(self.uri)
        wanted = lambda fields: all(fields[name] in values for name, values in self.tests)
        with io.BufferedReader(files.open_input_file(partition.path), 1 << 20) as file:
            for fields in read_records(file, "payload" in self.columns, wanted):
                yield tuple(fields.get(c) for c in self.columns)


class _Written(WriterCommitMessage):
    def __init__(self, path: str | None):
        self.path = path


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a hidden file; those of the tasks that count get their names at the end."""

    def __init__(self, uri: str):
        self.uri = uri

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        files, path = fs.FileSystem.from_uri(self.uri)
        date, out, name = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"), None, None
        for batch in iterator:
            if out is None:
                files.create_dir(path, recursive=True)
                name = f"{path}/.{uuid.uuid4().hex}.warc.gz"
                out = files.open_output_stream(name, compression=None)
            for k in range(len(batch)):
                out.write(_member(_record(batch.slice(k, 1).to_pylist()[0], date)))
        if out is not None:
            out.close()
        return _Written(name)

    def commit(self, messages):
        files, path = fs.FileSystem.from_uri(self.uri)
        files.create_dir(path, recursive=True)
        for k, m in enumerate(x for x in messages if x is not None and x.path):
            folder, _, name = m.path.rpartition("/")
            files.move(m.path, f"{folder}/part-{k:05d}-{name[1:]}")

    def abort(self, messages):
        files, _ = fs.FileSystem.from_uri(self.uri)
        for m in messages:
            if m is not None and m.path:
                files.delete_file(m.path)


class WarcSource(DataSource):
    """The data source ``warc``; the option ``path`` names a folder of archives."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], [f.name for f in schema.fields])

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to ``spark`` and let it pass filters to the reader."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_bytes: int = 0) -> DataFrame:
    """Turn pages into records for the writer; of equal payloads only that with the largest id is stored.

    The others become revisits of it, unless the payload has fewer than
    ``least_bytes`` bytes.  A null payload counts as empty.  Rows that share
    the largest id are all stored.
    """
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"),
                         F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumns({"sha1": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long")})
    stored = stage(pages.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1", "payload_bytes").agg(
        F.max("id").alias("stored"), F.min("id").alias("_least")).where("_least < stored").drop("_least"), "stored-payloads")
    revisit = F.col("id") < F.col("stored")
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return pages.join(stored, ["sha1", "payload_bytes"], "left").select(
        urn("id").alias("record_id"), "target_uri", F.when(revisit, urn("stored")).alias("refers_to"),
        _base32(F.col("sha1")).alias("payload_digest"), "payload_bytes", F.when(F.coalesce(~revisit, F.lit(True)), F.col("payload")).alias("payload"))


def _base32(sha1: Column) -> Column:
    """A digest in hex as upper-case base32."""
    return F.udf(lambda h: None if h is None else base64.b32encode(bytes.fromhex(h)).decode(), "string", useArrow=True)(sha1)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and return what the archives hold of each.

    Length and digest of a stored payload are taken from the payload as it is
    read back, and ``intact`` tells whether its headers say the same.  Those of
    a revisit, which stores no payload, are what its headers say.
    """
    spark = pages.sparkSession
    register_warc(spark)
    path = scratch_path(spark, "warc")
    with_revisits(pages).write.format("warc").mode("append").save(path)
    return stored_pages(spark.read.format("warc").load(path))


def stored_pages(records: DataFrame) -> DataFrame:
    """The result of :func:`archive_and_read` for records of an archive that :func:`with_revisits` made."""
    number = lambda c: F.regexp_extract(c, r"(\d+)$", 1).cast("long")
    revisit = F.col("record_type") == "revisit"
    size = F.when(revisit, F.col("payload_bytes")).otherwise(F.length("payload"))
    read = records.select("*", _base32(F.when(~revisit, F.sha1("payload"))).alias("_read"))
    digest = F.coalesce("_read", "payload_digest")
    return read.select(number("record_id").alias("page_id"), size.cast("long").alias("payload_bytes"), digest.alias("payload_digest"),
                       "record_type", F.when(revisit, number("refers_to")).alias("refers_to"),
                       ((size == F.col("payload_bytes")) & (digest == F.col("payload_digest"))).alias("intact"))
