"""Writing page tables as WARC archives and reading such archives in parallel.

Every record is a gzip member of its own, as the WARC format asks. Archives are
read and written with Spark's text source, so they may lie in any store that
Spark reaches: a binary column is written as it is, and a reader that takes the
gzip magic for the line separator gives each task the members that start in
its byte range.

The magic can also turn up inside a member. So a task looks only for the first
member in its range, whose gzip header and record must decode, and from there
on each member ends where its compressed data does. What lies before the first
one, and a member that runs on into the next range, are joined afterwards. The
magic can hide a first member by cutting it short; it is then read from the
joined pieces, which may hold several members.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from .common import Workspace, binary, map_rows, quoted
from .warc_ranges import MAGIC, read_ranges

LEAST_REVISIT_BYTES = 100
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = StructType(
    [
        StructField("record_id", StringType()),
        StructField("record_type", StringType()),
        StructField("target_uri", StringType()),
        StructField("refers_to", StringType()),
        StructField("digest", StringType()),
        StructField("http_header", BinaryType()),
        StructField("payload", BinaryType()),
    ]
)
#: What a byte range yields: records, and pieces of members that cross its end, in order.
_FOUND = StructType(
    [
        *_RECORD,
        StructField("file", StringType()),
        StructField("block", LongType()),
        StructField("number", LongType()),
        StructField("loose", BinaryType()),
        StructField("starts", BooleanType()),
    ]
)
_OUTPUT_BYTES = 16 << 20


def record(name: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit without payload."""
    http = _HTTP % len(payload)
    block = http if refers_to else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', url or name)}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_PROFILE}"] if refers_to else []),
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, wbits=31)
    data = "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(data) + packer.flush()


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for every page to the new folder ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others revisits of it. A null page has
    an empty payload; ids must be unique and not null.
    """
    payload = F.coalesce(binary(html_col), F.lit(b""))
    rows = pages.select(
        F.col(quoted(id_col)).cast("string").alias("name"),
        F.col(quoted(id_col)).alias("id"),
        F.col(quoted(url_col)).alias("url"),
        payload.alias("payload"),
        F.when(F.length(payload) >= LEAST_REVISIT_BYTES, F.sha2(payload, 256)).alias("digest"),
    )
    work = Workspace(pages.sparkSession, "warc")
    firsts = rows.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    firsts = work.stage(firsts.where("first_id < last_id").select("digest", "first_id"), "repeated")
    revisits = work.stage(
        rows.select("id", "digest").join(firsts, "digest").where("id > first_id").select("id", F.col("first_id").cast("string")),
        "revisits",
    )

    def pack(batch):
        for row in batch:
            other = row["first_id"]
            member = record(
                f"urn:page:{row['name']}", row["url"], row["payload"], None if other is None else f"urn:page:{other}", date
            )
            # The text writer ends every row with the separator, here the zero byte that a
            # member of less than 16 MiB ends with. A larger one gets an empty member behind it.
            if member[-1]:
                empty = zlib.compressobj(wbits=31)
                member += empty.flush()
            yield (member[:-1],)

    members = map_rows(rows.drop("digest").join(revisits, "id", "left"), pack, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


class _Members:
    """Decompresses members that follow one another, given in pieces of any size."""

    def __init__(self):
        self.reader = None
        self.out: list[bytes] = []
        self.read: list[bytes] = []

    def feed(self, data: bytes) -> Iterator[bytes]:
        """The contents of every member that ends in ``data``."""
        while data:
            if self.reader is None:
                self.reader, self.out, self.read = zlib.decompressobj(wbits=31), [], []
            self.out.append(self.reader.decompress(data))
            self.read.append(data)
            if not self.reader.eof:
                return
            data = self.reader.unused_data.lstrip(b"\0")
            self.reader = None
            yield b"".join(self.out)

    def unfinished(self) -> bytes:
        """What has been read of a member whose end is still to come."""
        return b"".join(self.read) if self.reader else b""


def _starts_record(piece: bytes) -> bool:
    """Whether a piece behind the magic decodes as a gzip header and the start of a WARC record, or as an empty member."""
    try:
        reader = zlib.decompressobj(wbits=31)
        start = reader.decompress(MAGIC + piece[:4096], 64)
        return start.startswith(b"WARC/") or (reader.eof and not start)
    except zlib.error:
        return False


def parse_record(data: bytes) -> tuple | None:
    """The fields of a decompressed record, or None for an empty member."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head:
        return None
    # Lines without a colon say nothing; other encodings than UTF-8 are not expected, but do no harm.
    lines = (line.decode("utf-8", "replace").partition(":") for line in head.split(b"\r\n")[1:])
    field = {name.strip().lower(): value.strip() for name, colon, value in lines if colon}
    block = rest[: int(field["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    if field["warc-type"] not in ("response", "revisit"):
        http, payload = b"", block
    return (
        field.get("warc-record-id", "").strip("<>"),
        field["warc-type"],
        field.get("warc-target-uri"),
        field["warc-refers-to"].strip("<>") if "warc-refers-to" in field else None,
        field.get("warc-payload-digest"),
        http,
        payload,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: ids, type, URI, digest, HTTP header and payload.

    A large file is read by as many tasks as its size asks for. Damaged data
    and a file that ends within a record end the job with an error. If any file
    is named ``.gz``, tasks open the files themselves, see ``warc_ranges``.
    """
    names = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path")
    if names.first():
        return read_ranges(spark, path, parse_record, _RECORD)
    pieces = (
        spark.read.option("lineSep", MAGIC.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .text(path)
        .select(F.col("value").cast("binary").alias("piece"), "_metadata.file_path", "_metadata.file_block_start")
    )
    found = Workspace(spark, "warc").stage(pieces.mapInArrow(_members, _FOUND), "records")
    loose = found.where("loose is not null")
    order = Window.partitionBy("file").orderBy("block", "number")
    joined = (
        loose.withColumn("member", F.sum(F.col("starts").cast("int")).over(order))
        .groupBy("file", "member")
        .agg(F.array_sort(F.collect_list(F.struct("block", "number", "loose"))).alias("parts"))
    )

    def join(batch):
        for row in batch:
            members = _Members()
            for part in row["parts"]:
                yield from filter(None, map(parse_record, members.feed(part["loose"])))
            if members.unfinished():
                raise ValueError(f"{row['file']} ends within a record, or is damaged")

    names = [field.name for field in _RECORD]
    return found.where("loose is null").select(*names).unionByName(map_rows(joined.select("file", "parts"), join, _RECORD))


def _members(batches: Iterator) -> Iterator:
    """Records of complete members; the rest as loose pieces in order."""
    schema = to_arrow_schema(_FOUND)
    width = len(_RECORD)
    place, number, begun, members = None, 0, False, _Members()

    def loose(data: bytes, starts: bool) -> tuple:
        nonlocal number
        number += 1
        return *[None] * width, *place, number, data, starts

    def close() -> Iterator[tuple]:
        """The member that the byte range ends in."""
        if data := members.unfinished():
            yield loose(data, True)

    def rows(batch) -> Iterator[tuple]:
        nonlocal place, number, begun, members
        for row in batch.to_pylist():
            at = row["file_path"], row["file_block_start"]
            if at != place:
                yield from close()
                place, number, begun, members = at, 0, not at[1], _Members()
                if begun:
                    if row["piece"]:
                        raise ValueError(f"{at[0]} does not start with a gzip member, or is named .gz")
                    continue
            begun = begun or _starts_record(row["piece"])
            if not begun:
                yield loose(MAGIC + row["piece"], False)
                continue
            for data in members.feed(MAGIC + row["piece"]):
                if fields := parse_record(data):
                    yield *fields, *place, None, None, None

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    ready, size = [], 0
    for batch in batches:
        for fields in rows(batch):
            ready.append(fields)
            size += len(fields[width - 1] or b"")
            if size > _OUTPUT_BYTES:
                yield batch_of(ready)
                ready, size = [], 0
    if ready := [*ready, *close()]:
        yield batch_of(ready)
