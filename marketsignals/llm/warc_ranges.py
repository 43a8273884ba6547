"""Reading WARC archives by byte range, whatever their files are called.

Spark unpacks a file named ``.gz`` in one task before a reader sees it. Here
Spark only lists the files and deals their byte ranges to tasks, which open them
themselves. A task looks for the gzip magic in its range, and takes a place for the
start of a member if records decode from there on for a while. It then owns every
record that starts in its range, and reads the last one to its end.

An archive stored inside a record shows its own members. The compressor that
stored it cuts it into blocks of 64 KiB at most, so its records stop decoding
within that distance, and the task looks on. At last, the place where each range
stops must be where the next one began; else the file is damaged.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .common import Workspace

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 128 << 20
#: How far records must decode from a place that is taken for the start of one.
_PROOF_BYTES = 128 << 10
_READ_BYTES = 1 << 20
_OUTPUT_BYTES = 16 << 20


def open_file(path: str) -> BinaryIO:
    """Open a file of any store that pyarrow has a client for."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    # Hadoop's name for the S3 client.
    store, name = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}")
    return store.open_input_file(name)


def members(file: BinaryIO, at: int, end: int) -> Iterator[tuple[int, bytes | None]]:
    """Start and contents of each gzip member from ``at`` on that starts before ``end``; then the next start and None."""
    file.seek(at)
    data = b""
    while True:
        # Zero bytes may fill the space between members.
        while not (rest := data.lstrip(b"\0")):
            at += len(data)
            data = file.read(_READ_BYTES)
            if not data:
                yield at, None
                return
        at += len(data) - len(rest)
        if at >= end:
            yield at, None
            return
        data, start, reader, out = rest, at, zlib.decompressobj(wbits=31), []
        while not reader.eof:
            data = data or file.read(_READ_BYTES)
            if not data:
                raise EOFError("the file ends within a record")
            out.append(reader.decompress(data))
            at += len(data) - len(reader.unused_data)
            data = reader.unused_data
        yield start, b"".join(out)


def _starts_records(file: BinaryIO, at: int) -> bool:
    """Whether records, or empty members, follow one another from ``at`` on."""
    file.seek(at)
    try:
        reader = zlib.decompressobj(wbits=31)
        if not b"WARC/".startswith(reader.decompress(file.read(4096), 5)):
            return False
        return all(not data or data.startswith(b"WARC/") for _, data in members(file, at, at + _PROOF_BYTES))
    except (zlib.error, EOFError):
        return False


def first_start(file: BinaryIO, start: int, end: int) -> int | None:
    """The first place from ``start`` on, and before ``end``, where a record starts."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(_READ_BYTES)
        if not data:
            return None
        for found in re.finditer(re.escape(MAGIC), data):
            if at + found.start() >= end:
                return None
            if _starts_records(file, at + found.start()):
                return at + found.start()
        # The magic may lie across the end of what was read.
        at += max(1, len(data) - len(MAGIC) + 1)
    return None


def read_ranges(
    spark: SparkSession,
    path: str,
    parse: Callable[[bytes], tuple | None],
    schema: StructType,
    range_bytes: int = RANGE_BYTES,
    open_file: Callable[[str], BinaryIO] = open_file,
) -> DataFrame:
    """What ``parse`` makes of every record in the files of ``path``, as rows of ``schema``.

    ``parse`` returns None for what is no record. Damaged data and a file that
    ends within a record end the job with an error; empty files have no records.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.select("path", "length", starts.alias("start"))
    border = [StructField("file", StringType()), *(StructField(c, LongType()) for c in ("length", "first", "next"))]
    found_schema = StructType([*schema, *border])
    none = (None,) * len(schema)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            name, start = row["path"], row["start"]
            end = min(start + range_bytes, row["length"])
            with open_file(name) as file:
                first = first_start(file, start, end) if start else 0
                if first is None:
                    continue
                try:
                    for at, data in members(file, first, end):
                        if data is None:
                            yield *none, name, row["length"], first, at
                        elif fields := parse(data):
                            yield *fields, None, None, None, None
                except (zlib.error, EOFError) as error:
                    raise ValueError(f"{name} is damaged: {error}") from error

    arrow = to_arrow_schema(found_schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*ready, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

        for fields in rows(batches):
            ready.append(fields)
            size += sum(len(x) for x in fields if isinstance(x, bytes))
            if size > _OUTPUT_BYTES:
                yield batch()
                ready, size = [], 0
        if ready:
            yield batch()

    # One task for each range.
    dealt = ranges.repartition(max(1, ranges.count()))
    found = Workspace(spark, "warc").stage(dealt.mapInArrow(read, found_schema), "ranges")
    order = Window.partitionBy("file").orderBy("first")
    after = F.lead("first", 1).over(order)
    torn = found.where("file is not null").select("file", "next", F.coalesce(after, "length").alias("expected"))
    if row := torn.where("next != expected").first():
        raise ValueError(f"{row['file']} is damaged between bytes {row['next']} and {row['expected']}")
    return found.where("file is null").select(*(field.name for field in schema))
