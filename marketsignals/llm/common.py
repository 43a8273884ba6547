"""Small helpers the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ..session import new_work_dir


class Workspace:
    """A fresh folder in the cluster's shared storage for one run's intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back: later steps share it and lost executors reread it."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def binary(column: str):
    """A text column as its UTF-8 bytes; names with dots are taken literally."""
    return F.col(quoted(column)).cast("binary")


def quoted(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def map_rows(
    df: DataFrame,
    function: Callable[[list[dict]], Iterable[tuple]],
    schema: StructType | str,
    setup: Callable[[], None] | None = None,
) -> DataFrame:
    """Apply ``function`` to the rows of each Arrow batch; it returns the output rows as tuples."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if setup:
            setup()
        for batch in batches:
            columns = list(zip(*function(batch.to_pylist()), strict=True))
            if columns:
                arrays = [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def hash_share(column, share: float):
    """True for about ``share`` of the values of ``column``, the same ones every time."""
    return F.pmod(F.xxhash64(F.lit("sample"), column), F.lit(1_000_000)) < int(round(share * 1_000_000))
