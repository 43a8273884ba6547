"""The response stream, and where ``foreachBatch`` jobs put their results."""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..schemas import EXCHANGE_RESPONSES


def response_stream(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed exchange responses as a stream of Parquet files arriving in ``landing_dir``.

    ``landing_dir`` may be a pattern, which may also match single files. Files are picked up oldest first; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    reader = spark.readStream.schema(EXCHANGE_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def batch_folder(path: str, batch_id: int) -> str:
    """A new folder under ``path`` for what a micro-batch writes; a batch that is run again gets another."""
    return f"{path}/batch={batch_id}/written={time.time_ns()}"


def with_batch(fields: Iterable[StructField]) -> StructType:
    """A nullable schema of ``fields`` and the columns that the names of batch folders hold."""
    known = [StructField(f.name, f.dataType) for f in fields]
    return StructType([*known, StructField("batch", LongType()), StructField("written", LongType())])


class BatchResults:
    """What every micro-batch has recomputed, in a plain Parquet folder for each.

    A batch writes all rows of the keys that it touches and then, to a small table
    of their own, these keys, so that one which has lost its rows is known to be
    empty. Of each key the rows of the newest batch count. A batch that is run
    again after a stop writes folders of its own, which count instead of its first
    attempt; nothing is ever overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType, keys: list[str]):
        self.spark = spark
        self.rows_path, self.keys_path = f"{path}/rows", f"{path}/keys"
        self.keys = keys
        self.columns = columns

    def add(self, rows: DataFrame, touched: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as all that the keys in ``touched`` now have, and return them as written."""
        own = batch_folder("", batch_id)
        rows.select(*self.columns.names).write.parquet(self.rows_path + own)
        touched.select(*self.keys).distinct().write.parquet(self.keys_path + own)
        return self.spark.read.schema(self.columns).parquet(self.rows_path + own)

    def current(self, initial: DataFrame | None = None) -> DataFrame:
        """The newest rows of every key; keys that no batch has touched have those of ``initial``."""
        names = self.columns.names
        try:
            keys = self.spark.read.schema(with_batch(self.columns[k] for k in self.keys)).parquet(self.keys_path)
        except AnalysisException:  # no batch has come yet
            return self.spark.createDataFrame([], with_batch(self.columns)).select(*names) if initial is None else initial
        order = F.struct("batch", "written")
        newest = keys.groupBy(*self.keys).agg(F.max(order).alias("newest"))
        written = self.spark.read.schema(with_batch(self.columns)).parquet(self.rows_path)
        rows = written.join(newest, self.keys).where(order == F.col("newest")).select(*names)
        if initial is None:
            return rows
        return rows.unionByName(initial.join(newest, self.keys, "left_anti").select(*names))
