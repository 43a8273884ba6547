"""Reading and writing the stored tables.

Tables are Parquet. Readers project only the columns a job needs so Parquet
column pruning and filter pushdown reach the scan. Writers of series tables
cluster files by symbol and sort rows by (symbol, trade_date), which keeps
row-group statistics tight for symbol and date predicates.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CONSTITUENTS, DAILY_BARS, DAILY_PRICES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def create_tables(spark: SparkSession, root: str, reset: bool = False) -> dict[str, str]:
    """Create the two typed storage tables (prices and constituents) as empty Parquet tables.

    With ``reset`` an existing table at the same place is replaced, which
    drops its rows; otherwise creating over an existing table fails.
    """
    mode = "overwrite" if reset else "errorifexists"
    paths = {}
    for name, schema in (("daily_prices", DAILY_PRICES), ("constituents", CONSTITUENTS)):
        path = f"{root.rstrip('/')}/{name}"
        spark.createDataFrame([], schema).write.mode(mode).parquet(path)
        paths[name] = path
    return paths


def read_bars(spark: SparkSession, data_dir: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read the stored daily bars, optionally only some columns."""
    df = read_table(spark, data_dir, "daily_bars")
    cols = list(columns) if columns is not None else [f.name for f in DAILY_BARS.fields]
    return df.select(*cols)


def scan_prices(bars: DataFrame, symbols: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Stored bars, optionally restricted to an exact list of symbols.

    Codes are compared exactly (case and leading zeros matter). A Python list
    becomes an ``IN`` predicate, which Parquet receives as a pushed filter; a
    DataFrame with a ``symbol`` column (a list too large for a literal)
    becomes a left-semi join.
    """
    return restrict_symbols(bars, symbols)


def restrict_symbols(df: DataFrame, symbols: Iterable[str] | DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose symbol is in ``symbols`` (all rows when it is None)."""
    if symbols is None:
        return df
    if isinstance(symbols, DataFrame):
        return df.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    codes = sorted({s for s in symbols if s is not None})
    if not codes:
        return df.limit(0)
    return df.where(F.col("symbol").isin(*codes))


def write_series(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a (symbol, trade_date) series table clustered by symbol and sorted by date."""
    (
        df.repartition("symbol")
        .sortWithinPartitions("symbol", "trade_date")
        .write.mode(mode)
        .parquet(path)
    )
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write any table as Parquet."""
    df.write.mode(mode).parquet(path)
    return path
