"""Keyed upserts of the bar and constituent tables.

Parquet has no ``MERGE``; an upsert here is a set-based rewrite: the target
and the source are unioned with a precedence tag and reduced per key with
``max_by``/``min_by``. A union plus one aggregation shuffles each row once
(a full outer join would shuffle both sides and then again for the series
windows that follow), and a source NULL still overwrites, because the choice
is by presence, not by ``coalesce``. The result is written to a new location,
never over the table being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import BAR_COLUMNS

_VALUE_COLUMNS = [c for c in BAR_COLUMNS if c not in ("trade_date", "symbol")]


def upsert_prices(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge source bars into the stored bars on (trade_date, symbol).

    A key in the source takes every source value, NULLs included; a key only
    in the target keeps its row; a key only in the source is inserted with a
    NULL trend. ``trend`` keeps the target's stored text unchanged. Applying
    the same source twice equals applying it once.
    """
    return merge_ranked(target, source.withColumn("_rank", F.lit(1)))


def merge_ranked(target: DataFrame, ranked_source: DataFrame) -> DataFrame:
    """Upsert where several source rows may share a key; the one with the largest ``_rank`` wins.

    ``_rank`` may be any orderable column (a number or a struct). Source rows
    win over target rows.
    """
    no_rank = F.lit(None).cast(ranked_source.schema["_rank"].dataType)
    t = target.select(*BAR_COLUMNS, "trend", F.lit(0).alias("_tier"), no_rank.alias("_rank"))
    s = ranked_source.select(*BAR_COLUMNS, F.lit(None).cast("string").alias("trend"), F.lit(1).alias("_tier"), "_rank")
    values = F.struct(*_VALUE_COLUMNS)
    # Hash-partitioning by symbol and sorting by symbol and date serve the merge
    # and every series window after it: one exchange and one sort of the table.
    merged = (
        t.unionByName(s)
        .repartition("symbol")
        .groupBy("symbol", "trade_date")
        .agg(
            F.max_by(values, F.struct("_tier", "_rank")).alias("v"),
            F.max("trend").alias("trend"),
        )
    )
    return merged.select("trade_date", "symbol", "v.*", "trend")


def upsert_constituents(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge a universe snapshot into constituents on (snapshot_date, symbol).

    Matched keys take the source's name and source, NULLs included;
    target-only rows stay unchanged (padding included); source-only rows are
    inserted; nothing is deleted; symbols compare exactly. Idempotent.
    """
    cols = ["snapshot_date", "symbol", "name", "source"]
    t = target.select(*cols, F.lit(0).alias("_from_source"))
    s = source.select(*cols, F.lit(1).alias("_from_source"))
    return (
        t.unionByName(s)
        .groupBy("snapshot_date", "symbol")
        .agg(F.max_by(F.struct("name", "source"), "_from_source").alias("v"))
        .select("snapshot_date", "symbol", "v.name", "v.source")
    )
